"""claimwise: fraud analytics for insurance and healthcare claims on Apache Spark.

The package cleans and encodes claim tables, rolls healthcare claims up to one
feature row per provider, builds reproducible splits, trains and evaluates fraud
scorers as Spark jobs, and returns every metric, curve and ranking as a DataFrame.

Layout:

* ``sources``   - typed table readers and sinks (parquet, CSV, JSON counts).
* ``functions`` - Column expressions: flags, date spans, range decoders, encoders.
* ``operators`` - DataFrame -> DataFrame building blocks: roll-ups, profiles,
  fitted transforms, splits, evaluation, claim versioning.
* ``models``    - scorers trained as distributed Spark jobs.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of ingestion and roll-ups.
"""

__version__ = "0.1.0"
