"""CSV and JSON sources and sinks.

``csv_sink`` writes files that ``csv_source`` reads back without any loss. ``csv_import`` is
for files from elsewhere: it finds columns by their header names, turns the usual spellings
of a missing value into NULL and sets malformed records aside. Sinks overwrite their target,
so a rerun after a failure leaves one complete copy.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.session import checkpoint_root

# Text that a CSV file may hold for a missing value. Lower-case "none" is a real
# category in the vehicle data ("none" past claims), so it is not listed.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Quotes are doubled inside quotes, as spreadsheets and Python's csv module do.
CSV_QUOTES = {"quote": '"', "escape": '"'}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing any earlier version.

    NULL is an empty field, an empty text a quoted one; outer spaces, quotes and line breaks
    are kept.
    """
    df.write.mode("overwrite").options(
        **CSV_QUOTES, header=True, lineSep="\n", nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``csv_sink`` wrote, every value as it was.

    Fields may hold line breaks, so a file is read by one task; ``csv_sink`` writes one file
    for each partition.
    """
    # A quoted empty field first becomes a text that no file can hold by chance.
    empty = uuid4().hex
    rows = spark.read.schema(schema).options(
        **CSV_QUOTES, header=True, lineSep="\n", multiLine=True, nullValue="", emptyValue=empty).csv(path)
    return rows.select(*[
        F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
        if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields])


def csv_import(spark: SparkSession, path: str, schema: dict[str, T.DataType],
               null_tokens: tuple[str, ...] = NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Read headered CSV files into (rows, malformed records).

    Columns are found by the header of each file, so files may order them differently;
    columns not in ``schema`` are left out. A field that is exactly one of ``null_tokens``,
    quoted or not, becomes NULL, and so does one that isn't of its column's type; other text
    stays as it is. Records with too many or too few fields are returned as raw text in the
    column ``record``, with their ``file``. All files must have equally many columns. The
    parsed records are kept in the session's checkpoint folder, so files are read once.
    """
    options = {**CSV_QUOTES, "header": False, "multiLine": True, "columnPruning": False}
    width = len(spark.read.options(**options).csv(path).columns)
    layout = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)]
                          + [T.StructField("_record", T.StringType())])
    checkpoint_root(spark)
    parsed = spark.read.schema(layout).options(**options, columnNameOfCorruptRecord="_record").csv(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_record").alias("record"),
        F.array(*[f"_c{i}" for i in range(width)]).alias("fields")).checkpoint()

    names = F.array(*map(F.lit, schema))
    is_header = F.size(F.array_intersect("fields", names)) == len(schema)
    whole = parsed.where("record IS NULL")
    # One row per file, of a few small numbers.
    places = whole.where(is_header).select(
        "file", F.transform(names, lambda name: F.array_position("fields", name).cast("int")).alias("places"))
    placed = whole.where(~is_header).join(F.broadcast(places.dropDuplicates(["file"])), "file", "left").withColumn(
        "places", F.coalesce("places", F.raise_error(F.concat(F.lit("no header in "), "file")).cast("array<int>")))
    columns = []
    for i, (name, kind) in enumerate(schema.items()):
        field = F.get("fields", F.get("places", F.lit(i)) - 1)
        value = F.when(~field.isin(list(null_tokens)), field)
        columns.append((value if kind == T.StringType() else value.try_cast(kind)).alias(name))
    return placed.select(*columns), parsed.where("record IS NOT NULL").select("file", "record")


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write a parquet table, replacing any earlier version."""
    df.write.mode("overwrite").parquet(path)


def distribution_json_sink(df: DataFrame, label: str, path: str) -> DataFrame:
    """Write one JSON object mapping each class (as text) to its row count.

    The class counts are aggregated on the executors; the single output row
    holds one entry per class, so its size is bounded by the number of classes.
    Returns the one-row frame that was written.
    """
    counts = df.groupBy(label).count()
    obj = counts.agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.col(label).cast("string"), F.col("count")))))).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)
    return obj
