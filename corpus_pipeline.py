"""Prepares a text corpus for training, stage by stage, each over all that the last one kept.

``run`` takes the table ``documents`` through STAGES: text of low quality goes, then lines
that repeat, then near copies of documents, then documents that hold benchmark passages;
what is left is packed into training sequences. Each stage's result is written as Parquet
below the session's shared folder and read again by the next, so a lost executor repeats at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.common import read_table, settle
from claimwise.llm.decontamination import benchmark_contamination
from claimwise.llm.line_dedup import document_key, drop_repeated_lines
from claimwise.llm.packing import default_tokenizer, packed_pieces
from claimwise.llm.quality import THRESHOLD, fit_quality, is_held_out, score_quality
from claimwise.llm.simhash import near_duplicates
from claimwise.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A column ``score`` of theirs stays as it is."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    model = fit_quality(read_table(spark, sf_dir, "documents"), labels)
    own = {c: f"__{c}" for c in docs.columns if c.lower() == "score"}
    scored = score_quality(docs.withColumnsRenamed(own), model, [own.get(c, c) for c in docs.columns])
    return (scored.where(F.col("score") >= THRESHOLD).drop("score")
            .withColumnsRenamed({new: old for old, new in own.items()}))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; ``n_chars``, if there, follows the text."""
    left = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    One without an id is kept if no document of its group has an id. Rows that repeat
    both id and text are one document, of which one row is kept.
    """
    keyed = docs.withColumn("__key", document_key("doc_id", "text"))
    groups = near_duplicates(keyed, doc_id="__key").select(F.col("doc_id").alias("__key"), "component_id").distinct()
    rows = keyed.groupBy("__key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "__key", "copies")
    kept = settle(rows.join(groups, "__key").groupBy("component_id").agg(F.min(order).alias("kept")).select("kept.*"))
    single = keyed.join(kept.where("copies = 1"), "__key", "left_semi")
    repeated = keyed.join(kept.where("copies > 1"), "__key", "left_semi").dropDuplicates(["__key"])
    return single.unionAll(repeated).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, whether or not they have an id."""
    keyed = docs.withColumn("__key", document_key("doc_id", "text"))
    found = benchmark_contamination(keyed.select(F.col("__key").alias("doc_id"), "text"),
                                    read_table(spark, sf_dir, "benchmark"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("__key"))
    return keyed.join(dropped, "__key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packing plan of the documents: one row per piece of a training sequence."""
    return packed_pieces(docs, default_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("repeated lines", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
