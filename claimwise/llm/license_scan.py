"""Licence scans: whole texts and lines looked up among known licences by digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.common import read_table
from claimwise.llm.license_texts import known_texts

# Spellings that mean the same in a licence, without case and punctuation, and the one that is kept.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sub license": "sublicense",
              "non commercial": "noncommercial", "merchantibility": "merchantability",
              "copyright owner": "copyright holder", "copyright owners": "copyright holders",
              "https": "http", "v 2 0": "version 2 0", "v2 0": "version 2 0", "v3": "version 3"}

# Lines that name an owner or a year. Licences themselves go on after "copyright" with one of the words listed.
OWNER_LINE = (r"^(copyright (c|©)|©|(copyright |c )+([0-9]{4}|yyyy|year)|all rights reserved)( |$)|^copyright (?!("
              r"notices?|holders?|owners?|ownership|licenses?|laws?|statements?|patents?|permission|interest|disclaimer|"
              r"treaty|doctrines|line|resulting|and|or|of|on|in|to|is|are|if|as|also|like|those|the software|the library)( |$))")


def canonical_lines(text: Column) -> Column:
    """The lines of a text without case, punctuation and differences of spacing and spelling.

    Lines that name the owner are blank, as they don't tell the licence.
    """
    plain = F.regexp_replace(F.lower(text), r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    spaced = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, kept in EQUIVALENT.items():
        spaced = F.replace(spaced, F.lit(f" {spelling} "), F.lit(f" {kept} "))
    return F.transform(F.split(spaced, "\n"), lambda line: F.when(
        ~F.trim(line).rlike(OWNER_LINE), F.trim(line)).otherwise(""))


def whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def license_digests(spark: SparkSession) -> DataFrame:
    """The known licences, as ``license`` and ``digest``; the table has a row for each different text."""
    texts = spark.createDataFrame(known_texts(), "license string, text string")
    return texts.select("license", F.sha2(whole(canonical_lines(F.col("text"))), 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents and lines that are a known licence: ``doc_id``, ``line``, ``license``.

    The whole text is looked up, with a null ``line``, and so is each line of a text of
    several lines, numbered from 0. Only entire texts and lines match. Null and blank texts
    never do. Rows that repeat are each reported. Other columns are ignored.
    """
    lines = F.col("lines")
    parts = F.when(F.size(lines) > 1, F.concat(F.array(whole(lines)), lines)).otherwise(lines)
    units = (docs.where(F.col(text).isNotNull())
             .select(F.col(doc_id).alias("doc_id"), canonical_lines(F.col(text)).alias("lines"))
             .select("doc_id", F.posexplode(parts).alias("place", "body")).where("body <> ''")
             .select("doc_id", F.when(F.col("place") > 0, F.col("place") - 1).alias("line"),
                     F.sha2("body", 256).alias("digest")))
    # Some hundred digests of texts from this package, whatever the size of the corpus.
    return units.join(F.broadcast(license_digests(docs.sparkSession)), "digest").select("doc_id", "line", "license")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence texts and notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
