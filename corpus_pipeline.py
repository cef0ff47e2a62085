"""From raw documents to training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of all tables. All but the last return rows with the columns of the
documents, so a stage can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import near_duplicates, packing, quality, secrets
from ratelens.sources.scratch import written
from ratelens.sources.tables import read_table


def _document(docs: DataFrame) -> Column:
    """All columns in one, so that their names can't clash with those that a stage works with."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves, and those of hosts where most documents do.

    A null text has no words and goes; a null source belongs to no host. Texts are counted once and written with their documents.
    """
    counted = quality.with_text_counts(docs.select(_document(docs), "text", "source")).drop("text")
    return quality.judge(written(counted, "text-counts")).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be missing or repeated. Documents without words are alike to none and stay.
    """
    rows = written(docs.select(_document(docs), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(rows.select("row", "document.text"), key="row")
    groups = written(groups.select("row", "component_id").join(rows.select("row", "document.doc_id"), "row"), "duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    shared = groups.groupBy("component_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = written(groups.join(shared, "component_id").where("row != first").select("row"), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts, and count their characters anew; null texts stay null."""
    masked = secrets.mask_secrets(docs.select(_document(docs.drop("text")), "doc_id", "text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select("document.*", "text").withColumn("n_chars", n_chars).select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; what each returns is written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
