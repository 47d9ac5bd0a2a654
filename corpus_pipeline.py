"""The document pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, tables folder) and returns the documents that
it keeps; the last one returns the packed pieces. ``run`` stores every stage's
result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermospark.llm.contamination import contaminated
from thermospark.llm.frames import held_out, stored
from thermospark.llm.near_dups import document_key, near_duplicates
from thermospark.llm.packing import pack
from thermospark.llm.quality import learn_quality, quality_score
from thermospark.llm.queries import ACCEPTED_QUALITY, read, tokenizer_file
from thermospark.llm.repeated_text import remove_repeats


ROW_KEY = "_document_key"


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of each row's id and text, as ids can be missing or repeated."""
    return docs.withColumn(ROW_KEY, document_key(F.col("doc_id"), F.col("text")))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    machine = learn_quality(docs.where(~held_out(F.col("doc_id"))), read(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), F.col("n_chars"), machine) >= ACCEPTED_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates; of fully repeated rows, one."""
    dropped = near_duplicates(docs).where(~F.col("keep")).select(F.col("key").alias(ROW_KEY))
    return with_key(docs).join(dropped, ROW_KEY, "left_anti").dropDuplicates([ROW_KEY]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.col("text") != "")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contaminated(with_key(docs), read(spark, sf_dir, "benchmark"), doc_id=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY))
    return with_key(docs).join(found.distinct(), ROW_KEY, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
