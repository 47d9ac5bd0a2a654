"""The operators applied to the tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermospark.sources.tables import table_path

from .centroids import cluster_vectors
from .contamination import contaminated
from .frames import held_out
from .html_text import main_text
from .languages import language, learn_profiles
from .line_rules import clean_lines
from .near_dups import near_duplicates
from .packing import pack
from .quality import learn_quality, quality_score
from .repeated_text import remove_repeats
from .url_rules import UrlRule, explicit_rule, judge_urls, mine_rules, url_host, url_path
from .vector_search import nearest_neighbours

ACCEPTED_QUALITY = 0.3  # documents that score less are rejected
URL_RULES = [
    UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block"),
]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table; Python workers get its rows in small batches, as single texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(table_path(root, name))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; the machine learns from labelled documents that are not held out."""
    documents = read(spark, root, "documents")
    machine = learn_quality(documents.where(~held_out(F.col("doc_id"))), read(spark, root, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), F.col("n_chars"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, root, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens."""
    return pack(read(spark, root, "documents"), tokenizer_file())


def find_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page's URL.

    URLs that an explicit rule allows or blocks are the labelled ones: what they
    have in common decides about URLs that no explicit rule covers.
    """
    pages = read(spark, root, "pages")
    listed = explicit_rule(url_host(F.col("url")), url_path(F.col("url")), URL_RULES)["verdict"]
    mined = mine_rules(pages.select("url", (listed == "block").alias("blocked")), "url", "blocked")
    return judge_urls(pages, URL_RULES, mined)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents")).select("doc_id", "group_id", "keep")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeats(read(spark, root, "documents")).select("doc_id", "text")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; profiles come from documents that are not held out."""
    documents = read(spark, root, "documents")
    profiles = learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector with 64 usable components."""
    return cluster_vectors(read(spark, root, "embeddings"))


def judge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of line-by-line cleaning for every document."""
    judged = clean_lines(read(spark, root, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    return judged.select("doc_id", *(f"cleaning.{name}" for name in counts))
