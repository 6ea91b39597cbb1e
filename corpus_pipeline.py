"""From raw documents to token ids: the stages of a training corpus.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their columns; the last one returns their token ids. ``run`` writes each
stage's result below ``spark.checkpoint.dir`` and reads it back for the next,
so a lost executor never costs more than the stage at hand.

Documents without text fall to the quality rules. Repeated rows of one doc_id are
one document and stay as they are, rows with a NULL doc_id are never taken for
copies or benchmark text, empty tables give an empty result, and further columns
pass through unchanged up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import bpe, contamination, pii, quality, simhash
from wxframe.session import new_location
from wxframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules or the trained verdict reject."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return docs.join(groups.where("doc_id <> component").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def anonymous(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return pii.anonymise(docs, pii.configured_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) per document."""
    return bpe.encode(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", anonymous),
    ("tokenising", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        location = new_location(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
