"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.llm import byte_bpe, languages, mixing, quality_rules, shingle_join
from leadtime.llm.queries import MIX, read_table
from leadtime.session import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus labels."""
    return languages.in_a_known_language(docs, languages.learn_profiles(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain rules or read unlike trusted ones."""
    trusted = quality_rules.trusted_ids(read_table(spark, sf_dir, "labels"))
    return quality_rules.of_good_quality(docs, quality_rules.learn_ratios(docs, trusted))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return shingle_join.one_of_each_group(docs, shingle_join.join_similar(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents to each source's target; a row repeats with each epoch of its source."""
    return mixing.mixed_documents(docs, **MIX)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, packed ``token_ids`` and the bytes ``decoded`` from them, of every document of the mix."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(), decode=True)


STAGES = [
    ("language identification", known_languages),
    ("quality rules", good_quality),
    ("near-duplicate join", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("byte-level BPE", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result stays in the work folder."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
