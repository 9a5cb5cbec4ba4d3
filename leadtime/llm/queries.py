"""Queries over the text, page and vector tables: each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import (
    byte_bpe,
    centroids,
    importance,
    languages,
    lm_scoring,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    shingle_join,
    token_counts,
    url_filter,
    warc,
)
from leadtime.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(parts: int, part: int) -> Column:
    """Whether a document belongs to the part held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def predict_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, sf_dir, "documents").withColumn("held_out", in_fold(4, 2))
    profiles = languages.learn_profiles(documents.filter(~F.col("held_out")))
    found = languages.identify_languages(documents.select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and the keep-or-reject verdict of every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ratios = quality_rules.learn_ratios(documents, quality_rules.trusted_ids(read_table(spark, sf_dir, "labels")))
    return quality_rules.apply_quality_rules(documents, ratios).drop("text")


# Three sources in turn, by name, weigh so much; the mix has 150% of all words, and none repeats more than twice.
MIX = {"weights": [3, 1, 2], "share": 1.5, "max_epochs": 2}


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mix = mixing.mix_sources(read_table(spark, sf_dir, "documents"), **MIX)
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = byte_bpe.encode_texts(read_table(spark, sf_dir, "documents"), byte_bpe.read_ranks(), decode=True)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def join_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents share at least 80% of their five-word shingles, as connected groups."""
    return shingle_join.join_similar(read_table(spark, sf_dir, "documents"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.search_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its record, payload size and digest."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    files = warc.write_archives(warc.mark_revisits(pages), run_folder(spark, "warc"))
    whole = warc.read_archives(files).filter("is_last")
    revisit = F.col("record_type") == "revisit"
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return whole.select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


# Sites under these hosts and paths are allowed or blocked whatever their text.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its likeness to ruled URLs."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    weights = quality_classifier.learn_quality(documents, read_table(spark, sf_dir, "labels").filter(~in_fold(3, 1)))
    scored = quality_classifier.score_quality(documents, weights)
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted")


def score_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely a recurrent and a unigram model find every document, learned from six sevenths of them."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = lm_scoring.score_documents(documents, documents.filter(~in_fold(7, 2)))
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), *scored.columns[1:])


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, token_counts.read_tokenizer(), limit=2048).drop("text")


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every 64-component vector after five rounds of k-means with 40 centroids."""
    return centroids.cluster_vectors(read_table(spark, sf_dir, "embeddings"), k=40, rounds=5, seed=2, dimensions=64)


def draw_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    documents, target = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(documents, target, percent=10, min_words=20, seed=2024)
