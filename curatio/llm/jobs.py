"""Corpus jobs: each applies one operator to whole tables of a data folder.

Every job takes (spark, data_dir), where ``data_dir`` holds the tables as
``<name>.parquet``, and returns one row per document, page or answer.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm import bpe, decontaminate, fingerprints, line_runs, mixing, neighbours, page_text, passages, quality, sharding, url_rules
from curatio.llm.columns import word_count

#: Hosts and path prefixes that are kept or shut out.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def corpus_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of two or more lines, and the single lines of over 50 words, that stand earlier in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, in training order."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, "size")
    first = F.get("positions", F.lit(0))
    return mixed.orderBy(first.asc_nulls_last(), "doc_id").select(
        "doc_id", "source", "size", "source_size", "target", "taken", "positions")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards whose row counts differ by one at most."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.shard(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat 13-word windows of benchmark items, and the verdict on it."""
    found = decontaminate.benchmark_overlap(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id it is linked to."""
    found = fingerprints.near_copies(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rated texts, no more than a fit uses, with one grade each: 0 toxic, 1 poor, 2 good.

    They are chosen by id, so that only the texts of this bounded list are gathered.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = labels.select("doc_id", grade.alias("grade")).where("grade is not null")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "grade").limit(quality.SAMPLE)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def accepted(tails: str = "tails") -> Column:
    """A document is accepted if it is more likely good than not."""
    return F.get(tails, F.lit(1)) >= 0.5


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document from 0 (toxic) to 2 (good), tail probabilities and the decision."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(rated_documents(docs, _table(spark, data_dir, "labels")), n_grades=3)
    return quality.grade_texts(docs, model).select(
        "doc_id", "expected_grade", F.get("tails", F.lit(0)).alias("p_not_toxic"), F.get("tails", F.lit(1)).alias("p_good"), accepted().alias("accepted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = page_text.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def corpus_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and runs that go from every document because 100-byte strings in them stand earlier."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, id_col="vec_id", vector_col="embedding")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, digests of its ids and of the text that they decode to.

    ``vocabulary`` is the path of a byte-level BPE file; without one, byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(spark, "text", vocabulary).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, "ids", vocabulary), 256).alias("decoded_sha256"))
