"""Turn raw documents into sharded training data, one stage after another.

Each stage takes (spark, docs, data_dir) and returns the documents that go on to the
next one, with all their columns. Between stages the documents are written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm import decontaminate, fingerprints, jobs, mixing, quality, sharding
from curatio.llm.columns import whole_row, word_count
from curatio.session import new_run_dir


def accept_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the rated ones finds good; toxic and poor ones go."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.train(jobs.rated_documents(docs, labels), n_grades=3)
    return quality.grade_texts(_packed(docs, "text"), model).where(jobs.accepted()).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-copies, the one with the smallest id."""
    return fingerprints.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages in one word of twenty or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.benchmark_overlap(_packed(docs, "text"), benchmark).where(~F.col("contaminated")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, once for every time that the mix of sources reads them."""
    sized = _packed(docs, "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.in_training_order(mixing.mix(sized, "size")).select("document.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard, 0 to 23, and their slot in it; slots follow the order in which the documents were written."""
    name = F.col("_metadata.file_name")
    # Part numbers have five digits or more, so names alone don't sort.
    file = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long").alias("part"), name.alias("name"))
    return sharding.shard(docs, 24, order=(file, F.col("_metadata.row_index")))


def _packed(docs: DataFrame, *needed) -> DataFrame:
    """The documents in one column, beside those that an operator needs, so that no name it adds can clash."""
    return docs.select(whole_row(docs).alias("document"), *needed)


STAGES = [
    ("accept good documents", accept_good),
    ("drop near-copies", drop_near_copies),
    ("drop benchmark passages", drop_contaminated),
    ("mix sources", mix_sources),
    ("deal to shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the sharded documents."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
