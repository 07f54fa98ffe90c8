"""Incremental versions of the screening, pooling and sheet-rule jobs.

Each job reads its table as a stream, keeps progress in a checkpoint folder and
writes its result table exactly once per micro-batch, so it can be stopped and
resumed at any point. Called with fresh folders, a job processes everything
available and returns the final table, which equals the batch job's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio import schemas
from curatio.functions.text import verdict_value
from curatio.plans import duck, literature, sheet
from curatio.session import checkpoint_dir, new_run_dir
from curatio.sources.tables import table_path
from curatio.streaming.tables import is_folder, read_latest, run_available, upsert

# A judgement loaded more than this long after it was made is set aside as late.
LATE_AFTER = "7 days"
# Each micro-batch rewrites the tables it updates, so their number must follow the amount of data, not the number of files.
BATCH_SIZE = 1 << 30

LATEST_STATE = (
    "pmid string, stage string, rater string, verdict boolean, rated_at timestamp, "
    "yes struct<rated_at:timestamp,loaded_at:timestamp,v:boolean>, "
    "no struct<rated_at:timestamp,loaded_at:timestamp,v:boolean>"
)
POOL = "pmid string, searches array<string>, n_searches int"
DAILY = "rater string, day date, n_yes bigint, n_no bigint, n_other bigint"
PAPERS = "pmid string"


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Read table ``name`` of ``data_dir``, a folder or one file on any file system, as a stream of its Parquet files.

    A micro-batch takes files of up to ``batch_size`` bytes together, or one larger file.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", batch_size)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def _folders(spark: SparkSession, job: str, out_dir: str | None, state_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or new_run_dir(spark, job)
    state_dir = state_dir or os.path.join(checkpoint_dir(spark), "streams", os.path.basename(out_dir.rstrip("/")), job)
    return out_dir, state_dir


def _latest_parts(ratings: DataFrame) -> DataFrame:
    usable = ratings.select("pmid", "stage", "rater", verdict_value("verdict").alias("v"), "rated_at", "loaded_at").where(
        F.col("v").isNotNull()
    )
    return usable.groupBy("pmid", "stage", "rater").agg(
        F.max(F.struct("rated_at", "loaded_at", "v")).alias("yes"),
        F.max(F.struct("rated_at", "loaded_at", (~F.col("v")).alias("v"))).alias("no"),
    )


def _with_verdict(parts: DataFrame) -> DataFrame:
    return parts.select(
        "pmid", "stage", "rater",
        F.when(~(F.col("yes.v") & F.col("no.v")), F.col("yes.v")).alias("verdict"),
        F.col("yes.rated_at").alias("rated_at"), "yes", "no",
    )


def _merge_latest(rows: DataFrame) -> DataFrame:
    return _with_verdict(rows.groupBy("pmid", "stage", "rater").agg(F.max("yes").alias("yes"), F.max("no").alias("no")))


def ratings_current_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Merge each batch of judgements into the current-verdicts table by (pmid, stage, rater)."""
    out_dir, state_dir = _folders(spark, "ratings_current_stream", out_dir, state_dir)
    table = os.path.join(out_dir, "current_verdicts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(_with_verdict(_latest_parts(batch)), batch_id, table, LATEST_STATE, ["pmid", "stage", "rater"], _merge_latest)

    run_available(stream_table(spark, data_dir, "ratings").writeStream.foreachBatch(apply), state_dir)
    return read_latest(spark, table, LATEST_STATE).select("pmid", "stage", "rater", "verdict", "rated_at")


def ratings_daily_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Count verdicts per rater and UTC day; late judgements go to their own table.

    Exact repeats are dropped by streaming de-duplication without a watermark: files
    may arrive in any order, so no judgement is ever too old to count. The per-day
    counts are a streaming aggregation, written as a table version per micro-batch.
    """
    out_dir, state_dir = _folders(spark, "ratings_daily_stream", out_dir, state_dir)
    tz = spark.conf.get("spark.sql.session.timeZone")
    stream = stream_table(spark, data_dir, "ratings")
    late = F.col("loaded_at") > F.col("rated_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    run_available(
        stream.where(late).writeStream.format("parquet").option("path", os.path.join(out_dir, "late_rows")),
        os.path.join(state_dir, "late"),
    )
    v = verdict_value("verdict")
    counted = (
        stream.where(~late)
        .dropDuplicates(["pmid", "stage", "rater", "verdict", "rated_at", "loaded_at"])
        .groupBy("rater", F.to_date(F.to_utc_timestamp("rated_at", tz)).alias("day"))
        .agg(
            F.count_if(F.coalesce(v, F.lit(False)) & v.isNotNull()).alias("n_yes"),
            F.count_if(~F.coalesce(v, F.lit(True))).alias("n_no"),
            F.count_if(v.isNull()).alias("n_other"),
        )
    )
    table = os.path.join(out_dir, "daily_counts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table, DAILY, ["rater", "day"])

    run_available(counted.writeStream.outputMode("update").foreachBatch(apply), os.path.join(state_dir, "counts"))
    return read_latest(spark, table, DAILY)


def hits_pool_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Upsert the pooled record of every paper that new search results mention."""
    out_dir, state_dir = _folders(spark, "hits_pool_stream", out_dir, state_dir)
    table = os.path.join(out_dir, "pooled_hits")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pmid").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("searches")))).alias("searches")).select(
            "pmid", "searches", F.size("searches").alias("n_searches")
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(literature.pooled(batch), batch_id, table, POOL, ["pmid"], merge)

    run_available(stream_table(spark, data_dir, "hits").writeStream.foreachBatch(apply), state_dir)
    return read_latest(spark, table, POOL)


def screening_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Keep the screening funnel counts current as search results and judgements both arrive.

    The two streams are unioned into one query, so one checkpoint covers both.
    Each batch updates the set of papers and the current verdicts, then
    recounts the funnel from those two tables.
    """
    out_dir, state_dir = _folders(spark, "screening_counts_stream", out_dir, state_dir)
    papers_t, latest_t, counts_t = (os.path.join(out_dir, n) for n in ("papers", "current_verdicts", "status_counts"))
    hits = stream_table(spark, data_dir, "hits").select("pmid", F.lit(None).cast("string").alias("stage"),
                                                        F.lit(None).cast("string").alias("rater"),
                                                        F.lit(None).cast("string").alias("verdict"),
                                                        F.lit(None).cast("timestamp").alias("rated_at"),
                                                        F.lit(None).cast("timestamp").alias("loaded_at"),
                                                        F.lit(True).alias("_is_hit"))
    ratings = stream_table(spark, data_dir, "ratings").select("pmid", "stage", "rater", "verdict", "rated_at", "loaded_at",
                                                              F.lit(False).alias("_is_hit"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.where("_is_hit").select("pmid").distinct(), batch_id, papers_t, PAPERS, ["pmid"])
        judged = _with_verdict(_latest_parts(batch.where(~F.col("_is_hit"))))
        upsert(judged, batch_id, latest_t, LATEST_STATE, ["pmid", "stage", "rater"], _merge_latest)
        papers = read_latest(spark, papers_t, PAPERS)
        current = read_latest(spark, latest_t, LATEST_STATE)
        counts = literature.status_counts(literature.screened(papers, current))
        counts.write.mode("overwrite").parquet(os.path.join(counts_t, f"v={batch_id}"))

    run_available(hits.unionByName(ratings).writeStream.foreachBatch(apply), state_dir)
    return read_latest(spark, counts_t, "status string, n bigint")


def sheet_row_rule_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Append the row-rule violations of newly arriving sheet rows to a table (exactly-once file sink)."""
    out_dir, state_dir = _folders(spark, "sheet_row_rule_stream", out_dir, state_dir)
    stream = stream_table(spark, data_dir, "sheet")
    table = os.path.join(out_dir, "row_violations")
    run_available(
        row_rules(stream).writeStream.format("parquet").option("path", table).outputMode("append"),
        state_dir,
    )
    return spark.read.schema("src_row bigint, rule string").parquet(table)


def row_rules(raw: DataFrame) -> DataFrame:
    """(src_row, rule) for every rule that looks at one sheet row alone."""
    pos = schemas.POSITION
    marked = F.coalesce(F.col("entry_nr").isin(*sheet.MARKERS), F.lit(False))
    nulls = sum((F.col(c).isNull().cast("int") for c in pos), F.lit(0))
    side = F.when(F.col("col_lr") == "l", "1").when(F.col("col_lr") == "r", "2").otherwise(F.col("col_lr"))
    from curatio.functions.text import to_int

    ints = [to_int(side if c == "col_lr" else F.col(c)) for c in pos]
    any_bad = F.lit(False)
    for i in ints:
        any_bad = any_bad | i.isNull()
    complete = nulls == 0
    checks = F.array(
        F.when(marked & F.col("id").isNull(), F.lit("marked_without_id")),
        F.when(~marked & (nulls > 0) & (nulls < len(pos)), F.lit("partial_position")),
        F.when(~marked & F.coalesce(F.col("reference").contains(" "), F.lit(False)), F.lit("reference_space")),
        F.when(~marked & complete & any_bad, F.lit("uncastable")),
        F.when(~marked & complete & ~any_bad & ~ints[2].isin(1, 2), F.lit("column_side")),
    )
    return raw.select("src_row", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("rule"))


# --- reference SQL (DuckDB): the final tables equal these batch results ------------

RATINGS_CURRENT_STREAM_SQL = literature.LATEST_RATINGS_SQL
HITS_POOL_STREAM_SQL = literature.POOLED_HITS_SQL
SCREENING_COUNTS_STREAM_SQL = literature.SCREENING_STATUS_COUNTS_SQL

SHEET_ROW_RULE_STREAM_SQL = f"""
SELECT src_row, 'marked_without_id' AS rule FROM ({sheet.MARKED_ROWS_WITHOUT_ID_SQL})
UNION ALL SELECT src_row, 'partial_position' FROM ({sheet.PARTIAL_POSITIONS_SQL})
UNION ALL SELECT src_row, 'reference_space' FROM ({sheet.REFERENCES_WITH_SPACE_SQL})
UNION ALL SELECT DISTINCT src_row, 'uncastable' FROM ({sheet.UNCASTABLE_POSITIONS_SQL})
UNION ALL SELECT src_row, 'column_side' FROM ({sheet.INVALID_COLUMN_SIDE_SQL})
"""

_V = duck.verdict("verdict")
RATINGS_DAILY_STREAM_SQL = f"""
SELECT rater, CAST(rated_at AS DATE) AS day,
       count(*) FILTER (WHERE {_V}) AS n_yes,
       count(*) FILTER (WHERE NOT {_V}) AS n_no,
       count(*) FILTER (WHERE {_V} IS NULL) AS n_other
FROM (SELECT DISTINCT * FROM ratings) WHERE NOT (loaded_at > rated_at + INTERVAL 7 DAY)
GROUP BY rater, CAST(rated_at AS DATE)
"""
