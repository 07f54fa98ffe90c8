"""Judge URLs by allow and block rules for hosts and path prefixes.

A host is turned into a canonical key, its labels in reverse order, so that a rule's
host and all its subdomains form one interval of keys. Intervals of different rules
are nested or apart. Sorted by key, the rules and URLs are swept once: each rule
opens and closes its interval, every boundary carries the stack of rules then active,
and a URL is judged by the last boundary before it.

URLs are dealt evenly to the sweeps, whatever their host, and every sweep gets all
boundaries. A host with most of the rows is therefore spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.columns import lower_ascii, restored, whole_row

#: Sorts behind every character that a host can hold.
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """Host and port after the first ``://``, A to Z lower-cased; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: a subdomain's key starts with its domain's."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def boundaries(rules: DataFrame) -> DataFrame:
    """(at, closes, active): where a rule host's interval opens or closes, and the rules active from there.

    ``rules`` has host, path and verdict. The rules active inside a host's interval are
    its own and those of its parent domains; behind it, those of its parents alone.
    """
    clean = rules.where("host is not null and path is not null and verdict is not null").select(
        lower_ascii(F.col("host")).alias("host"), "path", "verdict").distinct()
    labels = F.split("host", r"\.")
    hosts = clean.select("host").distinct().withColumn(
        "parent", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))))
    active = hosts.join(clean.withColumnRenamed("host", "parent"), "parent").groupBy("host").agg(
        F.collect_list(F.struct(
            (F.length("parent") + F.length("path")).alias("length"), F.col("verdict"), F.col("parent").alias("host"), F.col("path"))).alias("inside"))
    outside = F.filter("inside", lambda r: r["host"] != F.col("host"))
    key = host_key(F.col("host"))
    return active.select(F.explode(F.array(
        F.struct(key.alias("at"), F.lit(0).alias("closes"), F.col("inside").alias("active")),
        F.struct(F.concat(key, F.lit(_LAST)).alias("at"), F.length(key).alias("closes"), outside.alias("active")),
    )).alias("b")).select("b.*")


def judge(pages: DataFrame, rules: DataFrame, *, url_col: str = "url", otherwise: str = "allow", sweeps: int | None = None) -> DataFrame:
    """Add host, path, rule and verdict to every row.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    The longest fitting rule decides, ``block`` before ``allow`` if two are equal but for
    the verdict; where none fits, rule is null and the verdict is ``otherwise``. ``sweeps``
    is the number of sorted passes that share the work, by default four per shuffle
    partition.

    A null URL or one without ``://`` has an empty host and path and fits no rule.
    Repeated rows are judged separately; no rules give ``otherwise`` throughout.
    """
    columns = pages.columns
    sweeps = sweeps or 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_col)
    asked = pages.select(whole_row(pages).alias("page"), url_host(url).alias("host"), url_path(url).alias("path")).select(
        "page", "host", "path", host_key(F.col("host")).alias("at"), F.lit(None).cast("int").alias("closes"),
        F.pmod(F.xxhash64(*[F.col("page").getField(c) for c in columns if not pages.schema[c].dataType.typeName() == "map"]), F.lit(sweeps)).alias("sweep"))
    bounds = boundaries(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))))
    # At equal keys inner intervals close first, outer ones later, then others open, then URLs follow.
    order = [F.col("at"), F.col("closes").desc_nulls_last()]
    swept = asked.unionByName(bounds, allowMissingColumns=True).withColumn(
        "active", F.last("active", ignorenulls=True).over(Window.partitionBy("sweep").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    fits = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["length"].alias("length"), r["verdict"].alias("verdict"), r["host"].alias("host"), r["path"].alias("path"))))
    judged = swept.where("page is not null").withColumn("best", best)
    return restored(
        judged, "page", columns, "host", "path",
        F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
