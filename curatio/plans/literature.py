"""Literature search exports, saved searches and the two-stage screening funnel.

Search exports arrive as raw text; they are typed here, rerun as whole-word
searches over every collected title and abstract, pooled per paper, and joined
with the screening judgements that title and abstract raters record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.text import (
    ALNUM,
    blank_to_null,
    contains_phrase,
    phrase_key,
    phrase_keys,
    pieces,
    strip_ws,
    verdict_value,
    word_tokens,
)
from curatio.operators import consensus, phrases, recapture
from curatio.plans import duck
from curatio.session import new_run_dir
from curatio.sources.tables import read_table, write_table

# Screening statuses, in funnel order.
STATUSES = ["unrated", "rejected_title", "title_only", "rejected_abstract", "accepted"]
STAGES = ["title", "abstract"]
# The saved searches: an AND of OR-groups of whole-word phrases, and the earliest publication year.
SAVED_SEARCHES = {
    "eqconst_enzyme_since2007": ([["equilibrium constant"], ["enzyme"]], 2007),
    "energy_of_reaction_enzyme": ([["energy of reaction"], ["enzyme", "enzymatic"]], None),
    "keq_enzyme_since2007": ([["keq"], ["enzyme", "enzymatic"]], 2007),
}
RECORD_COLUMNS = [
    "pmid", "title", "authors", "citation", "first_author", "journal", "publication_year", "create_date",
    "pmcid", "nihms_id", "doi", "abstract", "search", "exported_at",
]


def year_value(c: str | Column) -> Column:
    """The year of a cell that is exactly four digits once trimmed; null otherwise."""
    t = strip_ws(c)
    return F.when(t.rlike("^[0-9]{4}$"), t.cast("int"))


def date_value(c: str | Column) -> Column:
    """The date of a valid 'yyyy/MM/dd' cell; null otherwise."""
    cell = F.col(c) if isinstance(c, str) else c
    return F.when(cell.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(cell, "yyyy/MM/dd"))


def author_list(c: str | Column) -> Column:
    """Names of an author string: one final period removed, split on commas, trimmed, empties dropped."""
    cell = F.col(c) if isinstance(c, str) else c
    names = F.split(F.regexp_replace(cell, r"\.\z", ""), ",")
    return F.filter(F.transform(names, lambda x: strip_ws(x)), lambda x: x != "")


# --- DataFrame steps -------------------------------------------------------------


def typed_records(hits: DataFrame) -> DataFrame:
    return hits.distinct().select(
        "pmid", "title", author_list("authors").alias("authors"), "citation", "first_author", "journal",
        year_value("publication_year").alias("publication_year"), date_value("create_date").alias("create_date"),
        blank_to_null("pmcid").alias("pmcid"), blank_to_null("nihms_id").alias("nihms_id"), blank_to_null("doi").alias("doi"),
        "abstract", "search", "exported_at",
    )


def problems(hits: DataFrame) -> DataFrame:
    checks = F.array(
        F.when(year_value("publication_year").isNull(), F.lit("bad_year")),
        F.when(date_value("create_date").isNull(), F.lit("bad_date")),
        F.when(blank_to_null("doi").isNull(), F.lit("no_doi")),
    )
    return (
        hits.select("pmid", "search", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("problem"))
        .distinct()
    )


def search(hits: DataFrame, all_of: list[list[str]], min_year: int | None = None) -> DataFrame:
    """Papers matching an AND of OR-groups of whole-word phrases in any title or abstract.

    Each AND group may match a different row or field of the paper. With
    ``min_year``, a paper qualifies when one of its rows has a valid year at or
    after it, and the latest such year is returned.
    """
    year = year_value("publication_year")
    flags = []
    for i, group in enumerate(all_of):
        hit = None
        for phrase in group:
            term = contains_phrase("title", phrase) | contains_phrase("abstract", phrase)
            hit = term if hit is None else hit | term
        flags.append(F.max(hit.cast("int")).alias(f"_g{i}"))
    kept_year = year if min_year is None else F.when(year >= min_year, year)
    agg = hits.groupBy("pmid").agg(*flags, F.max(kept_year).alias("publication_year"))
    ok = F.lit(True)
    for i in range(len(all_of)):
        ok = ok & (F.col(f"_g{i}") == 1)
    if min_year is not None:
        ok = ok & F.col("publication_year").isNotNull()
    return agg.where(ok).select("pmid", "publication_year")


def pooled(hits: DataFrame) -> DataFrame:
    return hits.groupBy("pmid").agg(F.sort_array(F.collect_set("search")).alias("searches")).select(
        "pmid", "searches", F.size("searches").alias("n_searches")
    )


def per_search(hits: DataFrame) -> DataFrame:
    return hits.groupBy("search").agg(F.count_distinct("pmid").alias("n_pmids"), F.count(F.lit(1)).alias("n_rows"))


def authors_by_position(hits: DataFrame) -> DataFrame:
    per_pmid = hits.groupBy("pmid").agg(F.min("authors").alias("authors"))
    return per_pmid.select("pmid", F.posexplode(F.array_distinct(author_list("authors"))).alias("pos", "author")).select(
        "pmid", (F.col("pos") + 1).alias("position"), "author"
    )


def latest(ratings: DataFrame) -> DataFrame:
    """Each rater's current usable verdict per paper and stage.

    The latest judgement wins by rated_at, then loaded_at; tied judgements that
    disagree give null. One aggregation with map-side combining: the maximum of
    (rated_at, loaded_at, verdict) says whether any top row is yes, and the
    maximum of (rated_at, loaded_at, not verdict) whether any top row is no.
    """
    usable = ratings.select("pmid", "stage", "rater", verdict_value("verdict").alias("v"), "rated_at", "loaded_at").where(
        F.col("v").isNotNull()
    )
    g = usable.groupBy("pmid", "stage", "rater").agg(
        F.max(F.struct("rated_at", "loaded_at", "v")).alias("yes"),
        F.max(F.struct("rated_at", "loaded_at", (~F.col("v")).alias("v"))).alias("no"),
    )
    return g.select(
        "pmid", "stage", "rater",
        F.when(~(F.col("yes.v") & F.col("no.v")), F.col("yes.v")).alias("verdict"),
        F.col("yes.rated_at").alias("rated_at"),
    )


def screened(hits: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Screening status of every paper found by a search."""
    by_stage = latest_ratings.groupBy("pmid").agg(
        F.max(F.when(F.col("stage") == "title", F.col("verdict"))).alias("title_ok"),
        F.max(F.when(F.col("stage") == "abstract", F.col("verdict"))).alias("_abstract"),
    )
    papers = hits.select("pmid").distinct()
    joined = papers.join(by_stage, "pmid", "left")
    abstract_ok = F.when(F.col("title_ok"), F.col("_abstract"))
    status = (
        F.when(F.col("title_ok").isNull(), "unrated")
        .when(~F.col("title_ok"), "rejected_title")
        .when(abstract_ok.isNull(), "title_only")
        .when(~abstract_ok, "rejected_abstract")
        .otherwise("accepted")
    )
    return joined.select("pmid", "title_ok", abstract_ok.alias("abstract_ok"), status.alias("status"))


def _all(spark: SparkSession, values: list[str], name: str) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def status_counts(screening: DataFrame) -> DataFrame:
    counts = screening.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    # The five statuses are a fixed list.
    return F.broadcast(_all(screening.sparkSession, STATUSES, "status")).join(counts, "status", "left").select(
        "status", F.coalesce("n", F.lit(0)).alias("n")
    )


def agreement(latest_ratings: DataFrame) -> DataFrame:
    per_paper = (
        latest_ratings.where(F.col("verdict").isNotNull())
        .groupBy("stage", "pmid")
        .agg(F.count(F.lit(1)).alias("_raters"), F.min(F.col("verdict").cast("int")).alias("_lo"), F.max(F.col("verdict").cast("int")).alias("_hi"))
        .where(F.col("_raters") >= 2)
    )
    counts = per_paper.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("_lo") == F.col("_hi")).alias("n_agree")
    )
    # The two stages are a fixed list.
    return F.broadcast(_all(latest_ratings.sparkSession, STAGES, "stage")).join(counts, "stage", "left").select(
        "stage", F.coalesce("n_records", F.lit(0)).alias("n_records"), F.coalesce("n_agree", F.lit(0)).alias("n_agree")
    )


def record_tokens(hits: DataFrame, records: DataFrame) -> DataFrame:
    """(pmid, token) once per token of any abstract of the paper, for papers in ``records``."""
    abstracts = hits.where(F.col("abstract").isNotNull()).select("pmid", "abstract").distinct().join(records, "pmid", "left_semi")
    return abstracts.select("pmid", F.explode(word_tokens("abstract")).alias("token")).distinct()


def term_ranking(hits: DataFrame, screening: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` tokens held by most rejected abstracts, with their count among accepted ones."""
    labelled = screening.where(F.col("status").isin("rejected_abstract", "accepted")).select(
        "pmid", (F.col("status") == "rejected_abstract").alias("_rejected")
    )
    toks = record_tokens(hits, labelled.select("pmid")).join(labelled, "pmid")
    counts = toks.groupBy("token").agg(
        F.count_if(F.col("_rejected")).alias("n_rejected"), F.count_if(~F.col("_rejected")).alias("n_accepted")
    ).where(F.col("n_rejected") >= 1)
    top = counts.orderBy(F.col("n_rejected").desc(), F.col("token").asc()).limit(k)
    # The ranked list holds at most k rows, so numbering it in one window partition is bounded.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("n_rejected").desc(), F.col("token").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("token").alias("term"), "n_rejected", "n_accepted")


def phrase_ranking(hits: DataFrame, screening: DataFrame) -> DataFrame:
    """Phrases held by at least 1% of the rejected papers, and by three, with their count among accepted ones."""
    labelled = screening.where(F.col("status").isin("rejected_abstract", "accepted")).select(
        "pmid", (F.col("status") == "rejected_abstract").alias("rejected"))
    texts = hits.where("abstract is not null").select("pmid", word_tokens("abstract").alias("words")).distinct().join(labelled, "pmid")
    found = phrases.frequent_phrases(texts, "pmid", "words", "rejected", labelled.where("rejected").count())
    return found.select("phrase", F.col("n_marked").alias("n_rejected"), F.col("n_other").alias("n_accepted"))


def term_matches(terms: DataFrame, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct listed terms, and (term, pmid) for every paper with an abstract that holds the term as whole words.

    Terms and abstracts are reduced to phrase keys (see ``phrase_keys``), so the
    match is an equi-join on the key instead of a regular expression per
    (term, abstract) pair.
    """
    listed = (
        terms.select(F.lower(strip_ws("term")).alias("term"))
        .where(F.col("term") != "")
        .distinct()
        .select("term", phrase_key("term").alias("key"), F.size(pieces("term")[0]).alias("_n"))
    )
    longest = listed.agg(F.max("_n")).first()[0] or 1
    abstracts = hits.where(F.col("abstract").isNotNull()).select("pmid", "abstract").distinct()
    keys = phrase_keys(abstracts, "abstract", int(longest), ["pmid"])
    return listed.select("term"), keys.join(listed.select("key", "term"), "key").select("term", "pmid").distinct()


def listed_term_counts_of(terms: DataFrame, hits: DataFrame, screening: DataFrame) -> DataFrame:
    """For each listed term, the unscreened papers whose abstracts hold it as whole words."""
    records = screening.where(F.col("status").isin("unrated", "title_only")).select("pmid")
    listed, matches = term_matches(terms, hits.join(records, "pmid", "left_semi"))
    counts = matches.groupBy("term").agg(F.count(F.lit(1)).alias("n_records"))
    return listed.join(counts, "term", "left").select("term", F.coalesce("n_records", F.lit(0)).alias("n_records"))


# --- jobs ------------------------------------------------------------------------


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hits")


def _screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return screened(_hits(spark, data_dir), latest(read_table(spark, data_dir, "ratings")))


def load_search_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed records and, separately, the rows quarantined for a bad year, date or DOI."""
    out_dir = out_dir or new_run_dir(spark, "load_search_exports")
    hits = _hits(spark, data_dir)
    write_table(problems(hits), os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(write_table(typed_records(hits), os.path.join(out_dir, "records")))


def hit_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "hit_validation")
    return spark.read.parquet(write_table(problems(_hits(spark, data_dir)), os.path.join(out_dir, "quarantine")))


def saved_search(name: str):
    all_of, min_year = SAVED_SEARCHES[name]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return search(_hits(spark, data_dir), all_of, min_year)

    run.__name__ = f"search_{name}"
    run.__doc__ = f"Rerun the saved search '{name}' over every collected record."
    return run


search_eqconst_enzyme_since2007 = saved_search("eqconst_enzyme_since2007")
search_energy_of_reaction_enzyme = saved_search("energy_of_reaction_enzyme")
search_keq_enzyme_since2007 = saved_search("keq_enzyme_since2007")


def pooled_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled(_hits(spark, data_dir))


def hits_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_search(_hits(spark, data_dir))


def normalized_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors_by_position(_hits(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest(read_table(spark, data_dir, "ratings"))


def literature_screening(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the status table and return it."""
    out_dir = out_dir or new_run_dir(spark, "literature_screening")
    return spark.read.parquet(write_table(_screening(spark, data_dir), os.path.join(out_dir, "screening")))


def screening_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(_screening(spark, data_dir))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement(latest(read_table(spark, data_dir, "ratings")))


def screening_consensus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability that each rated paper is relevant, by stage; each rater's error rates are written beside it."""
    out_dir = out_dir or new_run_dir(spark, "screening_consensus")
    verdicts = latest(read_table(spark, data_dir, "ratings")).where("verdict is not null").select(
        F.col("stage").alias("group"), F.col("pmid").alias("item"), "rater", F.col("verdict").alias("yes"))
    papers, rates = consensus.weigh(verdicts)
    write_table(rates.withColumnRenamed("group", "stage"), os.path.join(out_dir, "rater_rates"))
    return papers.select(F.col("item").alias("pmid"), F.col("group").alias("stage"), "n_raters", "p_yes")


def missed_papers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many relevant papers exist, judged by how much the searches overlap on those that were accepted."""
    accepted = _screening(spark, data_dir).where("status = 'accepted'").select("pmid")
    return recapture.missed(_hits(spark, data_dir).select("pmid", "search").join(accepted, "pmid", "left_semi"), "pmid", "search")


def exclusion_term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_ranking(_hits(spark, data_dir), _screening(spark, data_dir))


def exclusion_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that are common in rejected abstracts; exclusion terms are often phrases."""
    return phrase_ranking(_hits(spark, data_dir), _screening(spark, data_dir))


def listed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_term_counts_of(read_table(spark, data_dir, "terms"), _hits(spark, data_dir), _screening(spark, data_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------

_YEAR = f"(CASE WHEN regexp_full_match({duck.trim_ws('publication_year')}, '[0-9]{{4}}') THEN CAST({duck.trim_ws('publication_year')} AS INTEGER) END)"
_DATE = "(CASE WHEN regexp_full_match(create_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(create_date, '%Y/%m/%d') AS DATE) END)"


def _blank_null(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {duck.trim_ws(c)} = '' THEN NULL ELSE {c} END)"


_AUTHORS = (
    "list_filter(list_transform(string_split(regexp_replace(authors, '\\.\\z', ''), ','), "
    "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')"
)

LOAD_SEARCH_EXPORTS_SQL = f"""
SELECT pmid, title, {_AUTHORS} AS authors, citation, first_author, journal, {_YEAR} AS publication_year,
       {_DATE} AS create_date, {_blank_null('pmcid')} AS pmcid, {_blank_null('nihms_id')} AS nihms_id,
       {_blank_null('doi')} AS doi, abstract, search, exported_at
FROM (SELECT DISTINCT * FROM hits)
"""

HIT_VALIDATION_SQL = f"""
SELECT DISTINCT pmid, search, problem FROM (
  SELECT pmid, search, 'bad_year' AS problem FROM hits WHERE {_YEAR} IS NULL
  UNION ALL SELECT pmid, search, 'bad_date' FROM hits WHERE {_DATE} IS NULL
  UNION ALL SELECT pmid, search, 'no_doi' FROM hits WHERE {_blank_null('doi')} IS NULL
)
"""


def _search_sql(all_of: list[list[str]], min_year: int | None) -> str:
    groups = []
    for g in all_of:
        terms = " OR ".join(f"{duck.phrase_match('title', p)} OR {duck.phrase_match('abstract', p)}" for p in g)
        groups.append(f"bool_or({terms})")
    year = _YEAR if min_year is None else f"CASE WHEN {_YEAR} >= {min_year} THEN {_YEAR} END"
    cond = " AND ".join(f"g{i}" for i in range(len(groups)))
    if min_year is not None:
        cond += " AND publication_year IS NOT NULL"
    sel = ", ".join(f"{g} AS g{i}" for i, g in enumerate(groups))
    return f"SELECT pmid, publication_year FROM (SELECT pmid, {sel}, max({year}) AS publication_year FROM hits GROUP BY pmid) WHERE {cond}"


SEARCH_EQCONST_ENZYME_SINCE2007_SQL = _search_sql(*SAVED_SEARCHES["eqconst_enzyme_since2007"])
SEARCH_ENERGY_OF_REACTION_ENZYME_SQL = _search_sql(*SAVED_SEARCHES["energy_of_reaction_enzyme"])
SEARCH_KEQ_ENZYME_SINCE2007_SQL = _search_sql(*SAVED_SEARCHES["keq_enzyme_since2007"])

POOLED_HITS_SQL = """
SELECT pmid, list_sort(list(DISTINCT search)) AS searches, CAST(count(DISTINCT search) AS INTEGER) AS n_searches
FROM hits GROUP BY pmid
"""

HITS_PER_SEARCH_SQL = "SELECT search, count(DISTINCT pmid) AS n_pmids, count(*) AS n_rows FROM hits GROUP BY search"

NORMALIZED_AUTHORS_SQL = f"""
WITH a AS (SELECT pmid, list_distinct_ordered AS names FROM (
  SELECT pmid, {_AUTHORS.replace('authors', 'min_authors')} AS names0,
         list_filter(names0, lambda x, i: list_position(names0, x) = i) AS list_distinct_ordered
  FROM (SELECT pmid, min(authors) AS min_authors FROM hits GROUP BY pmid)))
SELECT pmid, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS author FROM a
"""

_LATEST = f"""
WITH u AS (SELECT pmid, stage, rater, {duck.verdict('verdict')} AS v, rated_at, loaded_at FROM ratings),
r AS (SELECT *, rank() OVER (PARTITION BY pmid, stage, rater ORDER BY rated_at DESC, loaded_at DESC) AS rk
      FROM u WHERE v IS NOT NULL)
SELECT pmid, stage, rater, CASE WHEN bool_and(v) THEN TRUE WHEN NOT bool_or(v) THEN FALSE END AS verdict,
       max(rated_at) AS rated_at
FROM r WHERE rk = 1 GROUP BY pmid, stage, rater
"""
LATEST_RATINGS_SQL = _LATEST

LITERATURE_SCREENING_SQL = f"""
WITH l AS ({_LATEST}),
s AS (SELECT pmid, bool_or(verdict) FILTER (WHERE stage = 'title') AS t,
             bool_or(verdict) FILTER (WHERE stage = 'abstract') AS a FROM l GROUP BY pmid),
p AS (SELECT DISTINCT pmid FROM hits),
j AS (SELECT p.pmid, s.t AS title_ok, CASE WHEN s.t THEN s.a END AS abstract_ok FROM p LEFT JOIN s ON p.pmid = s.pmid)
SELECT pmid, title_ok, abstract_ok,
       CASE WHEN title_ok IS NULL THEN 'unrated' WHEN NOT title_ok THEN 'rejected_title'
            WHEN abstract_ok IS NULL THEN 'title_only' WHEN NOT abstract_ok THEN 'rejected_abstract' ELSE 'accepted' END AS status
FROM j
"""

SCREENING_STATUS_COUNTS_SQL = f"""
WITH s AS ({LITERATURE_SCREENING_SQL}),
a AS (SELECT * FROM (VALUES {', '.join(f"('{x}')" for x in STATUSES)}) t(status))
SELECT a.status, count(s.pmid) AS n FROM a LEFT JOIN s ON a.status = s.status GROUP BY a.status
"""

RATER_AGREEMENT_SQL = f"""
WITH l AS ({_LATEST}),
p AS (SELECT stage, pmid, count(*) AS k, bool_and(verdict) = bool_or(verdict) AS same FROM l
      WHERE verdict IS NOT NULL GROUP BY stage, pmid HAVING count(*) >= 2),
a AS (SELECT * FROM (VALUES ('title'), ('abstract')) t(stage))
SELECT a.stage, count(p.pmid) AS n_records, count(p.pmid) FILTER (WHERE p.same) AS n_agree
FROM a LEFT JOIN p ON a.stage = p.stage GROUP BY a.stage
"""

EXCLUSION_TERM_RANKING_SQL = f"""
WITH s AS ({LITERATURE_SCREENING_SQL}),
lab AS (SELECT pmid, status = 'rejected_abstract' AS rejected FROM s WHERE status IN ('rejected_abstract', 'accepted')),
t AS (SELECT DISTINCT h.pmid, unnest(regexp_extract_all(lower(h.abstract), '[{ALNUM}]+')) AS token
      FROM hits h WHERE h.abstract IS NOT NULL AND h.pmid IN (SELECT pmid FROM lab)),
c AS (SELECT token, count(*) FILTER (WHERE lab.rejected) AS n_rejected, count(*) FILTER (WHERE NOT lab.rejected) AS n_accepted
      FROM (SELECT DISTINCT pmid, token FROM t) x JOIN lab USING (pmid) GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n_rejected DESC, token) AS INTEGER) AS rank, token AS term, n_rejected, n_accepted
FROM c WHERE n_rejected >= 1 ORDER BY n_rejected DESC, token LIMIT 50
"""

TERM_PATTERNS_SQL = f"""
SELECT term,
         '(^|[^{ALNUM}])' || array_to_string(list_transform(string_split_regex(term, '\\s+'),
             lambda w: regexp_replace(w, '([^{ALNUM}])', '\\\\\\1', 'g')), '\\s+') || '([^{ALNUM}]|$)' AS pattern
       FROM (SELECT DISTINCT lower({duck.trim_ws('term')}) AS term FROM terms) WHERE term <> ''
"""

LISTED_TERM_COUNTS_SQL = f"""
WITH s AS ({LITERATURE_SCREENING_SQL}),
r AS (SELECT pmid FROM s WHERE status IN ('unrated', 'title_only')),
tl AS ({TERM_PATTERNS_SQL}),
a AS (SELECT DISTINCT pmid, lower(abstract) AS abstract FROM hits WHERE abstract IS NOT NULL AND pmid IN (SELECT pmid FROM r))
SELECT tl.term, count(DISTINCT a.pmid) AS n_records
FROM tl LEFT JOIN a ON regexp_matches(a.abstract, tl.pattern)
GROUP BY tl.term
"""
