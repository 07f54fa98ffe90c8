"""Corpus operators against brute force on small rows, odd ones included. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from curatio.llm import decontaminate, fingerprints, line_runs, mixing, neighbours, page_text, passages, quality, sharding, url_rules

#: Extra columns with the names that operators use or add.
CLASH = {"doc": "x", "size": "y", "shard": "z", "target": "t", "n_words": "w", "id": "i", "spans": "s"}


def _docs(spark, rows, source="a"):
    docs = spark.createDataFrame([(i, t, source) for i, t in rows], "doc_id long, text string, source string")
    return docs.withColumns({k: F.lit(v) for k, v in CLASH.items()})


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "Épée", "zeta", "eta", "theta", "12"]
    make = lambda n: " ".join(chance.choice(words) + str(chance.randrange(60)) for _ in range(n))
    shared = make(40)
    rows = [(i, f"{make(chance.randrange(1, 60))}\n{make(9)}") for i in range(40)]
    rows += [(100 + i, f"{make(5)} {shared} {make(i)}") for i in range(12)]
    rows += [(200, None), (201, ""), (202, "one"), (203, rows[3][1]), (203, rows[3][1]), (204, make(20_000)), (205, "la " * 200)]
    return rows


def test_passages_match_brute_force(spark, texts):
    rows = sorted({r[0]: r for r in texts}.values())
    got = {r.doc_id: r for r in passages.remove_repeated_passages(_docs(spark, rows)).collect()}
    seen = set()
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            string = data[p : p + 100]
            if string in seen:
                gone[p : p + 100] = True
            seen.add(string)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(data), gone.sum(), kept)
    assert sum(r.n_removed for r in got.values()) > 0


def test_edges_of_copied_passages_come_as_runs(spark):
    chance = random.Random(4)
    make = lambda n: bytes(chance.randrange(97, 123) for _ in range(n))
    shared = make(300)
    rows = [(i, make(200) + bytes([i]) + shared + bytes([i]) + make(200)) for i in range(20)]
    found = passages.repeated_strings(spark.createDataFrame(rows, "id long, data binary"), 100).collect()
    assert {r.id for r in found} == set(range(1, 20)) and sum(r.n for r in found) == 19 * 201
    # 201 strings of every copy stand earlier; a run covers those around one anchor.
    assert len(found) < 19 * 20


def test_benchmark_windows_match_brute_force(spark, texts):
    items = [(1, " ".join(texts[45][1].split()[6:30])), (2, "one"), (3, None), (4, "..."), (None, texts[5][1]), (1, texts[6][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_overlap(_docs(spark, texts), benchmark).collect()}
    windows = {}
    for item, text in items:
        seq = decontaminate.words(text)
        n = min(13, len(seq))
        for at in range(len(seq) - n + 1 if seq else 0):
            windows.setdefault(tuple(seq[at : at + n]), set()).add(item)
    for i, text in texts:
        seq, hit, found = decontaminate.words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(seq) - n + 1):
                if tuple(seq[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(seq[at : at + n])]
        assert (got[i].n_words, got[i].n_hit) == (len(seq), len(hit))
        assert got[i]["items"] == sorted(str(x) for x in found if x is not None)
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(seq))


def test_close_fingerprints_are_all_found(spark):
    chance = np.random.default_rng(1)
    base = [int(x) for x in chance.integers(-(2**63), 2**63 - 1, 60)]
    flip = lambda x, bits: int(np.int64(x) ^ np.bitwise_or.reduce([np.int64(np.uint64(1) << np.uint64(b)) for b in bits]))
    fps = sorted({*base, *(flip(x, chance.choice(64, k, replace=False)) for x in base for k in (1, 2, 3)), 0, -1})
    got = {(r.a, r.b) for r in fingerprints.close_pairs(spark.createDataFrame([(f,) for f in fps], "fp long"), 2).collect()}
    assert got == {(a, b) for a in fps for b in fps if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}


def test_near_copies(spark, texts):
    got = {r.doc_id: r for r in fingerprints.near_copies(_docs(spark, texts)).collect()}
    assert got[203].component_id == 3 and got[200].component_id == got[201].component_id == 200
    assert got[202].fingerprint & (2**64 - 1) == xxhash.xxh64_intdigest(b"one", 42)
    kept = [r.doc_id for r in fingerprints.keep_one_per_group(_docs(spark, texts)).collect()]
    assert 203 not in kept and 3 in kept and len(kept) == len(set(kept))


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    texts = [" ".join(f"{w}{n}" for n in range(30)) for w in ("ash", "birch", "cedar", "elm", "fir")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[3]), (9, texts[4]), (8, texts[4])]
    kept = [(r.doc_id, r.text) for r in fingerprints.keep_one_per_group(_docs(spark, rows)).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]


def test_mix_meets_targets_without_reading_a_text_too_often(spark):
    rows = [(i, s, 1 + i % 7) for s, n in (("a", 900), ("b", 300), ("c", 60), (None, 200)) for i in range(n)]
    docs = spark.createDataFrame([(n, s, z) for n, (_, s, z) in enumerate(rows)], "doc_id long, source string, size int").withColumn("target", F.lit("x"))
    got = mixing.mix(docs, "size").collect()
    total = sum(z for _, _, z in rows)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 7 and target <= 2 * own[0].source_size
        assert all(r.taken <= 2 * r.size and r.taken == r.size * len(r.positions) for r in own)
    order = [r.doc_id for r in mixing.in_training_order(mixing.mix(docs, "size")).collect()]
    assert len(order) == sum(len(r.positions) for r in got)


def test_shards_are_even_and_few_rows_move(spark):
    docs = spark.range(3000).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(None,), (7,), (7,)], "doc_id long")).withColumn("slot", F.lit("x"))
    small, large = sharding.shard(docs, 24).collect(), sharding.shard(docs, 25).collect()
    for n, rows in ((24, small), (25, large)):
        slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(n)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1 and len(rows) == 3003
    home = {r.doc_id: r.shard for r in large}
    assert sum(home[r.doc_id] != r.shard for r in small) < 0.35 * 3003


def test_slots_follow_the_written_training_order(spark, tmp_path):
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 100).parquet(f"{tmp_path}/mixed")
    got = corpus_pipeline.deal_to_shards(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    assert len(got) == len(order) > 1500
    home = {}
    for r in got:
        home.setdefault(r.shard, {})[r.slot] = r.doc_id
    assert len(home) == 24
    places = {}
    for n, i in enumerate(order):
        places.setdefault(i, []).append(n)
    for slots in home.values():
        assert sorted(slots) == list(range(len(slots)))
        at = -1
        for slot in sorted(slots):
            at = next(n for n in places[slots[slot]] if n > at)


def test_url_rules_match_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "/", "allow")]
    hosts = ["com", "example.com", "WWW.example.com", "x.www.example.com", "example.community", "net", "b.net", "a.net", "xa.net", "com.net", ""]
    urls = [f"{s}{h}{p}" for s in ("http://", "") for h in hosts for p in ("", "/", "/en/1", "/en", "/es/?q=/en/", "?/en/", "/EN/", "#x")] + [None, "", "http://a\nb.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("x"))
    for r in url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r


def test_repeated_line_runs(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\ny"), (3, "b\nc\nd\nb\nc"), (4, "a\nz\nb"), (5, None), (6, ""), (7, "a\nb\nc\nd")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_runs.remove_repeated_lines(_docs(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 4, 0), 2: ("x\ny", 4, 2), 3: ("", 5, 5), 4: (rows[3][1], 3, 0), 5: (None, 0, 0), 6: ("", 1, 0), 7: ("", 4, 4)}


def test_long_repeated_lines_go_alone(spark):
    long, short = " ".join(f"w{i}" for i in range(51)), " ".join(f"w{i}" for i in range(50))
    rows = [(1, long), (2, f"a\n {long}\nb"), (3, long), (4, f"c\n{short}\nd"), (5, f"e\n{short}\nf"), (6, f"g\n{long}\nc\n{short}")]
    got = {r.doc_id: (r.text, [tuple(x) for x in r.removed_runs]) for r in line_runs.remove_repeated_lines(_docs(spark, rows)).collect()}
    assert got == {1: (long, []), 2: ("a\nb", [(1, 1)]), 3: ("", [(0, 1)]), 4: (rows[3][1], []), 5: (rows[4][1], []), 6: ("g", [(1, 3)])}


COMMON = frozenset("it is the of that we have for you and was not as they в на и не он что с по è una di che e per un il con".split())


def test_page_text():
    html = """<title>T</title><header><a href=/>Home</a></header><nav><ul><li><a>One</a></ul></nav><article><h1>A &amp; B</h1><p>First
      <b>block<p>Second<script>"</p>"</script><div class="comments"><p>Nice!</div></article><aside>Also</aside><footer>(c)</footer>"""
    assert page_text.main_text(html, COMMON) == "A & B\n\nFirst block\n\nSecond"
    prose = "<p>It is the last of the days that we have for you and it was not as good as they were.</p>"
    assert page_text.main_text(f"<div><a>Menu</a></div>{prose}<p>Short.</p>{prose}<div><a>Terms</a></div>", COMMON).count("\n\n") == 2
    assert page_text.main_text(None, COMMON) == page_text.main_text("", COMMON) == page_text.main_text("<nav>x", COMMON) == ""


@pytest.mark.parametrize("page", [
    '<nav><a href="/">Home</a></nav><div class="layout with-sidebar"><article>{}</article></div><div class="sidebar">Latest news</div>',
    '<article class="post related-topics">{}</article><footer>(c)</footer>',
    '<nav><a href="/">Home</a></nav><form action="/"><input type="hidden">{}<button>Send</button></form>',
    '<article><p class="notice">We use cookies.{}</article>',
    '<ul class="menu"><li><a>One</a><li><a>Two</a></ul><div>{}</div><div class="ad">Buy it, for it is the best that we have.</div>',
    '<div class="comments"><article>{}</article></div>',
])
def test_marked_up_pages_keep_their_text(page):
    blocks = [
        "Un titolo", "È una città di mare che per un viaggio e per una sosta con il treno è comoda, e che di sera è vivace.", "Sì.",
        "Он жил на юге, и в городе не было никого, с кем он не говорил по вечерам о том, что видел на море и в горах.", "x" * 200_000]
    assert page_text.main_text(page.format("".join(f"<p>{b}" for b in blocks)), COMMON) == "\n\n".join(blocks)


def test_common_words_come_from_the_corpus(spark):
    pages = _docs(spark, [(i, f"<p class=zz>Og det er en by som {i} ikke w{i} er</p>" if i % 9 else None) for i in range(40)])
    common = page_text.common_words(pages, "text")
    assert {"og", "det", "er", "som"} <= common and not {"zz", "p"} & common
    assert page_text.extract(pages, html_col="text").count() == 40


def test_quality_grades_held_out_texts(spark):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(80)]
    marks = [["awful", "nasty"], ["spam!!", "buy$$$"], []]
    make = lambda g: " ".join(chance.choices(words, k=40) + marks[g])
    rows = [(make(g), g) for g in range(3) for _ in range(600)]
    model = quality.train(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, grade int"), n_grades=3)
    tests = [(i, make(i % 3)) for i in range(90)] + [(90, None), (91, "")]
    got = quality.grade_texts(_docs(spark, tests), model).collect()
    assert np.mean([(r.tails[1] >= 0.5) == (r.doc_id % 3 == 2) for r in got if r.doc_id < 90]) > 0.9
    assert len(got) == 92 and all(r.tails[0] >= r.tails[1] for r in got)


def test_quality_grades_learn_from_few_rated_texts():
    chance = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    marks = [["awful"], ["spam"], []]
    make = lambda g: np.unique([quality._slot(f) for f in quality.features(" ".join(chance.choices(words, k=40) + marks[g]))])
    grades = np.array([0] * 12 + [1] * 12 + [2] * 76)
    model = quality.fit([make(g) for g in grades], grades, 3)
    accepted = [(model.tails(np.array([model.weights[make(g)].sum() for _ in range(50)]))[:, 1] >= 0.5).mean() for g in range(3)]
    assert accepted[0] < 0.1 and accepted[2] > 0.9


def test_quality_grades_of_few_rated_texts_over_seeds():
    accepted = []
    for seed in range(6):
        chance = random.Random(seed)
        words = [f"w{i}" for i in range(300)]
        marks = [["awful"], ["spam"], []]
        make = lambda g: np.unique([quality._slot(f) for f in quality.features(" ".join(chance.choices(words, k=40) + marks[g]))])
        grades = np.array([0] * 12 + [1] * 12 + [2] * 76)
        model = quality.fit([make(g) for g in grades], grades, 3)
        accepted.append([(model.tails(np.array([model.weights[make(g)].sum() for _ in range(100)]))[:, 1] >= 0.5).mean() for g in range(3)])
    toxic, poor, good = np.mean(accepted, axis=0)
    assert toxic < 0.05 and poor < 0.12 and good > 0.95


def test_rows_without_or_with_repeated_ids_keep_their_own_text(spark):
    chance = random.Random(12)
    make = lambda n: " ".join("".join(chance.choices("abcdefgh", k=6)) for _ in range(n))
    shared, alone, other = "\n".join(make(12) for _ in range(4)), "\n".join(make(12) for _ in range(6)), "\n".join(make(12) for _ in range(5))
    rows = [(None, f"{shared}\n{make(5)}"), (None, f"{make(5)}\n{shared}"), (None, alone), (7, other), (7, f"{make(30)}\n{shared}"), (7, alone + "."), (None, None)]
    kept = [bytes(r.kept).decode() for r in passages.remove_repeated_passages(_docs(spark, rows)).collect()]
    assert sum(shared in t for t in kept) == 1 and {alone, other} <= set(kept)
    texts = [r.text for r in line_runs.remove_repeated_lines(_docs(spark, rows)).collect()]
    assert sum(shared in (t or "") for t in texts) == 1 and {alone, other, None} <= set(texts)


def test_nearest_vectors(spark):
    chance = np.random.default_rng(2)
    x = chance.standard_normal((400, 8)).round(3)
    x[50:150] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (600, [0.0] * 8), (700, [float("nan")] * 8), (800, [1.0, None] * 4), (900, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0, id_col="vec_id", vector_col="embedding").collect()
    found = 0
    for q in range(0, 400, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        found += len({r.vec_id for r in got if r.query_id == q} & set(np.lexsort((np.arange(400), far))[:10].tolist()))
    assert found >= 0.9 * 80 and {r.query_id for r in got} == set(range(0, 400, 50)) and len(got) == 80


def test_vector_far_from_all_others_gets_its_neighbours(spark):
    chance = np.random.default_rng(3)
    x = np.abs(chance.standard_normal((1_500, 6))) + 1
    x[700] = -x[700]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 700, id_col="vec_id", vector_col="embedding").orderBy("rank").collect()
    far = np.sqrt(((x - x[700]) ** 2).sum(1))
    assert [r.vec_id for r in got] == np.argsort(far, kind="stable")[1:11].tolist()


def test_empty_tables(spark):
    none = _docs(spark, [])
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    for df in (
        passages.remove_repeated_passages(none), line_runs.remove_repeated_lines(none), fingerprints.near_copies(none),
        decontaminate.benchmark_overlap(none, none.withColumn("item_id", F.lit(1))), mixing.mix(none, F.length("text")), sharding.shard(none, 24),
        quality.grade_texts(none, quality.train(none.withColumn("grade", F.lit(1)), n_grades=3)), url_rules.judge(none, rules, url_col="text"),
        page_text.extract(none, html_col="text"),
        neighbours.nearest(none.withColumn("v", F.array(F.lit(1.0))), F.lit(True), id_col="doc_id", vector_col="v"),
    ):
        assert df.count() == 0
