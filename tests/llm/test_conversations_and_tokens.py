"""Conversation and token operators against plain versions. All turns and texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curatio.llm import bpe, conversation_repair, conversation_tree
from curatio.llm.digests import joined_ids_sha256

TURNS = "conv_id long, turn long, role string, text string"


def _fewest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the edits of (role, fault) rows, found by trying all of them."""

    @lru_cache(None)
    def rest(at: int, last: str, inserted: int) -> tuple[int, str]:
        following = "a" if last == "u" else "u"
        ways = [(0, "")] if at == len(rows) and last in ("", "a") else []
        if inserted < 3:
            ways.append((2 + rest(at, following, inserted + 1)[0], "I" + rest(at, following, inserted + 1)[1]))
        if at < len(rows):
            role, fault = rows[at]
            late = int(fault == "truncated")
            steps = [(3, "D", last)]
            if fault not in ("blank", "duplicate"):
                steps.append((2 + late, "R", following))
                if role[:1] == following or (role[:1], last) == ("s", ""):
                    steps.append((late, "K", role[:1]))
            for cost, letter, now in steps:
                more, edits = rest(at + 1, now, 0)
                ways.append((cost + more, letter + edits))
        return min(ways, default=(10**9, "~"))

    return rest(0, "", 0)


def _conversations() -> list[tuple]:
    chance = random.Random(5)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["Yes.", "No!", "and then", " ", None, "Why?\n", "so (", "Fine."]
    rows = [(c, t, chance.choice(roles), chance.choice(texts) if chance.random() < 0.5 else f"Turn {t}.") for c in range(150) for t in range(chance.randrange(9))]
    rows += [(200, None, "user", "Hello."), (200, None, "user", "Hello."), (200, 3, "assistant", "Hi."), (201, 0, "assistant", ""), (None, 0, "user", "Lost.")]
    long = [(300, t, chance.choice(roles), f"Turn {t}." if chance.random() < 0.9 else "cut") for t in range(0, 5_000, 3)]
    return rows + long + [(301, t, chance.choice(["user", "assistant"]), f"{t}.") for t in range(995, 1_005)]


def test_repairs_are_the_fewest_and_first_edits(spark):
    rows = _conversations()
    # Extra columns have names that the operator adds or uses.
    turns = spark.createDataFrame(rows, TURNS).withColumns({"edit": F.lit("x"), "row": F.col("turn"), "n": F.lit(1), "source": F.lit("s")})
    found = conversation_repair.repair(turns)
    assert found.where("edit <> 'insert'").select(F.min("source")).first()[0] == "s"
    got = defaultdict(list)
    for r in found.orderBy("conv_id", "place").collect():
        got[r.conv_id].append(r)
    by = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            by[c].append((t is not None, t or 0, role or "", text or ""))
    assert set(got) == set(by)
    for c, all_turns in by.items():
        seen, faults = set(), []
        for _, _, role, text in sorted(all_turns):
            end = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append((role, fault))
        edits, given = got[c], [r for r in got[c] if r.edit != "insert"]
        assert [(r.given_role, r.fault) for r in given] == faults
        if len(faults) < 100:  # the plain version calls itself for every row
            assert (sum(r.cost for r in edits), "".join(r.edit[0].upper() for r in edits)) == _fewest_edits(faults)
        kept = "".join(r.role[0] for r in edits if r.edit != "delete").removeprefix("s")
        assert kept == "ua" * (len(kept) // 2)
    assert any(r.edit == "insert" for r in got[300]) and len(got[300]) > 1_600


def test_blocks_of_a_long_conversation_cost_what_the_whole_does():
    chance = random.Random(2)
    codes = "".join(chance.choice("suaxSUA-") for _ in range(100))
    tables = [conversation_repair.block_table(codes[k : k + 15]) for k in range(0, 100, 15)]
    states = conversation_repair.crossings([*tables, conversation_repair._row_table(".")], 0, 0)
    parts = [conversation_repair.block_edits(codes[15 * k : 15 * k + 15], states[k], states[k + 1]) for k in range(len(tables))]
    rows = [({"s": "system", "u": "user", "a": "assistant"}.get(c.lower(), "tool"), "blank" if c == "-" else "truncated" if c.isupper() else None) for c in codes]
    _, edits = _fewest_edits(rows)
    ending = conversation_repair._row_edits(".")[states[-2], 0][1]
    assert ("".join(x for part in parts for x in part) + ending).upper() == edits


def test_no_conversation_needs_no_repair(spark):
    assert conversation_repair.repair(spark.createDataFrame([], TURNS)).count() == 0


def test_tree_of_openings_matches_brute_force(spark):
    chance = random.Random(9)
    say = lambda: (chance.choice(["user", "assistant", None]), chance.choice(["a", "bé", "", None, "c" * 3_000]))
    rows = [(c, [say() for _ in range(chance.randrange(5))]) for c in range(300)] + [(c, [("user", "Hi")] * 3) for c in range(1_000, 1_200)]
    rows += [(2_000, None), (None, [("user", "lost")]), (2_001, [("user", "Hi")] * 300)]
    turns = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").withColumns({"node": F.lit("x"), "depth": F.lit(1)})
    nodes, ends = conversation_tree.prefix_tree(turns)
    got = sorted(tuple(-1 if x is None else x for x in r[1:]) for r in nodes.collect())
    begun, below = defaultdict(list), defaultdict(set)
    for c, said in rows:
        said = tuple((r or "", t or "") for r, t in said or [])
        for d in range(len(said) + 1) if c is not None else []:
            begun[said[:d]].append(c)
            if d:
                below[said[: d - 1]].add(said[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for n, convs in begun.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += n not in below
            saved[n[:d]] += (len(convs) - 1) * len(n[-1][1].encode()) if n else 0
    assert got == sorted((min(v), len(n), min(begun[n[:-1]]) if n else -1, len(v), len(below.get(n, ())), leaves[n], saved[n]) for n, v in begun.items())
    assert ends.count() == len(rows) - 1
    none, _ = conversation_tree.prefix_tree(turns.limit(0))
    assert none.count() == 0


def test_digest_of_joined_ids(spark):
    ids = [(g, i) for g in ("a", "b") for i in range(-5_000, 9_000, 7 if g == "a" else 4_500)] + [("c", None)]
    got = dict(joined_ids_sha256(spark.createDataFrame(ids, "g string, id long"), "g", "id").collect())
    want = spark.createDataFrame([(g, ",".join(str(i) for h, i in ids if h == g)) for g in ("a", "b")], "g string, t string")
    assert got == dict(want.select("g", F.sha2("t", 256)).collect())


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    chance = random.Random(4)
    letters = "aeiou thnrs  ,.'\n\t0123éßжд漢字🙂 ́\x00"
    texts = ["".join(chance.choices(letters, k=n)) for n in [0, 1, 2, 3, *range(5, 400, 7)]]
    texts += [None, "aaaa" * 5_000, "zq" * 400, "it's they'll", "a<|endoftext|>b<|endoftext|>", "<|endoftext|", "theer " * 20_000, " " * 3_000 + "x"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = docs.select("*", bpe.encode(spark, "text", vocabulary).alias("ids"))
    library = Tokenizer.from_file(vocabulary)
    for r in ids.select("*", bpe.decode(spark, "ids", vocabulary).alias("decoded")).collect():
        assert list(r.ids) == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert ids.limit(0).count() == 0
    odd = spark.createDataFrame([([220, 99, 1_000_000],), (None,), ([],)], "ids array<int>").select(bpe.decode(spark, "ids", vocabulary))
    assert [r[0] for r in odd.collect()] == [library.decode([220, 99], skip_special_tokens=False), "", ""]


def test_long_texts_are_cut_between_words(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK", 50)
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    with open(vocabulary, encoding="utf-8") as file:
        own = bpe.Vocabulary(file.read())
    chance, library = random.Random(1), Tokenizer.from_file(vocabulary)
    texts = ["".join(chance.choices("ab c\n  '12!", k=chance.randrange(500))) for _ in range(60)] + [""]
    assert [list(x) for x in own.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert list(own.encode([])) == []
