"""Repair the order of speakers in conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. Each row is kept, given another role, or deleted, and empty turns may be
inserted. Of the cheapest edits, those whose initials sort first are taken.

After any row a conversation is in one of four states. What a stretch of rows does is
therefore a table of four by four costs, whatever its length. Edits are found by halving:
costs from the front and costs from the back meet in the middle, the best state there is
fixed, and both halves are solved alone, so only two rows of costs are held at a time.
Conversations are cut into blocks of turn numbers first. The states between blocks are
found in the same way from the blocks' tables, so a long conversation is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.llm.columns import restored, whole_row

#: What an edit costs. A kept or re-roled row whose text is cut short costs 1 more.
COSTS = {"keep": 0, "rerole": 2, "delete": 3, "insert": 2}
#: Turn numbers in a block.
BLOCK = 1000
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The role that comes next in each state, beside a system turn at the start, and the state after it.
NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
#: Letters of edits; small ones are about assistant turns.
LETTERS = {"K": "keep", "D": "delete", "R": "rerole", "r": "rerole", "I": "insert", "i": "insert"}
_NEVER = 1 << 40

#: By state before and after: cost, and place in the order of the edits' initials among all with the same state before.
Table = tuple[tuple[tuple[int, int], ...], ...]
#: By state: cost so far, and place in the order of the initials so far.
Front = tuple[tuple[int, int], ...]


def _letter(edit: str, role: str) -> str:
    return edit if role == "user" else edit.lower()


@lru_cache(None)
def _row_edits(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of one row by state before and after, inserted turns before it included.

    ``code`` is the role's initial, a capital if the text is cut short; ``-`` for a row that
    has to go; ``.`` for the end of the conversation.
    """
    found: dict[tuple[int, int], list[tuple[int, str, str]]] = {}
    late = int(code.isupper())
    for start in STATES:
        state, inserted = start, ""
        for n in range(3):  # a third inserted turn leads back to a state already seen
            role, after = NEXT[state]
            if code == ".":
                steps = [(0, "", 0)] if state in (0, 3) else []
            else:
                steps = [(COSTS["delete"], "D", state)]
                if code != "-":
                    steps.append((COSTS["rerole"] + late, _letter("R", role), after))
                if code.lower() == role[0]:
                    steps.append((late, "K", after))
                if code.lower() == "s" and state == 0:
                    steps.append((late, "K", 1))
            for cost, letter, end in steps:
                edits = inserted + letter
                found.setdefault((start, end), []).append((n * COSTS["insert"] + cost, edits.upper(), edits))
            inserted, state = inserted + _letter("I", role), after
    return {k: (min(v)[0], min(v)[2]) for k, v in found.items()}


@lru_cache(None)
def _row_table(code: str) -> Table:
    edits = _row_edits(code)
    # No row's initials begin with those of another edit of the row, so comparing row by row compares whole strings.
    places = {s: sorted(edits[s, t][1].upper() for t in STATES if (s, t) in edits) for s in STATES}
    return tuple(tuple((edits[s, t][0], places[s].index(edits[s, t][1].upper())) if (s, t) in edits else (_NEVER, 0) for t in STATES) for s in STATES)


@lru_cache(100_000)
def _forward(front: Front, table: Table) -> tuple[Front, int]:
    """Costs after one more row or block, less the lowest, and that lowest cost."""
    best = [min((front[m][0] + table[m][t][0], front[m][1], table[m][t][1]) for m in STATES) for t in STATES]
    low, order = min(best)[0], sorted(x[1:] for x in best if x[0] < _NEVER)
    return tuple((cost - low, order.index((a, b))) if cost < _NEVER else (_NEVER, 0) for cost, a, b in best), low


@lru_cache(100_000)
def _backward(back: tuple[int, ...], table: Table) -> tuple[int, ...]:
    costs = [min(table[s][t][0] + back[t] for t in STATES) for s in STATES]
    return tuple(min(c - min(costs), _NEVER) for c in costs)


def _from(state: int) -> Front:
    return tuple((0 if s == state else _NEVER, 0) for s in STATES)


def crossings(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The states before, between and after the rows or blocks on the best way from ``start`` to ``end``."""
    states = [start, *[0] * (len(tables) - 1), end]
    halves = [(0, len(tables))]
    while halves:
        a, b = halves.pop()
        if b - a < 2:
            continue
        middle = (a + b) // 2
        front, back = _from(states[a]), tuple(0 if s == states[b] else _NEVER for s in STATES)
        for table in tables[a:middle]:
            front, _ = _forward(front, table)
        for table in reversed(tables[middle:b]):
            back = _backward(back, table)
        states[middle] = min(STATES, key=lambda s: (front[s][0] + back[s], front[s][1]))
        halves += [(a, middle), (middle, b)]
    return states


@lru_cache(100_000)
def block_table(codes: str) -> Table:
    """What a block of rows does, as one table."""
    rows = []
    for start in STATES:
        front, total = _from(start), 0
        for code in codes:
            front, low = _forward(front, _row_table(code))
            total += low
        rows.append(tuple((cost + total, place) if cost < _NEVER else (_NEVER, 0) for cost, place in front))
    return tuple(rows)


@lru_cache(100_000)
def block_edits(codes: str, start: int, end: int) -> list[str]:
    """The edits of every row of a block, as letters."""
    states = crossings([_row_table(c) for c in codes], start, end)
    return [_row_edits(c)[states[k], states[k + 1]][1] for k, c in enumerate(codes)]


def _table_of(flat: Sequence[int]) -> Table:
    cells = [(int(c), int(p)) for c, p in zip(flat[::2], flat[1::2], strict=True)]
    return tuple(tuple(cells[4 * s : 4 * s + 4]) for s in STATES)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _summary(codes: pd.Series) -> pd.Series:
    return codes.map(lambda c: [x for row in block_table(c) for cell in row for x in cell])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _between(tables: pd.Series) -> pd.Series:
    return tables.map(lambda blocks: crossings([*map(_table_of, blocks), _row_table(".")], 0, 0))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(codes: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    def one(code: str, a: int, b: int, is_last: bool) -> list[str]:
        edits = list(block_edits(code, a, b))
        if is_last:  # turns inserted at the end go with the last row
            edits[-1] += _row_edits(".")[b, 0][1]
        return edits

    return pd.Series([one(*x) for x in zip(codes, start, end, last, strict=True)], dtype=object)


def _one_of(letters: Callable[[str], bool]) -> list[str]:
    return [k for k, v in LETTERS.items() if letters(v)]


def _code(fault: Column, role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(known)).otherwise(known)


def repair(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text and any others) with its edit, and the inserted turns.

    Adds ``place``, which sorts the rows of a conversation; ``edit`` (keep, rerole, delete or insert);
    ``fault`` (blank, duplicate, truncated or null), the first that a row has; ``cost``; and
    ``given_role``, the role before the edit. ``role`` and ``text`` are the repaired ones; inserted
    turns have an empty text and null in all other columns.

    Rows follow each other by turn, null first, then by role and text. Roles count by their first
    letter; a null role is one that fits nowhere, a null text is blank. A row that repeats role and text
    of an earlier row of its conversation is a duplicate. Rows without conv_id belong to no conversation
    and are left out.
    """
    columns = turns.columns
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    rows = turns.where("conv_id is not null").select(
        whole_row(turns).alias("row"), "conv_id", "turn", block.alias("block"), F.coalesce("role", F.lit("")).alias("given"), F.coalesce("text", F.lit("")).alias("said"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "given", "said").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(~F.col("said").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("said").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    in_order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "given", "said", "copy")
    rows = rows.withColumn("copy", copy).withColumn("fault", fault).withColumn("n", F.row_number().over(in_order))

    codes = F.array_sort(F.collect_list(F.struct("n", _code(F.col("fault"), F.col("given")).alias("code"))))
    blocks = rows.groupBy("conv_id", "block").agg(F.array_join(F.transform(codes, lambda x: x["code"]), "").alias("codes"))
    # One row for a thousand turn numbers, so even the longest conversation is a short list here.
    ways = blocks.select("conv_id", F.struct("block", _summary("codes").alias("table")).alias("b")).groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("bs"))
    ways = ways.select("conv_id", "bs", _between(F.transform("bs", lambda b: b["table"])).alias("states")).select(
        "conv_id", F.size("bs").alias("n_blocks"), "states", F.posexplode(F.transform("bs", lambda b: b["block"])).alias("k", "block"))
    ways = ways.select("conv_id", "block", F.get("states", F.col("k")).alias("start"), F.get("states", F.col("k") + 1).alias("end"), (F.col("k") + 1 == F.col("n_blocks")).alias("last"))
    edits = blocks.join(ways, ["conv_id", "block"]).select("conv_id", "block", _edits("codes", "start", "end", "last").alias("edits"))

    steps = rows.join(edits, ["conv_id", "block"]).withColumn("steps", F.split(F.get("edits", F.col("n") - 1), "")).select(
        "row", "conv_id", "block", "n", "given", "said", "fault", F.posexplode("steps").alias("k", "letter"))
    added, other = F.col("letter").isin(_one_of(lambda x: x == "insert")), F.col("letter").isin(_one_of(lambda x: x in ("insert", "rerole")))
    edit = F.element_at(F.create_map(*[F.lit(x) for pair in LETTERS.items() for x in pair]), F.col("letter"))
    cost = F.element_at(F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair]), edit)
    cut_short = (F.col("fault") == "truncated") & edit.isin("keep", "rerole")
    done = steps.withColumn("row", F.when(~added, F.col("row")))
    return restored(
        done, "row", columns, "conv_id", F.struct("block", "n", "k").alias("place"), edit.alias("edit"),
        F.when(~added, F.col("fault")).alias("fault"), (cost + F.when(cut_short & ~added, 1).otherwise(0)).cast("long").alias("cost"),
        F.when(~added, F.col("given")).alias("given_role"),
        F.when(other, F.when(F.col("letter") == F.upper("letter"), "user").otherwise("assistant")).otherwise(F.col("given")).alias("role"),
        F.when(added, "").otherwise(F.col("said")).alias("text"))
