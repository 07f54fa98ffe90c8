"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

Exact merging is slow, so words are guessed first: the longest token that fits is taken
again and again. The tokens of a word are what merging gives if merging keeps every two
neighbours apart, and that is looked up for all neighbours of many words at once. Only
words that fail the check are merged step by step.

The vocabulary is a file of the ``tokenizers`` library. Its contents travel to the tasks, so
only the driver needs the file. A null text has no tokens, and null ids give an empty text.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's makers split texts into words; merges stay within a word.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No word goes on from a character into white space, so texts can be cut there.
_CUT = regex.compile(r"(?<=\S)\s")
#: Characters that are split and checked together.
CHUNK = 500_000
#: Bytes of a word that is merged by itself.
LONG = 200
#: Words whose tokens a task remembers.
REMEMBERED = 200_000
_NEVER = int(np.iinfo(np.int64).max)


def _letters() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _tokens(file: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a file's ordinary tokens by their bytes, and of its special ones by their text."""
    byte, special = _letters(), {x["content"]: x["id"] for x in file["added_tokens"]}
    return {bytes(byte[c] for c in name): i for name, i in file["model"]["vocab"].items() if name not in special}, special


class Vocabulary:
    """Tokens and merges of one file, with what is needed to check guesses."""

    def __init__(self, source: str):
        file, byte = json.loads(source), _letters()
        split, model = file["pre_tokenizer"] or {}, file["model"]
        if file["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        raw = lambda name: bytes(byte[c] for c in name)
        ids, self.special = _tokens(file)
        self.single = [ids[bytes([b])] for b in range(256)]
        size = max(*ids.values(), *self.special.values()) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
        parts = [(ids[raw(a)], ids[raw(b)], ids[raw(a + b)]) for a, b in pairs]
        self.merges = {(a, b): (rank, whole) for rank, (a, b, whole) in enumerate(parts)}
        # Of every token: the merge that makes it (-1: a byte), and what it is made of.
        self.born, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        a, b, whole = np.array(parts, np.int64).reshape(-1, 3).T
        self.born[whole], self.left[whole], self.right[whole] = np.arange(len(parts)), a, b
        key = a * size + b
        order = np.argsort(key)
        self._keys, self._ranks, self._whole = np.append(key[order], _NEVER), np.append(order, _NEVER), whole
        # Guesses hold if every token has one merge, which comes after those of its parts, and merges to itself.
        ordered = len(set(whole.tolist())) == len(parts) and (np.maximum(self.born[a], self.born[b]) < np.arange(len(parts))).all()
        itself = np.ones(size, bool)
        for x, y, t, apart in zip(a, b, whole, self.apart(a, b, np.arange(len(parts))), strict=True):
            itself[t] = apart and itself[x] and itself[y]
        self.tokens = {token: i for token, i in ids.items() if itself[i]} if ordered else {}
        self.longest: dict[bytes, int] = {}  # length of the longest token by its first four bytes
        for token in self.tokens:
            if len(token) > 3:
                self.longest[token[:4]] = max(len(token), self.longest.get(token[:4], 0))
        self.known: dict[str, bytes] = {}  # ids of a word as packed integers

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of the merges of a and b, late beyond all others where there is none."""
        key = a * len(self.born) + b
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], _NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging keeps the neighbours a and b apart (by all merges, or those ``before`` a rank).

        Goes back in time from the finished tokens. At any time one part of each touches the
        other; the two parts join if their merge comes before either is merged within its own token.
        """
        out, live = np.ones(len(a), bool), np.arange(len(a))
        until_a = np.full(len(a), _NEVER) if before is None else before.copy()
        until_b = until_a - 1
        while len(live):
            rank = self._rank(a, b)
            out[live[(rank < until_a) & (rank <= until_b)]] = False
            born_a, born_b = self.born[a], self.born[b]
            back = born_a > born_b
            until_a, until_b = np.where(back, born_a, until_a), np.where(back, until_b, born_b)
            a, b = np.where(back, self.right[a], a), np.where(back, b, self.left[b])
            on = (np.maximum(born_a, born_b) >= 0) & out[live]
            live, a, b, until_a, until_b = live[on], a[on], b[on], until_a[on], until_b[on]
        return out

    def guess(self, word: bytes) -> list[int]:
        """The longest token at every place; empty if there is none."""
        found, at = [], 0
        while at < len(word):
            end = min(at + self.longest.get(word[at : at + 4], 3), len(word))
            while (token := self.tokens.get(word[at:end])) is None:
                end -= 1
                if end == at:
                    return []
            found.append(token)
            at = end
        return found

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once: ids and the number of the word that each belongs to.

        Every round merges, in each word, the first of the pairs with the lowest rank.
        """
        ids = np.array(self.single)[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks, done = self._ranks_at(ids, owner, np.arange(len(ids))), []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(ids)))
            live = lowest < _NEVER
            done.append((ids[~live], owner[~live]))
            ids, owner, ranks, lowest = ids[live], owner[live], ranks[live], lowest[live]
            at = np.flatnonzero(ranks == lowest)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            ids[at] = self._whole[ranks[at]]
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            ids, owner, ranks = ids[left], owner[left], ranks[left]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks_at(ids, owner, changed)
        ids, owner = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (ids, owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def _ranks_at(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at these places and lie within one word."""
        after = np.minimum(at + 1, len(ids) - 1)
        return np.where((after > at) & (owner[after] == owner[at]), self._rank(ids[at], ids[after]), _NEVER)

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word, in time that doesn't grow with the square of its length."""
        ids = [self.single[b] for b in word]
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(pairwise(ids)) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (p := (ids[k], ids[after[k]])) in self.merges:
                    heapq.heappush(heap, (self.merges[p][0], k, p))
        return [i for i in ids if i >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Remember the tokens of new words: guessed if the guess holds, else merged."""
        words = list(words)
        data = [w.encode() for w in words]
        guesses = [self.guess(d) for d in data]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(flat[inside] * len(self.born) + flat[inside + 1], return_inverse=True)
        holds = np.array([bool(g) for g in guesses], bool)
        holds[owner[inside[~self.apart(*np.divmod(pairs, len(self.born)))[place]]]] = False
        self._remember(words, flat, owner, holds)
        failed = np.flatnonzero(~holds).tolist()
        short = [k for k in failed if len(data[k]) <= LONG]
        self._remember([words[k] for k in short], *self.merge([data[k] for k in short]), np.ones(len(short), bool))
        self.known |= {words[k]: np.array(self.merge_long(data[k]), np.int32).tobytes() for k in failed if len(data[k]) > LONG}

    def _remember(self, words: list[str], ids: np.ndarray, owner: np.ndarray, which: np.ndarray) -> None:
        packed, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        self.known |= {w: packed[a:b] for w, a, b, wanted in zip(words, [0, *ends], ends, which.tolist(), strict=False) if wanted}

    def encode(self, texts: Iterable[str]) -> Iterator[array]:
        """The ids of every text, in order."""
        specials = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        waiting: list[list[list[str] | int]] = []
        size = 0
        ids = array("i")

        def settle() -> Iterator[array]:
            nonlocal ids, waiting, size
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.learn({w for text in waiting for part in text if not isinstance(part, int) for w in part}.difference(self.known))
            for k, text in enumerate(waiting):
                if k:
                    yield ids
                    ids = array("i")
                for part in text:
                    ids.frombytes(array("i", [part]).tobytes() if isinstance(part, int) else b"".join(map(self.known.__getitem__, part)))
            waiting, size = [[]], 0

        for text in texts:
            waiting.append([])
            at = 0
            for found in chain(specials.finditer(text), [None]):
                end = found.start() if found else len(text)
                while at < end:
                    cut = _CUT.search(text, at + CHUNK, end) if end - at > CHUNK else None
                    stop = cut.start() if cut else end
                    waiting[-1].append(WORDS.findall(text[at:stop]))
                    size += stop - at
                    at = stop
                    if size >= CHUNK:
                        yield from settle()
                if found:
                    waiting[-1].append(self.special[found[0]])
                    at = found.end()
        if waiting:
            yield from settle()
            yield ids


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


@lru_cache(maxsize=2)
def _bytes(source: str) -> dict[int, bytes]:
    """What each id stands for; all that decoding needs."""
    ids, special = _tokens(json.loads(source))
    return {i: token for token, i in ids.items()} | {i: name.encode() for name, i in special.items()}


def _source(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())  # a vocabulary: its size doesn't grow with the data


def encode(spark: SparkSession, text: Column | str, vocabulary: str) -> Column:
    """The ids of a text column, by the ``vocabulary`` file at a path of the driver."""
    source = _source(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = _vocabulary(source.value).encode(t.as_py() or "" for t in texts)
        ends, values = [0], array("i")
        for one in found:
            values.extend(one)
            ends.append(len(values))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32) if values else [], pa.int32()))

    # Marked so, encoding runs once even if the ids are used several times.
    return ids.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of ids; bytes that are no UTF-8 become U+FFFD, ids outside the vocabulary nothing."""
    source = _source(spark, vocabulary)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        tokens = _bytes(source.value)
        read = lambda one: b"".join(tokens.get(i, b"") for i in one.values.to_numpy(zero_copy_only=False).tolist()) if one.is_valid else b""
        return pa.array([read(one).decode("utf-8", "replace") for one in lists], pa.string())

    return texts(ids)
