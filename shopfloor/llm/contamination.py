"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Texts are reduced to their words, one space apart, so a window of benchmark
words is a plain string. The search looks at the last block of a candidate
position first. A shift table says how far the next possible occurrence is,
so most positions are never looked at; where the shift is zero, the hash of
that block and of the candidate's beginning selects the test strings, which
are then compared directly. Many stretches of text are searched at once, each
with its own cursor, by numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopfloor.llm.texts import documents, utf8

BLOCK = 8
TABLE_BITS = 18
STRETCH = 2048
#: Bytes searched at once, and bytes of benchmark text whose tables one pass holds.
SEARCHED_AT_ONCE = 8 << 20
PATTERN_BYTES = 16 << 20

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TO_WORDS = bytes(c if c >= 128 or c in _WORD else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_TO_WORDS).split()


def windows_of(text: bytes, size: int) -> Iterator[bytes]:
    words = words_of(text)
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield b" " + b" ".join(words[i:i + size]) + b" "


class Search:
    """Tables for patterns of one class of lengths."""

    def __init__(self, patterns: list[bytes]):
        self.least = min(map(len, patterns))
        self.block = min(BLOCK, self.least)
        heads = np.frombuffer(b"".join(p[:self.least] for p in patterns), np.uint8)
        heads = heads.reshape(len(patterns), self.least)
        self.shift = np.full(1 << TABLE_BITS, self.least - self.block + 1, np.uint16)
        for end in range(self.block, self.least + 1):  # the nearest occurrence comes last
            self.shift[self._slot(heads[:, end - self.block:end])] = self.least - end
        keys = self._key(heads[:, -self.block:], heads[:, :self.block])
        order = np.argsort(keys, kind="stable")
        self.keys, self.patterns = keys[order], [patterns[i] for i in order]

    def _number(self, blocks: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(blocks), 8), np.uint8)
        padded[:, :self.block] = blocks
        return padded.view(np.uint64).ravel()

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (self._number(blocks) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def _key(self, last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._number(last) * np.uint64(0x9E3779B97F4A7C15) ^ self._number(first)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) of every occurrence."""
        if len(text) < self.least:
            return
        blocks = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), self.block)
        # A cursor is where the head of a candidate ends; each stretch has its own.
        at = np.arange(0, len(text) + 1, STRETCH)
        until = np.minimum(at + STRETCH, len(text) + 1)
        at = np.maximum(at, self.least)
        while len(at := at[live := at < until]):
            until = until[live]
            last = blocks[at - self.block]
            shift = self.shift[self._slot(last)]
            if len(here := np.flatnonzero(shift == 0)):
                starts = at[here] - self.least
                keys = self._key(last[here], blocks[starts])
                found = np.searchsorted(self.keys, keys)
                known = self.keys[np.minimum(found, len(self.keys) - 1)] == keys
                for start, key, i in zip(starts[known].tolist(), keys[known], found[known].tolist()):
                    while i < len(self.keys) and self.keys[i] == key:
                        if text.startswith(self.patterns[i], start):
                            yield start, self.patterns[i]
                        i += 1
            at = at + np.maximum(shift, 1)


class Benchmark:
    """The windows of benchmark items, with the items each belongs to.

    Patterns are searched by classes of length, so that a short item does not
    shorten the shifts of all others.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        owners = defaultdict(set)
        for item_id, text in items:
            for window in windows_of(text, window_words):
                owners[window].add(item_id)
        self.owners = {window: frozenset(ids) for window, ids in owners.items()}
        classes = defaultdict(list)
        for window in self.owners:
            classes[min(len(window).bit_length(), 6)].append(window)
        self.searches = [Search(patterns) for patterns in classes.values()]

    def hits(self, texts: list[bytes]) -> list[tuple[int, list, list]]:
        """For each text: its number of words, the hit stretches [start, end) of words, the items."""
        plain = [b" " + b" ".join(words_of(text)) + b" " for text in texts]
        found = [(0 if len(p) == 2 else p.count(b" ") - 1, [], set()) for p in plain]
        whole = b"\n".join(plain)
        occurrences = [x for search in self.searches for x in search.occurrences(whole)]
        if occurrences:
            starts = np.cumsum([0] + [len(p) + 1 for p in plain[:-1]])
            spaces = np.flatnonzero(np.frombuffer(whole, np.uint8) == 32)
            first = np.searchsorted(spaces, starts)
            for start, window in sorted(occurrences):
                text = int(np.searchsorted(starts, start, "right")) - 1
                begin = int(np.searchsorted(spaces, start) - first[text])
                end = begin + window.count(b" ") - 1
                stretches = found[text][1]
                if stretches and begin <= stretches[-1]["end"]:
                    stretches[-1]["end"] = max(end, stretches[-1]["end"])
                else:
                    stretches.append({"start": begin, "end": end})
                found[text][2].update(self.owners[window])
        return [(n, stretches, sorted(ids - {None})) for n, stretches, ids in found]


HITS = pa.struct([("n_words", pa.int64()),
                  ("stretches", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                  ("items", pa.list_(pa.string()))])


def _finder(benchmark: Benchmark):
    @arrow_udf("n_words long, stretches array<struct<start long, end long>>, items array<string>")
    def find(column: pa.Array) -> pa.Array:
        rows, waiting, size = [], [], 0
        for text in utf8(column):
            waiting.append(text)
            size += len(text)
            if size >= SEARCHED_AT_ONCE:
                rows += benchmark.hits(waiting)
                waiting, size = [], 0
        rows += benchmark.hits(waiting) if waiting else []
        return pa.array([dict(zip(("n_words", "stretches", "items"), row)) for row in rows], HITS)

    return find


def _portions(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items, in portions whose text fits the limit (or single items)."""
    portion, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        if portion and size + len(text or b"") > limit:
            yield portion
            portion, size = [], 0
        portion.append((item_id, bytes(text or b"")))
        size += len(text or b"")
    yield portion


def _covered(stretches: Column) -> Column:
    """Words in the union of stretches."""
    state = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.array_sort(stretches), state,
        lambda s, x: F.struct(
            F.greatest(s["upto"], x["end"]).alias("upto"),
            (s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["upto"], x["start"]))).alias("total")),
        lambda s: s["total"])


def overlap(benchmark: DataFrame, text: str | Column = "text", window_words: int = 10,
            pattern_bytes: int = PATTERN_BYTES) -> Column:
    """A column (n_words, n_hit, items) for texts searched for benchmark(item_id, text).

    A benchmark beyond `pattern_bytes` is searched in portions, one pass
    each. Texts and items that are null or without words match nothing; items
    without an id count as hits but are not listed; an item that occurs
    twice is listed once.
    """
    passes = [_finder(Benchmark(portion, window_words))(text)
              for portion in _portions(benchmark, pattern_bytes)]
    return F.struct(
        passes[0]["n_words"].alias("n_words"),
        _covered(F.concat(*[p["stretches"] for p in passes])).alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[p["items"] for p in passes]))).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns unchanged."""
    return docs.filter(overlap(benchmark, "text", window_words)["n_hit"] == 0)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, and the items they are from."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = documents(spark, folder).select("doc_id", overlap(benchmark).alias("o"))
    return found.select(
        "doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("o.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("o.n_hit") > 0).alias("contaminated"))
