"""Remove long passages that occur more than once, within a document or across documents.

Every window of LENGTH bytes contains an anchor, chosen by the bytes of the
window alone, so equal windows have their anchors in equal places. A section
is all windows with one anchor. Sections whose text from the anchor on starts
alike form a group; a group of one has no repeats, and in a group of equal
sections all windows repeat. Only groups of different sections, found where
copies begin, end or were edited, need their text compared.

Those are compared in sorted order, by a merge sort that never compares a
known common prefix again. Each task sorts its suffixes from the anchors on
and sends them front-coded: the length shared with the suffix before, and the
rest. The receiving task merges the runs with a loser tree that keeps these
lengths, and so learns which neighbours share enough to repeat a window.

A passage that very many texts share, each with its own text around it, makes
a group too large for one task. Its windows are compared one by one, dealt to
tasks by their whole text. A window starts with what follows its anchor, so
that those of one passage still share most of their text with a neighbour,
and each run holds equal windows once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from hashlib import sha256
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from shopfloor.llm.texts import documents, utf8
from shopfloor.plans.session import checkpoint_dir

LENGTH = 400
#: Places among which a window's anchor is the one with the smallest hash; a power of two.
CHOICES = 256
#: What all windows with an anchor have in common from the anchor on.
SHARED = LENGTH - CHOICES + 1
SECTIONS_IN_BUCKET = 4000
#: Groups with more different sections than this are compared window by window.
LARGE_GROUP = 1000
WINDOWS_IN_BUCKET = 20_000
#: Sections whose windows one task sorts at a time, to bound its memory.
SECTIONS_IN_RUN = 500
_PLACE = (1 << 28) - 1


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def sections(text: bytes) -> list[tuple[int, int, int]]:
    """(first, last, anchor): the starts of windows with one anchor, and the anchor's place."""
    if len(text) < LENGTH:
        return []
    letters = np.frombuffer(text, np.uint8).astype(np.uint64)
    size = len(text) - 7
    number = np.zeros(size, np.uint64)
    for i in range(8):
        number = (number << np.uint64(8)) | letters[i:i + size]
    number = (number ^ (number >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    least = (number & ~np.uint64(_PLACE)) | np.arange(size, dtype=np.uint64)
    step = 1
    while step < CHOICES:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least[:len(text) - LENGTH + 1] & np.uint64(_PLACE)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    last = np.append(first[1:] - 1, len(anchor) - 1)
    return list(zip(first.tolist(), last.tolist(), anchor[first].tolist()))


SECTION = "first long, last long, anchor long, head long, whole long"


def _sections(column: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "anchor", "head", "whole")]))
    return pa.array([[{
        "first": first, "last": last, "anchor": anchor,
        "head": _signed(xxh64_intdigest(text[anchor:anchor + SHARED])),
        "whole": _signed(xxh64_intdigest(text[first:last + LENGTH], anchor - first)),
    } for first, last, anchor in sections(text)] for text in utf8(column)], kind)


def common(a: bytes, b: bytes, start: int) -> int:
    """The length of the common prefix of a and b, known to be at least `start`."""
    while (block := a[start:start + 32]) == b[start:start + 32] and len(block) == 32:
        start += 32
    end = min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    return start


def merge(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted front-coded runs of (length shared with the one before, rest, what belongs to it).

    Gives (length shared with the one before, the whole string, what belongs to it) in order.
    """
    texts, shared, items = [b""] * len(runs), [0] * len(runs), [None] * len(runs)

    def advance(run: int) -> None:
        # The string before it in its run was the last one given out, so `shared` holds for that too.
        shared[run], rest, items[run] = next(runs[run], (-1, b"", None))
        texts[run] = texts[run][:max(shared[run], 0)] + rest

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser). What shares more with the last string given out comes first."""
        if shared[a] != shared[b] or shared[a] < 0:
            return (a, b) if shared[a] >= shared[b] else (b, a)
        known = common(texts[a], texts[b], shared[a])
        winner, loser = (a, b) if texts[a][known:known + 1] <= texts[b][known:known + 1] else (b, a)
        shared[loser] = known
        return winner, loser

    for run in range(len(runs)):
        advance(run)
    size = len(runs)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while shared[best] >= 0:
        yield shared[best], texts[best], items[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


RUN = "bucket long, run long, place long, shared long, rest binary, left binary, doc long, first long, times long"


def _front_coded(found: list[tuple], run: int) -> pa.RecordBatch:
    """One run of (bucket, text, left, doc, first, times), sorted by bucket and text."""
    rows, before = [], (None, b"")
    for bucket, right, *rest in sorted(found, key=lambda x: x[:2]):
        known = common(before[1], right, 0) if before[0] == bucket else 0
        rows.append((bucket, run, len(rows), known, right[known:], *rest))
        before = bucket, right
    fields = [field.split() for field in RUN.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.binary() if kind == "binary" else pa.int64())
         for values, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])


def windows(found: list[tuple[bytes, bytes, int, int, int]], buckets: int) -> list[tuple]:
    """The different windows of (right, left, doc, first, times) sections, in buckets below zero.

    A window found once keeps its place. One that repeats among these sections
    only says how often; the stretches of such windows come as rows of their
    own, with their length below zero as times.
    """
    seen = {}
    for i, (right, left, _, _, times) in enumerate(found):
        back = left[::-1]
        for p in range(len(left) + len(right) - LENGTH + 1):
            before = len(left) - p
            text = before.to_bytes(2) + right[:LENGTH - before] + back[:before]
            seen.setdefault(text, []).append((i, p))
    rows, again = [], [[] for _ in found]
    for text, places in seen.items():
        times = sum(found[i][4] for i, _ in places)
        doc = first = None
        if times == 1:
            (i, p), = places
            doc, first = found[i][2], found[i][3] + p
        else:
            for i, p in places:
                again[i].append(p)
        rows.append((-1 - xxh64_intdigest(text) % buckets, text, None, doc, first, times))
    for (_, _, doc, first, times), places in zip(found, again):
        # Sections that occur more than once are known to repeat.
        for _, stretch in groupby(enumerate(sorted(places)) if times == 1 else (), key=lambda x: x[1] - x[0]):
            stretch = [p for _, p in stretch]
            rows.append((-1 - doc % buckets, b"", None, doc, first + stretch[0], stretch[0] - stretch[-1] - LENGTH))
    return rows


def _runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded suffixes of the wanted sections of each text, and windows of those without a bucket."""
    run = TaskContext.get().partitionId() << 32
    for batch in batches:
        found, large = [], []
        for text, doc, wanted in zip(utf8(batch.column("text")), batch.column("doc").to_pylist(),
                                     batch.column("wanted")):
            for s in wanted.as_py():
                section = (text[s["anchor"]:s["last"] + LENGTH], text[s["first"]:s["anchor"]],
                           doc, s["first"], s["times"])
                if s["bucket"] is None:
                    large.append(section)
                else:
                    found.append((s["bucket"], *section))
            if len(large) >= SECTIONS_IN_RUN:
                yield _front_coded(windows(large, buckets), run)
                run, large = run + 1, []
        for rows in (found, windows(large, buckets)):
            if rows:
                yield _front_coded(rows, run)
                run += 1


def repeats(group: list[tuple[bytes, bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(doc, first, end) for the repeated windows of (right, left, doc, first, times) sections.

    Sections that occur more than once take part for the others; theirs are known to repeat.
    """
    windows, owner = [], []
    for i, (right, left, *_) in enumerate(group):
        text = left + right
        windows += [xxh64_intdigest(text[p:p + LENGTH]) for p in range(len(text) - LENGTH + 1)]
        owner += [i] * (len(text) - LENGTH + 1)
    owner = np.array(owner)
    times = np.array([x[4] for x in group])[owner]
    _, same = np.unique(np.array(windows, np.uint64), return_inverse=True)
    again = (np.bincount(same, times) >= 2)[same] & (times == 1)
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    for place in np.flatnonzero(again & ~(np.roll(again, 1) & (np.diff(owner, prepend=-1) == 0))):
        end = place
        while end + 1 < len(again) and again[end + 1] and owner[end + 1] == owner[place]:
            end += 1
        _, _, doc, first, _ = group[owner[place]]
        offset = first - start[owner[place]]
        yield doc, int(place + offset), int(end + offset) + LENGTH


def repeated_windows(merged: Iterator[tuple[int, bytes, tuple]]) -> Iterator[tuple[int, int, int]]:
    """(doc, first, end) for windows in order, where equal ones share their whole text."""
    total, places = 0, []
    for shared, text, (_, doc, first, times) in merged:
        if times < 0:
            yield doc, first, first - times
            continue
        if shared < len(text):
            total, places = 0, []
        total += times
        if doc is not None:
            places.append((doc, first, first + LENGTH))
        if total > 1:
            yield from places
            places = []


def _merged(table: pa.Table) -> pa.Table:
    """The repeated windows of one bucket's sections."""
    small = table.column("bucket")[0].as_py() >= 0
    rows = sorted(table.drop(["bucket"]).to_pylist(), key=lambda r: (r["run"], r["place"]))
    runs = [iter([(r["shared"], r["rest"], (r["left"], r["doc"], r["first"], r["times"])) for r in run])
            for _, run in groupby(rows, key=lambda r: r["run"])]
    found, group = [] if small else list(repeated_windows(merge(runs))), []
    for shared, right, item in merge(runs) if small else ():
        if shared < SHARED:
            found += repeats(group) if len(group) > 1 else []
            group = []
        group.append((right, *item))
    found += repeats(group) if len(group) > 1 else []
    return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["doc", "first", "end"])


def _compare(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sections known to repeat, and the runs to merge for all others that may."""
    checkpoint_dir(docs.sparkSession)
    found = (docs.select(_key(), F.explode(arrow_udf(_sections, f"array<struct<{SECTION}>>")("text")).alias("s")).select("doc", "s.*").checkpoint())
    buckets = found.count() // SECTIONS_IN_BUCKET + 1
    groups = (found.groupBy("head").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                        F.max("whole").alias("high"))
              .filter("n > 1").select("head", (F.col("low") != F.col("high")).alias("mixed"))
              .checkpoint())  # so that the join below can split a head that very many sections share
    alike = found.join(groups, "head").checkpoint()
    kinds = (alike.filter("mixed").groupBy("head", "whole")
             .agg(F.count("*").alias("times"), F.min(F.struct("doc", "first", "last", "anchor")).alias("one"))
             .checkpoint())
    equal = alike.filter("not mixed").unionByName(alike.filter("mixed").join(
        kinds.filter("times > 1"), ["head", "whole"], "left_semi"))
    large = (kinds.groupBy("head").agg(F.count("*").alias("kinds"),
                                       F.sum(F.col("one.last") - F.col("one.first") + 1).alias("windows"))
             .filter(F.col("kinds") > LARGE_GROUP).checkpoint())  # at most one row for LARGE_GROUP sections
    spread = (large.agg(F.sum("windows")).first()[0] or 0) // WINDOWS_IN_BUCKET + 1
    bucket = F.when(F.col("windows").isNull(), F.pmod("head", F.lit(buckets)))
    wanted = (kinds.join(F.broadcast(large), "head", "left").select("one.*", "times", bucket.alias("bucket"))
              .groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor", "bucket", "times")).alias("wanted")))
    runs = _keyed(docs).join(wanted, "doc").mapInArrow(lambda batches: _runs(batches, spread), RUN)
    return equal, runs


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, first, end): stretches of bytes to remove, overlapping, with `doc` as `_key` gives it."""
    equal, runs = _compare(docs)
    compared = runs.groupBy("bucket").applyInArrow(_merged, "doc long, first long, end long")
    return equal.select("doc", "first", (F.col("last") + LENGTH).alias("end")).unionByName(compared)


def _key():
    return F.xxhash64("doc_id", "text").alias("doc")


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts as both joins take them, so that one exchange serves both."""
    return docs.select("doc_id", "text", _key())


KEPT = "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(utf8(texts), spans):
        kept, upto, count = [], 0, 0
        for span in found.as_py() or ():
            if span["first"] > upto or not count:
                kept.append(text[upto:span["first"]])
                count += 1
            upto = max(upto, span["end"])
        kept = b"".join([*kept, text[upto:]])
        rows.append((kept.decode(errors="ignore"), len(text), len(text) - len(kept), count,
                     sha256(kept).hexdigest()))
    return pa.StructArray.from_arrays([pa.array(x) for x in zip(*rows)] if rows else [pa.nulls(0)] * 5,
                                      ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans, kept_sha256) without any repeated passage.

    A byte goes if some LENGTH bytes around it start anywhere else too, in
    the same text or another. `text` is what is left, less characters that
    the removal cut apart; the digest is of all bytes left. Null texts are
    empty. Repeated rows repeat each other. An empty table gives no rows.
    """
    spans = repeated_spans(docs).groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("first", "end"))).alias("spans"))
    return (_keyed(docs).join(spans, "doc", "left")
            .select("doc_id", arrow_udf(_without, KEPT)("text", "spans").alias("r")).select("doc_id", "r.*"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return remove_repeats(documents(spark, folder)).drop("text")
