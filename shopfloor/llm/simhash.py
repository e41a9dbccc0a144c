"""Near-duplicate documents by SimHash, joined through segment popcounts.

A fingerprint's 64 bits form 16 segments of 4 and, across them, another 16.
The segments' bit counts embed it in a grid of small integers, where the
Manhattan distance never exceeds twice the number of differing bits. A
fingerprint visits its own cell and those one changed bit away, 65 at any
size of the corpus. Two fingerprints at most two bits apart meet in a cell; who
meets nobody is done.

Those who share a cell are verified exactly: they are linked if one value lies
at most one bit from both. At most 65 fingerprints lie that close to a value,
so the groups stay small whatever the data, and each links to its smallest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.components import connected_components
from shopfloor.llm.texts import documents, per_text
from shopfloor.plans.session import checkpoint_dir

WIDTH = 4  # bits in a segment
shingle_hash = partial(xxh64_intdigest, seed=42)


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as a signed 64-bit number."""
    bits = np.zeros((-(-len(hashes) // 255) * 255, 64), np.uint8)  # 255 rows fit a byte's sum
    bits[:len(hashes)] = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    counts = bits.reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    if not words:
        return (0,)
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return (majority(np.fromiter(map(shingle_hash, shingles), np.uint64)),)


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    return per_text(partial(fingerprint_of, shingle_words=shingle_words), "value long")(text)["value"]


def _cell(value: Column) -> Column:
    """The grid cell of a fingerprint: how many bits are set in each row and each column of its segments.

    Segment i holds the bits 4i to 4i + 3; column j of rows a, a + 4, a + 8 and a + 12 makes a segment across.
    """
    along, across = F.lit(0).cast("long"), F.lit(0).cast("long")
    for bit in range(WIDTH):
        ones = F.shiftrightunsigned(value, bit).bitwiseAND(F.lit(0x1111111111111111))
        along = along + ones
        quarters = [F.shiftrightunsigned(ones, 16 * part).bitwiseAND(F.lit(0xFFFF)) for part in range(4)]
        across = across.bitwiseOR(F.shiftleft(sum(quarters[1:], quarters[0]), 16 * bit))
    return F.xxhash64(along, across)  # two cells that share a hash only share candidates


def linked(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `value` at most two bits apart."""
    flips = F.explode(F.sequence(F.lit(-1), F.lit(63)))
    flipped = F.col("value").bitwiseXOR(F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.greatest("bit", F.lit(0))))
    steps = values.select("value", flips.alias("bit")).select(
        "value", F.when(F.col("bit") < 0, F.col("value")).otherwise(flipped).alias("step"))
    cell = Window.partitionBy("cell")
    candidates = (steps.withColumn("cell", _cell(F.col("step")))
                  .select("step", "value", F.min("value").over(cell).alias("low"), F.max("value").over(cell).alias("high"))
                  .filter("low < high"))
    groups = candidates.groupBy("step").agg(F.collect_set("value").alias("values")).filter("size(values) > 1")
    return (groups.select(F.array_min("values").alias("a"), F.explode("values").alias("b"))
            .filter("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, value, component_id): each document's fingerprint and the smallest doc_id it
    reaches over links of at most two differing bits.

    A null text and a text without words have fingerprint zero, which links
    like any other. Rows without doc_id get the smallest id of their group,
    null if no row of it has one. Repeated rows each give a row, other
    columns are not read, and an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle_words).alias("value")).checkpoint()
    values = prints.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    groups = (values.join(connected_components(linked(values)), F.col("value") == F.col("node"), "left")
              .select("value", "first_id", F.coalesce("root", "value").alias("root")))
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(lowest, "root").select("value", "component_id")
    return prints.join(named, "value").select("doc_id", "value", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The documents without those that repeat one with a smaller doc_id; columns unchanged.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    repeats = (near_duplicates(docs, shingle_words).filter("doc_id != component_id")
               .select("doc_id").distinct())
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of near-duplicates of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
