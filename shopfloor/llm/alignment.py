"""How two tokenizers cut the same texts: token groups that cover equal bytes, and which ids go together.

Both token lists of a text are turned into arrays of end offsets. As long as
the tokenizers agree, the ends of one list equal those of the other at a
constant shift between their indexes. The walk doubles its step while whole
stretches agree, halves it to find the last agreeing token, and only then goes
token by token to the next shared end, where a new shift begins.

Texts are encoded in blocks of some megabytes. Each block keeps its distinct
id pairs once, so the corpus-wide counts are summed from, and handed back to,
blocks rather than documents, and a pair that occurs in every text is no hot key.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.texts import documents
from shopfloor.plans.session import checkpoint_dir

BLOCK_BYTES = 4 << 20
# The split of the byte-level tokenizer's family into words, numbers, signs and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 500_000  # characters; the faster encoder fails on a million blanks in a row
ALIGNED = ("doc_id long, n_a long, n_b long, groups string, block long, links array<int>, "
           "pairs array<long>, times array<long>")
INTERNAL = ["block", "links", "pairs", "times"]


class ByteLevel:
    """A byte-level BPE tokenizer, from the content of its JSON file; special tokens are plain text."""

    def __init__(self, content: bytes):
        described = json.loads(content)
        special = {token["content"] for token in described["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(map(byte_of.get, entry)): i for entry, i in described["model"]["vocab"].items()
                 if entry not in special}
        self.pieces = _by_id(ranks)
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._any = Tokenizer.from_str(content.decode())
        self._any.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_TEXT:
            return np.array(self._fast.encode_ordinary(text), np.int64)
        return np.array(self._any.encode(text, add_special_tokens=False).ids, np.int64)


class Pieces:
    """A piece tokenizer, from the content of its model file. It puts a space before each text itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.pieces = np.array([bytes([int(name[3:5], 16)]) if self._model.is_byte(i)
                                else name.replace("▁", " ").encode() for i, name in enumerate(names)], object)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.int64)


def _by_id(ranks: dict[bytes, int]) -> np.ndarray:
    pieces = np.full(max(ranks.values()) + 1, b"", object)
    for piece, i in ranks.items():
        pieces[i] = piece
    return pieces


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes into both lists of end offsets at which both have a token end.

    Both lists rise strictly and finish with the same offset, or are empty.
    """
    size, ends_a, ends_b = a.itemsize, a.tobytes(), b.tobytes()
    list_a, list_b = a.tolist(), b.tolist()
    i, j, stop, stretches = 0, 0, len(ends_a), []  # i and j count bytes of the arrays
    while i < stop:
        start, step = i, size
        while i < stop and ends_a[i:i + step] == ends_b[j:j + step]:
            i, j, step = i + step, j + step, step * 2
        while (step := step // 2) >= size:
            if ends_a[i:i + step] == ends_b[j:j + step]:
                i, j = i + step, j + step
        if i > start:
            stretches.append((start, min(i, stop), j - i))
        if i < stop:
            at_a, at_b = i // size, j // size
            while (end_a := list_a[at_a]) != (end_b := list_b[at_b]):
                if end_a < end_b:
                    at_a += 1
                else:
                    at_b += 1
            i, j = at_a * size, at_b * size
    starts, stops, shifts = np.array(stretches, np.int64).reshape(-1, 3).T // size
    lengths = stops - starts
    in_a = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return in_a, in_a + np.repeat(shifts, lengths)


def _written(ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, names: list) -> str:
    """The groups as text, `a1,a2|b1;a3|b2,b3`: each id with the mark that follows it, both lists interleaved."""
    comma, bar, semicolon = names
    before_b = np.repeat(np.append(0, in_b[:-1] + 1), np.diff(in_a, prepend=-1))
    before_a = np.repeat(in_a + 1, np.diff(in_b, prepend=-1))
    marked = np.empty(len(ids_a) + len(ids_b), object)
    place_a, place_b = np.arange(len(ids_a)) + before_b, np.arange(len(ids_b)) + before_a
    marked[place_a], marked[place_b] = comma[ids_a], comma[ids_b]
    marked[place_a[in_a]], marked[place_b[in_b]] = bar[ids_a[in_a]], semicolon[ids_b[in_b]]
    return "".join(marked.tolist())[:-1]


def _align(batches: Iterator[pa.RecordBatch], byte_level: bytes, pieces: bytes) -> Iterator[pa.RecordBatch]:
    first, second = ByteLevel(byte_level), Pieces(pieces)
    sizes = [np.array(list(map(len, t.pieces)), np.int32) for t in (first, second)]
    numbers = range(max(map(len, sizes)))
    names = [np.array([f"{i}{mark}" for i in numbers], object) for mark in ",|;"]
    block = TaskContext.get().partitionId() << 32
    nothing = np.zeros(0, np.int64)

    def align(text: str | None) -> tuple[int, int, str, np.ndarray]:
        ids = [first.encode(f" {text}"), second.encode(text)] if text else []
        whole = f" {text}".encode()
        if not ids or any(b"".join(t.pieces[i].tolist()) != whole for t, i in zip((first, second), ids)):
            return 0, 0, "", nothing
        (a, b), ends = ids, [np.cumsum(size[i], dtype=np.int64) for size, i in zip(sizes, ids)]
        in_a, in_b = shared_ends(*ends)
        return len(a), len(b), _written(a, b, in_a, in_b, names), a[in_a] << 32 | b[in_b]

    def finish(rows: list) -> pa.RecordBatch:
        nonlocal block
        block += 1
        doc_ids, n_a, n_b, groups, links = zip(*rows)
        pairs, places, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        offsets = np.cumsum([0, *map(len, links)])
        once = pa.array([0, len(pairs)] + [len(pairs)] * (len(rows) - 1), pa.int32())  # on the block's first row
        return pa.RecordBatch.from_arrays([
            pa.array(doc_ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()),
            pa.array([block] * len(rows)),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(places.astype(np.int32))),
            pa.ListArray.from_arrays(once, pa.array(pairs)), pa.ListArray.from_arrays(once, pa.array(times))],
            names=[field.split()[0] for field in ALIGNED.split(", ")])

    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text.as_py()
            rows.append((doc_id.as_py(), *align(text)))
            held += len(text or "")
            if held > BLOCK_BYTES:
                yield finish(rows)
                rows, held = [], 0
        if rows:
            yield finish(rows)


def align(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Token groups of each text of docs(doc_id, text) under two tokenizers, given by their files' contents.

    groups holds the ids of both in order, `a1,a2|b1;a3|b2,b3`; n_a and n_b count them. The remaining columns
    are for `translations` and `support`: the text's block, its links as places in the block's list of id pairs
    and, on one row of each block, that list with counts. Write the result out before using those two.

    A null or empty text, and one that a tokenizer doesn't give back byte by byte, has no tokens. Repeated rows
    each give a row, other columns are not read, and an empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_align, byte_level=byte_level, pieces=pieces), ALIGNED)


def _block_pairs(aligned: DataFrame) -> DataFrame:
    return (aligned.filter("size(pairs) > 0")
            .select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p"))
            .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.times").alias("n")))


def translations(aligned: DataFrame) -> DataFrame:
    """(pair, a, b, n, best): how often tokens a and b end together in all texts, and whether no a does so
    more often with this b."""
    counts = _block_pairs(aligned).groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a"),
                           (F.col("pair") % (1 << 32)).cast("int").alias("b"), "n")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(highest, "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _look_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    order = np.argsort(pairs["place"].to_numpy())
    links = docs["links"].combine_chunks()
    places, ends = links.flatten().to_numpy(), np.cumsum([0, *links.value_lengths().to_pylist()])
    found = docs.drop_columns(INTERNAL).append_column("n_links", pa.array(np.diff(ends)))
    for column, name in (("best", "n_best"), ("n", "count_sum")):
        values = pairs[column].to_numpy()[order][places]
        sums = np.append(0, np.cumsum(values, dtype=np.int64))
        found = found.append_column(name, pa.array(np.diff(sums[ends])))
    return found


def support(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are in all texts: n_links, n_best and count_sum beside aligned's columns.

    n_best counts the links that are the most frequent for their second token; count_sum adds up all their counts.
    """
    known = _block_pairs(aligned).drop("n").join(translations(aligned), "pair").select(
        F.col("block").alias("pairs_of"), "place", "n", "best")
    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in aligned.schema if field.name not in INTERNAL]
    return aligned.groupBy("block").cogroup(known.groupBy("pairs_of")).applyInArrow(
        _look_up, ", ".join([*kept, "n_links long", "n_best long", "count_sum long"]))


def _content(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token groups under a byte-level and a piece tokenizer, digested, with their support."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align(documents(spark, folder), _content(f"{tokenizers}/byte_bpe_50k.json"),
                    _content(f"{tokenizers}/piece_bpe_32k.model"))
    written = f"{checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").write.parquet(written)
    return support(spark.read.parquet(written)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
