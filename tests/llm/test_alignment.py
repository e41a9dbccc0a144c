"""Token groups under two public tokenizers, against sets of shared ends."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["two  spaces and\tsigns!?", "déjà vu — 中文 😀 ok", "<|endoftext|> is <s> plain </s>", "a" * 300, "x ▁ y",
         "naïve\x00bytes\r\n", " ", "", None, "the cat sat on the mat, the cat", "the cat sat on the mat, the cat"]


@pytest.fixture(scope="module")
def tokenizers():
    return [alignment._content(f"{FOLDER}/{name}") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(first, second, text):
    ids = [t.encode(given).tolist() for t, given in ((first, f" {text}"), (second, text))] if text else [[], []]
    pieces = [[t.pieces[i] for i in tokens] for t, tokens in zip((first, second), ids)]
    if not text or any(b"".join(p) != f" {text}".encode() for p in pieces):
        return [], [], []
    ends = [list(np.cumsum(list(map(len, p)))) for p in pieces]
    shared = sorted(set(ends[0]) & set(ends[1]))
    return *ids, [(ends[0].index(end), ends[1].index(end)) for end in shared]


def test_groups_and_support_match_sets_of_ends(spark, scratch, tokenizers):
    rows = [(i, text, 5, "x", [1]) for i, text in enumerate(TEXTS)] + [(None, "no id", 0, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, pair string, links array<int>")
    alignment.align(docs, *tokenizers).write.parquet(f"{scratch}/aligned")
    aligned = spark.read.parquet(f"{scratch}/aligned")
    found = {r.doc_id: r for r in alignment.support(aligned).collect()}
    first, second = alignment.ByteLevel(tokenizers[0]), alignment.Pieces(tokenizers[1])
    wanted = {doc_id: expected(first, second, text) for doc_id, text, *_ in rows}
    counts = Counter((a[i], b[j]) for a, b, links in wanted.values() for i, j in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(rows)
    for doc_id, (a, b, links) in wanted.items():
        row, starts = found[doc_id], [(-1, -1), *links]
        groups = ["|".join(",".join(map(str, ids[start + 1:end + 1])) for ids, start, end in zip((a, b), before, at))
                  for before, at in zip(starts, links)]
        pairs = [(a[i], b[j]) for i, j in links]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(a), len(b), len(links), ";".join(groups))
        assert row.count_sum == sum(counts[p] for p in pairs)
        assert row.n_best == sum(counts[p] == most[p[1]] for p in pairs)
    assert found[4].n_a == 0 < found[5].n_a  # the second tokenizer writes U+2581 for a space
    table = {(r.a, r.b): r.n for r in alignment.translations(aligned).collect()}
    assert table == counts


def test_empty_table_has_no_groups(spark, scratch, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    alignment.align(docs, *tokenizers).write.parquet(f"{scratch}/none")
    assert alignment.support(spark.read.parquet(f"{scratch}/none")).collect() == []


def test_shared_ends_of_random_cuts():
    pick = random.Random(1)
    for _ in range(300):
        length = pick.randrange(1, 200)
        often = pick.choice([0.05, 0.5, 0.95])
        common = {i for i in range(1, length) if pick.random() < often} | {length}
        a, b = (np.array(sorted(common | {pick.randrange(1, length + 1) for _ in range(pick.randrange(4))}))
                for _ in range(2))
        in_a, in_b = alignment.shared_ends(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_both_byte_level_encoders_agree(tokenizers, monkeypatch):
    tokenizer = alignment.ByteLevel(tokenizers[0])
    texts = [t for t in TEXTS if t] + ["".join(map(chr, range(1, 0x3000))), " " * 5000 + "end"]
    fast = [tokenizer.encode(t).tolist() for t in texts]
    monkeypatch.setattr(alignment, "LONG_TEXT", 0)
    assert [tokenizer.encode(t).tolist() for t in texts] == fast
