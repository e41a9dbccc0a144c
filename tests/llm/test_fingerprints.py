"""Piecewise fingerprints: equal texts, edited texts, unrelated texts and odd ones."""

import random

from pyspark.sql import functions as F

from shopfloor.llm.fingerprints import PIECES, SYMBOL, fingerprint, fingerprint_of, likeness, likeness_of, matching


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(n))


def test_edits_keep_most_pieces():
    for n in (20, 200, 5000):
        text = prose(n, n)
        half = text[:len(text) // 2]
        own, cut, grown, other = (fingerprint_of(t.encode())[0] for t in (
            text, half + prose(1, n)[:len(half)], "New start. " + text, prose(2, n)))
        assert likeness_of(own, own) == 1 and likeness_of(own, other) < 0.15
        assert 0.3 < likeness_of(own, cut) < 0.7 and likeness_of(own, grown) > 0.7


def test_signatures_stay_short_whatever_the_text():
    for text in (b"a", b"a" * 100_000, b"ab" * 5000, b"\0" * 999, prose(3, 50_000).encode(), bytes(range(256)) * 40):
        level, *signatures = fingerprint_of(text)[0].split(":")
        assert 2 <= int(level) <= 33 and all(0 < len(s) <= PIECES * SYMBOL for s in signatures)


def test_matching_is_the_longest_common_subsequence():
    pick = random.Random(4)
    for _ in range(200):
        a, b = ([pick.choice(["001", "002", "003", "abc"]) for _ in range(pick.randrange(1, 15))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert matching("".join(a), "".join(b)) == 2 * best[-1][-1] / (len(a) + len(b))


def test_columns_with_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, prose(5, 3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", fingerprint("text").alias("own")).collect()
    assert found[0].own == found[1].own != found[2].own == found[3].own
    pairs = spark.createDataFrame([(found[0].own, found[2].own), (found[4].own, found[4].own), (None, "0::::")],
                                  "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [0.0, 1.0, None]
    assert docs.limit(0).select(fingerprint(F.col("text"))).collect() == []
