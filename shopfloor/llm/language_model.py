"""Score texts with a log-bilinear language model.

A word's probability is that of its class after the two classes before it,
times the word's share of its class. The classes follow from how a word ends,
which tells languages and word forms apart. The log-bilinear network predicts
the class: the vectors of the two classes before are transformed, added and
compared with the vector of each candidate. It is fitted by noise-contrastive
estimation to the class triples counted over the whole corpus, with the noise
averaged exactly instead of drawn. A matrix product over all pairs of classes,
normalised, then gives every class probability that scoring can need.

Word counts cover the whole corpus too. Workers hold those of the most
frequent words; all others are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.texts import documents, per_text, utf8
from shopfloor.plans.session import checkpoint_dir

CLASSES = 64
DIMENSIONS = 24
NOISE = 10
STEPS = 600
FREQUENT_WORDS = 100_000
TOKENS_AT_ONCE = 500_000
#: The token after the last word. No word is a line break, and no word has class 0.
END = xxh64_intdigest(b"\n")


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the class of each word, A-Z in lower case, and of the end."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    letters = np.frombuffer(b"  " + b" ".join(words), np.uint8).astype(np.int64)
    last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # letters start 2 later
    classes = 1 + (letters[last] * 31 + letters[last - 1] * 7) % (CLASSES - 1) if words else last
    return np.append(hashes, np.uint64(END)).view(np.int64), np.append(classes, 0)


def triples(classes: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it, as one number. A text starts after two ends."""
    before = np.concatenate([[0, 0], classes])
    return (before[:-2] * CLASSES + before[1:-1]) * CLASSES + classes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list) -> pa.RecordBatch:
        hashes, classes, seen = (np.concatenate(x) for x in zip(*parts))
        words, first, times = np.unique(hashes, return_index=True, return_counts=True)
        grams, often = np.unique(seen, return_counts=True)
        return pa.RecordBatch.from_pydict({
            "item": np.concatenate([words, grams]),
            "class": np.concatenate([classes[first], np.full(len(grams), -1)]),
            "n": np.concatenate([times, often])})

    parts, size = [], 0
    for batch in batches:
        for text in utf8(batch.column(0)):
            hashes, classes = tokens(text)
            parts.append((hashes, classes, triples(classes)))
            size += len(hashes)
            if size >= TOKENS_AT_ONCE:
                yield counted(parts)
                parts, size = [], 0
    if parts:
        yield counted(parts)


def fit(counts: np.ndarray, steps: int = STEPS, seed: int = 7) -> np.ndarray:
    """log10 p(class | the two before), from counts of the same shape."""
    size = len(counts)
    seen = counts.reshape(-1, size) / max(counts.sum(), 1)
    noise = (counts.sum((0, 1)) + 1) / (counts.sum() + size)
    contexts = seen.sum(1, keepdims=True)
    rng = np.random.default_rng(seed)
    shapes = [(size, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (size, DIMENSIONS)]
    p = [rng.normal(0, 0.3, shape) for shape in shapes] + [np.log(noise)]
    mean, square = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]

    def outputs():
        inputs, far, near, targets, bias = p
        hidden = ((inputs @ far)[:, None] + (inputs @ near)[None]).reshape(-1, DIMENSIONS)
        return hidden, hidden @ targets.T + bias

    for step in range(1, steps + 1):
        inputs, far, near, targets, _ = p
        hidden, scores = outputs()
        # How likely each class is data and not one of NOISE draws from the noise.
        real = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - scores, -50, 50)))
        slope = seen * (1 - real) - NOISE * contexts * noise * real
        back = (slope @ targets).reshape(size, size, DIMENSIONS)
        by_far, by_near = back.sum(1), back.sum(0)
        slopes = [by_far @ far.T + by_near @ near.T, inputs.T @ by_far, inputs.T @ by_near,
                  slope.T @ hidden, slope.sum(0)]
        for x, g, m, v in zip(p, slopes, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    scores = outputs()[1]
    scores -= scores.max(1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(1, keepdims=True))) / math.log(10)).ravel()


def _scorer(log_class: np.ndarray, log_mass: np.ndarray, words: np.ndarray, counts: np.ndarray):
    """A Spark function: what a text's frequent words and its classes add to its scores."""
    order = np.argsort(words)
    words, logs = words[order], np.log10(counts[order] + 1.0)

    def score(text: bytes) -> tuple:
        hashes, classes = tokens(text)
        by_class = float((log_class[triples(classes)] - log_mass[classes]).sum())
        if not len(words):
            return len(hashes), 0, 0.0, by_class, hashes.tolist()
        place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        known = words[place] == hashes
        return len(hashes), int(known.sum()), float(logs[place[known]].sum()), by_class, hashes[~known].tolist()

    return per_text(score, "n_tokens long, n_known long, log_counts double, by_class double, rare array<long>")


def _frequent(words: DataFrame, most: int) -> DataFrame:
    """(item, n) of the most frequent words, `most` at most, found by how many words there are at each level."""
    level = F.floor(8 * F.log2("n"))
    least, kept = None, 0
    for height, kinds in sorted(words.groupBy(level).count().collect(), reverse=True):
        if (kept := kept + kinds) > most:
            break
        least = height
    return words.filter(F.lit(False) if least is None else level >= least).select("item", "n")


def score(docs: DataFrame, corpus: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for docs(doc_id, text).

    The model is learned from all of corpus(text). Scores are log10
    probabilities of the whole text with its end: base_score from smoothed
    word counts alone, score from the model. A null or empty text is just the
    end. Repeated rows each give a row; an empty corpus knows no word, and
    empty docs give no rows. Words are told apart by 64-bit hashes.
    """
    checkpoint_dir(docs.sparkSession)
    counts = (corpus.select("text").mapInArrow(_count, "item long, class long, n long")
              .groupBy("item", "class").agg(F.sum("n").alias("n")).checkpoint())
    words = counts.filter("class >= 0")
    seen = np.zeros(CLASSES ** 3)
    for item, n in counts.filter("class < 0").select("item", "n").collect():  # at most CLASSES ** 3 rows
        seen[item] = n
    mass, total, distinct = np.ones(CLASSES), 0, 0  # each class keeps a place for an unknown word
    for name, n, kinds in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        mass[name] += n + kinds
        total, distinct = total + n, distinct + kinds
    often = _frequent(words, frequent_words).toPandas()
    scorer = _scorer(fit(seen.reshape((CLASSES,) * 3)), np.log10(mass),
                     often["item"].to_numpy(np.int64), often["n"].to_numpy(np.int64))
    parts = (docs.select("doc_id", scorer("text").alias("s")).select("doc_id", "s.*")
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (parts.select("row", F.explode("rare").alias("item")).join(words.select("item", "n"), "item")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    log_counts = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (log_counts + F.col("by_class")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model learned from six sevenths of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
