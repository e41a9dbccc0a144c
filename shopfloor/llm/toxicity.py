"""Toxicity from a learned lexicon, matched through spelling mistakes and read in context.

The lexicon consists of words and word beginnings that mark toxic documents in
a labelled sample. It is kept as a trie. Intersecting the trie with Levenshtein
automata gives one automaton that accepts every term and every word one edit
away from a term, so a word is decided in one walk that usually ends after a
few letters. A match inside quotation marks counts half. A logistic regression
on the matches, fitted to the same sample, gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopfloor.llm.texts import documents, per_text, utf8

#: Labelled rows that the lexicon and the regression are fitted to, at most about.
SAMPLE_ROWS = 10_000
TERMS = 400
STEM_LETTERS = range(3, 8)
#: Words of a document on either side that are searched for quotation marks.
CONTEXT = 8
#: Stretches without a match that a task remembers, and their longest length.
REMEMBERED, REMEMBERED_LETTERS = 1 << 18, 40
QUOTES = "\"“”„«»"

_WORD = re.compile(r"[^\W_]+")


class Lexicon:
    """Terms to match: words, or beginnings of words written with a final `*`.

    Words of at least five letters also match with one letter added, left
    out or replaced, unless listed in `exact`.
    """

    def __init__(self, terms: Sequence[str], exact: Sequence[str] = ()):
        self.next, self.ends, self.stem = [{}], [0], [False]
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append(0)
                    self.stem.append(False)
                node = self.next[node][letter]
            self.stem[node] |= term.endswith("*")
            # 1: matches as it is; 2: also with an edit.
            self.ends[node] = max(self.ends[node], 2 if len(term) >= 5 and term[-1] != "*"
                                  and term not in exact else 1)
        # States 0 and 1 are final: no term can follow, and a beginning has matched.
        self.places: list[frozenset] = [frozenset(), frozenset()]
        self.moves: list[dict[str, int]] = [{}, {}]
        self.verdicts = [0, 1]
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.start = self._number(self._closed({(0, 0)}))

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """Places in the trie with the edits so far, and those reached by skipping a letter of a term."""
        skipped = {(child, 1) for node, edits in places if not edits for child in self.next[node].values()}
        return frozenset(places | {p for p in skipped if (p[0], 0) not in places})

    def _number(self, places: frozenset) -> int:
        """The number of the state that stands for these places."""
        if places not in self.numbers:
            if any(not edits and self.stem[node] for node, edits in places):
                self.numbers[places] = 1
            else:
                self.numbers[places] = len(self.places)
                self.places.append(places)
                self.moves.append({})
                written = any(not edits and self.ends[node] for node, edits in places)
                edited = any(edits and self.ends[node] == 2 for node, edits in places)
                self.verdicts.append(1 if written else 2 if edited else 0)
        return self.numbers[places]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.places[state]:
            if letter in self.next[node]:
                after.add((self.next[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.next[node].values())
        self.moves[state][letter] = self._number(self._closed(after))
        return self.moves[state][letter]

    def match(self, word: str) -> int:
        """0 for no term, 1 for a term as it is written, 2 for one with an edit."""
        state = self.start
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state < 2:
                break
        return self.verdicts[state]


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open before the word and close after it, a few words away at most."""
    before = " ".join(text[max(0, start - 12 * CONTEXT):start].split()[-CONTEXT:])
    after = " ".join(text[end:end + 12 * CONTEXT].split()[:CONTEXT])
    return (sum(before.count(q) for q in QUOTES) % 2 == 1) and any(q in after for q in QUOTES)


def matches(lexicon: Lexicon):
    """A Spark function: a text's matches as (written, misspelt), each with its weight in context."""
    clean: set[str] = set()

    def any_match(lower: str) -> bool:
        """Whether any word matches; stretches between spaces that hold no match are remembered."""
        for stretch in set(lower.split()) - clean:
            if any(map(lexicon.match, _WORD.findall(stretch))):
                return True
            if len(stretch) <= REMEMBERED_LETTERS:
                if len(clean) >= REMEMBERED:
                    clean.clear()
                clean.add(stretch)
        return False

    def weigh(text: bytes) -> tuple[float, float]:
        lower = text.decode().lower()
        kinds = [0.0, 0.0]
        if any_match(lower):
            for word in _WORD.finditer(lower):
                if kind := lexicon.match(word[0]):
                    kinds[kind - 1] += 0.5 if _quoted(lower, *word.span()) else 1.0
        return tuple(kinds)

    return per_text(weigh, "written double, misspelt double")


def _terms(column: pa.Array) -> pa.Array:
    rows = []
    for text in utf8(column):
        words = set(_WORD.findall(text.decode().lower()))
        rows.append([*words, *{w[:n] + "*" for w in words for n in STEM_LETTERS if n < len(w)}])
    return pa.array(rows, pa.list_(pa.string()))


def _narrowed(found: dict[str, int]) -> list[str]:
    """Without beginnings that owe most of their documents to one longer term, and without the
    terms that a remaining beginning covers."""
    within = lambda t: [t[:n] + "*" for n in STEM_LETTERS if n < len(t.rstrip("*"))]
    longest = dict.fromkeys(found, 0)
    for term, times in found.items():
        for stem in within(term):
            if stem in found:
                longest[stem] = max(longest[stem], times)
    kept = {t for t, times in found.items() if longest[t] < 0.7 * times}
    return sorted(t for t in kept if not any(stem in kept for stem in within(t)))


def learn_lexicon(sample: DataFrame, most: int = TERMS) -> Lexicon:
    """The terms that mark toxic texts of sample(text, toxic) beyond chance."""
    toxic, rows = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == rows:
        return Lexicon([])
    share = toxic / rows
    counts = (sample.select("toxic", F.explode(arrow_udf(_terms, "array<string>")("text")).alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("k"), F.count("*").alias("n")))
    gain = (F.col("k") * F.log(F.col("k") / F.col("n") / share)
            + F.when(F.col("n") > F.col("k"), (F.col("n") - F.col("k"))
                     * F.log((1 - F.col("k") / F.col("n")) / (1 - share))).otherwise(0))
    # The bound leaves about one chance term in a million tried.
    marks = (counts.filter(F.col("k") >= 0.8 * F.col("n")).withColumn("gain", gain).filter("gain > 14")
             .orderBy(F.desc("gain"), "term").limit(most))
    terms = _narrowed({row.term: row.k for row in marks.collect()})
    lexicon = Lexicon(terms)
    # A term that clean documents resemble by chance must match as it is written.
    near = arrow_udf(lambda words: pa.array([lexicon.match(w.as_py()) == 2 for w in words]), "boolean")
    clean = counts.filter("k = 0 and term not like '%*'").filter(near("term")).select("term").limit(10_000)
    alike = {row.term for row in clean.collect()}
    return Lexicon(terms, [t for t in terms if any(Lexicon([t]).match(w) for w in alike)])


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty on the weights."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


class Classifier:
    """A lexicon and the weights of its matches."""

    def __init__(self, sample: DataFrame):
        self.lexicon = learn_lexicon(sample)
        found = sample.select("toxic", matches(self.lexicon)("text").alias("m")).select(
            "toxic", F.log1p("m.written"), F.log1p("m.misspelt"))
        rows = np.array(found.collect(), float).reshape(-1, 3)
        self.weights = _fit(rows[:, 1:], rows[:, 0]).tolist() if len(rows) else [0.0, 0.0, 0.0]

    def score(self, text: str | Column = "text") -> Column:
        """The probability that a text is toxic. Null and empty texts have no match."""
        found = matches(self.lexicon)(text)
        base, written, misspelt = map(F.lit, self.weights)
        return 1 / (1 + F.exp(-(base + written * F.log1p(found["written"])
                                + misspelt * F.log1p(found["misspelt"]))))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) of about `most` labelled documents, chosen by a hash of doc_id.

    Labels or ids that are null don't take part, and repeated texts count once.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    part = int(min(1.0, most / max(labels.count(), 1)) * 1_000_000)
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part).dropDuplicates(["doc_id"])
    # Broadcast: the sample size bounds the rows.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .dropDuplicates(["text"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    classifier = Classifier(labelled_sample(docs, labels).persist())
    return docs.select("doc_id", held_out.alias("held_out"), classifier.score().alias("score")).select(
        "*", (F.col("score") >= 0.7).cast("int").alias("predicted"))
