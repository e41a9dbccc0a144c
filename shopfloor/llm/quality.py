"""Quality rules evaluated once, kept as a ledger of failure bits and measurements.

Measuring a text is the expensive part. `ledger` does it once for every rule
and stores the measurements with one bit per failed rule. A policy is a named
set of rules, so applying another policy, or asking what each rule of a policy
contributes (`ablation`), is bit arithmetic on the ledger and reads no text.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.texts import documents, per_text

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Each rule fails a text when its condition on the measurements holds. Its place is its bit;
# new rules go to the end.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 3 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 12 * m["n_words"],
}

POLICIES = {
    "length-and-repetition": ["few_words", "repeated_words"],
    "prose": list(RULES),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()),
            len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines), len(lines) - len(set(lines)), _repeated_words(words))


def measure(text: str | Column) -> Column:
    return per_text(measure_text, ", ".join(f"{name} long" for name in MEASURES))(text)


def failures(measures: Column) -> Column:
    """One bit for each rule that the measurements fail."""
    bits = F.lit(0).cast("long")
    for place, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(measures), F.lit(1 << place)).otherwise(0).cast("long"))
    return bits


def mask(policy: str) -> int:
    rules = list(RULES)
    return sum(1 << rules.index(name) for name in POLICIES[policy])


def passes(fail_bits: Column, policy: str) -> Column:
    return fail_bits.bitwiseAND(F.lit(mask(policy))) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, the measurements, fail_bits), one row for each document.

    A null or empty text has no words. Repeated rows are measured each on
    their own, other columns are not read, and an empty table gives no rows.
    """
    return (docs.select("doc_id", measure("text").alias("m"))
            .select("doc_id", "m.*", failures(F.col("m")).alias("fail_bits")))


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only_failed): the documents each rule of a policy rejects, and those
    that would be kept without it. The ledger is first reduced to its distinct bit patterns."""
    patterns = (entries.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask(policy))).alias("bits"))
                .agg(F.count("*").alias("n")))
    one = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask_of).cast("long").alias("bit"))
                    for name, mask_of in ((r, 1 << list(RULES).index(r)) for r in POLICIES[policy])])
    return (patterns.select("bits", "n", F.inline(one))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))
                       .otherwise(0)).alias("only_failed")))


def keep(docs: DataFrame, policy: str = "prose") -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    return docs.filter(passes(failures(measure("text")), policy))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document under the prose policy."""
    return ledger(documents(spark, folder)).select(
        "doc_id", *MEASURES, "fail_bits",
        (~passes(F.col("fail_bits"), "length-and-repetition")).alias("base_failed"),
        passes(F.col("fail_bits"), "prose").alias("kept"))
