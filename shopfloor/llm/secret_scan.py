"""Secrets in every version of every document, scanning each distinct content once.

Contents are addressed by their SHA-256. A ledger holds the findings for each
pair of content and rule version that has been scanned, so a later run scans
only pairs it has not seen: new contents under the current rules, or all of
them after the rules change. Findings are joined back to every row that has
the content. All of it is built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.texts import documents


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# For access keys and hex strings the least length is part of the pattern. Their matches are
# whole runs of one character class, so this finds the same ones as filtering afterwards.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("login_url", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
]
RULE_VERSION = 1


def _places(text: Column, rule: Rule, order: int) -> Column:
    """For each match: the characters before it since the last one, its own, and whether it counts."""
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    counts = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
                         lambda m: F.length(m) >= rule.least)
    places = F.transform(F.arrays_zip(matches.alias("size"), between.alias("gap"), counts.alias("counts")),
                         lambda x: F.struct(F.lit(order).alias("rule"), x["gap"].alias("gap"),
                                            x["size"].alias("size"), x["counts"].alias("counts")))
    return F.when(text.rlike(rule.pattern), F.filter(places, lambda x: x["size"].isNotNull()))


def scan(contents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(blob, findings) for contents(blob, text), one row each.

    `findings` lists (start, rule, end) in order, counting characters, the end
    exclusive; it is empty where nothing is found.
    """
    found = contents.select("blob", F.array_compact(F.array(
        *[_places(F.col("text"), rule, i) for i, rule in enumerate(rules)])).alias("places"))
    # Positions are running sums over a text's matches.
    each = (found.filter("size(places) > 0").select("blob", F.explode("places").alias("places"))
            .select("blob", F.posexplode("places").alias("i", "x")).select("blob", "i", "x.*"))
    so_far = Window.partitionBy("blob", "rule").orderBy("i")
    spans = (each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).filter("counts")
             .groupBy("blob").agg(F.array_sort(F.collect_list(
                 F.struct((F.col("end") - F.col("size")).alias("start"), "rule", "end"))).alias("findings")))
    nothing = F.array().cast("array<struct<start: bigint, rule: int, end: bigint>>")
    return (found.select("blob").join(spans, "blob", "left")
            .select("blob", F.coalesce("findings", nothing).alias("findings")))


def address(text: str | Column = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"), 256)


def extend_ledger(history: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] = RULES,
                  version: int = RULE_VERSION) -> DataFrame:
    """New ledger rows (blob, version, findings) for the contents of history(text, ...) that the
    ledger lacks under this rule version. Append them to the ledger."""
    contents = history.select(address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        contents = contents.join(ledger.filter(F.col("version") == version), "blob", "left_anti")
    return (scan(contents.dropDuplicates(["blob"]), rules)
            .select("blob", F.lit(version).alias("version"), "findings"))


def findings(history: DataFrame, ledger: DataFrame, version: int = RULE_VERSION) -> DataFrame:
    """(doc_id, findings) for every row of history(doc_id, text), from the ledger.

    A null text has the content of an empty one. Repeated rows each give a
    row, other columns are not read, and an empty table gives no rows.
    Contents that the ledger lacks have null findings.
    """
    known = ledger.filter(F.col("version") == version).select("blob", "findings")
    return history.select("doc_id", address().alias("blob")).join(known, "blob", "left").select(
        "doc_id", "findings")


def listed(spans: Column, rules: list[Rule]) -> Column:
    """Findings as kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["rule"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    docs = documents(spark, folder)
    found = findings(docs, extend_ledger(docs))
    count = lambda i: F.size(F.filter("findings", lambda x: x["rule"] == i)).cast("long")
    base = F.filter("findings", lambda x: x["rule"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(base, RULES).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("findings"), RULES).alias("spans"))
