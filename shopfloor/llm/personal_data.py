"""Personal data in texts: fixed patterns, and a conditional random field for other spellings.

Patterns find e-mail and IP addresses, card and international phone numbers
that are written by the book. A linear-chain conditional random field over
word shapes, trained from a small labelled table, adds what they miss, such as
local phone numbers or addresses spelled out. It reads the words around every
digit, @ sign and spelled-out dot, and finds the best labels of many such stretches at once by
the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopfloor.llm.texts import documents, utf8

KINDS = ["email", "ip", "card", "phone"]

# Labelled lines, all made up: each marked stretch is <kind:text>.
LABELLED = """
write to <email:anna . moss at example dot com> for details
mail <email:j.hart (at) example (dot) org> today
reach us at <email:sales [at] example [dot] net> or by post
contact <email:info AT example DOT com> with questions
her address is <email:tom_k @ example.com> she said
his mail was <email:li.wei@ example.org> back then
send it to <email:office at mail7 dot example dot com> please
call <phone:555-0142-337> after six
phone <phone:(020) 5550 1234> or visit
tel <phone:020 5550 1987> and ask
ring me on <phone:07700 900123> tonight
fax <phone:030-5550-7731> works too
the number is <phone:(555) 010-4477> she wrote
tel. <phone:555.010.8890> in the office
call <phone:0044 20 5550 1234> from abroad
mobile <phone:0171 5550199> only
the server <ip:10 . 0 . 12 . 7> was down
host <ip:192[.]0[.]2[.]44> is blocked
from <ip:198 . 51 . 100 . 23> at noon
ping <ip:203[.]0[.]113[.]9> first
card <card:4000 / 1234 / 5678 / 9017> expires soon
paid with <card:4000.1234.5678.9017> yesterday
visa <card:5100_2222_3333_4448> was declined
card number <card:4111 / 2222 / 3333 / 4440> on file
version 3.2.1 came out in 2021
licensed under the license , version 2.0
see page 114 and section 4.2 of the report
in 1998 there were 1,250,000 people in 14 towns
the meeting is on 12.05.2023 at 10:30 in room 204
order 48151623 was shipped on 2024-03-17
it costs 1,299.00 or 15% less than in 2019
chapter 7 has 23 pages and 5 figures
token = "0a4f3c9d1e7b5a60f2" was in the log
the file d41d8cd98f00b204 has 12 rows
he scored 24 points in 31 minutes , 8 more than before
isbn 978 3 16 148410 0 second edition
the ratio is 3.14159265 to 1
between 10 and 20 of the 300 rows failed
see you at 7 at the old station
follow @ the top of the list
build 20230417.1182 of release 11.4.0.2
coordinates 52.5200 , 13.4050 in degrees
a total of 1 000 000 in 2020 and 2 500 000 in 2022
"""

LABELS = ["none", *KINDS]
FEATURES = 4096
REACH = 6
_PIECE = re.compile(r"[^\W_]+|[^\w\s]|_")
_TELLING = {"at", "dot", "call", "phone", "tel", "fax", "mobile", "ring", "mail", "email", "write", "card",
            "visa", "paid", "host", "server", "ip", "version", "page", "order", "isbn", "token", "com", "org", "net"}


def shape(piece: str) -> str:
    """A piece's form: digits by their number, letters by length unless the word is telling."""
    if piece.isdecimal():
        return "9" * min(len(piece), 8)
    if any(c.isdecimal() for c in piece):
        return "a9" if len(piece) < 12 else "a9a9"
    if piece[0].isalpha():
        word = piece.lower()
        return word if word in _TELLING else "a" if len(piece) < 3 else "aaa"
    return piece


def _feature(name: str) -> int:
    return crc32(name.encode()) % FEATURES


def features(pieces: list[str], gaps: list[bool]) -> list[list[int]]:
    """Numbers of each piece's features: shapes around it, in pairs, and whether spaces part them."""
    s = ["", "", *[("_" if gap else "") + shape(p) for p, gap in zip(pieces, gaps)], "", ""]
    return [[_feature(f) for f in (
        f"0{s[i]}", f"-{s[i - 1]}", f"+{s[i + 1]}", f"--{s[i - 2]}", f"++{s[i + 2]}",
        f"-0{s[i - 1]}|{s[i]}", f"0+{s[i]}|{s[i + 1]}", f"-0+{s[i - 1]}|{s[i]}|{s[i + 1]}")]
        for i in range(2, len(s) - 2)]


def _padded(rows: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), length.max(), 8), np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out, length


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """A linear-chain conditional random field."""

    def __init__(self, rows: list[list[list[int]]], labels: list[list[int]], steps: int = 150):
        x, length = _padded(rows)
        n, most, k = len(rows), x.shape[1], len(LABELS)
        live = np.arange(most) < length[:, None]
        truth = np.zeros((n, most, k))
        for i, r in enumerate(labels):
            truth[i, np.arange(len(r)), r] = 1
        self.weights, self.moves = np.zeros((FEATURES, k)), np.zeros((k, k))
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        steps_of = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            score = self.weights[x].sum(2)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, most):
                step = score[:, t] + _sum_exp(ahead[:, t - 1, :, None] + self.moves, 1)
                ahead[:, t] = np.where(live[:, t, None], step, ahead[:, t - 1])
            for t in range(most - 2, -1, -1):
                step = _sum_exp(self.moves + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
                back[:, t] = np.where(live[:, t + 1, None], step, 0)
            total = _sum_exp(ahead[:, -1], 1)[:, None, None]
            single = np.exp(np.minimum(ahead + back - total, 0)) * live[..., None]
            double = np.exp(np.minimum(ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None]
                                       - total[..., None], 0)) * live[:, 1:, None, None]
            slope = np.zeros_like(self.weights)
            np.add.at(slope, x, (truth - single)[:, :, None])
            for value, g, past in ((self.weights, slope - 0.05 * self.weights, steps_of[0]),
                                   (self.moves, pairs - double.sum((0, 1)) - 0.05 * self.moves, steps_of[1])):
                past += g * g
                value += 0.3 * g / (np.sqrt(past) + 1e-6)

    def label(self, rows: list[list[list[int]]]) -> list[np.ndarray]:
        """The most likely labels of each row, found for all rows together."""
        x, length = _padded(rows)
        best = self.weights[x].sum(2)
        came = np.zeros(best.shape, np.int8)
        for t in range(1, x.shape[1]):
            step = best[:, t - 1, :, None] + self.moves
            came[:, t] = step.argmax(1)
            best[:, t] += step.max(1)
        at = best[np.arange(len(rows)), length - 1].argmax(1)
        out = np.zeros(x.shape[:2], np.int8)
        for t in range(x.shape[1] - 1, -1, -1):
            ends = t < length
            out[ends, t] = at[ends]
            if t:
                at = np.where(ends, came[np.arange(len(rows)), t, at], at)
        return [labels[:n] for labels, n in zip(out, length)]


def trained(table: str = LABELLED) -> Tagger:
    rows, labels = [], []
    for line in table.strip().splitlines():
        pieces, gaps, marks = [], [], []
        for part in re.split(r"(<\w+:[^>]+>)", line):
            kind, text = re.fullmatch(r"<(\w+):(.+)>", part).groups() if part[:1] == "<" else ("none", part)
            for m in _PIECE.finditer(text):
                gaps.append(m.start() == 0 or text[m.start() - 1].isspace())
                pieces.append(m[0])
                marks.append(LABELS.index(kind))
        rows.append(features(pieces, gaps))
        labels.append(marks)
    return Tagger(rows, labels)


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what is written by the book, in order."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, free := m.end()))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _stretches(text: str) -> Iterable[list[re.Match]]:
    """Pieces of text within reach of a digit, @ or the word dot, in unbroken stretches."""
    row, last = [], None
    pieces = list(_PIECE.finditer(text))
    near = [i for i, m in enumerate(pieces)
            if m[0] in ("@", "dot", "DOT") or any("0" <= c <= "9" for c in m[0])]
    for i in near:
        for j in range(max(i - REACH, 0 if last is None else last + 1), min(i + REACH + 1, len(pieces))):
            if row and j > last + 1:
                yield row
                row = []
            row.append(pieces[j])
            last = j
    if row:
        yield row


def _plausible(kind: int, text: str) -> bool:
    digits = len(_digits(text))
    return (bool(re.search(r"@|\b(at|AT)\b.+\b(dot|DOT)\b", text)), len(re.findall("[0-9]+", text)) == 4 and digits <= 12,
            13 <= digits <= 19, 9 <= digits <= 15)[kind]


def spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text, the spans found by patterns and those the tagger adds."""
    out, rows, where = [], [], []
    for i, text in enumerate(texts):
        some = any(c in text for c in "0123456789@") or " dot " in text or " DOT " in text
        out.append((patterns(text) if some else [], []))
        for row in _stretches(text) if some else ():
            rows.append(features([m[0] for m in row],
                                 [m.start() == 0 or text[m.start() - 1].isspace() for m in row]))
            where.append((i, row))
    for begin in range(0, len(rows), 512):
        order = sorted(range(len(rows))[begin:begin + 512], key=lambda r: len(rows[r]))
        for part in (order[:256], order[256:480], order[480:]):
            for r, labels in zip(part, tagger.label([rows[r] for r in part]) if part else ()):
                i, pieces = where[r]
                edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
                for a, b in zip(edges, edges[1:]):
                    kind, start, end = int(labels[a]) - 1, pieces[a].start(), pieces[b - 1].end()
                    if (kind >= 0 and _plausible(kind, texts[i][start:end])
                            and all(end <= s or e <= start for s, _, e in out[i][0])):
                        out[i][1].append((start, kind, end))
    return out


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def find(text: str | Column = "text", table: str = LABELLED) -> Column:
    """A column (base, spans): what the patterns find, and that with what the tagger adds.

    Both list kind:start:end by start, then kind, counting characters, the
    end exclusive. They are empty for null texts and texts without findings.
    """
    tagger = trained(table)

    @arrow_udf("base string, spans string")
    def apply(column: pa.Array) -> pa.Array:
        rows, waiting, size = [], [], 0
        for text in utf8(column):
            waiting.append(text.decode())
            size += len(text)
            if size > 4 << 20:
                rows += spans(waiting, tagger)
                waiting, size = [], 0
        rows += spans(waiting, tagger) if waiting else []
        return pa.StructArray.from_arrays(
            [pa.array([_listed(base) for base, _ in rows], pa.string()),
             pa.array([_listed(sorted(base + more)) for base, more in rows], pa.string())], ["base", "spans"])

    return apply(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind for what the patterns find."""
    found = documents(spark, folder).select("doc_id", find().alias("f"))
    return found.select(
        "doc_id", *[F.regexp_count("f.base", F.lit(kind + ":")).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.col("f.base").cast("binary"), 256).alias("base_sha256"), "f.spans")
