"""Fingerprints of whole texts that stay alike when part of a text changes.

Where a rolling hash of the last bytes ends in enough zero bits, a piece of
the text ends. Boundaries thus depend on the text around them only, and an
edit disturbs no piece but its own. The signature writes a few characters for
each piece. Every further zero bit asked for halves the number of pieces; a
fingerprint takes the first level with at most PIECES of them, and the next
levels too, so that texts of different lengths can still be compared.

Likeness is the edit distance of two signatures of a common level, insertions
and deletions only, as the share of their pieces that match in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType
from xxhash import xxh64_intdigest

from shopfloor.llm.texts import per_text

WINDOW = 6    # bytes that decide whether a piece ends
PIECES = 64   # at most, in the finer signature
SYMBOL = 3    # hexadecimal digits for each piece
LEVELS = 4    # signatures in a fingerprint
LOWEST = 2    # level; pieces of two bytes or so would match by chance


def _zero_bits(text: bytes) -> np.ndarray:
    """The trailing zero bits of the rolling hash at each byte."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    rolling = data * np.uint32(0x9E3779B1)
    for back in range(1, min(WINDOW, len(data))):
        rolling[back:] += data[:-back] * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)  # sums of few products are uneven in their low bits
    rolling *= np.uint32(0x85EBCA6B)
    rolling ^= rolling >> np.uint32(13)
    lowest = rolling & (~rolling + np.uint32(1))
    return np.where(lowest, np.frexp(lowest.astype(np.float64))[1] - 1, 32)


def _signature(text: bytes, ends: np.ndarray) -> str:
    cuts = [0, *ends.tolist(), len(text)]
    return "".join(f"{xxh64_intdigest(text[a:b]) >> (64 - 4 * SYMBOL):0{SYMBOL}x}" for a, b in zip(cuts, cuts[1:]) if a < b)


def fingerprint_of(text: bytes) -> tuple[str]:
    if not text:
        return ("0" + ":" * LEVELS,)
    zeros = _zero_bits(text)
    enders = np.flatnonzero(zeros)
    zeros = zeros[enders]
    at_least = np.cumsum(np.bincount(zeros, minlength=34)[::-1])[::-1]
    level = int(np.argmax(at_least[LOWEST:] < PIECES)) + LOWEST  # no byte reaches level 33
    return (":".join([str(level), *(_signature(text, enders[zeros >= up] + 1) for up in range(level, level + LEVELS))]),)


def fingerprint(text: str | Column) -> Column:
    """The first level and the signatures from there on, joined by colons. A null text counts as empty."""
    return per_text(fingerprint_of, "value string")(text)["value"]


def matching(a: str, b: str) -> float:
    """The share of the pieces of two signatures that match in order."""
    a, b = ([s[i:i + SYMBOL] for i in range(0, len(s), SYMBOL)] for s in (a, b))
    if not a or not b:
        return float(a == b)
    places: dict[str, int] = {}
    for i, piece in enumerate(a):
        places[piece] = places.get(piece, 0) | 1 << i
    full = free = (1 << len(a)) - 1
    for piece in b:  # a bit for each piece of a; every bit that is cleared for good is one more match
        matched = free & places.get(piece, 0)
        free = (free + matched | free - matched) & full
    return 2 * (len(a) - free.bit_count()) / (len(a) + len(b))


def likeness_of(a: str, b: str) -> float:
    if a == b:
        return 1.0
    (level_a, *signs_a), (level_b, *signs_b) = a.split(":"), b.split(":")
    shared = max(int(level_a), int(level_b))
    place_a, place_b = shared - int(level_a), shared - int(level_b)
    return matching(signs_a[place_a], signs_b[place_b]) if max(place_a, place_b) < LEVELS else 0.0


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are at their finest common level: from 0 to 1, which equal ones always have.

    Null if either is null.
    """
    return pa.array([None if x is None or y is None else likeness_of(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())],
                    pa.float64())
