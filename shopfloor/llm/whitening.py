"""Leading principal components of embeddings, scaled so that each has variance one.

Spark counts the distinct vectors, their sums and the sums of their products;
the covariance matrix, as large as the vectors are long, is taken apart on the
driver. An LDLᵀ factorization of the matrix less a shift has as many positive
pivots as the matrix has eigenvalues above the shift. Such counts slice the
spectrum until one eigenvalue is alone between two shifts, Rayleigh quotient
iteration closes in on it, and two more counts prove which number it has.

Entries become whole numbers, 256 to one. Products are summed around a whole
number near the mean, so floating-point sums stay exact and don't depend on
how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

STEPS = 256
SMALLEST = 1e-13  # of the largest eigenvalue; less variance than that is rounding


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than `shift`."""
    scale = np.abs(matrix).max() + abs(shift) or 1.0
    while True:
        rest, positive = matrix - shift * np.eye(len(matrix)), 0
        while len(rest):
            pivot = rest[0, 0]
            if abs(pivot) < 1e-12 * scale:
                break  # too small to divide by; a shift next to this one has other pivots
            positive += pivot > 0
            rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
        else:
            return int(positive)
        shift += 1e-13 * scale


def _refine(matrix: np.ndarray, value: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from `value`, at right angles to those found."""
    eye, vector = np.eye(len(matrix)), np.random.default_rng(7).standard_normal(len(matrix))
    scale = np.abs(matrix).max()
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * eye, vector)
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if turn:  # the first solve only turns the start towards the nearest eigenvectors
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) < 4e-16 * len(matrix) * scale:
                break
    return value, vector


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    At most `most`, and none that is zero but for rounding. Equal eigenvalues
    get vectors at right angles to each other.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0.0))  # no eigenvalue is larger
    counts = {top * (1 + 1e-9): 0, -top * 1e-9: len(matrix)}
    values, vectors = [], np.zeros((0, len(matrix)))
    while top and len(values) < min(most, len(matrix)):
        number = len(values) + 1
        while True:
            low = max(shift for shift, n in counts.items() if n >= number)
            high = min(shift for shift, n in counts.items() if n < number)
            middle = (low + high) / 2
            alone = counts[low] == number and counts[high] == number - 1
            if alone or high - low < 1e-13 * top:  # or several so close that any of their directions will do
                value, vector = _refine(matrix, middle, vectors)
                near = 1e-12 * top
                if high - low < near or (low < value < high and above(matrix, value + near) < number
                                         <= above(matrix, value - near)):
                    break
            counts[middle] = above(matrix, middle)
        if value < SMALLEST * (values or [value])[0] or value <= SMALLEST * top:
            break
        values, vectors = values + [value], np.vstack([vectors, vector])
    return np.array(values), vectors


def whole(vector: str | Column) -> Column:
    """The entries in steps of 1/256, rounded down; null for a vector that is null or has an entry which is null,
    infinite or not a number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(distinct: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of (1, x - centre) with itself."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.ones(len(batch)), _matrix(batch["x"]) - centre])
                total = total + x.T @ x
        sums = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "value"])

    size = len(centre) + 1
    sums = np.zeros(size * size)
    for cell, value in distinct.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    return sums.reshape(size, size)


@dataclass(frozen=True)
class Whitening:
    """Components learned from the distinct vectors of a table, in steps of 1/256."""

    n: int                  # distinct vectors
    sums: np.ndarray        # their sum in each dimension, whole numbers
    variance: float         # in all dimensions together
    values: np.ndarray      # variance along each component, falling
    vectors: np.ndarray     # unit components, one in each row
    identity_error: float   # how far the covariance of the whitened vectors is from the identity, at most

    def apply(self, x: Column) -> Column:
        """Struct of `whitened`, an entry for each component, and `deviation`, the squared distance of n * x from
        the sums (null if it exceeds a long); null unless x, made by `whole`, is as long as the sums."""
        n, sums = self.n, self.sums
        mean, scaled = sums / max(n, 1), self.vectors / np.sqrt(self.values)[:, None]

        @arrow_udf("whitened array<double>, deviation long")
        def project(column: pa.Array) -> pa.Array:
            x = _matrix(column) if len(column) else np.zeros((0, len(sums)), np.int64)
            away = x - mean
            fits = ((n * away) ** 2).sum(1) < 2.0 ** 62
            squares = ((n * np.where(fits[:, None], x, 0) - sums) ** 2).sum(1)
            flat = pa.array((away @ scaled.T).ravel())
            offsets = pa.array(np.arange(len(x) + 1) * len(scaled), pa.int32())
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, flat), pa.array(squares, mask=~fits)], names=["whitened", "deviation"])

        zero = F.array(*[F.lit(0).cast("long")] * len(sums))  # stands in where there is nothing to project
        fitting = F.coalesce(F.size(x) == len(sums), F.lit(False))
        return F.when(fitting, project(F.when(fitting, x).otherwise(zero)))


def fit(vectors: DataFrame, components: int = 4) -> Whitening:
    """Learn the leading components of vectors(x), made by `whole`. Each distinct vector counts once.

    Vectors of another length than most are left out, as are null ones. A
    table without usable vectors, or with only one distinct vector, has no
    components.
    """
    lengths = (vectors.select(F.size("x").alias("size"), F.posexplode("x").alias("place", "entry"))
               .groupBy("size", "place").agg(F.count("*").alias("rows"), F.avg("entry").alias("mean")).collect())
    if not lengths:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)), 0.0)
    _, size = max((row.rows, row.size) for row in lengths)
    centre = np.array([round(row.mean) for row in sorted(lengths, key=lambda r: r.place) if row.size == size])
    moments = _moments(vectors.filter(F.size("x") == size).select("x").distinct(), centre)
    n, offsets = int(moments[0, 0]), [int(s) for s in moments[0, 1:]]
    products = moments[1:, 1:]
    covariance = np.array([[float(Fraction(int(products[i, j]), n) - Fraction(offsets[i] * offsets[j], n * n))
                            for j in range(size)] for i in range(size)])
    values, axes = leading(covariance, components)
    scaled = axes / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, n * centre + np.array(offsets), float(np.trace(covariance)), values, axes, float(error))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each usable embedding and each of the four leading components."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole("embedding").alias("x"))
    model = fit(vectors)
    shares = F.array(*[F.lit(float(v / model.variance)) for v in model.values]).cast("array<double>")
    return (vectors.select("vec_id", model.apply(F.col("x")).alias("found"))
            .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
