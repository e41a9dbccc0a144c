"""Texts handed to Python workers: Arrow string columns as UTF-8 byte strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column as UTF-8; null is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def per_text(function: Callable[[bytes], tuple], returns: str) -> Callable:
    """A Spark function that applies `function` to each text and returns its struct fields."""
    names = [field.split()[0] for field in returns.split(", ")]

    @arrow_udf(returns)
    def apply(column: pa.Array) -> pa.Array:
        rows = [function(text) for text in utf8(column)]
        return pa.StructArray.from_arrays(
            [pa.array(values) for values in zip(*rows)] if rows else [pa.nulls(0)] * len(names),
            names=names)

    return apply
