"""Results of a stream's batches, in ordinary Parquet folders named by batch.

`folder/<table>/batch=N/attempt=<id>` holds what batch N wrote. Its rows count
once `folder/done/batch=N` exists, which is written last; what an interrupted
attempt left behind is never read. One stream, with its checkpoint, writes to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

KEYS = ["batch", "attempt"]


def _read(spark: SparkSession, path: str, base: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", base).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def done(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame | None:
    """(batch, attempt) of every finished batch, or of one; None if there is none."""
    found = _read(spark, f"{folder}/done" + ("" if batch is None else f"/batch={batch}"), f"{folder}/done")
    return None if found is None else found.select(*KEYS)


def write(spark: SparkSession, folder: str, batch: int, tables: dict[str, DataFrame]) -> None:
    attempt = uuid.uuid4().hex
    for name, rows in (tables | {"done": spark.range(1)}).items():
        rows.write.parquet(f"{folder}/{name}/batch={batch}/attempt={attempt}")


def read(spark: SparkSession, folder: str, name: str, batch: int | None = None) -> DataFrame | None:
    """The rows that finished batches, or one of them, wrote to a table; None before the first."""
    finished = done(spark, folder, batch)
    if finished is None:
        return None
    base = f"{folder}/{name}"
    if batch is None:
        return _read(spark, base, base).join(finished, KEYS, "left_semi").drop(*KEYS)
    return _read(spark, f"{base}/batch={batch}/attempt={finished.first().attempt}", base).drop(*KEYS)
