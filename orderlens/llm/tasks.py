"""Python functions over Arrow batches, on executors that need not have this package installed."""

from __future__ import annotations

import ctypes
import gc
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PACKAGE = Path(__file__).resolve().parents[1]


@lru_cache(maxsize=1)
def _archive() -> tuple[tempfile.TemporaryDirectory, str]:
    """A zip file of the package, which goes when the process ends."""
    folder = tempfile.TemporaryDirectory(prefix=f"{_PACKAGE.name}-")
    to = f"{folder.name}/{_PACKAGE.name}-package"
    return folder, shutil.make_archive(to, "zip", _PACKAGE.parent, _PACKAGE.name)


@lru_cache(maxsize=1)
def _ship(application: str) -> None:
    SparkSession.getActiveSession().sparkContext.addPyFile(_archive()[1])


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    _ship(spark.sparkContext.applicationId)


def release_memory() -> None:
    """Give unused memory back to the system.

    Spark keeps Python workers for later tasks; what an idle one holds is lacking elsewhere.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` with the package at hand, on workers that end small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)
