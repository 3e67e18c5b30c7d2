"""Versioned, all-or-nothing job outputs.

A job writes each run into a fresh ``version=<id>`` folder and, only when
every part is written, a small ``_committed`` marker dataset in it.  Readers
pick the newest committed version, so they never see a half-written run or a
mix of two runs, and a rerun replaces the visible output without deleting
the files of an earlier run.  Version ids sort by creation time.

Everything goes through Spark's own readers and writers, so the root may be
any file system the cluster can reach (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_committed"

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("format", T.StringType()),
    ]
)


class NoCommittedVersionError(FileNotFoundError):
    """No committed run exists under an output root."""


def new_version_id() -> str:
    """A version id that sorts by creation time and is unique across runs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_versioned(
    spark: SparkSession,
    root: str,
    parts: Mapping[str, DataFrame],
    fmt: str = "parquet",
    single_file: frozenset[str] | set[str] = frozenset(),
    options: Mapping[str, str] | None = None,
    version: str | None = None,
    parallelism: int = 4,
) -> dict[str, int]:
    """Write named parts as one new version and commit it; return row counts.

    Parts named in ``single_file`` are coalesced to one file; use that only
    for small, aggregated tables.  Row counts are observed during the write
    itself, so they describe exactly what was written at no extra cost.
    """
    version = version or new_version_id()
    base = version_path(root, version)

    def write_part(name: str, df: DataFrame) -> int:
        # The row count is observed while the part is written: no second job.
        seen = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        out = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        out = out.coalesce(1) if name in single_file else out
        writer = out.write.mode("errorifexists").format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(f"{base}/part={name}")
        return int(seen.get["rows"])

    # Parts are independent jobs: submit them together so small parts share
    # the executors instead of queueing one after another.
    workers = max(1, min(parallelism, len(parts)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(write_part, name, df) for name, df in parts.items()}
        counts = {name: f.result() for name, f in futures.items()}
    marker = spark.createDataFrame(
        [(version, name, count, fmt) for name, count in counts.items()], _MARKER_SCHEMA
    )
    marker.coalesce(1).write.mode("errorifexists").json(f"{base}/{MARKER}")
    return counts


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """The marker rows of every committed version under ``root``."""
    try:
        return spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/version=*/{MARKER}")
    except Exception as exc:  # the glob matched nothing
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise NoCommittedVersionError(f"no committed output under {root}") from exc
        raise


def latest_version(spark: SparkSession, root: str, part: str | None = None) -> str:
    """Id of the newest committed version under ``root``, or of the newest that holds ``part``."""
    versions = committed_versions(spark, root)
    if part is not None:
        versions = versions.where(F.col("part") == part)
    row = versions.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise NoCommittedVersionError(f"no committed output under {root}")
    return row["v"]


def write_single_file(spark: SparkSession, df: DataFrame, path: str, fmt: str, options: Mapping[str, str] | None = None) -> int:
    """Write a small table as one file at ``path``, in place of any earlier one; return the row count.

    The file is written beside it and then renamed, so readers find the old or the new
    one, and a run that stops leaves the old one.
    """
    seen, staging = Observation(f"rows_{uuid.uuid4().hex}"), f"{path}.{new_version_id()}"
    df.observe(seen, F.count(F.lit(1)).alias("rows")).coalesce(1).write.format(fmt).options(**(options or {})).save(staging)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    system = folder.getFileSystem(conf)
    written = next(f.getPath() for f in system.listStatus(folder) if f.getPath().getName().startswith("part-"))
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(system.getUri(), conf).rename(written, system.makeQualified(hadoop.Path(path)), overwrite)
    system.delete(folder, True)
    return int(seen.get["rows"])


def part_path(root: str, version: str, part: str) -> str:
    return f"{version_path(root, version)}/part={part}"


def read_committed(
    spark: SparkSession,
    root: str,
    part: str,
    schema: T.StructType | str | None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Read one part of the newest (or a given) committed version.

    ``schema`` may be None only for formats that store one (Parquet).
    """
    version = version or latest_version(spark, root, part)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(part_path(root, version, part))
