"""Where jobs keep shared state: the checkpoint folder and one cleaning per dataset.

Jobs write their outputs and cut long lineages in the shared folder the
cluster names in ``spark.checkpoint.dir``.  A session without that setting
gets a folder under the SQL warehouse directory, which is shared storage on
a cluster.

Every report over the same raw orders needs the same clean rows, so a
session cleans each state of a dataset once and reuses the written result
(:func:`cleaning_for`), as the end-to-end job does.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CleaningRun, run_cleaning
from orderlens.operators.lineage import checkpoint_dir
from orderlens.sources.orders import read_feed, read_orders

_LOCK = threading.RLock()
_RUNS: dict[tuple, tuple[str, CleaningRun]] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and outputs, set up if the session lacks one."""
    return checkpoint_dir(spark)


def dataset_tag(spark: SparkSession, base_dir: str) -> str:
    """A short id of a dataset folder: its path and the size and time of its files.

    Outputs and stream checkpoints live under this id, so a table replaced in
    place gets fresh outputs instead of resuming over stale progress.  Only
    file metadata is listed (one aggregate row); no content is read.
    """
    files = spark.read.format("binaryFile").load(f"{base_dir.rstrip('/')}/*.parquet")
    sig = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.coalesce(F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.lit(0)).alias("h"),
    ).first()
    text = f"{base_dir.rstrip('/')}|{sig['n']}|{sig['bytes']}|{sig['h']}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def output_root(spark: SparkSession, base_dir: str, job: str) -> str:
    """Stable output folder of one job over one dataset, under the shared folder."""
    return f"{shared_dir(spark)}/orderlens-outputs/{dataset_tag(spark, base_dir)}/{job}"


def feed_root(spark: SparkSession, base_dir: str, job: str) -> str:
    """Stable folder for the state and outputs of a stream over the order feed.

    It depends on the feed alone.  A folder of files keeps its place when files arrive, so
    streams go on from where they were; a feed that is one file is read anew once replaced.
    """
    path = table_path(base_dir, "order_feed")
    files = spark.read.format("binaryFile").load(path)
    replaced = files.where(F.col("path").endswith("/order_feed.parquet")).select("modificationTime", "length").first()
    tag = hashlib.sha1(f"{path}|{replaced and tuple(replaced)}".encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/orderlens-outputs/feed-{tag}/{job}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_orders(spark, table_path(base_dir, "raw_orders"), "raw_orders")


def region_coords(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "region_coords"))


def order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, table_path(base_dir, "order_feed"))


def cleaning_for(spark: SparkSession, base_dir: str, method: str = "exact") -> CleaningRun:
    """The cleaning run over ``base_dir``'s raw orders, computed once per session.

    The clean rows are written as a committed table in the shared folder and
    every later query scans that table: the lineage is cut there, a lost
    executor re-reads Parquet instead of re-running the cleaning, and each
    report reads only the columns it needs, with its filters pushed into
    the scan.
    """
    from orderlens.sources.outputs import read_committed, write_versioned

    shared_dir(spark)
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), method)
    tag = dataset_tag(spark, base_dir)
    with _LOCK:
        known, run = _RUNS.get(key, (None, None))
        if known != tag:
            if run is not None:
                run.unpersist()
            run = run_cleaning(raw_orders(spark, base_dir), method=method)
            job = "clean_orders" if method == "exact" else f"clean_orders_{method}"
            root = output_root(spark, base_dir, job)
            schema = run.clean.schema
            write_versioned(spark, root, {"clean_orders": run.clean})
            run.clean = read_committed(spark, root, "clean_orders", schema)
            _RUNS[key] = tag, run
        return run


def clean_for(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning_for(spark, base_dir).clean


def forget(spark: SparkSession | None = None) -> None:
    """Drop remembered cleaning runs (all, or those of one session)."""
    with _LOCK:
        for key in list(_RUNS):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                _RUNS.pop(key)[1].unpersist()
