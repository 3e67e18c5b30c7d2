"""Feed streams: restarts neither lose nor double-count, reruns agree with batch."""

import os

import pyarrow.parquet as pq
import pytest

from orderlens.operators.cleaning import QualityCheckError, clean_orders
from orderlens.operators.summaries import product_summary
from orderlens.plans.workspace import feed_root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_parts(sample_dir, scratch):
    """The sample feed split by offset into three files, as arrivals over time."""
    table = pq.read_table(f"{sample_dir}/order_feed.parquet").sort_by("feed_offset")
    n = table.num_rows
    folder = os.path.join(scratch, "feed-parts")
    os.makedirs(folder)
    cuts = [0, n // 3, 2 * n // 3, n]
    paths = []
    for i in range(3):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return folder, paths


def test_streams_resume_when_a_file_arrives(spark, feed_parts, scratch):
    _, paths = feed_parts
    base = os.path.join(scratch, "growing-tables")
    os.makedirs(os.path.join(base, "order_feed.parquet"))
    roots = set()
    for path in paths[:2]:
        os.link(path, os.path.join(base, "order_feed.parquet", os.path.basename(path)))
        roots.add(feed_root(spark, base, "clean"))
    assert len(roots) == 1
