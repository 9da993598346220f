"""Streaming jobs: rows arrive in several rounds, out of order and late, with restarts.

The odd tables are cut into interleaved chunks, so later chunks hold rows
dated earlier than rows already processed, and delivery rows often arrive
before the lines of their order.  After every chunk has landed the result
must equal the batch answer over the whole table, and replaying a batch after
a simulated stop must not count anything twice.
"""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dabba import jobs
from dabba.plans.reference import reference_sql
from dabba.streaming import analyses
from dabba.streaming.runtime import latest_snapshot, stream_table
from tests.compare import assert_same, duckdb_connection

STREAMED = ("order_lines", "deliveries", "purchases")
STATIC = ("products", "point_rules", "menu", "ingredients", "recipes", "drivers", "app_users", "memberships")
N_CHUNKS = 6


def land(src: Path, landing: Path, chunks: range) -> None:
    """Copy the given chunks of each streamed table into its landing folder as new files."""
    for name in STREAMED:
        table = pq.read_table(src / f"{name}.parquet")
        folder = landing / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        order = list(chunks) if name != "deliveries" else list(reversed(chunks))
        for k in order:
            rows = table.take([i for i in range(table.num_rows) if i % N_CHUNKS == k])
            pq.write_table(rows, folder / f"part-{k:03d}.parquet")


@pytest.fixture(scope="module")
def landing_src(odd):
    return Path(odd)


NAMES = [f.__name__ for f in jobs.STREAMING_JOBS]


def test_delivered_items_hold_no_rows_in_memory_between_batches(spark, tmp_path, landing_src):
    lines, deliveries = (stream_table(spark, str(landing_src), name) for name in ("order_lines", "deliveries"))
    query = analyses.start_delivered_items_by_type(lines, deliveries, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert query.recentProgress
    assert not any(progress["stateOperators"] for progress in query.recentProgress)


def test_continuous_query_picks_up_new_files(spark, tmp_path, landing_src):
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    land(landing_src, landing, range(0, 2))
    query = analyses.start_items_by_hour(
        stream_table(spark, str(landing), "order_lines"), out, str(tmp_path / "checkpoint"), once=False
    )
    try:
        query.processAllAvailable()
        land(landing_src, landing, range(2, N_CHUNKS))
        query.processAllAvailable()
    finally:
        query.stop()
    con = duckdb_connection(str(landing_src))
    assert_same(analyses.items_by_hour_table(spark, out), con, reference_sql("items_by_hour"))
