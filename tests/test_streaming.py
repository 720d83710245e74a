"""Streaming jobs survive stops and restarts and end where the batch jobs end."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from orderlens import jobs
from orderlens.plans import ingest
from orderlens.sources import read_table
from tests.support import differences


def _split(source: str, target_dir, name: str, parts: int):
    """Cut one extract into ``parts`` files in extraction order."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = target_dir / f"{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.mark.parametrize("job", ["monthly_revenue", "product_units_sliding_week"])
def test_resumed_streams_count_lines_that_came_before_their_headers(spark, data_root, scratch_dir, job):
    stream = getattr(jobs, f"stream_{job}")
    folder, state = str(scratch_dir / f"late_headers_{job}"), str(scratch_dir / f"state_{job}")
    headers, lines = (read_table(spark, str(data_root / "sf0.001"), t) for t in ("order_headers", "order_details"))
    for half in (0, 1):  # half of the headers come a run after some of their lines
        headers.where(f"order_id % 2 = {half}").write.mode("append").parquet(f"{folder}/order_headers.parquet")
        lines.where(f"line_no % 2 = {half}").write.mode("append").parquet(f"{folder}/order_details.parquet")
        got = stream(spark, folder, state).collect()
    assert got and differences(got, stream(spark, str(data_root / "sf0.001")).collect()) is None
    assert differences(stream(spark, folder, state).collect(), got) is None


def test_batches_may_come_twice_and_in_any_order(spark, data_root, scratch_dir):
    headers = read_table(spark, str(data_root / "sf0.001"), "order_headers")
    expected = ingest.current_orders(headers).collect()
    for order in ([0, 1, 2, 1], [2, 1, 0, 0]):
        table = ingest.current_orders_table(spark, str(scratch_dir / f"batches_{order[0]}"))
        for part in order:
            ingest.merge_header_batch(table, headers.where(f"(order_id + row_version) % 3 = {part}"))
        assert differences(table.read().collect(), expected) is None
