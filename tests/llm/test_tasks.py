"""Test that Python workers release unused memory to the operating system."""

from __future__ import annotations

import mmap
import os
from pathlib import Path

import pyarrow as pa

from kith.llm.tasks import map_batches


def test_idle_worker_releases_memory_freed_by_last_task(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_and_free(batches):
        for _ in batches:
            arrays = [pa.repeat(1, 1 << 17) for _ in range(200)]
            peak_rss = get_rss_bytes(os.getpid())
            arrays.clear()
            yield {"process": [os.getpid()], "peak": [peak_rss]}

    [task_stats] = map_batches(
        spark.range(0, 1, 1, 1), allocate_and_free, "process long, peak long"
    ).collect()
    assert get_rss_bytes(task_stats.process) < task_stats.peak - (150 << 20)
