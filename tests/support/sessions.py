from __future__ import annotations

from contextlib import contextmanager

from kith.operators.lists import SHARD_SIZE_SETTING

TINY_SHARD_SETTINGS = {SHARD_SIZE_SETTING: "12"}
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, settings):
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_scan_metric(df, metric: str) -> int:
    """Run the query and sum ``metric`` over its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return sum(
        s.metrics().apply(metric).value() for s in scans if "parquet" in s.nodeName()
    )


def get_shuffle_sizes(df) -> list[int]:
    """Run the query and return the uncompressed bytes of each shuffle. AQE must be disabled."""
    df.collect()
    sizes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += (node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange":
            sizes.append(node.metrics().apply("dataSize").value())
    return sizes


def measure_rows_read(spark, action):
    """Run ``action`` and return its result and the number of rows read from files. Local mode only."""
    executor_source = (
        spark._jvm.org.apache.spark.executor.Executor.executorSourceLocalModeOnly()
    )
    counter = executor_source.METRIC_INPUT_RECORDS_READ()
    initial_count = counter.getCount()
    return action(), counter.getCount() - initial_count


def measure_shuffle_bytes(spark, action):
    """Run ``action`` with auto-broadcast off; return its result and shuffle bytes. Local mode only."""
    executor_source = (
        spark._jvm.org.apache.spark.executor.Executor.executorSourceLocalModeOnly()
    )
    counter = executor_source.METRIC_SHUFFLE_BYTES_WRITTEN()
    initial_count = counter.getCount()
    with configured(spark, NO_BROADCAST_SETTINGS):
        return action(), counter.getCount() - initial_count
