"""Plan shapes: built-in operators stay in the JVM, keyed scans shuffle once, filters reach the scan."""

import pytest

from tidemark.operators import aggregates, ranking, state, windows
from tidemark.plans import readings as reading_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return spark.read.parquet(f"{sf001}/readings.parquet")


@pytest.mark.parametrize("op", [
    aggregates.rolling_min_latest, aggregates.rolling_min_by, aggregates.retract_aggregate, aggregates.group_avg,
    ranking.top_distinct, ranking.retract_top2, state.value_state, state.bounded_history,
    windows.tumbling_window, windows.session_window,
], ids=lambda f: f.__name__)
def test_builtin_operators_run_no_python(readings, op):
    text = plan_text(op(readings))
    assert not any(node in text for node in PYTHON_NODES)


def test_single_chunk_keyed_scan_shuffles_once(readings):
    text = plan_text(aggregates.rolling_min_latest(readings, rows_per_chunk=None))
    assert text.count("Exchange") == 1
    assert "SinglePartition" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(reading_jobs.select_sensor_readings(spark, sf001))
    assert "EqualTo(id,sensor_1)" in text
    text = plan_text(reading_jobs.rolling_min_per_sensor(spark, sf001))
    assert "IsNotNull(temperature)" in text and "ReadSchema: struct<seq:bigint,id:string,timestamp:bigint,temperature:double>" in text
