"""Property checks on generated readings: chunking never changes a result, and
running aggregates agree with a sequential model."""

import math

from helpers import collect
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import aggregates, ranking, state

VALUES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-999.9, 0.0, 10.0, 20.0, 30.0, 30.5, 41.0]))
ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "b", "c "]), VALUES, st.booleans()), min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = []
    for i, (key, value, repeat) in enumerate(rows):
        data.append((i * 10, key, 1000 + i, value))
        if repeat:  # an exact copy of the reading, same position
            data.append((i * 10, key, 1000 + i, value))
    return spark.createDataFrame(data, "seq bigint, id string, timestamp bigint, temperature double")


def model(rows):
    """Sequential model: per key in order, rolling minimum and jumps (seeded at 0.0)."""
    mins, jumps, last, low, nan_seen = {}, set(), {}, {}, {}
    for i, (key, value, _) in enumerate(rows):
        if value is None:
            continue
        seq = i * 10
        nan_seen[key] = nan_seen.get(key, False) or math.isnan(value)
        if not math.isnan(value):
            low[key] = min(low.get(key, value), value)
        mins[seq] = "NaN" if nan_seen[key] else low[key]
        prev = last.get(key, 0.0)
        if not math.isnan(prev) and not math.isnan(value) and abs(value - prev) > 10.0:
            jumps.add((seq, key, prev, value))
        last[key] = value
    return mins, jumps


@SETTINGS
@given(rows=ROWS)
def test_chunking_changes_nothing_and_matches_model(spark, rows):
    df = frame(spark, rows)
    mins, jumps = model(rows)
    for chunk in (None, 3):
        got = {r.seq: ("NaN" if r.min_temperature != r.min_temperature else r.min_temperature)
               for r in aggregates.rolling_min_latest(df, rows_per_chunk=chunk).collect()}
        assert got == mins
        found = {(r.seq, r.id, r.previous, r.current)
                 for r in state.jump_alerts(df, initial=0.0, rows_per_chunk=chunk).collect()}
        assert found == jumps
    assert collect(ranking.retract_top2(df, rows_per_chunk=None)) == collect(ranking.retract_top2(df, rows_per_chunk=3))
    assert collect(aggregates.retract_aggregate(df, rows_per_chunk=None)) == collect(
        aggregates.retract_aggregate(df, rows_per_chunk=3))
