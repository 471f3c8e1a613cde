"""Order-dependent operators checked against straightforward sequential Python over whole tables."""

import math
import os

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidemark.operators import ranking, state


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    if not os.path.exists(f"{folder}/readings.parquet"):
        pytest.skip(f"no tables in {folder}")
    table = pq.read_table(f"{folder}/readings.parquet")
    # Drop null temperatures in Arrow: pandas would treat NaN readings as missing too.
    table = table.filter(pc.is_valid(table["temperature"]))
    pdf = table.to_pandas().drop_duplicates("seq").sort_values("seq")
    return folder, pdf


def _epoch_us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def rising_brute(pdf, interval_us=10_000_000):
    fired = []
    for key, g in pdf.groupby("id", sort=False):
        last, timer = 0.0, None
        for v, c in zip(g["temperature"], g["clock"]):
            c = _epoch_us(c)
            if timer is not None and c >= timer:
                fired.append((key, timer))
                timer = None
            if v > last:
                timer = timer if timer is not None else c + interval_us
            elif v < last:
                timer = None
            last = v
        if timer is not None:
            fired.append((key, timer))
    return sorted(fired)


def top2_steps_brute(pdf):
    pad = ranking.PAD
    out = []
    for key, g in pdf.groupby("id", sort=False):
        values, prev = set(), None
        for seq, v in zip(g["seq"], g["temperature"]):
            if not math.isnan(v):
                values.add(v)
            top = sorted(values, reverse=True)[:2] + [pad, pad]
            now = (top[0], top[1])
            for rank in (1, 2):
                if prev is None or prev[rank - 1] != now[rank - 1]:
                    if prev is not None:
                        out.append((seq, False, key, rank, prev[rank - 1]))
                    out.append((seq, True, key, rank, now[rank - 1]))
            prev = now
    return sorted(out, key=str)


def test_rising_alerts_match_sequential_rules(spark, table):
    folder, pdf = table
    got = state.rising_alerts(spark.read.parquet(f"{folder}/readings.parquet"))
    got = sorted((r.id, _epoch_us(r.fired_at)) for r in got.collect())
    assert got == rising_brute(pdf)


def test_top2_retractions_match_sequential_rules(spark, table):
    folder, pdf = table
    got = ranking.retract_top2(spark.read.parquet(f"{folder}/readings.parquet"), rows_per_chunk=2000)
    got = sorted(((r.seq, r.is_add, r.id, r.rank, r.temp) for r in got.collect()), key=str)
    assert got == top2_steps_brute(pdf)
