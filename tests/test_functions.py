import pytest
from pyspark.sql import functions as F

from tidemark.functions.strings import double_text, java_split, scaled_hash, utf16_length
from tidemark.operators.udf import ScaledHash, SplitWords

HASHES = [
    ("sensor_1", -1036134876),
    ("sensor_6", -1036134761),
    ("sensor_7", -1036134738),
    ("sensor_10", -2055108980),
    ("", -10000),
    ("传感器", 465944447),
    ("a😀", 42910668),
]


def test_scaled_hash_matches_jvm_examples(spark):
    df = spark.createDataFrame([(s,) for s, _ in HASHES], "s string")
    got = dict(df.select("s", scaled_hash(F.col("s")).alias("h")).collect())
    assert got == dict(HASHES)


def test_scaled_hash_user_function_matches_builtin():
    import pandas as pd

    out = ScaledHash(23)(pd.Series([s for s, _ in HASHES]))
    assert list(out) == [h for _, h in HASHES]


def test_user_hash_of_long_mixed_and_missing_texts_matches_builtin(spark):
    import pandas as pd

    texts = [None, "", "x" * 5000, "\x00\x7f", "\x80ÿ", "sensor_1🌡" * 700, "\uffff", None, " Sensor_1 "]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, s string")
    expected = [h for _, h in sorted(map(tuple, df.select("n", scaled_hash("s")).collect()))]
    got = ScaledHash(23)(pd.Series(texts, dtype=object))
    assert [None if pd.isna(h) else h for h in got] == expected


SPLITS = [
    ("a__b__", ["a", "", "b"]),
    ("_a", ["", "a"]),
    ("__", []),
    ("", [""]),
    ("sensor_5_", ["sensor", "5"]),
    ("sensor_3_🌡", ["sensor", "3", "🌡"]),
]


@pytest.mark.parametrize("text,pieces", SPLITS)
def test_java_split(spark, text, pieces):
    row = spark.createDataFrame([(text,)], "s string").select(java_split(F.col("s"), "_").alias("p")).first()
    assert row["p"] == pieces
    assert [w for _, w, _ in SplitWords().eval(text, "_")] == pieces


def test_utf16_length(spark):
    df = spark.createDataFrame([("a😀",), ("温度",), ("🌡",), ("",)], "s string")
    assert [r[0] for r in df.select(utf16_length(F.col("s"))).collect()] == [3, 2, 2, 0]


def test_double_text(spark):
    values = [31.8, 850.0, 1000000.0, -999.9, 1.0e7, 1.25e-5, float("nan"), None, 0.0, -35.8, 123456789.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == ["31.8", "850.0", "1000000.0", "-999.9", "10000000.0", "0.0000125", "NaN", None, "0.0",
                   "-35.8", "123456789.5"]
    for text, v in zip(got, values):
        if v is not None and v == v:
            assert float(text) == v
