"""Parsing CSV topic messages, with the quarantine reasons."""

from tidemark.sources.messages import parse_messages, quarantine_messages

# Messages made up for the test, one per parsing rule.
CASES = [
    ("sensor_1,1709510400,21.5", None),
    ("sensor_1,1709510400,21.5,extra,,", None),
    ('"sensor_2", 1709510400,1.0', "timestamp"),
    (" sensor_3,1709510400, 7 ", None),
    ("sensor_4,17095x0400,1.0", "timestamp"),
    ("sensor_5,1709510400,n/a", "temperature"),
    ("sensor_5,1709510400,NaN", None),
    ("sensor_5,1709510400,-Infinity", None),
    ("sensor_6;1709510400;3.0", "fields"),
    ("sensor_7,1709510400", "fields"),
    ("sensor_8,1709510400,,", "fields"),
    ("", "empty"),
    (None, "empty"),
    ("id,timestamp,temperature", "timestamp"),
    ("sensor_9,+1709510400000,1e3", None),
    ("sensor_9,99999999999999999999,1.0", "timestamp"),
    ("sensor_9,1709510400,1.5e", "temperature"),
]


def test_every_message_is_parsed_or_quarantined(spark):
    df = spark.createDataFrame([(0, i, v) for i, (v, _) in enumerate(CASES)], "partition int, offset bigint, value string")
    parsed = {r.offset: r for r in parse_messages(df).collect()}
    rejected = {r.offset: r.reason for r in quarantine_messages(df).collect()}
    assert set(parsed) | set(rejected) == set(range(len(CASES)))
    assert not set(parsed) & set(rejected)
    for i, (_, reason) in enumerate(CASES):
        assert rejected.get(i) == reason, CASES[i]
    assert parsed[3].id == " sensor_3" and parsed[3].temperature == 7.0
    assert parsed[14].timestamp == 1709510400000 and parsed[14].temperature == 1000.0
    assert parsed[7].temperature == float("-inf")
