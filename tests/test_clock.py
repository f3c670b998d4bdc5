from datetime import date, datetime

from swaptally.functions import clock
from tests.builders import create_df, only

# This time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 37, 5, 250000)


def test_block_timestamps_are_parsed_strictly(spark):
    noon = datetime(2026, 3, 5, 12)
    # The malformed timestamps are synthetic.
    cases = {
        "2026-03-05 12:00:00.123456789": (noon, 123456789),
        "2026-03-05 12:00:00.1234567891": (noon, 123456789),
        "2026-03-05 12:00:00.5x": (noon, 500000000),
        "2026-03-05 12:00:00,5": (noon, 0),
        "2026-03-05 12:00:00": (noon, 0),
        "0000-00-00 12:00:00.25": (None, 250000000),
        "2026-02-30 12:00:00": (None, 0),
        "2026-03-05 24:00:00": (None, 0),
        "2026-03-05T12:00:00": (None, 0),
        "2026-03-05": (None, 0),
        "": (None, 0),
    }
    input_df = create_df(spark, [(text,) for text in cases], "text string")
    parsed_df = input_df.select(clock.parse_seconds("text"), clock.parse_nanos("text"))
    assert [tuple(row) for row in parsed_df.collect()] == list(cases.values())


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    timestamp = clock.timestamp_literal(DST_GAP_TIMESTAMP)
    result_df = spark.range(1).select(
        clock.format_block_time(timestamp),
        clock.period_start(timestamp, 15 * clock.MINUTE),
        clock.seconds_between(clock.timestamp_literal(datetime(2026, 3, 8)), timestamp),
        clock.week_of(timestamp),
    )
    assert tuple(only(result_df)) == (
        "2026-03-08 02:37:05.250000000",
        datetime(2026, 3, 8, 2, 30),
        2 * 3600 + 37 * 60 + 5,
        date(2026, 3, 2),
    )


def test_period_start_rounds_down_pre_epoch_timestamps(spark):
    start = clock.period_start(
        clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 5)), clock.HOUR
    )
    assert only(spark.range(1).select(start))[0] == datetime(1969, 12, 31, 23)
