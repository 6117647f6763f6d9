"""Tests for the text, date and score functions. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.functions import dates, scores, text
from scoreboard.session import session_settings
from tests.helpers import make_df, tuples

NUMBERS = {
    **{
        "+4": 4.0,
        ".5": 0.5,
        "5.": 5.0,
        "45e-1": 4.5,
        " 4.5 ": 4.5,
        "1E2": 100.0,
        "-2": -2.0,
    },
    **dict.fromkeys(
        ["4,5", "1d", "2f", "0x1p3", "1_0", "inf", "Infinity", "NaN", "1e999", "."]
    ),
    **dict.fromkeys(
        ["", " ", "\\N", "7\n", "\t7", "\uff17", "1.2.3", "1e", "9" * 50_000, None]
    ),
}
IDS = {
    **{
        " +7 ": 7,
        "-3": -3,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    },
    **dict.fromkeys([str(2**63), "1.0", "1e3", "7L", "", "\t7", None]),
}
LAP_TIMES = {
    **{"1:02.003": 62_003, "10:59.999": 659_999, "0:00.000": 0},
    **dict.fromkeys(
        ["1:60.000", "100:00.000", "1.02.003", "1:02.03", " 1:02.003", "\\N", None]
    ),
}
TIMESTAMPS = {
    "1958-01-19": datetime(1958, 1, 19),
    " 2020-02-29 12:00 ": datetime(2020, 2, 29, 12),
    "2021-03-31T23:30:00-05:00": datetime(2021, 3, 31, 23, 30),
    "2021-04-01T05:00+05:45": datetime(2021, 4, 1, 5),
    "2017-10-15T00:30:15.25Z": datetime(2017, 10, 15, 0, 30, 15, 250_000),
    **dict.fromkeys(
        ["2021-13-01", "2021-02-29", "0000-01-01", "2021-3-1", "01/04/2017", "2021"]
    ),
    **dict.fromkeys(
        ["2021-03-01Z", "2021-03-01T24:00", "2021-03-01T12", "2021-03-01\n", None]
    ),
    **dict.fromkeys(
        ["2021-03-01T12:00+18:01", "2021-03-01T12:00:00.1234567", "today", ""]
    ),
}
MONTHS = {
    **{"2012-08": date(2012, 8, 1), "0001-01": date(1, 1, 1)},
    **dict.fromkeys(["2012-8", "2012-13", "2012-08-01", "2012", "0000-01", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "readings"),
    [
        (text.parse_number, NUMBERS),
        (text.parse_id, IDS),
        (text.parse_lap_time, LAP_TIMES),
        (dates.parse_timestamp, TIMESTAMPS),
        (dates.parse_month, MONTHS),
    ],
)
def test_parsers_are_strict_and_never_raise(spark, parse, readings, ansi):
    raw_df = make_df(spark, "written string", [(value,) for value in readings])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(raw_df.select("written", parse(F.col("written"))).collect())
            == readings
        )


def test_missing_value_tokens_match_exactly_and_are_configurable(spark):
    names_df = make_df(
        spark, "name string", [("NA",), (" NA",), ("na",), ("\\N",), ("",)]
    )
    default_df = names_df.withColumn(
        "name", text.null_if_missing(F.col("name"))
    ).dropna()
    custom_df = names_df.withColumn(
        "name", text.null_if_missing(F.col("name"), ["\\N"])
    ).dropna()
    assert tuples(default_df) == [(" NA",), ("na",)]
    assert tuples(custom_df) == [("",), (" NA",), ("NA",), ("na",)]


def test_as_number_converts_nan_and_infinity_to_null(spark):
    df = make_df(spark, "x double", [(float("nan"),), (float("-inf"),), (-1.5,)])
    assert tuples(df.select(text.as_number(df, "x"))) == [(-1.5,), (None,), (None,)]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/New_York"])
def test_months_use_local_time_regardless_of_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.sql(
            "SELECT '2021-03-31T23:30:00-05:00' AS written, CAST(written AS timestamp) AS instant"
        )
        timestamp_cols = [
            dates.as_timestamp_ntz(df, name, "America/Chicago") for name in df.columns
        ]
        month_cols = [
            dates.format_month(dates.month_start(ts)) for ts in timestamp_cols
        ]
        expected = datetime(2021, 3, 31, 23, 30)
        assert tuples(df.select(*timestamp_cols, *month_cols)) == [
            (expected, expected, "2021-03", "2021-03")
        ]


@pytest.mark.parametrize(
    "label", ["2012-8", "2012-13", "2012-08-01", "2012-08\n", "../2012-08"]
)
def test_rejects_malformed_month(label):
    with pytest.raises(InvalidArgument, match="YYYY-MM"):
        dates.validate_month(label)


def test_growth_is_relative_change_and_null_without_baseline(spark):
    cases = [(15, 10, 0.5), (0, 4, -1), (3, 0, None), (None, 2, None), (2, None, None)]
    df = make_df(spark, "now double, before double, expected double", cases)
    results = df.select(
        scores.growth(F.col("now"), F.col("before")), "expected"
    ).collect()
    assert all(actual == expected for actual, expected in results)
