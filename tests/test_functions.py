"""Tests for cast and epoch helpers. Inputs are synthetic, and some are intentionally malformed."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedlake.functions.casts import lenient_cast
from feedlake.functions.epoch import (
    epoch_micros,
    epoch_seconds,
    floor_to,
    utc_date,
    utc_hour,
)
from feedlake.operators.decode import decode_envelopes
from feedlake.schema import EVENT_TYPES
from feedlake.session import setting
from tests.comparing import assert_same_rows

NAN, INFINITY = float("nan"), float("inf")

CONVERSIONS = {
    "int": {
        "1": 1,
        " 12\t\n": 12,
        "+007": 7,
        "1.9": 1,
        "-1.9": -1,
        "5.": 5,
        "-.5": 0,
        ".": 0,
        "2147483647.99": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [None, "", "-", "1e3", "1.x", "1.2.3", "1 2", "0x1F", "2147483648"]
        ),
        **dict.fromkeys(["١٢", " 1", "\x011", "1 "]),
    },
    "bigint": {
        "7100000010000154117.5": 7100000010000154117,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "3": 3,
        "9223372036854775808": None,
        "\x7f1": None,
        " 1 ": 1,
    },
    "float": {
        " 1.5 ": 1.5,
        "25e-1": 2.5,
        ".5": 0.5,
        "nan": NAN,
        "-Inf": -INFINITY,
        "+INFINITY": INFINITY,
        **dict.fromkeys([None, "", ".", "1,5", "-NaN", "+NaN", "\x011.5", "1e"]),
    },
    "boolean": {
        **dict.fromkeys(["t", "TRUE", "y", " yes ", "1"], True),
        **dict.fromkeys(["F", "false", "n", "No", "0"], False),
        **dict.fromkeys([None, "", "on", "2", "1.0", "\x01true"]),
    },
    "string": {" as is ": " as is ", "": ""},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_lenient_cast(spark, sql_type, ansi):
    expected = CONVERSIONS[sql_type]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_same_rows(
            input_df.selectExpr("text", lenient_cast("text", sql_type)),
            expected.items(),
        )


@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_decoding_casts_consistently_on_fast_and_lenient_paths(spark, sql_type):
    field = next(name for name in EVENT_TYPES if EVENT_TYPES[name] == sql_type)
    expected = CONVERSIONS[sql_type]
    rows = [
        (text, json.dumps({"payload": {field: text}}, ensure_ascii=False))
        for text in expected
    ]
    decoded_df = decode_envelopes(
        spark.createDataFrame(rows, "text string, value string")
    )
    assert_same_rows(decoded_df.select("text", field), expected.items())


def test_dates_and_hours_are_floored_in_utc(spark):
    seconds_df = spark.sql(
        "SELECT explode(array(-1, 0, 86399, 86400, 2147483647, NULL)) AS s"
    )
    assert_same_rows(
        seconds_df.select(utc_date("s"), utc_hour("s"), floor_to("s", 3600)),
        [
            (date(1969, 12, 31), 23, -3600),
            (date(1970, 1, 1), 0, 0),
            (date(1970, 1, 1), 23, 82800),
            (date(1970, 1, 2), 0, 86400),
            (date(2038, 1, 19), 3, 2147482800),
            (None, None, None),
        ],
    )


def test_timestamp_in_session_timezone_dst_gap_is_read_as_utc(spark):
    timestamps_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'),"
        " (TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'),"
        " (TIMESTAMP_NTZ '1969-12-31 23:59:59.999999') AS times(t)"
    )
    assert_same_rows(
        timestamps_df.select(epoch_micros("t"), epoch_seconds("t")),
        [
            (1_710_037_800_000_001, 1_710_037_800),
            (253_402_300_799_999_999, 253_402_300_799),
            (-1, -1),
        ],
    )
