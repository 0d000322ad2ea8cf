from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kith.functions.dates import (
    HOUR,
    age_on,
    parse_birth_date,
    epoch_period_index,
    utc_date,
)
from kith.functions.ids import COMMA_SEPARATED_PATTERN, parse_id, parse_ids
from kith.functions.people import format_address, format_label
from tests.support.compare import rows
from tests.support.networks import make_df
from tests.support.sessions import configured


def evaluate_column_function(spark, data_type, values, column_fn) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_id_accepts_only_signed_64_bit_ascii_integers(spark):
    valid = {"7": 7, "007": 7, "+7": 7, "-0": 0, " \t7\x0b\x0c": 7, "0" * 30 + "7": 7}
    valid |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    invalid = [
        "",
        " ",
        "+",
        "7.0",
        "1e3",
        "7L",
        "0x7",
        "7 7",
        "- 7",
        "٧",
        "\x007",
        "\xa07",
    ]
    invalid += [str(2**63), str(-(2**63) - 1)]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_column_function(spark, "string", expected, parse_id) == expected
    expected_list = {",".join(expected): list(valid.values())}
    assert (
        evaluate_column_function(
            spark,
            "string",
            expected_list,
            lambda x: parse_ids(x, COMMA_SEPARATED_PATTERN),
        )
        == expected_list
    )


def test_birth_dates_roll_over_and_allow_trailing_text(spark):
    expected = {
        "1/5/1990": dt.date(1990, 1, 5),
        "1/5/1990 x": dt.date(1990, 1, 5),
        "1/5/1990/7": dt.date(1990, 1, 5),
        "02/30/1990": dt.date(1990, 3, 2),
        "02/30/1992": dt.date(1992, 3, 1),
        "13/01/1990": dt.date(1991, 1, 1),
        "00/00/1990": dt.date(1989, 11, 30),
        "10/10/1582": dt.date(1582, 10, 10),
    } | dict.fromkeys(
        ["1/5/90", "1/5/19901", "001/5/1990", " 1/5/1990", "1990-01-05", "", None]
    )
    assert (
        evaluate_column_function(spark, "string", expected, parse_birth_date)
        == expected
    )


def test_age_is_completed_years_truncated_toward_zero(spark):
    def completed_years(start: dt.date, end: dt.date) -> int:
        if start > end:
            return -completed_years(end, start)
        return end.year - start.year - ((end.month, end.day) < (start.month, start.day))

    birth_dates = [dt.date(2019, 12, 1) + dt.timedelta(days) for days in range(3500)]
    for as_of in (dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2024, 2, 29)):
        ages = evaluate_column_function(
            spark, "date", birth_dates, lambda dob, day=as_of: age_on(dob, day)
        )
        assert ages == {
            birth_date: completed_years(birth_date, as_of) for birth_date in birth_dates
        }


def test_date_functions_ignore_session_time_zone_and_handle_pre_epoch_timestamps(spark):
    timestamp = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=dt.UTC)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = make_df(spark, "moment timestamp", [(timestamp,)])
        actual = rows(df.select(utc_date("moment"), epoch_period_index("moment", HOUR)))
    assert actual == [(dt.date(1969, 12, 31), -1)]


def test_null_label_and_address_fields_format_as_empty_strings(spark):
    profile_df = make_df(
        spark, "user_profiles", [(1, " Ada", None, None, None, "Ohio", None)]
    )
    assert rows(profile_df.select(format_label(), format_address())) == [
        (" Ada: ", ", , Ohio")
    ]
