import sys
import unicodedata
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from caudal.functions import grid, numbers, risk, text, times
from caudal.session import create_small_df

NAN, INF = float("nan"), float("inf")


def apply(spark, data_type, values, column_func):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_func("value")).toArrow()[0].to_pylist()


def test_normalize_name_standardizes_case_accents_and_whitespace(spark):
    cases = {
        "  Peña \tAlta\n": "PENA ALTA",
        "Río": "RIO",
        "a \u0301 b": "A B",
        "Straße": "STRASSE",
        "Nguyễn": "NGUYEN",
        "g. a. m.": "G. A. M.",
        "na": "NA",
        "  ": None,
        "": None,
        None: None,
    }
    assert apply(spark, "string", cases, text.normalize_name) == list(cases.values())


def test_composed_and_decomposed_latin_letters_normalize_identically(spark):
    letters = [
        letter
        for letter in map(chr, range(sys.maxunicode))
        if unicodedata.name(letter, "").startswith("LATIN")
        and unicodedata.normalize("NFD", letter) != letter
    ]
    decomposed = [unicodedata.normalize("NFD", letter) for letter in letters]
    assert len(letters) > 400
    assert apply(spark, "string", letters, text.normalize_name) == apply(
        spark, "string", decomposed, text.normalize_name
    )


def test_normalize_name_is_idempotent(spark):
    names = [f"a{chr(code_point)} {chr(code_point)}" for code_point in range(1, 0x3100)]
    normalized = apply(spark, "string", names, text.normalize_name)
    assert apply(spark, "string", normalized, text.normalize_name) == normalized


@pytest.mark.parametrize(
    ("flagged", "expected"),
    [
        (True, "Medio Medio Alto Alto Alto Medio Medio Medio"),
        (False, "Bajo Bajo Bajo Bajo Medio Bajo Bajo Bajo"),
        (None, "Bajo Bajo Bajo Bajo Medio Bajo Bajo Bajo"),
    ],
)
def test_risk_thresholds_are_exclusive_and_ignore_invalid_deviations(
    spark, flagged, expected
):
    deviations = [-600.0, 0.0, 0.01, 500.0, 500.01, None, NAN, INF]
    is_anomaly = F.lit(flagged).cast("boolean")
    actual = apply(
        spark, "double", deviations, lambda value: risk.classify_risk(is_anomaly, value)
    )
    assert actual == expected.split()


def test_number_formatting_matches_python(spark):
    values = [
        -1234.5,
        0.07,
        0.125,
        0.375,
        2.675,
        12.25,
        1e15 + 0.5,
        66.6666,
        -0.001,
        0.0,
    ]
    amounts = apply(spark, "double", [*values, NAN, None], numbers.format_money)
    percentages = apply(
        spark, "double", values, lambda value: numbers.format_percent(value, 1)
    )
    assert amounts == [*(f"{value:,.2f}" for value in values), None, None]
    assert percentages == [f"{value:.1f}%" for value in values]


def test_rounds_half_to_even(spark):
    actual = apply(
        spark, "double", [0.125, 0.375, INF], lambda value: numbers.round_even(value, 2)
    )
    assert actual == [0.12, 0.38, None]


def test_cell_index_matches_integer_floor_division(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 999]
    actual = apply(spark, "bigint", values, lambda value: grid.cell_index(value, 1000))
    assert actual == [value // 1000 for value in values]


def test_timestamp_ntz_conversions_ignore_session_timezone_and_dst(cluster):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime(1969, 7, 1, 3),
        datetime(9999, 1, 1),
    ]
    epoch_micros = [times.micros(ts - datetime(1970, 1, 1)) for ts in timestamps]
    local_times = [ts - timedelta(hours=6) for ts in timestamps]
    assert apply(cluster, "timestamp_ntz", timestamps, times.local_time) == local_times
    assert (
        apply(cluster, "timestamp_ntz", timestamps, times.epoch_micros) == epoch_micros
    )
    assert apply(cluster, "bigint", epoch_micros, times.from_epoch_micros) == timestamps


@pytest.mark.parametrize("zone", [UTC, timezone(timedelta(hours=9))])
def test_run_timestamp_is_six_hours_behind_utc(cluster, zone):
    run_ts = times.run_timestamp(datetime(2026, 7, 1, 3, tzinfo=UTC).astimezone(zone))
    assert apply(cluster, "int", [0], lambda _: run_ts) == [datetime(2026, 6, 30, 21)]


def test_in_year_uses_half_open_interval(spark):
    dates = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 12, 31), date(2026, 1, 1)]
    actual = apply(spark, "date", dates, lambda value: times.in_year(value, 2025))
    assert actual == [False, True, True, False]
