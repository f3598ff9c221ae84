"""Tests for column functions against hand-computed values, including boundary cases."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from lensmill.functions import job_data, optics, point_lines, products, times
from lensmill.functions.json_values import Json, parse_json_object
from lensmill.functions.names import from_file_name, to_file_name
from tests.support import evaluate_expression

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def test_meridian_is_max_abs_of_sphere_and_sphere_plus_cylinder(spark):
    lenses = [
        (1.25, -5.0),
        (7.25, -2.25),
        (-3.0, -1.25),
        (5.25, 0.5),
        (-0.0, 0.0),
        (1.0, None),
        (None, 1.0),
    ]
    expected = [3.75, 7.25, 4.25, 5.75, 0.0, None, None]
    assert (
        evaluate_expression(
            spark, "sph double, cyl double", lenses, optics.max_power_meridian
        )
        == expected
    )


def test_index_band_upper_bounds_are_inclusive(spark):
    cases = {
        0.0: "1.5",
        1.0: "1.5",
        1.125: "1.53",
        2.5: "1.53",
        2.75: "1.6",
        4.5: "1.6",
        4.75: "1.67",
        8.0: "1.67",
        8.25: "1.74",
        math.inf: "1.74",
        math.nan: "0",
        None: None,
    }
    assert evaluate_expression(spark, "power double", cases, optics.index_band) == list(
        cases.values()
    )


def test_is_off_grid_flags_only_finite_powers_between_quarter_steps(spark):
    on_grid = [0.0, -0.0, -10.75, 1e308, math.nan, math.inf]
    off_grid = [0.125, -0.1, 5e-324]
    actual = evaluate_expression(
        spark, "power double", on_grid + off_grid, optics.is_off_grid
    )
    assert actual == [False] * len(on_grid) + [True] * len(off_grid)


def test_is_finite_is_never_null(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, "x double", values, optics.is_finite) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("cuts", "weights"),
    [
        (job_data.POWER_THRESHOLDS, [6, 17, 16, 15, 14, 10, 8, 5, 5, 2, 3]),
        (job_data.ADDITION_THRESHOLDS, [20, 27, 30, 24]),
    ],
)
def test_bucketize_byte_matches_bucket_weights(spark, cuts, weights):
    buckets = evaluate_expression(
        spark, "byte int", range(256), lambda byte: job_data.bucketize_byte(byte, cuts)
    )
    assert buckets[:101] == sorted(buckets[:101]) == buckets[101:202]
    assert Counter(buckets[:101]) == dict(enumerate(weights))


def test_prescription_from_data(spark):
    cases = {
        "0x" + "00" * 9: (0.0, 0.0, 0, 0.0),
        # Quarter dioptres are added after the sign is applied: sphere -3 + 0.25, cylinder -|-2 + 0.75|.
        "0x270001170003140111": (-2.75, -1.25, 85, 1.25),
        "0x6401036201034d0712ffff": (10.75, -10.75, 0, 3.75),
        "0x6B01006501004C0013": (1.0, 0.0, 5, 2.0),
    }
    actual = evaluate_expression(
        spark, "data string", cases, job_data.prescription_from_data
    )
    assert actual == list(cases.values())


@few_examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=20), st.integers(1, 10**15))
def test_floor_div_is_exact(spark, values, divisor):
    values = [*values, -(2**63), 2**63 - 1, -1, 0, -divisor]
    actual = evaluate_expression(
        spark, "x bigint", values, lambda value: times.floor_div(value, divisor)
    )
    assert actual == [value // divisor for value in values]


def test_iso_to_ms_requires_valid_date_and_time_zone(spark):
    cases = {
        "2017-03-03T16:59:01.771Z": 1488560341771,
        "2017-03-03T16:59:01.7719Z": 1488560341771,
        "2017-03-03T17:59:01+01:00": 1488560341000,
        "2017-03-03T22:29:01+0530": 1488560341000,
        "2017-03-03T13:59:01-03": 1488560341000,
        "2017-03-03T16:59Z": 1488560340000,
        "1969-12-31T23:59:59.9995Z": -1,
        "2017-02-29T16:59:01Z": None,
        "2017-03-03T25:00:00Z": None,
        "2017-03-03T16:59:01+25:00": None,
        "2017-03-03T16:59:01": None,
        "2017-03-03 16:59:01Z": None,
        "2017-03-03T16:59:01Z\n": None,
        "now": None,
    }
    assert evaluate_expression(spark, "text string", cases, times.iso_to_ms) == list(
        cases.values()
    )


def test_folder_labels_are_utc_during_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5, 999999, timezone.utc),
        datetime(1969, 12, 31, tzinfo=timezone.utc),
    ]
    labels = evaluate_expression(spark, "at timestamp", timestamps, times.folder_label)
    assert labels == ["20240310_023005", "19691231_000000"]


def test_local_day_follows_daylight_saving(spark):
    zoned_timestamps = [
        (1711836000000, "Europe/Madrid"),
        (1711922400000, "Europe/Madrid"),
        (0, "America/New_York"),
    ]
    expected = [date(2024, 3, 30), date(2024, 4, 1), date(1969, 12, 31)]
    assert (
        evaluate_expression(
            spark, "ms bigint, zone string", zoned_timestamps, times.local_day
        )
        == expected
    )


def test_point_lines_have_exact_nanosecond_timestamps(spark):
    rows = [(1493583838509, "Alba", "1.6")]
    with_index = evaluate_expression(
        spark, "ms bigint, lab string, n_index string", rows, point_lines.point_line
    )
    without_index = evaluate_expression(
        spark, "ms bigint, lab string", rows, point_lines.point_line
    )
    assert with_index == [
        'total_production,lab_id="Alba",index="1.6" value=1 1493583838509000000'
    ]
    assert without_index == [
        'total_production,lab_id="Alba" value=1 1493583838509000000'
    ]


@few_examples
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters='"\r\n')), min_size=20
    )
)
def test_point_lines_round_trip(spark, tags):
    def round_trip(tag):
        parts = point_lines.split_point_line(
            point_lines.point_line(lit(7).cast("bigint"), tag, tag)
        )
        return struct(*point_lines.parse_point_parts(parts).values())

    expected = [("total_production", tag, tag, 7_000_000, 1) for tag in tags]
    assert evaluate_expression(spark, "tag string", tags, round_trip) == expected


def test_product_keys(spark):
    pairs = [("Arc", "P"), ("Arc_S", "P"), ("Arc", None)]
    keys = evaluate_expression(
        spark, "name string, type string", pairs, products.product_key
    )
    assert keys == ["Arc_P", "Arc_S_P", None]
    key_parts = evaluate_expression(
        spark, "key string", ["Arc_P", "Arc_S_P", "Arc"], products.split_product_key
    )
    assert key_parts == [("Arc", "P"), ("Arc", "S"), ("Arc", None)]


@few_examples
@given(st.lists(st.text(), min_size=20))
def test_file_name_encoding_is_safe_and_round_trips(spark, texts):
    texts = [*texts, "", "..", "_hidden", "a/b", "p*.gz", "+-", "%41"]
    file_names = evaluate_expression(spark, "text string", texts, to_file_name)
    assert all(
        name and name[0] != "_" and name.isascii() and not set(name) & set("./*[{:")
        for name in file_names
    )
    assert (
        evaluate_expression(spark, "name string", file_names, from_file_name) == texts
    )


def test_json_parse_accepts_only_a_single_standard_value(spark):
    # Synthetic malformed JSON.
    with_trailing_data = ['{"a":1} x', '{"a":1}{"a":1}', '{"a":1}]', "1,2"]
    malformed = [
        *with_trailing_data,
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        "{'a':1}",
        "",
    ]
    texts = [
        '{"a":1}',
        " \n[1] ",
        '{"a":1,"a":2}',
        *malformed,
        '[1],{"end_of_text":0}',
        "null",
        None,
    ]
    actual = evaluate_expression(
        spark, "text string", texts, lambda text: Json.parse(text).text.isNotNull()
    )
    assert actual == [True] * 3 + [False] * (len(texts) - 3)


@pytest.mark.parametrize(
    ("getter", "expected"),
    [
        (Json.number, [None, 7.0, 7.0, 70.0, math.inf, None, None, None]),
        (Json.integer, [None, 7, None, None, None, None, None, None]),
        (Json.epoch_ms, [7, 7, None, None, None, None, None, None]),
    ],
)
def test_json_getters_do_not_coerce_types(spark, getter, expected):
    texts = ['"7"', "7", "7.0", "7e1", "7e999", "true", "null", "[7]"]
    actual = evaluate_expression(
        spark, "text string", texts, lambda text: getter(Json.parse(text))
    )
    assert actual == expected


@pytest.mark.parametrize(
    "getter",
    [
        lambda text: Json(Json.parse(text).fields("lab")["lab"]).string(),
        lambda text: parse_json_object(text, lab="string")["lab"],
    ],
)
def test_string_getters_accept_only_strings_and_preserve_unicode(spark, getter):
    cases = {
        '{"lab": "7"}': "7",
        '{"lab" :\n""}': "",
        '{"lab": "Łé光\U0001f453"}': "Łé光\U0001f453",
        r'{"l\u0061b": "\u00e9"}': "é",
        '{"tray": {"lab": 7}, "lab": "é"}': "é",
        '{"tray": {"lab": "7"}, "lab": 7}': None,
        r'{"l\u0061b": 7}': None,
        **{
            f'{{"lab": {value}}}': None
            for value in ("7", "7.0", "7e1", "7e999", "true", "null", "[7]")
        },
    }
    assert evaluate_expression(spark, "text string", cases, getter) == list(
        cases.values()
    )
