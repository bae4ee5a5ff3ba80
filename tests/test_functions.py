"""Test column expressions with edge cases and generated input."""

import math
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartwatch.functions import classes, messages, numbers, series
from chartwatch.model.classifier import unpack_series
from chartwatch.sources.tables import create_small_df
from tests import made_up, plain

LAYOUTS = [series.COMMA_SEPARATED, series.SPACE_SEPARATED, series.ONE_PER_LINE]
fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, expression, data_type, values):
    """Evaluate the expression on a column ``v`` containing ``values`` and collect the results."""
    df = create_small_df(
        spark, [(value,) for value in values], f"v {data_type}"
    ).select(expression)
    return [row[0] if len(row) == 1 else tuple(row) for row in df.collect()]


@pytest.mark.parametrize("length", [60, None])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_parse_series_matches_reference_on_edge_cases(spark, layout, length):
    texts = made_up.make_edge_case_texts(layout.separator)
    expected = [plain.check(text, layout.separator, length) for text in texts]
    assert (
        apply(spark, series.parse_series("v", layout, length), "STRING", texts)
        == expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@fast_hypothesis_settings
@given(
    st.lists(
        st.text("0119.e+-, \t\r\n", max_size=9), min_size=150, max_size=150, unique=True
    )
)
def test_parse_series_matches_reference_on_generated_input(spark, layout, texts):
    expected = [plain.check(text, layout.separator, 2) for text in texts]
    assert (
        apply(spark, series.parse_series("v", layout, 2), "STRING", texts) == expected
    )


def test_parse_series_fully_validates_long_input(spark):
    texts = [
        separator.join(["1.5"] * 200_000) + suffix
        for separator in (",", " ,")
        for suffix in ("", "x")
    ]
    results = apply(spark, series.parse_series("v", length=None), "STRING", texts)
    assert [row[:2] for row in results] == [
        ("valid", 200_000),
        ("bad_number", 200_000),
    ] * 2


@fast_hypothesis_settings
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=60, max_size=60)
)
def test_format_and_parse_series_round_trip(spark, readings):
    (text,) = apply(spark, series.format_series("v"), "ARRAY<DOUBLE>", [readings])
    assert plain.check(text, ",") == ("valid", 60, text)
    assert apply(spark, series.series_values("v"), "STRING", [text]) == [readings]
    assert unpack_series(pa.array([text]))[0].tolist() == readings


def test_format_series_does_not_drop_null_readings(spark):
    texts = apply(
        spark,
        series.format_series("v"),
        "ARRAY<DOUBLE>",
        [[1.0, None, 2.0], [1.0, 2.0, None]],
    )
    assert [plain.check(text, ",", 2)[0] for text in texts] == ["bad_number"] * 2


@fast_hypothesis_settings
@given(st.lists(st.binary(max_size=4), min_size=100, max_size=100))
def test_decode_text_matches_python(spark, values):
    # The malformed byte sequences are synthetic test data.
    values = [
        *values,
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xe0\x80\x80",
        "№\ufffd".encode(),
    ]
    lossy_texts = [value.decode(errors="ignore") for value in values]
    expected = [
        text if text.encode() == value else None
        for text, value in zip(lossy_texts, values)
    ]
    assert apply(spark, messages.decode_text("v"), "BINARY", values) == expected


def test_time_keys_round_trip_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5)
    timestamps = [dst_gap_time.replace(microsecond=999_999), None]
    keys = apply(spark, messages.format_time_key("v"), "TIMESTAMP_NTZ", timestamps)
    assert keys == ["09-03-2025 02:30:05", None]
    assert apply(spark, messages.parse_time_key("v"), "STRING", keys) == [
        dst_gap_time,
        None,
    ]


def test_strip_whitespace_matches_python(spark):
    texts = [f"{chr(code)}a {chr(code)}" for code in [*range(0x3100), 0xFEFF]]
    stripped = apply(spark, messages.strip_whitespace("v"), "STRING", texts)
    assert stripped == [text.strip() for text in texts]


def test_labels_are_assigned_by_block(spark):
    labels = apply(
        spark, classes.label_by_block("v"), "BIGINT", [-1, 0, 99, 100, 599, 600, 2**62]
    )
    assert labels == [None, 0, 0, 1, 5, None, None]


def test_argmax_breaks_ties_by_lowest_index(spark):
    assert apply(
        spark, classes.argmax("v"), "ARRAY<DOUBLE>", [[0.2, 0.4, 0.4], None]
    ) == [1, None]


def test_class_name_and_one_hot_map_only_valid_labels(spark):
    assert apply(spark, classes.class_name("v"), "INT", [0, 5, 6, -1]) == [
        "Normal",
        "Downward Shift",
        None,
        None,
    ]
    assert apply(spark, classes.one_hot("v"), "INT", [2, None]) == [
        [0, 0, 1, 0, 0, 0],
        [0] * 6,
    ]


def test_get_step_scores_returns_null_when_out_of_range(spark):
    step_scores = [[[0.1], [0.2]], [[0.1]]]
    assert apply(
        spark, classes.get_step_scores("v", 1), "ARRAY<ARRAY<DOUBLE>>", step_scores
    ) == [[0.2], None]


def test_cross_entropy_clips_zero_probability_and_propagates_null(spark):
    losses = apply(
        spark, classes.cross_entropy("v", "0"), "ARRAY<DOUBLE>", [[0.0], [0.5], None]
    )
    assert losses == [pytest.approx(23.025851), pytest.approx(math.log(2)), None]


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    assert apply(spark, numbers.floor_div("v", 60), "BIGINT", values) == [
        v // 60 for v in values
    ]
