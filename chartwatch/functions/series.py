"""Validate, parse, format and scale series stored as strings or arrays.

The *wire format* of a series is its numbers, in their original notation, joined by commas.
Operators exchange series in this format because it is lossless and as compact as a double array.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwatch.domain import SERIES_LENGTH

# The only characters treated as padding around a string or a field.
PADDING_CHARS = " \t\r\n"

# Possessive quantifiers match input of any length in linear time and constant stack depth.
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
# The common case: plain decimal notation that cannot overflow a double.
_PLAIN_NUMBER_PATTERN = r"-?\d{1,99}+(?:\.\d*)?"


@dataclass(frozen=True)
class DelimitedFormat:
    """A single-character delimiter, and whether repeated or trailing delimiters are allowed."""

    separator: str
    repeats: bool = False
    dangles: bool = False


COMMA_SEPARATED = DelimitedFormat(",", dangles=True)
SPACE_SEPARATED = DelimitedFormat(" ", repeats=True)
ONE_PER_LINE = DelimitedFormat("\n")


def parse_series(
    text: str,
    fmt: DelimitedFormat = COMMA_SEPARATED,
    length: int | None = SERIES_LENGTH,
) -> Column:
    """Validate text or bytes, returning the columns ``status``, ``n_fields`` and ``series_text``.

    The status is the first match among ``bad_bytes``, ``empty``, ``bad_number``, ``bad_length``
    and ``valid``. ``length=None`` disables the length check. ``series_text`` holds the wire format
    for valid input and null otherwise. Malformed input never raises an error.

    The expression is a single-row generator, so filtering on one of its columns does not
    re-evaluate it.
    """
    return F.expr(f"inline(array({parse_series_sql(text, fmt, length)}))")


def parse_series_sql(
    text: str,
    fmt: DelimitedFormat = COMMA_SEPARATED,
    length: int | None = SERIES_LENGTH,
) -> str:
    """Build the SQL expression for `parse_series`, with the output columns in a single struct.

    Clean input takes a single-regex fast path; only the remaining input is split and cast.
    """
    text = f"CAST({text} AS STRING)"
    trimmed = f"btrim({text}, '{PADDING_CHARS}')"
    if fmt.dangles:
        trimmed = f"trim(TRAILING '{fmt.separator}' FROM {trimmed})"
    sep_pattern = fmt.separator + ("++" if fmt.repeats else "")
    padding_pattern = f"[{PADDING_CHARS.replace(fmt.separator, '')}]*+"
    field_pattern = padding_pattern + _NUMBER_PATTERN + padding_pattern
    fields = f"split({trimmed}, '{sep_pattern}')"
    n_fields = f"size({fields})"
    quantifier = f"{{{length - 1}}}" if length else "*"

    def build_result(status: str, count: object, series_text: str = "NULL") -> str:
        return f"struct('{status}' AS status, {count} AS n_fields, {series_text} AS series_text)"

    def to_comma_separated(expr: str) -> str:
        if fmt.repeats:
            return (
                f"array_join(array_remove(split({expr}, '{fmt.separator}'), ''), ',')"
            )
        return expr if sep_pattern == "," else f"replace({expr}, '{sep_pattern}', ',')"

    unpadded = f"regexp_replace({to_comma_separated(trimmed)}, '[{PADDING_CHARS}]', '')"
    return rf"""CASE
        WHEN {text} RLIKE r'\A(?:{_PLAIN_NUMBER_PATTERN}{sep_pattern}){quantifier}+{_PLAIN_NUMBER_PATTERN}\z'
            THEN {build_result("valid", length or n_fields, to_comma_separated(text))}
        WHEN NOT is_valid_utf8({text}) THEN {build_result("bad_bytes", "NULL")}
        WHEN {text} IS NULL OR {trimmed} = '' THEN {build_result("empty", 0)}
        WHEN {trimmed} NOT RLIKE r'\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z' OR arrays_overlap(
            try_cast({fields} AS ARRAY<DOUBLE>), array(double('inf'), double('-inf')))
            THEN {build_result("bad_number", n_fields)}
        WHEN {n_fields} != {length or n_fields} THEN {build_result("bad_length", n_fields)}
        ELSE {build_result("valid", n_fields, unpadded)}
    END"""


def series_values(series_text: str) -> Column:
    """Parse a wire-format series into an array of doubles."""
    return F.expr(f"CAST(split({series_text}, ',') AS ARRAY<DOUBLE>)")


def series_steps(series_text: str) -> Column:
    """Explode a wire-format series into one row per step, with ``step_no`` and ``reading``."""
    return F.posexplode(series_values(series_text)).alias("step_no", "reading")


def format_series(series: str) -> Column:
    """Serialize an array of doubles to wire format. The values round-trip exactly.

    Null elements are written as NaN, so the series later fails validation instead of losing values.
    """
    return F.expr(f"array_join(CAST({series} AS ARRAY<STRING>), ',', 'NaN')")


def standardize(reading: str, mean: float | None, std: float | None) -> Column:
    """Return the z-score of a reading, or null if either statistic is missing."""
    return (F.expr(reading) - F.lit(mean)) / F.lit(std)
