"""SQL expressions that parse raw text into nulls, numbers, timestamps, booleans or normalized text.

Each function takes the name of a text column. Malformed values parse to null instead of raising,
regardless of the ANSI setting. The accepted formats are stricter than Spark's casts, which accept
``5d`` as a number and ``2024-1-5`` as a date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from siftmill.functions.quoting import identifier, literal, literals, timestamp

# Null markers that spreadsheets and dataframe tools write to CSV extracts.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted value formats. Each branch is unambiguous, so a failed match takes linear time.
_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,2})?"
NUMBER_PATTERN = rf" *[+-]?{_UNSIGNED_NUMBER_PATTERN} *"
# The first branch is only a fast path that skips the lookahead for plain decimal amounts.
POSITIVE_NUMBER_PATTERN = (
    rf"[1-9][0-9]*\.[0-9]*| *\+?(?=[0.]*[1-9]){_UNSIGNED_NUMBER_PATTERN} *"
)
INTEGER_PATTERN = r" *[+-]?[0-9]{1,18} *"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
)
BOOLEAN_PATTERN = r"(?i:true|false)"

# Matches from the first to the last character that is not Unicode whitespace.
_TRIMMED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"

# A double preserves the integer part of any number with up to this many digits.
_DOUBLE_DIGITS = 15


def present(column: str) -> str:
    """Return the value as a string, or null if it is one of ``MISSING_TOKENS``."""
    value = f"CAST({identifier(column)} AS string)"
    is_short = f"octet_length({value}) <= {max(map(len, MISSING_TOKENS))}"
    return f"IF({is_short} AND {value} IN ({literals(MISSING_TOKENS)}), NULL, {value})"


def matches_pattern(column: str, pattern: str) -> str:
    """Check whether the entire value matches the regex ``pattern``; null for null input."""
    return _full_match(identifier(column), pattern)


def _full_match(expr: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({expr} RLIKE {literal(anchored_pattern)})"


def strip_whitespace(column: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_extract({identifier(column)}, {literal(_TRIMMED_TEXT_PATTERN)}, 0)"


def normalize_text(column: str) -> str:
    """Trim and lowercase the value, preserving accents and Unicode normalization form."""
    return f"lower({strip_whitespace(column)})"


def is_in_list(column: str, values: Sequence[str]) -> str:
    """Check whether the value is in ``values``, ignoring case and surrounding whitespace.

    Most values match exactly, so an exact match is tried first to avoid the cost of normalizing.
    """
    normalized_values = literals(value.strip().lower() for value in values)
    exact_match = f"array_contains(array({literals(values)}), {identifier(column)})"
    return f"({exact_match} OR array_contains(array({normalized_values}), {normalize_text(column)}))"


def position_in_list(column: str, values: Sequence[str]) -> str:
    """Return the 1-based position of the value matched by :func:`is_in_list`, or 0 if none."""
    normalized_values = literals(value.strip().lower() for value in values)
    exact_position = f"array_position(array({literals(values)}), {identifier(column)})"
    normalized_position = (
        f"array_position(array({normalized_values}), {normalize_text(column)})"
    )
    return f"int(coalesce(nullif({exact_position}, 0), {normalized_position}, 0))"


def _cast(expr: str, *sql_types: str) -> str:
    for sql_type in sql_types:
        expr = f"try_cast({expr} AS {sql_type})"
    return expr


def _if_matches(column: str, pattern: str, expr: str) -> str:
    return f"IF({matches_pattern(column, pattern)}, {expr}, NULL)"


def number(column: str) -> str:
    """Parse the value as an unrounded double."""
    return _if_matches(column, NUMBER_PATTERN, _cast(identifier(column), "double"))


def moment(column: str) -> str:
    """Parse the value as ``timestamp_ntz``; a date without a time parses to midnight."""
    return _if_matches(
        column, TIMESTAMP_PATTERN, _cast(identifier(column), "timestamp_ntz")
    )


def is_timestamp(expr: str) -> str:
    """Check whether :func:`moment` would parse a value. Takes a SQL expression, not a name."""
    return f"({_full_match(expr, TIMESTAMP_PATTERN)} AND {_cast(expr, 'timestamp_ntz')} IS NOT NULL)"


def is_after(column: str, cutoff: datetime) -> str:
    """Check whether the value is a timestamp after ``cutoff``.

    ISO dates sort lexicographically, so a string comparison avoids parsing most values.
    """
    return f"({identifier(column)} >= '{cutoff.date()}' AND {moment(column)} > {timestamp(cutoff)})"


def is_before(column: str, cutoff: datetime) -> str:
    """Check whether the value is a timestamp before ``cutoff``; prefilters like :func:`is_after`."""
    end_of_day = f"'{cutoff.date()}T23:59:59'"
    return f"({identifier(column)} <= {end_of_day} AND {moment(column)} < {timestamp(cutoff)})"


def precedes(column: str, other_column: str) -> str:
    """Check that both are timestamps and the first is earlier; prefilters like :func:`is_after`."""
    same_or_earlier_day = (
        f"left({identifier(column)}, 10) <= {identifier(other_column)}"
    )
    return f"({same_or_earlier_day} AND {moment(column)} < {moment(other_column)})"


def is_older_than(column: str, days: int, now: datetime) -> str:
    """Check whether the value is a timestamp more than ``days`` before ``now``; overflow-safe."""
    try:
        cutoff = now - timedelta(days=days)
    except OverflowError:
        cutoff = datetime.min if days > 0 else datetime.max
    return is_before(column, cutoff)


def to_spark_type(declared_type: str) -> str:
    """Return the Spark type for a declared type, mapping ``timestamp`` to ``timestamp_ntz``."""
    return "timestamp_ntz" if declared_type == "timestamp" else declared_type


def as_decimal(column: str, decimal_type: str) -> str:
    """Cast an already validated numeric string to a decimal; null on overflow.

    Spark treats zero with a large exponent, such as ``0e99``, as overflow, so it needs a fallback.
    """
    zero_fallback = f"IF({_cast(identifier(column), 'double')} = 0, CAST(0 AS {decimal_type}), NULL)"
    return f"coalesce({_cast(identifier(column), decimal_type)}, {zero_fallback})"


def _parse_integer(column: str, integer_type: str) -> str:
    """Parse the value as an integer, casting short values via double and long ones via decimal.

    Long runs of nines are truncated first so decimal rounding cannot carry into the integer part.
    """
    value = identifier(column)
    decimal_type = "decimal(38,28)" if integer_type == "int" else "decimal(38,19)"
    via_double = _cast(value, "double", integer_type)
    via_decimal = _cast(
        f"regexp_replace({value}, '(?<=[9.]{{20}})9', '0')",
        decimal_type,
        "bigint",
        integer_type,
    )
    is_short = f"octet_length({value}) <= {_DOUBLE_DIGITS}"
    return _if_matches(
        column, NUMBER_PATTERN, f"IF({is_short}, {via_double}, {via_decimal})"
    )


def typed(column: str, declared_type: str) -> str:
    """Cast the value to its declared type, or to null if it is malformed or overflows.

    Decimals round half away from zero, integer types drop the fraction and dates drop the time.
    """
    if declared_type == "string":
        return identifier(column)
    if declared_type == "double":
        return number(column)
    if declared_type.startswith("decimal"):
        return _if_matches(column, NUMBER_PATTERN, as_decimal(column, declared_type))
    if declared_type in ("int", "bigint"):
        return _parse_integer(column, declared_type)
    if declared_type == "timestamp":
        return moment(column)
    if declared_type == "date":
        return _if_matches(
            column,
            TIMESTAMP_PATTERN,
            _cast(identifier(column), "timestamp_ntz", "date"),
        )
    if declared_type == "boolean":
        return _if_matches(
            column, BOOLEAN_PATTERN, _cast(identifier(column), "boolean")
        )
    raise ValueError(
        f"column {column} is declared with the unsupported type {declared_type}"
    )
