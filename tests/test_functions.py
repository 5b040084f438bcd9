"""Tests for value parsing, PII protection and ratio rounding. All contact data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256
from random import Random

import pytest

from siftmill.functions import cells, privacy
from siftmill.functions.quoting import identifier, literal
from siftmill.functions.ratios import percent
from siftmill.operators.frames import create_local_df
from tests.building import evaluate_sql


def assert_evaluates_to(spark, sql, expected):
    assert (
        dict(zip(expected, evaluate_sql(spark, sql, list(expected)), strict=True))
        == expected
    )


def test_missing_value_tokens_require_exact_match(spark):
    unchanged = {text: text for text in (" ", " N/A", "N/a", "none", "0")}
    assert_evaluates_to(
        spark,
        cells.present("cell"),
        dict.fromkeys([None, *cells.MISSING_TOKENS]) | unchanged,
    )


def test_number_parsing_is_stricter_than_cast(spark):
    valid = {
        "47.0": 47.0,
        " +5 ": 5.0,
        "1.2e+03": 1200.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
    }
    invalid = ["5d", "5f", "1,5", "$9", "Infinity", "NaN", "0x1p3", "1e100"]
    invalid += ["5\n", "\t5", "٣", ".", "1.2.3"]
    assert_evaluates_to(spark, cells.number("cell"), valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        (
            "decimal(5,2)",
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "999.995": None,
                "2500": None,
            }
            | {"0e99": 0, "1e-99": 0, "1e99": None},
        ),
        (
            "int",
            {"47.9": 47, "-47.9": -47, "2147483647.9": 2**31 - 1, "2147483648": None}
            | {"0.99999999999999999999": 0, "1e3": 1000},
        ),
        ("bigint", {"999999999999999999": 10**18 - 1, " -7 ": -7, "1e19": None}),
        (
            "boolean",
            {"TRUE": True, "fAlSe": False, "si": None, "1": None, " true": None},
        ),
        (
            "date",
            {
                "2024-02-29T23:59:59": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-1-5": None,
            },
        ),
        (
            "timestamp",
            {
                "0001-01-01": datetime.min,
                "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
            }
            | dict.fromkeys(["0000-01-01", "2024-01-01 24:00:00"])
            | dict.fromkeys(["2024-01-01 10:00", "2024-01-01\n"]),
        ),
    ],
)
def test_casts_values_to_declared_type(spark, declared, expected):
    assert_evaluates_to(spark, cells.typed("cell", declared), expected)


def parse_exact_number(text):
    mantissa, _, exponent = text.strip(" ").lower().partition("e")
    if " " in mantissa or len(exponent.lstrip("+-")) > 2:
        return None
    try:
        return Fraction(text)
    except ValueError:
        return None


def test_number_parsing_matches_exact_arithmetic_on_random_input(spark):
    rng = Random(9)
    tokens = [
        "0",
        "0",
        "5",
        "49",
        "999",
        "2147483647",
        "9" * 12,
        ".",
        ".",
        "e",
        "E",
        "-",
        "+",
        " ",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}
    exact = {text: parse_exact_number(text) for text in texts}

    def build_expected(convert):
        return {
            text: None if value is None else convert(value)
            for text, value in exact.items()
        }

    def round_to_cents(value):
        cents = int(abs(value) * 100 + Fraction(1, 2))
        return Decimal(cents if value > 0 else -cents) / 100 if cents < 10**14 else None

    def to_int(value):
        return int(value) if -(2**31) <= int(value) < 2**31 else None

    assert_evaluates_to(spark, cells.number("cell"), build_expected(float))
    assert_evaluates_to(
        spark, cells.typed("cell", "decimal(14,2)"), build_expected(round_to_cents)
    )
    assert_evaluates_to(spark, cells.typed("cell", "int"), build_expected(to_int))
    is_positive = {
        text: value is not None and value > 0 for text, value in exact.items()
    }
    assert_evaluates_to(
        spark, cells.matches_pattern("cell", cells.POSITIVE_NUMBER_PATTERN), is_positive
    )


def test_unsupported_declared_type_raises():
    with pytest.raises(ValueError, match="unsupported type"):
        cells.typed("cell", "binary")


def test_normalize_text_trims_unicode_whitespace_and_preserves_accents(spark):
    expected = {
        "\xa0MÉXICO\t\n": "méxico",
        " a \n b\u3000": "a \n b",
        " ": "",
        "🙂": "🙂",
    }
    assert_evaluates_to(spark, cells.normalize_text("cell"), expected | {None: None})


def test_date_comparisons_are_strict_at_any_time_of_day(spark):
    noon = datetime(2024, 5, 5, 12)
    texts = [
        "2024-05-05",
        "2024-05-05T11:59:59",
        "2024-05-05 12:00:00",
        "2024-05-05 12:00:01",
    ]
    assert evaluate_sql(spark, cells.is_before("cell", noon), texts) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate_sql(spark, cells.is_after("cell", noon), texts) == [
        False,
        False,
        False,
        True,
    ]


def test_retention_period_beyond_supported_date_range_expires_nothing(spark):
    is_expired = cells.is_older_than("cell", 2**31 - 1, datetime(2025, 1, 15))
    assert evaluate_sql(spark, is_expired, ["0001-01-01"]) == [False]


def test_pseudonymize_ignores_case_and_surrounding_whitespace(spark):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = {"Ana": digest("ana"), "\tANA ": digest("ana"), " n/a ": digest("n/a")}
    expected |= {" ": digest(""), "N/a": "N/a", None: None}
    assert_evaluates_to(spark, privacy.pseudonymize("cell"), expected)
    assert_evaluates_to(
        spark, privacy.pseudonymize("cell", salt="it's\\"), {"Ana": digest("it's\\ana")}
    )


def test_phone_numbers_are_normalized_and_masked(spark):
    cases = [
        ("+57 311 555 0146", "Colombia", "+57******0146"),
        ("300 555 0167", "Colombia", "+57******0167"),
        ("300 555 0167", "Perú", "+30****0167"),
        ("300 555 0167", None, "+30****0167"),
        ("+57 300 555 0167", "Chile", "+56********0167"),
        ("١٢٣٤٥٦٧", "colombia", "+١٢*٤٥٦٧"),
        ("1", "Colombia", "+571"),
        ("12", "Colombia", "+575712"),
        ("abc", "Colombia", "N/A"),
        (None, "Colombia", "N/A"),
    ]
    mask_expr = privacy.masked_phone(privacy.normalized_phone("phone", "country"))
    df = create_local_df(spark, cases, "phone string, country string, expected string")
    assert [row[0] for row in df.selectExpr(mask_expr).collect()] == [
        case[2] for case in cases
    ]


def test_detects_contact_data_anywhere_in_text(spark):
    long_word = "a" * 200_000
    emails = {
        "x\nsee a@b.co!": True,
        f"{long_word} a@b.co": True,
        f"{long_word}@": False,
    }
    assert_evaluates_to(
        spark, privacy.has_email("cell"), emails | {"a@b.c": False, None: False}
    )
    flagged = ["1234567", "1500000.50", "(123456789012345)", "🙂1234567"]
    unflagged = [
        "123456",
        "1" * 16,
        "300 123 4567",
        "año1234567",
        "𝐀1234567",
        "1234567_",
        None,
    ]
    expected = dict.fromkeys(flagged, True) | dict.fromkeys(unflagged, False)
    assert_evaluates_to(spark, privacy.has_number("cell"), expected)


def test_percentages_round_ties_away_from_zero(spark):
    cases = [
        (261, 288, 90.63),
        (201, 20_000, 1.01),
        (-201, 20_000, -1.01),
        (1, 0, None),
    ]
    cases.append((2**62, 2**63 - 1, 50.0))
    df = create_local_df(spark, cases, "part bigint, whole bigint, expected double")
    actual = df.selectExpr(percent("part", "whole")).collect()
    assert [row[0] for row in actual] == [case[2] for case in cases]


def test_identifiers_and_literals_escape_special_characters(spark):
    text = "it's `a.b` \\n ${env:HOME}"
    row = (
        spark.range(1).selectExpr(f"{literal(text)} AS {identifier('a`.b c')}").first()
    )
    assert row.asDict() == {"a`.b c": text}
