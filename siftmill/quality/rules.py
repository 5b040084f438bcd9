"""Declarative quality rules: SQL predicates that reject rows, and SQL repairs for valid rows.

Rules read raw string columns in which missing values are already null. Rules that take a table's
``columns`` select the relevant ones by name and are no-ops if none match. Example custom rule:
``Rule("R11", [Check("cantidad", "try_cast(cantidad AS int) > 500", "bulk", "Too many units")])``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from string import ascii_lowercase, digits

from siftmill.functions import cells, privacy
from siftmill.functions.quoting import identifier
from siftmill.schema import find_columns_by_keyword

# Column name keywords that select a column for a rule or exempt it from hashing.
EMAIL_KEYWORDS = ("email", "data_owner")
MONEY_KEYWORDS = ("precio", "costo", "total_bruto", "total_neto", "subtotal")
DATE_KEYWORDS = ("fecha", "timestamp", "created_at", "updated_at")
PII_KEYWORDS = ("nombre", "apellido", "email", "documento")
NON_PII_KEYWORDS = ("producto", "proveedor")

# Patterns for valid emails and keys. Letters and digits may be from any Unicode script.
# ASCII emails are tried first: Java matches explicit character sets faster than Unicode categories.
_ASCII_PART_PATTERN = f"[{ascii_lowercase}{digits}_.-]+"
_ASCII_EMAIL_PATTERN = (
    rf"{_ASCII_PART_PATTERN}@{_ASCII_PART_PATTERN}\.[{ascii_lowercase}]{{2,4}}"
)
EMAIL_PATTERN = (
    _ASCII_EMAIL_PATTERN + r"|[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]{2,4}"
)
ID_PATTERN = r"[A-Z]{3,4}-\p{Nd}+"

# Boolean column read by the unique-key rule; true when an earlier row has the same key.
DUPLICATE_FLAG_COLUMN = "_later_copy"


@dataclass(frozen=True)
class Check:
    """A single failure condition for a row.

    Attributes:
        column: The column the failure is reported against.
        fails: SQL predicate that is true for an invalid row; false and null both pass.
        problem: A short error code for reports.
        reason: The explanation stored with the rejected row.
        quotes_value: Whether to append the invalid value to the reason. Not for PII columns.
    """

    column: str
    fails: str
    problem: str
    reason: str
    quotes_value: bool = False


@dataclass(frozen=True)
class Rule:
    """An audited step: ordered checks, and per-column repair expressions for the rows that pass."""

    label: str
    checks: Sequence[Check] = ()
    repairs: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The columns that the rule checks or repairs."""
        return list(
            dict.fromkeys([*(check.column for check in self.checks), *self.repairs])
        )

    @property
    def fails(self) -> str:
        """A SQL predicate that is true if any check fails, and false otherwise."""
        predicates = " OR ".join(f"({check.fails})" for check in self.checks)
        return f"coalesce({predicates or 'false'}, false)"


def _build_format_check(
    name: str, pattern: str, error_code: str, expected: str
) -> Check:
    is_invalid = f"{cells.matches_pattern(name, pattern)} IS NOT TRUE"
    return Check(name, is_invalid, error_code, f"{name} is not {expected}")


def unique_key(key: str) -> Rule:
    """Reject every row after the first for each key, even if the first is invalid."""
    return Rule(
        "R1",
        [
            Check(
                key,
                DUPLICATE_FLAG_COLUMN,
                "duplicate",
                f"An earlier row has this {key}",
            )
        ],
    )


def not_null(critical_columns: Sequence[str]) -> Rule:
    """Require every critical column to be non-null."""
    checks = [
        Check(
            name,
            f"{identifier(name)} IS NULL",
            "missing",
            f"Critical value {name} is missing",
        )
        for name in critical_columns
    ]
    return Rule("R2", checks)


def email_format(
    columns: Sequence[str], keywords: Sequence[str] = EMAIL_KEYWORDS
) -> Rule:
    """Require contact and owner email addresses to be non-null and well formed."""
    email_columns = find_columns_by_keyword(columns, keywords)
    return Rule(
        "R3",
        [
            _build_format_check(n, EMAIL_PATTERN, "bad_email", "an email address")
            for n in email_columns
        ],
    )


def positive_amount(
    columns: Sequence[str], keywords: Sequence[str] = MONEY_KEYWORDS
) -> Rule:
    """Require prices, costs and totals to be positive numbers, before any rounding."""
    checks = [
        _build_format_check(
            name, cells.POSITIVE_NUMBER_PATTERN, "not_positive", "a number above zero"
        )
        for name in find_columns_by_keyword(columns, keywords)
    ]
    return Rule("R4", checks)


def not_future(
    columns: Sequence[str], now: datetime, keywords: Sequence[str] = DATE_KEYWORDS
) -> Rule:
    """Reject dates after ``now``. Dates in valid rows are parsed; unparseable ones become null."""
    date_columns = find_columns_by_keyword(columns, keywords)
    checks = [
        Check(n, cells.is_after(n, now), "future", f"{n} is in the future")
        for n in date_columns
    ]
    return Rule("R5", checks, {name: cells.moment(name) for name in date_columns})


def date_order(date_pairs: Sequence[tuple[str, str]]) -> Rule:
    """Require ``earlier <= later`` for each ``(earlier, later)`` pair. Unknown dates pass."""
    checks = [
        Check(
            later,
            cells.precedes(later, earlier),
            "before_order",
            f"{later} is before {earlier}",
        )
        for earlier, later in date_pairs
    ]
    return Rule("R5", checks)


def valid_dates(
    columns: Sequence[str],
    now: datetime,
    date_pairs: Sequence[tuple[str, str]] = (),
    strict_columns: Sequence[str] = (),
) -> Rule:
    """Check :func:`not_future`, then :func:`date_order`; dates in ``strict_columns`` must parse."""
    future_rule = not_future(columns, now)
    parse_checks = [
        Check(
            name, f"{cells.moment(name)} IS NULL", "unreadable", f"{name} is not a date"
        )
        for name in future_rule.columns
        if name in strict_columns
    ]
    return Rule(
        "R5",
        [*future_rule.checks, *date_order(date_pairs).checks, *parse_checks],
        future_rule.repairs,
    )


def allowed_values(values_by_column: Mapping[str, Sequence[str]]) -> Rule:
    """Require each given column to hold one of its allowed values, ignoring case and padding."""
    checks = [
        Check(
            name,
            f"{cells.is_in_list(name, values)} IS NOT TRUE",
            "unlisted",
            f"{name} must be one of {', '.join(values)}",
            quotes_value=True,
        )
        for name, values in values_by_column.items()
    ]
    return Rule("R6", checks)


def id_format(key: str, pattern: str = ID_PATTERN) -> Rule:
    """Require the key to match ``pattern``: by default, 3-4 capitals, a hyphen and digits."""
    return Rule(
        "R7",
        [_build_format_check(key, pattern, "bad_id", "a prefix, a hyphen and digits")],
    )


def hash_pii_columns(columns: Sequence[str], salt: str = "") -> Rule:
    """Pseudonymize names, emails and document numbers."""
    pii_columns = find_columns_by_keyword(
        columns, PII_KEYWORDS, unless=NON_PII_KEYWORDS
    )
    return Rule(
        "R8", repairs={name: privacy.pseudonymize(name, salt) for name in pii_columns}
    )


def impute_stock(
    columns: Sequence[str], stock_column: str = "stock_disponible", default: int = 0
) -> Rule:
    """Cast stock to an integer, treating unknown stock as sold out so that it triggers alerts."""
    if stock_column not in columns:
        return Rule("R9")
    return Rule(
        "R9",
        repairs={
            stock_column: f"coalesce({cells.typed(stock_column, 'int')}, {default})"
        },
    )


def mask_phones(
    columns: Sequence[str], phone_column: str = "telefono", country_column: str = "pais"
) -> Rule:
    """Normalize phone numbers to international format and mask their middle digits."""
    if phone_column not in columns or country_column not in columns:
        return Rule("R10")
    masked_expr = privacy.masked_phone(
        privacy.normalized_phone(phone_column, country_column)
    )
    return Rule("R10", repairs={phone_column: masked_expr})


def retention(date_column: str | None, days: int | None, now: datetime) -> Rule:
    """Expire rows dated more than ``days`` before ``now``. Rows without a date never expire."""
    if date_column is None or days is None:
        return Rule("RETENCION")
    is_expired = cells.is_older_than(date_column, days, now)
    reason = f"{date_column} is past the retention period of {days} days"
    return Rule("RETENCION", [Check(date_column, is_expired, "expired", reason)])
