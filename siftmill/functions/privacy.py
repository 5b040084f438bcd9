"""SQL expressions for pseudonymization, phone masking and PII detection on named text columns."""

from __future__ import annotations

from collections.abc import Mapping

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal

# International calling codes, keyed by exact country name.
CALLING_CODES = {"Colombia": "57", "Chile": "56", "Argentina": "54", "México": "52"}

# Placeholder for a phone number with no digits.
MISSING_PHONE = "N/A"

# Patterns for contact data in free text: an email address and a standalone run of 7 to 15 digits.
# One character before the "@" is enough to detect an address; matching the full local part would
# make the search quadratic in word length. Excluding surrogates prevents a match from starting
# in the middle of a letter outside the Basic Multilingual Plane.
EMAIL_SEARCH_PATTERN = r"[a-zA-Z0-9._%+-]@[a-zA-Z0-9.-]+\.[a-zA-Z]{2}"
PHONE_SEARCH_PATTERN = r"(?:\A|[^\p{L}\p{N}_\p{Cs}])\p{Nd}{7,15}+(?![\p{L}\p{N}_])"


def digest(column: str, salt: str = "") -> str:
    """Return the hex SHA-256 of the normalized value, so equal values still join across tables.

    Without a secret ``salt``, common values can be guessed: this pseudonymizes, not anonymizes.
    """
    return f"sha2(concat({literal(salt)}, {cells.normalize_text(column)}), 256)"


def pseudonymize(column: str, salt: str = "") -> str:
    """Hash the value with :func:`digest`, preserving the placeholder ``n/a`` (case-insensitive)."""
    return f"IF({cells.matches_pattern(column, '(?i:n/a)')}, {identifier(column)}, {digest(column, salt)})"


def normalized_phone(
    column: str, country_column: str, calling_codes: Mapping[str, str] = CALLING_CODES
) -> str:
    """Format a phone number as ``+`` and digits, adding the country's calling code if missing."""
    non_digit_pattern = literal(r"\P{Nd}+")
    digits = (
        f"nullif(regexp_replace({identifier(column)}, {non_digit_pattern}, ''), '')"
    )
    entries = ", ".join(
        f"{literal(country)}, {literal(code)}"
        for country, code in calling_codes.items()
    )
    code = (
        f"coalesce(try_element_at(map({entries}), {identifier(country_column)}), '')"
        if calling_codes
        else "''"
    )
    phone_number = (
        f"concat('+', IF(startswith({digits}, {code}), '', {code}), {digits})"
    )
    return f"coalesce({phone_number}, {literal(MISSING_PHONE)})"


def masked_phone(phone: str) -> str:
    """Mask all but the first three and last four characters of the SQL expression ``phone``."""
    mask = f"repeat('*', length({phone}) - 7)"
    return f"IF(length({phone}) > 4, concat(left({phone}, 3), {mask}, right({phone}, 4)), {phone})"


def has_email(column: str, pattern: str = EMAIL_SEARCH_PATTERN) -> str:
    """Check whether the text contains an email address; false for null."""
    text = identifier(column)
    return f"coalesce(contains({text}, '@') AND {text} RLIKE {literal(pattern)}, false)"


def has_number(column: str, pattern: str = PHONE_SEARCH_PATTERN) -> str:
    """Check whether the text contains a phone-like number; false for null."""
    return f"coalesce({identifier(column)} RLIKE {literal(pattern)}, false)"
