"""Regex patterns and SQL builders for RFC 4180 CSV, supporting Unicode and LF or CRLF endings.

The patterns never backtrack, so matching takes linear time and constant stack space.
"""

from siftmill.functions.quoting import literal

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'
FIELD_PATTERN = rf'(?>{QUOTED_FIELD_PATTERN}|[^",\r\n]*)'
RECORD_PATTERN = f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

# Match the first and last lines of a record with line breaks inside a quoted field.
OPENING_LINE_PATTERN = f'(?:{FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
CLOSING_LINE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?'

_NEXT_FIELD_PATTERN = rf"\G({FIELD_PATTERN}),"


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into raw fields, preserving quotes."""
    return (
        f"regexp_extract_all(concat({record}, ','), {literal(_NEXT_FIELD_PATTERN)}, 1)"
    )


def unquote_sql(field: str) -> str:
    """Build SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def values(record: str) -> str:
    """Build SQL for a record's field values. Most records have no quotes and use a plain split."""
    unquoted_fields = (
        f"transform({split_fields_sql(record)}, field -> {unquote_sql('field')})"
    )
    return f"""IF(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def occurrences(expr: str, character: str) -> str:
    """Build SQL that counts the occurrences of an ASCII ``character`` in ``expr``."""
    return (
        f"(octet_length({expr}) - octet_length(replace({expr}, {literal(character)})))"
    )
