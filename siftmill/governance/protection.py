"""Name-based redaction and hashing of sensitive columns, and PII detection in free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftmill.functions import privacy
from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import derive_columns, create_local_df, explode_rows
from siftmill.schema import TableSpec, find_columns_by_keyword
from siftmill.sources.dictionary import DataDictionary

# Column name keywords that determine the protection tier. Precedence: exempt, mask, then hash.
EXEMPT_KEYWORDS = ("producto", "categoria", "sku", "almacen")
MASK_KEYWORDS = ("telefono", "direccion", "documento", "apellido")
HASH_KEYWORDS = ("nombre", "email", "proveedor", "correo")
REDACTED = "REDACTED"

# The chat assistant's log table, the keywords that flag its SQL and the blocked-answer notice.
ANSWERS_TABLE = "respuestas"
ANSWERS_SCHEMA = (
    "respuesta_id bigint, emitida timestamp_ntz, pregunta string, consulta_sql string, "
    "respuesta string"
)
PII_SQL_KEYWORDS = ("nombre", "apellido", "email", "telefono")
WITHHELD_NOTICE = "BLOQUEO DE SEGURIDAD: La respuesta contenía datos personales (PII) y ha sido interceptada."


def classify_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each sensitive column to its tier, ``mask`` or ``hash``, preserving column order."""
    mask_columns = find_columns_by_keyword(
        columns, MASK_KEYWORDS, unless=EXEMPT_KEYWORDS
    )
    sensitive_columns = find_columns_by_keyword(
        columns, MASK_KEYWORDS + HASH_KEYWORDS, unless=EXEMPT_KEYWORDS
    )
    return {
        name: "mask" if name in mask_columns else "hash" for name in sensitive_columns
    }


def protect(df: DataFrame, salt: str = "") -> DataFrame:
    """Redact or hash the sensitive columns, leaving nulls and all other columns unchanged."""

    def build_protection_expr(name: str, tier: str) -> str:
        if tier == "hash":
            return privacy.digest(name, salt)
        return f"nvl2({identifier(name)}, {literal(REDACTED)}, NULL)"

    tiers = classify_columns(df.columns)
    return derive_columns(
        df, {name: build_protection_expr(name, tier) for name, tier in tiers.items()}
    )


def screen_answers_for_pii(answers: DataFrame) -> DataFrame:
    """Flag SQL statements that mention PII columns and block answers that contain contact data.

    Deduplication runs last, so questions, statements and blocked answers are never shuffled.
    """
    mentions_pii = f"lower(consulta_sql) RLIKE {literal('|'.join(PII_SQL_KEYWORDS))}"
    flagged_df = answers.selectExpr(
        "respuesta_id",
        f"coalesce({mentions_pii}, false) AS sql_flagged",
        f"{privacy.has_email('respuesta')} AS has_email",
        f"{privacy.has_number('respuesta')} AS has_number",
        "respuesta",
    )
    released_text = (
        f"IF(has_email OR has_number, {literal(WITHHELD_NOTICE)}, respuesta)"
    )
    return flagged_df.selectExpr(
        "* EXCEPT (respuesta)", f"{released_text} AS released_text"
    ).distinct()


def free_text_columns(spec: TableSpec, dictionary: DataDictionary) -> list[str]:
    """Return the string columns to scan for leaks, excluding ID, owner and known PII columns."""
    excluded_columns = {"data_owner", *dictionary.personal_columns(spec.name)}
    return [
        name
        for name, data_type in spec.types.items()
        if data_type == "string"
        and not name.endswith("_id")
        and name not in excluded_columns
    ]


def find_pii_leaks(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report cells in ``columns`` that contain an email or phone-like number, omitting the text."""
    if not columns:
        schema = "fila bigint, columna string, has_email boolean, has_number boolean"
        return create_local_df(raw_df.sparkSession, [], schema)
    checks = [
        {
            "columna": literal(name),
            "has_email": privacy.has_email(name),
            "has_number": privacy.has_number(name),
        }
        for name in columns
    ]
    leaks_df = raw_df.filter(
        " OR ".join(
            f"{check['has_email']} OR {check['has_number']}" for check in checks
        )
    )
    return explode_rows(leaks_df, ["fila"], checks).filter("has_email OR has_number")
