"""Predefined data quality queries over a directory of extracts.

The ``rule_`` queries apply a single rule to every raw row and return the rejects. To also get a
rule's valid rows and rejection reasons, use :func:`apply_alone`, or the ``rule`` command to write
both outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftmill.functions import cells, privacy
from siftmill.operators.frames import normalize_text_columns
from siftmill.operators.keys import number_duplicates
from siftmill.operators.outliers import sigma_clip
from siftmill.quality import ledger, monitoring, rules
from siftmill.quality.chain import RuleChain, apply_alone
from siftmill.quality.identity import resolve_identities
from siftmill.schema import TableSpec
from siftmill.shop import AS_OF, CUSTOMERS, ORDERS, PRODUCTS, TABLES
from siftmill.snapshot import Snapshot

_REJECT_COLUMNS = ("fila", "columna", "found_text")


def _get_rejects(
    snapshot: Snapshot,
    rule_factory: Callable[[TableSpec], rules.Rule],
    columns: Sequence[str],
) -> DataFrame:
    """Return the rows rejected by one rule across all tables it applies to."""
    return snapshot.per_table(
        lambda spec: apply_alone(snapshot.raw(spec), rule_factory(spec)).failures(
            *columns
        ),
        [spec for spec in TABLES if rule_factory(spec).checks],
    )


def _get_date_rejects(
    snapshot: Snapshot, rule_factory: Callable[[TableSpec], rules.Rule]
) -> DataFrame:
    return _get_rejects(
        snapshot, rule_factory, ("fila", "columna", "problem", "found_text")
    ).selectExpr("* EXCEPT (found_text)", f"{cells.moment('found_text')} AS found_at")


def rule_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate with its occurrence number and the row retained for its key."""
    snapshot = Snapshot(spark, data_dir)
    columns = ("fila", "found_text", "kept_fila")
    duplicates_df = _get_rejects(
        snapshot, lambda spec: rules.unique_key(spec.key), columns
    )
    return number_duplicates(
        duplicates_df.withColumnRenamed("found_text", "row_key"), ["tabla", "row_key"]
    )


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null in a critical column, reporting the first such column."""
    snapshot = Snapshot(spark, data_dir)
    return _get_rejects(
        snapshot, lambda spec: rules.not_null(spec.critical), ("fila", "columna")
    )


def rule_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose contact or owner address is not a well-formed email."""
    snapshot = Snapshot(spark, data_dir)
    return _get_rejects(
        snapshot, lambda spec: rules.email_format(spec.columns), _REJECT_COLUMNS
    )


def rule_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose price, cost or total is missing, non-numeric or not positive."""
    snapshot = Snapshot(spark, data_dir)
    return _get_rejects(
        snapshot, lambda spec: rules.positive_amount(spec.columns), _REJECT_COLUMNS
    )


def rule_valid_dates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return rows dated after ``now`` or, failing that, delivered before their order date."""
    snapshot = Snapshot(spark, data_dir)
    return _get_date_rejects(
        snapshot, lambda spec: rules.valid_dates(spec.columns, now, spec.date_order)
    )


def rule_not_future(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return rows with a date after ``now``, reporting the first such column."""
    snapshot = Snapshot(spark, data_dir)
    return _get_date_rejects(snapshot, lambda spec: rules.not_future(spec.columns, now))


def rule_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders delivered before they were placed, including future-dated ones."""
    return _get_date_rejects(
        Snapshot(spark, data_dir), lambda spec: rules.date_order(spec.date_order)
    )


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a value outside its column's allowed values."""
    snapshot = Snapshot(spark, data_dir)
    return _get_rejects(
        snapshot,
        lambda spec: rules.allowed_values(spec.allowed_values),
        _REJECT_COLUMNS,
    )


def rule_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose key is not a short uppercase prefix followed by a hyphen and digits."""
    return _get_rejects(
        Snapshot(spark, data_dir),
        lambda spec: rules.id_format(spec.key),
        _REJECT_COLUMNS,
    )


def hash_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the names and email of every raw customer row."""
    rule = rules.hash_pii_columns(CUSTOMERS.columns)
    hashed_df = apply_alone(Snapshot(spark, data_dir).raw(CUSTOMERS), rule).passing
    return hashed_df.select("fila", CUSTOMERS.key, *rule.columns)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stock of every raw product row to an integer, imputing zero where unknown."""
    rule = rules.impute_stock(PRODUCTS.columns)
    imputed_df = apply_alone(Snapshot(spark, data_dir).raw(PRODUCTS), rule).passing
    return imputed_df.select("fila", PRODUCTS.key, *rule.columns)


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every raw customer's phone number to international format."""
    normalized_expr = f"{privacy.normalized_phone('telefono', 'pais')} AS normalized"
    return Snapshot(spark, data_dir).raw(CUSTOMERS).selectExpr("fila", normalized_expr)


def mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw customer's normalized phone and a copy with the middle digits masked."""
    masked_expr = f"{privacy.masked_phone('normalized')} AS masked"
    return normalize_phone(spark, data_dir).selectExpr("*", masked_expr)


def apply_rule_chain(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Dry-run the chain, returning each raw row's first failed rule and column, or null if none."""
    snapshot = Snapshot(spark, data_dir, now)
    return snapshot.per_table(
        lambda spec: snapshot.screened(spec).verdicts("fila", "regla", "columna")
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count rows by table and set of failed rules, to show what fixing one defect would recover."""
    snapshot = Snapshot(spark, data_dir, now)
    return snapshot.per_table(
        lambda spec: monitoring.compute_rule_overlap(
            snapshot.raw(spec), snapshot.chain(spec)
        )
    )


def daily_quality_drift(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare each table's daily rejection rate with the prior four weeks, excluding retention."""
    snapshot = Snapshot(spark, data_dir, now)
    outcomes_df = snapshot.per_table(
        lambda spec: RuleChain(spec, now)
        .screen(snapshot.raw(spec))
        .verdicts("lote", "regla")
    )
    return monitoring.compute_daily_drift(outcomes_df)


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Deterministically sample twenty rejects per table and rule for data owners to review."""
    snapshot = Snapshot(spark, data_dir, now)
    rejected_df = snapshot.per_table(
        lambda spec: snapshot.screened(spec).failures("fila", "regla", "columna")
    )
    return monitoring.sample_rejects(rejected_df)


def latest_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many rows each rule removed from each table in the ledger's latest run."""
    ledger_df = ledger.read_past_ledger(spark, data_dir)
    return ledger.rule_impact(
        ledger_df.filter(col("ejecucion") == ledger.get_latest_run(ledger_df))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to an identity group based on shared emails or phone numbers."""
    return resolve_identities(Snapshot(spark, data_dir).raw(CUSTOMERS))


def clip_amount_outliers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return clean orders whose log net total is an outlier for their channel."""
    orders_df = Snapshot(spark, data_dir, now).clean(ORDERS).filter("total_neto > 0")
    amounts_df = normalize_text_columns(
        orders_df.select("pedido_id", "canal", "total_neto"), "canal"
    )
    return sigma_clip(amounts_df, group="canal", measure="ln(total_neto)")
