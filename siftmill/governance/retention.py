"""Row- and column-level enforcement of the data dictionary's retention periods on raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal
from siftmill.operators.frames import derive_columns, create_local_df, explode_rows
from siftmill.quality import rules
from siftmill.quality.screening import ValidationResult
from siftmill.schema import TableSpec
from siftmill.session import run_concurrently
from siftmill.sources.dictionary import DataDictionary, GovernancePolicy
from siftmill.sources.tables import overwrite_parquet


def purge(
    raw_df: DataFrame,
    spec: TableSpec,
    policy: GovernancePolicy,
    now: datetime,
    output_dir: str,
    archive_expired: bool = True,
) -> DataFrame:
    """Write rows to ``output_dir/kept`` and ``output_dir/expired`` and return a one-row summary.

    If ``archive_expired`` is false, expired rows are counted but not written.
    """
    validation = ValidationResult.by(
        raw_df, rules.retention(spec.dating_column, policy.retention_days, now)
    )

    def archive_if_enabled() -> DataFrame:
        if not archive_expired:
            return validation.rejected
        return overwrite_parquet(
            validation.rejected, f"{output_dir}/expired/{spec.name}"
        )

    retained_df, expired_df = run_concurrently(
        raw_df.sparkSession,
        lambda: overwrite_parquet(validation.passing, f"{output_dir}/kept/{spec.name}"),
        archive_if_enabled,
    )
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    row_timestamp = (
        cells.moment(spec.dating_column) if spec.dating_column else null_timestamp
    )
    return (
        retained_df.selectExpr("true AS kept", f"{row_timestamp} AS moment")
        .union(expired_df.selectExpr("false", null_timestamp))
        .select(
            lit(policy.retention_days).cast("int").alias("retencion_dias"),
            lit(policy.classification).cast("string").alias("clasificacion"),
            expr("count_if(kept) AS kept_rows"),
            expr("count_if(NOT kept) AS expired_rows"),
            expr("min(moment) AS oldest_kept"),
        )
    )


@dataclass(frozen=True)
class ColumnRetention:
    """Nulls out values older than their column's retention period, without dropping rows.

    Row age is computed before any value is nulled. Rows without a parseable date are unchanged.
    """

    dating_column: str
    days: dict[str, int]
    now: datetime

    @classmethod
    def of(
        cls, spec: TableSpec, dictionary: DataDictionary, now: datetime
    ) -> ColumnRetention:
        """Build from the retention period, if any, in each column's first dictionary entry."""
        entries = dictionary.entries(spec.name)
        declared_periods = {
            name: entries[name].retencion_dias
            for name in spec.columns
            if name in entries
        }
        days = {
            name: period
            for name, period in declared_periods.items()
            if period is not None
        }
        return cls(spec.dating_column, days if spec.dating_column else {}, now)

    def _with_expiry(self, raw_df: DataFrame) -> DataFrame:
        """Add one expiry flag per distinct retention period."""
        flags = {
            _expiry_flag_name(
                days
            ): f"{cells.is_older_than(self.dating_column, days, self.now)} IS TRUE"
            for days in self.days.values()
        }
        return derive_columns(raw_df, flags)

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows of ``raw_df`` with expired values set to null."""
        retention_exprs = {
            name: f"IF({identifier(_expiry_flag_name(days))}, NULL, {identifier(name)})"
            for name, days in self.days.items()
        }
        return derive_columns(self._with_expiry(raw_df), retention_exprs).drop(
            *map(_expiry_flag_name, self.days.values())
        )

    def report(self, raw_df: DataFrame) -> DataFrame:
        """Count the non-null values :meth:`apply` clears and retains, per column with a period."""
        if not self.days:
            schema = "columna string, retencion_dias int, blanked_cells bigint, kept_cells bigint"
            return create_local_df(raw_df.sparkSession, [], schema)

        def build_count_exprs(name: str, days: int) -> dict[str, str]:
            non_null_count = f"count({identifier(name)})"
            expired_count = (
                f"{non_null_count} FILTER (WHERE {identifier(_expiry_flag_name(days))})"
            )
            return {
                "columna": literal(name),
                "retencion_dias": str(days),
                "blanked_cells": expired_count,
                "kept_cells": f"{non_null_count} - {expired_count}",
            }

        return explode_rows(
            self._with_expiry(raw_df),
            [],
            (build_count_exprs(*item) for item in self.days.items()),
        )


def _expiry_flag_name(days: int) -> str:
    return f"_older_than_{days}"
