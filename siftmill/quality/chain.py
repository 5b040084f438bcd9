"""The rule chain: eleven steps that transform a raw table into a clean, typed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siftmill.functions import cells
from siftmill.functions.quoting import identifier
from siftmill.operators.bitmaps import RowBitmap
from siftmill.operators.frames import derive_columns, estimate_size_bytes
from siftmill.operators.joins import split_by_bloom_filter, will_be_broadcast
from siftmill.operators.keys import (
    KEPT_ROW_COLUMN,
    deduplicate_by_key,
    summarize_duplicate_keys,
    find_duplicates,
    flag_duplicates,
    repeated_keys,
)
from siftmill.quality import rules
from siftmill.quality.rules import DUPLICATE_FLAG_COLUMN, Rule
from siftmill.quality.screening import ValidationResult
from siftmill.schema import ARRIVAL_ORDER_COLUMN, TableSpec
from siftmill.sources.conform import conform_to_schema

_MIN_ROW_ORDER = -(2**63)
# Up to this table size, sorting full rows is cheaper than scanning the keys first.
_SORTED_WHOLE_BYTES = 8 << 20


def is_large(raw_df: DataFrame) -> bool:
    """Return whether a table is large enough to justify extra jobs on its keys and row numbers."""
    return estimate_size_bytes(raw_df) > _SORTED_WHOLE_BYTES


def apply_alone(raw_df: DataFrame, rule: Rule) -> ValidationResult:
    """Apply a single rule, splitting a table into valid rows and rejected rows with reasons.

    The unique-key rule also adds ``kept_fila``: the number of the row retained for each key.
    """
    key_columns = [
        check.column for check in rule.checks if check.fails == DUPLICATE_FLAG_COLUMN
    ]
    if not key_columns:
        return ValidationResult.by(raw_df, rule)
    flagged_df = flag_duplicates(
        raw_df, repeated_keys(raw_df, key_columns).staged(), DUPLICATE_FLAG_COLUMN
    )
    return ValidationResult(
        ValidationResult.by(flagged_df, rule).rows.drop(DUPLICATE_FLAG_COLUMN), [rule]
    )


@dataclass(frozen=True)
class RuleChain:
    """Validates one table, protects its PII and enforces retention.

    A row is rejected by the first rule it fails. The unique-key rule comes first, so a later
    duplicate never replaces a rejected first occurrence. The other rules are row-level. They are
    evaluated during the scan, before the deduplication shuffle, which then carries one small
    validation result instead of every checked column.

    Attributes:
        spec: The table specification.
        now: The reference time for future-date and retention checks.
        retention_days: How long rows are retained; None retains them indefinitely.
        salt: A secret salt for pseudonymization.
        strict_dates: Reject unparseable dates in critical columns instead of setting them to null.
    """

    spec: TableSpec
    now: datetime
    retention_days: int | None = None
    salt: str = ""
    strict_dates: bool = False

    @property
    def row_rules(self) -> list[Rule]:
        """The row-level rules that follow the unique-key rule, in order."""
        spec, columns = self.spec, self.spec.columns
        strict_columns = spec.critical if self.strict_dates else ()
        return [
            rules.not_null(spec.critical or [spec.key]),
            rules.email_format(columns),
            rules.positive_amount(columns),
            rules.valid_dates(columns, self.now, spec.date_order, strict_columns),
            rules.allowed_values(spec.allowed_values),
            rules.id_format(spec.key),
            rules.hash_pii_columns(columns, self.salt),
            rules.impute_stock(columns),
            rules.mask_phones(columns),
            rules.retention(spec.dating_column, self.retention_days, self.now),
        ]

    def screen_each(self, df: DataFrame) -> ValidationResult:
        """Apply the row-level rules without checking for duplicate keys."""
        return ValidationResult.by(df, *self.row_rules)

    def _screen_rule_by_rule(self, df: DataFrame) -> ValidationResult:
        """Validate like :meth:`screen_each`, but generate one small JVM method per rule.

        This is slower to plan and intended for large tables. The JVM takes seconds to JIT-compile
        a single method containing all rules, and may recompile it when a rare defect first
        appears. Until compilation finishes, the scan runs several times slower.
        """
        first_rule, *remaining_rules = self.row_rules
        return reduce(
            ValidationResult.followed_by,
            remaining_rules,
            ValidationResult.by(df, first_rule),
        )

    def screen(
        self,
        raw_df: DataFrame,
        seen: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> ValidationResult:
        """Validate every row of a table. Rows whose key is already in ``seen`` are duplicates.

        Duplicate keys are computed eagerly from the key column alone and materialized. If there are
        few, the table itself is never shuffled; otherwise only candidate duplicates are shuffled.
        For a large table, duplicates are flagged with a bitmap if one fits, avoiding the shuffle.
        ``keys`` may provide every row's key and row number from a cheaper source than ``raw_df``.
        """
        key = self.spec.key
        keys = raw_df if keys is None else keys
        key_order_df = keys.select(identifier(key), ARRIVAL_ORDER_COLUMN)
        if seen is not None:
            key_order_df = key_order_df.union(
                seen.select(identifier(key), lit(_MIN_ROW_ORDER))
            )
        if is_large(raw_df):
            validate = self._screen_rule_by_rule
            duplicates_df = find_duplicates(key_order_df, key)
            if bitmap := RowBitmap.of(duplicates_df, among=keys):
                result = self._screen_with(
                    validate(raw_df), lambda df: bitmap.mark(df, DUPLICATE_FLAG_COLUMN)
                )
                return replace(result, row_count=bitmap.table_rows)
            duplicate_keys = summarize_duplicate_keys(duplicates_df, key).staged()
        else:
            validate = self.screen_each
            duplicate_keys = repeated_keys(key_order_df, [key]).staged()

        def add_duplicate_flag(df: DataFrame) -> DataFrame:
            return flag_duplicates(df, duplicate_keys, DUPLICATE_FLAG_COLUMN).drop(
                KEPT_ROW_COLUMN
            )

        if will_be_broadcast(duplicate_keys.per_lane):
            return self._screen_with(validate(raw_df), add_duplicate_flag)
        candidates_df, unique_df = split_by_bloom_filter(
            raw_df, duplicate_keys.per_lane, [key]
        )
        candidate_result = self._screen_with(
            validate(candidates_df), add_duplicate_flag
        )
        unique_result = self._screen_with(
            validate(unique_df),
            lambda df: derive_columns(df, {DUPLICATE_FLAG_COLUMN: "false"}),
        )
        return ValidationResult(
            candidate_result.rows.unionByName(unique_result.rows),
            candidate_result.rules,
        )

    def _screen_with(
        self, row_result: ValidationResult, add_flag: Callable[[DataFrame], DataFrame]
    ) -> ValidationResult:
        """Prepend the unique-key rule, using ``add_flag`` to flag duplicates."""
        result = ValidationResult(
            add_flag(row_result.rows), row_result.rules
        ).preceded_by(rules.unique_key(self.spec.key))
        return ValidationResult(result.rows.drop(DUPLICATE_FLAG_COLUMN), result.rules)

    def protected(self, rejected_df: DataFrame) -> DataFrame:
        """Apply the same PII hashing and masking to rejected rows as to valid rows."""
        hash_rule = rules.hash_pii_columns(self.spec.columns, self.salt)
        return derive_columns(
            rejected_df,
            hash_rule.repairs | rules.mask_phones(self.spec.columns).repairs,
        )

    def survivors(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows of ``screen(raw_df).passing``, for callers that do not need rejects.

        A small table is scanned once and sorted by key. For a large table, sorting is limited to
        the keys and, at most, the candidate duplicate rows.
        """
        if is_large(raw_df):
            return self.screen(raw_df).passing
        row_result = self.screen_each(raw_df)
        return ValidationResult(
            deduplicate_by_key(row_result.rows, self.spec.key), row_result.rules
        ).passing

    def with_amounts_read(self, valid_df: DataFrame) -> DataFrame:
        """Cast amount columns to decimals. The rules have already validated their format."""
        types = self.spec.types
        amount_columns = rules.positive_amount(self.spec.columns).columns
        decimal_columns = [
            name for name in amount_columns if types[name].startswith("decimal")
        ]
        return derive_columns(
            valid_df,
            {name: cells.as_decimal(name, types[name]) for name in decimal_columns},
        )

    def typed(self, valid_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Conform valid rows to the typed schema, appending the columns in ``keep``."""
        return conform_to_schema(
            valid_df, self.spec.typed_columns, self.spec.name, keep
        )
