"""Row-level validation: tag each row with the number of its first failed check, if any."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siftmill.functions.quoting import identifier, literals
from siftmill.operators.frames import derive_columns
from siftmill.quality.rules import Rule
from siftmill.schema import ARRIVAL_ORDER_COLUMN

# Holds the 1-based number of the row's first failed check, or null if the row is valid.
FAILED_CHECK_COLUMN = "_failed_check"


def first_failure_sql(rules: Sequence[Rule]) -> str:
    """Build SQL for the number of a row's first failed check. Later checks are not evaluated."""
    checks = [check for rule in rules for check in rule.checks]
    branches = [
        f"WHEN {check.fails} THEN {check_no}"
        for check_no, check in enumerate(checks, start=1)
    ]
    return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS int)"


@dataclass(frozen=True)
class ValidationResult:
    """A validated table in which every row is marked as either passing or rejected.

    ``row_count`` is set for large tables whose duplicates were flagged using a bitmap.
    """

    rows: DataFrame
    rules: Sequence[Rule]
    row_count: int | None = None

    @classmethod
    def by(cls, raw_df: DataFrame, *rules: Rule) -> ValidationResult:
        """Validate each row against ``rules``, in order.

        The result is wrapped in a generator to block predicate pushdown. A pushed-down filter would
        re-evaluate the checks and make the generated scan method too large for the JVM to compile.
        """
        failed_check_sql = (
            f"explode(array({first_failure_sql(rules)})) AS {FAILED_CHECK_COLUMN}"
        )
        return cls(raw_df.selectExpr("*", failed_check_sql), rules)

    def preceded_by(self, rule: Rule) -> ValidationResult:
        """Apply ``rule`` as if it had come first, without re-evaluating the other rules."""
        failed_check_sql = f"coalesce({first_failure_sql([rule])}, {FAILED_CHECK_COLUMN} + {len(rule.checks)})"
        return ValidationResult(
            derive_columns(self.rows, {FAILED_CHECK_COLUMN: failed_check_sql}),
            [rule, *self.rules],
        )

    def followed_by(self, rule: Rule) -> ValidationResult:
        """Apply ``rule`` to the rows that have passed so far, in a separate generator."""
        df = self.rows
        if rule.checks:
            check_offset = sum(len(prior_rule.checks) for prior_rule in self.rules)
            failed_check_sql = f"coalesce({FAILED_CHECK_COLUMN}, {first_failure_sql([rule])} + {check_offset})"
            df = df.selectExpr(
                f"* EXCEPT ({FAILED_CHECK_COLUMN})",
                f"explode(array({failed_check_sql})) AS {FAILED_CHECK_COLUMN}",
            )
        return ValidationResult(df, [*self.rules, rule])

    @property
    def passing(self) -> DataFrame:
        """The rows that pass every check, with the rules' repairs applied."""
        return self.repaired(
            self.rows.filter(f"{FAILED_CHECK_COLUMN} IS NULL").drop(FAILED_CHECK_COLUMN)
        )

    def repaired(self, valid_df: DataFrame) -> DataFrame:
        """Apply the rules' repairs to raw rows that are known to be valid."""
        return derive_columns(
            valid_df,
            {name: sql for rule in self.rules for name, sql in rule.repairs.items()},
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows, unmodified, plus ``regla``, ``columna`` and ``motivo_error``."""
        return self.failures(
            f"* EXCEPT ({FAILED_CHECK_COLUMN})", "regla", "columna", "motivo_error"
        )

    @property
    def rejected_by_rule(self) -> DataFrame:
        """:attr:`rejected`, rebalanced so that rare failures do not produce a small file per task.

        Error messages are built after the shuffle. Salting limits skew from rules that fail often.
        """
        failed_df = self.rows.filter(f"{FAILED_CHECK_COLUMN} IS NOT NULL")
        salted_df = failed_df.selectExpr(
            "*", f"pmod(xxhash64({ARRIVAL_ORDER_COLUMN}), 64) AS _salt"
        )
        rebalanced_df = salted_df.hint("rebalance", FAILED_CHECK_COLUMN, "_salt").drop(
            "_salt"
        )
        return ValidationResult(rebalanced_df, self.rules).rejected

    def failures(self, *columns: str) -> DataFrame:
        """Return :meth:`verdicts` for the rejected rows only."""
        failed_result = ValidationResult(
            self.rows.filter(f"{FAILED_CHECK_COLUMN} IS NOT NULL"), self.rules
        )
        return failed_result.verdicts(*columns)

    def verdicts(self, *columns: str) -> DataFrame:
        """Select ``columns`` from all rows, including any of these details (null for valid rows):

        ``regla`` (the rule label), ``columna``, ``problem``, ``found_text`` (the invalid value)
        and ``motivo_error`` (the error message).
        """
        detail_exprs = self._details()
        return self.rows.selectExpr(
            *(
                f"{detail_exprs[name]} AS {name}" if name in detail_exprs else name
                for name in columns
            )
        )

    def _details(self) -> dict[str, str]:
        """Build SQL for the failure details, using array lookups to keep generated code small."""
        checks = [check for rule in self.rules for check in rule.checks]

        def lookup_sql(values: Iterable[str]) -> str:
            return f"get(CAST(array({literals(values)}) AS array<string>), {FAILED_CHECK_COLUMN} - 1)"

        value_exprs = {
            check_no: identifier(check.column)
            for check_no, check in enumerate(checks, start=1)
        }
        message_value_exprs = {
            check_no: f"coalesce({value_exprs[check_no]}, 'nothing')"
            for check_no, check in enumerate(checks, start=1)
            if check.quotes_value
        }
        reason_sql = lookup_sql(check.reason for check in checks)
        return {
            "regla": lookup_sql(rule.label for rule in self.rules for _ in rule.checks),
            "columna": lookup_sql(check.column for check in checks),
            "problem": lookup_sql(check.problem for check in checks),
            "found_text": _map_failed_check_sql(value_exprs),
            "motivo_error": f"{reason_sql} || coalesce('; found ' || {_map_failed_check_sql(message_value_exprs)}, '')",
        }


def _map_failed_check_sql(exprs_by_check: Mapping[int, str]) -> str:
    branches = [
        f"WHEN {check_no} THEN {expr}" for check_no, expr in exprs_by_check.items()
    ]
    return (
        f"CASE {FAILED_CHECK_COLUMN} {' '.join(branches)} END"
        if exprs_by_check
        else "CAST(NULL AS string)"
    )
