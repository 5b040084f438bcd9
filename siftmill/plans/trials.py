"""Standalone trials of a single rule, masking or extra date formats on the raw extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftmill.functions import cells
from siftmill.functions.quoting import identifier, literal
from siftmill.governance.protection import protect
from siftmill.operators.frames import derive_columns, stack_tables, explode_rows
from siftmill.quality import rules
from siftmill.quality.chain import apply_alone
from siftmill.schema import TableSpec
from siftmill.session import run_concurrently
from siftmill.snapshot import Snapshot
from siftmill.sources.conform import standardize_dates
from siftmill.sources.tables import overwrite_parquet


def write_rule_split(snapshot: Snapshot, label: str, folder: str) -> DataFrame:
    """Split each extract using only rule ``label``, write both outputs and return their counts.

    Passing rows are written to ``folder/TABLE/passing`` with repairs applied, and rejected rows
    to ``folder/TABLE/rejected`` with their rejection reasons.
    """

    def write_split(spec: TableSpec) -> DataFrame:
        table_rules = [rules.unique_key(spec.key), *snapshot.chain(spec).row_rules]
        split = apply_alone(
            snapshot.raw(spec), {rule.label: rule for rule in table_rules}[label]
        )
        passing, rejected = run_concurrently(
            snapshot.spark,
            lambda: overwrite_parquet(split.passing, f"{folder}/{spec.name}/passing"),
            lambda: overwrite_parquet(split.rejected, f"{folder}/{spec.name}/rejected"),
        )
        stored = stack_tables(
            {"passing": passing.select(), "rejected": rejected.select()}
        )
        return stored.selectExpr(
            "count_if(tabla = 'passing') AS passing_rows",
            "count_if(tabla = 'rejected') AS rejected_rows",
        )

    return snapshot.per_table(write_split, snapshot.arrived())


def write_masked_extracts(snapshot: Snapshot, folder: str) -> DataFrame:
    """Write each extract to ``folder/TABLE`` with its sensitive columns redacted or hashed."""

    def write_masked(spec: TableSpec) -> DataFrame:
        df = overwrite_parquet(
            protect(snapshot.raw(spec), snapshot.salt), f"{folder}/{spec.name}"
        )
        return df.selectExpr("count(*) AS stored_rows")

    return snapshot.per_table(write_masked, snapshot.arrived())


def evaluate_date_formats(
    snapshot: Snapshot, spec: TableSpec, formats: Sequence[str]
) -> DataFrame:
    """Retry each unparseable date with ``formats``.

    Returns the original text, the parsed value and the rule its row fails before and after.
    """
    raw_cols = {
        name: f"_written_{index}" for index, name in enumerate(spec.date_columns)
    }

    def is_unparseable(name: str) -> str:
        return f"{identifier(name)} IS NOT NULL AND {cells.moment(name)} IS NULL"

    df = snapshot.screened(spec).verdicts(
        "fila", *map(identifier, spec.columns), "regla"
    )
    df = df.filter(" OR ".join(map(is_unparseable, raw_cols))).withColumnRenamed(
        "regla", "was"
    )
    df = derive_columns(
        df, {raw_col: identifier(name) for name, raw_col in raw_cols.items()}
    )
    rechecked = snapshot.chain(spec).screen_each(
        standardize_dates(df, spec.date_columns, formats)
    )
    row_exprs = (
        {"columna": literal(name), "found_text": raw_col, "read_as": cells.moment(name)}
        for name, raw_col in raw_cols.items()
    )
    return (
        explode_rows(
            rechecked.verdicts("*", "regla"), ["fila", "was", "regla"], row_exprs
        )
        .filter(is_unparseable("found_text"))
        .selectExpr(
            "* EXCEPT (was, regla)",
            "coalesce(was, 'none') AS regla_before",
            "IF(was = 'R1', was, coalesce(regla, 'none')) AS regla_after",
        )
    )
