"""Infer quality rules by profiling a table, so a new extract needs no manual configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from siftmill.functions import cells
from siftmill.functions.quoting import literal
from siftmill.operators.frames import stack_tables, explode_rows, union_all
from siftmill.profiling.columns import value_counts
from siftmill.schema import TableSpec
from siftmill.session import checkpoint, stage

# Maximum fraction of a numeric column that its suggested range may exclude at each tail.
RANGE_TAIL = 0.005

_COLUMN_KEYS = ["tabla", "columna"]


def suggest_rules(
    tables: Mapping[str, DataFrame],
    min_support: float = 0.95,
    listed_share: float = 0.005,
) -> DataFrame:
    """Suggest rules that hold for at least ``min_support`` of the cells in all-string ``tables``.

    Extracts are dirty, so a rule need not hold for every cell; ``violations`` counts the failures.
    Each row has a ``rule_kind`` and its ``parameter``:

    * ``not_null`` and ``unique``: none.
    * ``type``: ``bigint``, ``double``, ``date``, ``timestamp`` or ``boolean``.
    * ``range``: a JSON pair of inclusive bounds.
    * ``allowed_values``: a JSON list of normalized values that each cover at least ``listed_share``
      of the cells; rarer ones count as typos. Lower it to find lists of more than 200 values.
    * ``pattern``: a regular expression matching the whole cell.
    * ``references``: the ``table.column`` of a key in another table.

    The tables are scanned once. All later steps run on their distinct values, and broadcast
    DataFrames have only one row per column.
    """
    counts_by_table = {
        table: value_counts(df, df.columns) for table, df in tables.items()
    }
    values_df = stage(stack_tables(counts_by_table))
    profile_df = checkpoint(_profile_columns(values_df, min_support))

    def filter_by_profile(condition: str) -> DataFrame:
        columns_df = profile_df.filter(condition).select(
            *_COLUMN_KEYS, "present", "different"
        )
        return values_df.filter("value IS NOT NULL").join(
            broadcast(columns_df), _COLUMN_KEYS
        )

    strings_df = filter_by_profile("kind = 'string'")
    keys_df = filter_by_profile(
        f"kind = 'string' AND different >= {min_support} * total"
    )
    candidates_df = union_all(
        rules_df.select(*_COLUMN_KEYS, "rule_kind", "parameter", "checked", "holding")
        for rules_df in (
            _suggest_column_rules(profile_df),
            _suggest_ranges(filter_by_profile("kind IN ('bigint', 'double')")),
            _suggest_allowed_values(
                filter_by_profile("kind = 'string' AND different * 2 <= present"),
                listed_share,
            ),
            _suggest_patterns(strings_df),
            _suggest_foreign_keys(strings_df, keys_df),
        )
    )
    return candidates_df.filter(
        f"checked > 0 AND holding >= {min_support} * checked"
    ).selectExpr(
        *_COLUMN_KEYS,
        "rule_kind",
        "parameter",
        "checked AS checked_cells",
        "checked - holding AS violations",
        "holding / checked AS support",
    )


def _profile_columns(values_df: DataFrame, min_support: float) -> DataFrame:
    """Return each column's cell counts, narrowest type (``kind``) and match count (``fitting``)."""
    type_predicates = {
        "bigint": "number % 1 = 0",
        "double": "number IS NOT NULL",
        "date": "moment = date(moment)",
        "timestamp": "moment IS NOT NULL",
        "boolean": cells.matches_pattern("value", cells.BOOLEAN_PATTERN),
        "string": "value IS NOT NULL",
    }
    match_counts = {
        dtype: f"sum(IF({predicate}, cells, 0))"
        for dtype, predicate in type_predicates.items()
    }
    min_matches = f"greatest(1, {min_support} * {match_counts['string']})"
    when_clauses = (
        f"WHEN {n} >= {min_matches} THEN struct('{dtype}', {n})"
        for dtype, n in match_counts.items()
    )
    return (
        values_df.selectExpr(
            "*",
            f"{cells.number('value')} AS number",
            f"{cells.moment('value')} AS moment",
        )
        .groupBy(*_COLUMN_KEYS)
        .agg(
            expr("sum(cells) AS total"),
            expr(f"{match_counts['string']} AS present"),
            expr("count(value) AS different"),
            expr(f"CASE {' '.join(when_clauses)} END AS best"),
        )
        .selectExpr("* EXCEPT (best)", "best.col1 AS kind", "best.col2 AS fitting")
    )


def _suggest_column_rules(profile_df: DataFrame) -> DataFrame:
    def build_rule(
        kind: str, checked_count: str, valid_count: str, parameter: str = "NULL"
    ) -> dict[str, str]:
        return {
            "rule_kind": literal(kind),
            "parameter": parameter,
            "checked": checked_count,
            "holding": valid_count,
        }

    rules = [
        build_rule("not_null", "total", "present"),
        build_rule("unique", "total", "IF(kind IN ('string', 'bigint'), different, 0)"),
        build_rule(
            "type", "present", "IF(kind = 'string', 0, fitting)", parameter="kind"
        ),
    ]
    return explode_rows(profile_df, _COLUMN_KEYS, rules)


def _suggest_ranges(values_df: DataFrame) -> DataFrame:
    """Suggest rounded range bounds from a histogram with nine bins per power of ten."""
    bin_width = "IF(x = 0, 1, pow(10, floor(log10(abs(x)))))"
    histogram_df = (
        values_df.selectExpr(*_COLUMN_KEYS, "cells", f"{cells.number('value')} AS x")
        .filter("abs(x) < double('inf')")
        .selectExpr("*", f"{bin_width} AS unit")
        .groupBy(
            *_COLUMN_KEYS,
            expr("float(floor(round(x / unit, 9)) * unit) AS low"),
            expr("float(ceil(round(x / unit, 9)) * unit) AS high"),
        )
        .agg(F.sum("cells").alias("cells"))
    )
    partition_clause = "PARTITION BY tabla, columna"
    return (
        histogram_df.selectExpr(
            "*",
            f"sum(cells) OVER ({partition_clause}) AS checked",
            f"sum(cells) OVER ({partition_clause} ORDER BY low, high) AS up_to",
        )
        .filter(
            f"up_to > {RANGE_TAIL} * checked AND up_to - cells < {1 - RANGE_TAIL} * checked"
        )
        .groupBy(*_COLUMN_KEYS, "checked", lit("range").alias("rule_kind"))
        .agg(
            expr("to_json(array(min(low), max(high))) AS parameter"),
            F.sum("cells").alias("holding"),
        )
    )


def _suggest_allowed_values(values_df: DataFrame, listed_share: float) -> DataFrame:
    """Suggest frequent values as allowed, collecting at most ``1 / listed_share`` per column."""
    return (
        values_df.groupBy(
            *_COLUMN_KEYS, "present", expr(f"{cells.normalize_text('value')} AS word")
        )
        .agg(F.sum("cells").alias("cells"))
        .filter(f"cells > 1 AND cells >= {listed_share} * present")
        .groupBy(*_COLUMN_KEYS, expr("present AS checked"))
        .agg(
            expr("sort_array(collect_list(word)) AS words"),
            F.sum("cells").alias("holding"),
        )
        .selectExpr("*", "'allowed_values' AS rule_kind", "to_json(words) AS parameter")
    )


def _suggest_patterns(values_df: DataFrame) -> DataFrame:
    """Suggest regexes for codes with fixed text around digit sequences, such as ``CLI-00001``."""
    metacharacters = literal(r"[\\^$.|?*+()\[\]{}]")
    replacement = literal(r"\\$0")
    escaped_expr = f"regexp_replace(value, {metacharacters}, {replacement})"
    pattern_expr = f"regexp_replace({escaped_expr}, '[0-9]+', '[0-9]+')"
    return (
        values_df.filter("value RLIKE '[0-9]'")
        .groupBy(
            *_COLUMN_KEYS,
            expr("present AS checked"),
            expr(f"{pattern_expr} AS parameter"),
        )
        .agg(F.sum("cells").alias("holding"))
        .selectExpr("*", "'pattern' AS rule_kind")
    )


def _suggest_foreign_keys(values_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Suggest foreign keys to other tables. Each value joins to at most one row per key column."""
    parent_keys_df = keys_df.selectExpr(
        "value", "tabla AS parent", "tabla || '.' || columna AS parameter"
    )
    return (
        values_df.join(parent_keys_df, "value")
        .filter("tabla <> parent")
        .groupBy(*_COLUMN_KEYS, expr("present AS checked"), "parameter")
        .agg(F.sum("cells").alias("holding"))
        .selectExpr("*", "'references' AS rule_kind")
    )


def draft_spec(
    suggestions_df: DataFrame, table: str, columns: Sequence[str]
) -> TableSpec:
    """Build a spec for ``table`` from its suggested rules, to review before use in a rule chain.

    The first unique column becomes the key.
    """
    table_rules = suggestions_df.filter(col("tabla") == table).collect()

    def get_parameters(kind: str) -> dict[str, str]:
        parameters = {
            rule.columna: rule.parameter
            for rule in table_rules
            if rule.rule_kind == kind
        }
        return {name: parameters[name] for name in columns if name in parameters}

    key = next(iter(get_parameters("unique")), None)
    if key is None:
        raise ValueError(
            f"no column of {table} is close enough to unique to be its key"
        )
    return TableSpec(
        name=table,
        types={
            name: get_parameters("type").get(name, "string") for name in [key, *columns]
        },
        critical=tuple(dict.fromkeys([key, *get_parameters("not_null")])),
        allowed_values={
            name: json.loads(v) for name, v in get_parameters("allowed_values").items()
        },
    )
