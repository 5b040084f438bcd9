"""Month-over-month distribution shift (data drift), which can occur without any rule failing."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from siftmill.functions import cells
from siftmill.functions.quoting import literal
from siftmill.operators.frames import explode_rows
from siftmill.operators.ordering import SlicedWindow
from siftmill.schema import TableSpec
from siftmill.session import stage

_COMPARISON_KEYS = ["tabla", "columna", "lote_month"]
_VALUE_KEYS = [*_COMPARISON_KEYS, "number", "word"]
_VALUES_PER_TASK = 500_000


def count_monthly_values(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each ``number`` or normalised category (``word``) per ingestion month and column."""
    numeric = [
        (name, cells.number(name), "string(NULL)") for name in spec.number_columns
    ]
    categorical = [
        (name, "double(NULL)", cells.normalize_text(name))
        for name in spec.allowed_values
    ]
    row_exprs = (
        {"columna": literal(name), "number": num, "word": cat}
        for name, num, cat in numeric + categorical
    )
    values = explode_rows(raw, ["trunc(lote, 'month') AS lote_month"], row_exprs)
    return (
        values.dropna(how="all", subset=["number", "word"])
        .groupBy(*values.columns)
        .count()
    )


def compute_distribution_shifts(counts: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` between each month's distribution and the previous month's.

    ``counts`` is the output of :func:`count_monthly_values` with a ``tabla`` column added. Numeric
    columns use the Kolmogorov-Smirnov distance and categorical columns use total variation
    distance. The only broadcast table has one row per column and month. Partitions are sized by
    value count, because these rows compress so well that shuffle size is a poor proxy for memory.
    """
    counts = stage(counts)
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(2 * counts.count() / _VALUES_PER_TASK), parallelism)
    as_current = {"month": "lote_month", "now": "count", "before": "0L"}
    as_previous = {"month": "add_months(lote_month, 1)", "now": "0L", "before": "count"}
    paired = stage(
        explode_rows(
            counts, ["tabla", "columna", "number", "word"], [as_current, as_previous]
        )
        .withColumnRenamed("month", "lote_month")
        .repartition(num_partitions, *_VALUE_KEYS)
        .groupBy(*_VALUE_KEYS)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals = paired.groupBy(*_COMPARISON_KEYS).agg(
        expr("IF(count(word) > 0, 'category', 'number') AS kind"),
        F.sum("now").alias("value_count"),
        F.sum("before").alias("previous_count"),
    )
    window = SlicedWindow.of(
        paired.filter("number IS NOT NULL"),
        _COMPARISON_KEYS,
        ["number"],
        num_partitions,
    )
    running = window.with_total_before("lower", "now").with_total_before(
        "was_lower", "before"
    )
    cumulative = running.rows.selectExpr(
        *_COMPARISON_KEYS, "lower + now", "was_lower + before"
    )
    category_counts = paired.filter("word IS NOT NULL").select(
        *_COMPARISON_KEYS, "now", "before"
    )

    diff = "abs(now / value_count - try_divide(before, previous_count))"
    distance = (
        f"IF(kind = 'number', max({diff}), sum({diff}) / greatest(sum({diff}), 2))"
    )
    return (
        category_counts.union(cumulative)
        .join(broadcast(totals.filter("value_count > 0")), _COMPARISON_KEYS)
        .groupBy(*totals.columns)
        .agg(expr(f"{distance} AS distance"))
    )
