"""Quarantine monitoring: rule overlap, daily rejection rate drift and samples for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from siftmill.functions.quoting import literal
from siftmill.operators.keys import flag_duplicates, repeated_keys
from siftmill.operators.ordering import top_per_group
from siftmill.quality.chain import RuleChain
from siftmill.quality.rules import DUPLICATE_FLAG_COLUMN, unique_key
from siftmill.session import stage


def compute_rule_overlap(raw_df: DataFrame, chain: RuleChain) -> DataFrame:
    """Count rows by the full set of rules they fail, rather than by their first failure.

    The set is shuffled as a bitmask and converted to rule labels after aggregation.
    """
    key = chain.spec.key
    rules = [unique_key(key), *(rule for rule in chain.row_rules if rule.checks)]
    key_bit, *row_bits = (
        f"IF({rule.fails}, {1 << bit}, 0)" for bit, rule in enumerate(rules)
    )
    bitmask_df = raw_df.select(key, "fila", expr(f"{' + '.join(row_bits)} AS row_mask"))
    labels = (
        f"IF(bit_get(mask, {n}) = 1, {literal(r.label)}, NULL)"
        for n, r in enumerate(rules)
    )
    return (
        flag_duplicates(
            bitmask_df, repeated_keys(raw_df, [key]).staged(), DUPLICATE_FLAG_COLUMN
        )
        .groupBy(expr(f"{key_bit} + row_mask AS mask"))
        .agg(expr("count(*) AS row_count"), expr("min(fila) AS first_fila"))
        .selectExpr(
            f"IF(mask = 0, 'none', concat_ws('+', {', '.join(labels)})) AS failed_rules",
            "row_count",
            "first_fila",
        )
    )


def compute_daily_drift(
    outcomes_df: DataFrame,
    baseline_days: int = 28,
    min_rows: int = 20,
    alert_factor: int = 2,
) -> DataFrame:
    """Compare each batch date's rejection rate with that of the preceding ``baseline_days``.

    ``outcomes_df`` has each raw row's ``tabla``, ``lote`` and ``regla`` (null if the row passed).
    ``alert`` flags days with at least ``min_rows`` rows and a rate above ``alert_factor`` times
    the baseline, compared as exact fractions. Each window holds one row per calendar day.
    """
    daily_counts_df = outcomes_df.groupBy("tabla", "lote").agg(
        expr("count(*) AS row_count"), expr("count(regla) AS rejected_rows")
    )
    baseline_window = f"""(PARTITION BY tabla ORDER BY unix_date(lote)
        RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    exceeds_threshold = f"""CAST(rejected_rows AS decimal(18,0)) * earlier_rows
        > {alert_factor} * CAST(earlier_rejected AS decimal(18,0)) * row_count"""
    return daily_counts_df.selectExpr(
        "*",
        f"sum(row_count) OVER {baseline_window} AS earlier_rows",
        f"sum(rejected_rows) OVER {baseline_window} AS earlier_rejected",
    ).selectExpr(
        "tabla",
        "lote",
        "row_count",
        "rejected_rows",
        "rejected_rows / row_count AS reject_rate",
        "earlier_rejected / earlier_rows AS baseline_rate",
        f"coalesce(row_count >= {min_rows} AND {exceeds_threshold}, false) AS alert",
    )


def sample_rejects(rejected_df: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a sample of rejects, stratified by table and rule and independent of storage order.

    Rows are ranked by the SHA-256 of ``tabla:fila``, so owners can reproduce the sample anywhere.
    Each stratum is hashed into ``per_stratum`` buckets. A hash above every bucket's minimum cannot
    be sampled, so only a few rows are sorted. The only broadcast has one row per stratum.
    """
    stratum_keys = ["tabla", "regla"]
    hash_expr = "sha2(concat(tabla, ':', fila), 256)"
    prefix_expr = f"int(conv(left({hash_expr}, 7), 16, 10)) AS prefix"
    rejected_df = stage(
        rejected_df.selectExpr(*stratum_keys, "fila", "columna", prefix_expr)
    )
    bucket = pmod(xxhash64("fila"), lit(max(per_stratum, 1)))
    buckets_df = rejected_df.groupBy(*stratum_keys, bucket).agg(
        expr("count(*) AS lot_rows"), expr("min(prefix) AS smallest")
    )
    strata_df = buckets_df.groupBy(*stratum_keys).agg(
        expr("sum(lot_rows) AS stratum_rows"),
        expr(f"IF(count(smallest) >= {per_stratum}, max(smallest), NULL) AS cut"),
    )
    candidates_df = rejected_df.join(broadcast(strata_df), stratum_keys).filter(
        "(prefix > cut) IS NOT TRUE"
    )
    hashed_df = candidates_df.selectExpr("*", f"{hash_expr} AS ticket")
    sample_df = top_per_group(
        hashed_df, stratum_keys, "ticket, fila", per_stratum, "draw_no"
    )
    return sample_df.select(*stratum_keys, "draw_no", "fila", "columna", "stratum_rows")
