"""Identity resolution: link one person's accounts, which key-based deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftmill.functions import cells
from siftmill.operators.components import connected_components
from siftmill.operators.joins import GroupAggregates
from siftmill.operators.keys import deduplicate_by_key, repeated_keys
from siftmill.session import checkpoint

MIN_PHONE_DIGITS = 7


def resolve_identities(raw_customers_df: DataFrame) -> DataFrame:
    """Group accounts linked transitively by shared emails or phones; no contact data is returned.

    Short phone numbers and placeholders of one repeated digit are ignored. Each account is linked
    to the earliest account with the same contact, so the number of edges is linear rather than
    quadratic in the number of accounts sharing it.
    """
    digits_expr = "regexp_replace(telefono, '[^0-9]+', '')"
    is_valid_phone = (
        f"length(phone) >= {MIN_PHONE_DIGITS} AND replace(phone, left(phone, 1)) <> ''"
    )
    accounts_df = checkpoint(
        deduplicate_by_key(
            raw_customers_df.filter("cliente_id IS NOT NULL"), "cliente_id"
        )
        .selectExpr("fila", "cliente_id", "email", f"{digits_expr} AS phone")
        .selectExpr(
            "fila",
            "cliente_id",
            f"IF(contains(email, '@'), {cells.normalize_text('email')}, NULL) AS email",
            f"IF({is_valid_phone}, phone, NULL) AS phone",
        )
    )
    contacts_df = accounts_df.selectExpr(
        "fila", "explode(array(email, phone)) AS contact"
    ).dropna()
    edges_df = (
        repeated_keys(contacts_df, ["contact"])
        .attach(contacts_df)
        .select("fila", "_first")
    )
    components_df = connected_components(edges_df.toDF("a", "b")).toDF(
        "fila", "component"
    )

    linked_df = checkpoint(
        accounts_df.select("fila", "cliente_id").join(components_df, "fila")
    )
    groups_df = GroupAggregates.of(
        linked_df,
        ["component"],
        {"smallest": "min(cliente_id)", "size": "count(*)"},
        salt_by="fila",
    ).attach(linked_df.drop("cliente_id"))
    return accounts_df.join(groups_df, "fila", "left").selectExpr(
        "cliente_id",
        "coalesce(smallest, cliente_id) AS group_id",
        "coalesce(size, 1L) AS group_size",
    )
