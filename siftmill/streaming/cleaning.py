"""Validate streaming rows and maintain running sales totals.

Duplicates must be detected and quarantined no matter how late they arrive. Spark's
``dropDuplicates`` would keep an arbitrary row and discard the rest, so these jobs treat each
micro-batch as an incremental load and track previously seen keys in a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from siftmill.operators.frames import normalize_text_columns
from siftmill.plans.incremental import IncrementalTable, validate_batch
from siftmill.quality.chain import RuleChain
from siftmill.sources.batches import BatchStore
from siftmill.streaming.feeds import commit_each_batch

_TOTALS_SCHEMA = "fecha_pedido date, pais_envio string, total_pedidos bigint, ingresos_totales decimal(24,2)"


class CleanStream(IncrementalTable):
    """Loads a stream of raw rows into a typed table, its quarantine and a per-batch audit log."""

    def start(
        self, raw_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Resume from the checkpoint; see :func:`feeds.start` for ``every``."""
        return [commit_each_batch(raw_df, self.store, self.write, every)]


@dataclass(frozen=True)
class SalesByCountry:
    """Valid order counts and net revenue per order date and country, with no lateness limit."""

    store: BatchStore
    chain: RuleChain

    def start(
        self, raw_orders_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Resume from the checkpoint; see :func:`feeds.start` for ``every``."""
        return [commit_each_batch(raw_orders_df, self.store, self._add, every)]

    def _add(self, batch_id: int, raw_orders_df: DataFrame) -> None:
        validation = validate_batch(self.store, self.chain, raw_orders_df)
        orders_df = normalize_text_columns(
            self.chain.typed(validation.passing), "pais_envio"
        )
        sales_df = orders_df.filter("fecha_pedido IS NOT NULL").selectExpr(
            "fecha_pedido",
            "pais_envio",
            "1L AS total_pedidos",
            "total_neto AS ingresos_totales",
        )
        if self.store.committed():
            sales_df = sales_df.unionByName(self.read())
        totals_df = sales_df.groupBy("fecha_pedido", "pais_envio").agg(
            expr("sum(total_pedidos) AS total_pedidos"),
            expr("CAST(sum(ingresos_totales) AS decimal(24,2)) AS ingresos_totales"),
        )
        self.store.write_latest("totals", totals_df)

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch."""
        return self.store.read_latest("totals", _TOTALS_SCHEMA)
