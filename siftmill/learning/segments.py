"""Customer segmentation by k-means clustering on recency, frequency and spend (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from siftmill.operators.frames import create_local_df
from siftmill.sources.tables import StoredTable

RFM_FEATURES = ("recency_days", "order_count", "spend")

_POINTS_PER_TASK = 100_000
_MIN_TASKS = 4
_MODEL_SCHEMA = (
    "segment_no int, centre array<double>, means array<double>, scales array<double>"
)


@dataclass(frozen=True)
class SegmentModel:
    """Scaling for the log-transformed :data:`RFM_FEATURES`, and the centroids in segment order."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, k: int = 5, seed: int = 1) -> SegmentModel:
        """Fit up to ``k`` segments, numbered by ascending mean spend. Scans ``profiles`` repeatedly.

        The result is independent of input partitioning and order: MLlib seeds its centroids per
        partition, so the points are first repartitioned and sorted by value.
        """
        log_exprs = [f"log1p({feature})" for feature in RFM_FEATURES]
        count, means, stddevs = profiles.selectExpr(
            "count(*)",
            f"array({', '.join(f'round(avg({x}), 9)' for x in log_exprs)})",
            f"array({', '.join(f'round(stddev_pop({x}), 9)' for x in log_exprs)})",
        ).first()
        origin = [0.0] * len(RFM_FEATURES)
        if not any(stddevs):
            return cls(origin, origin, [origin])
        model = cls(means, [1 / stddev if stddev else 0.0 for stddev in stddevs], [])

        points = (
            model._with_point(profiles)
            .groupBy("_point")
            .count()
            .repartition(max(_MIN_TASKS, ceil(count / _POINTS_PER_TASK)), "_point")
            .sortWithinPartitions("_point")
        )
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=k, seed=seed, maxIter=100, tol=5e-3, weightCol="count", solver="row"
        )
        fitted = k_means.fit(
            points.withColumn("features", array_to_vector(col("_point")))
        )
        model = replace(
            model, centres=[centre.tolist() for centre in fitted.clusterCenters()]
        )
        return model._completed(profiles, k)

    def _completed(self, profiles: DataFrame, k: int) -> SegmentModel:
        """Sort non-empty clusters by mean spend, reseeding empty ones from the farthest point."""
        model = self
        while True:
            segment_stats = (
                model._with_distances(profiles)
                .groupBy("segment_no")
                .agg(
                    expr("avg(spend) AS spend"),
                    expr("max(array_min(_distances)) AS misfit"),
                    expr(
                        "max(struct(array_min(_distances), _point))._point AS farthest"
                    ),
                )
                .collect()
            )
            segment_stats.sort(key=lambda segment: (segment.spend, segment.segment_no))
            centres = [
                model.centres[segment.segment_no - 1] for segment in segment_stats
            ]
            worst_fit = max(segment_stats, key=lambda segment: segment.misfit)
            if len(segment_stats) == k or worst_fit.misfit == 0:
                return replace(model, centres=centres)
            model = replace(model, centres=[*centres, worst_fit.farthest])

    def _with_point(self, profiles: DataFrame) -> DataFrame:
        scaling = zip(RFM_FEATURES, self.means, self.scales, strict=True)
        scaled = (
            f"(log1p({feature}) - {mean!r}D) * {scale!r}D"
            for feature, mean, scale in scaling
        )
        return profiles.selectExpr("*", f"array({', '.join(scaled)}) AS _point")

    def _with_distances(self, profiles: DataFrame) -> DataFrame:
        distances = (
            " + ".join(
                f"pow(_point[{axis}] - ({x!r}D), 2)" for axis, x in enumerate(centre)
            )
            for centre in self.centres
        )
        return (
            self._with_point(profiles)
            .selectExpr("*", f"array({', '.join(distances)}) AS _distances")
            .selectExpr(
                "*",
                "int(array_position(_distances, array_min(_distances))) AS segment_no",
            )
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``segment_no`` of each customer's nearest centroid."""
        return self._with_distances(profiles).drop("_point", "_distances")

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with one row per segment: its centroid and the scaling parameters."""
        rows = [
            (segment_no, c, self.means, self.scales)
            for segment_no, c in enumerate(self.centres, start=1)
        ]
        table.replace(create_local_df(table.spark, rows, _MODEL_SCHEMA).coalesce(1))

    @classmethod
    def load(cls, table: StoredTable) -> SegmentModel:
        """Load a model written by :meth:`save`."""
        rows = sorted(table.read().collect())
        return cls(rows[0].means, rows[0].scales, [row.centre for row in rows])
