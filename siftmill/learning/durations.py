"""Imputation of missing event durations, the most common reason events are rejected."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from siftmill.functions import cells
from siftmill.operators.frames import derive_columns, create_local_df
from siftmill.shop import COUNTRIES, DEVICES, EVENT_TYPES

MIN_SECONDS, MAX_SECONDS = 1, 3600

# Predictors, most informative first. Missing and unknown values share one extra level, which
# limits the model to a few hundred combinations regardless of the data.
PREDICTORS = {"tipo_evento": EVENT_TYPES, "dispositivo": DEVICES, "pais": COUNTRIES}

_PREDICTOR_INDEX_EXPRESSIONS = {
    f"_{name}": cells.position_in_list(name, values)
    for name, values in PREDICTORS.items()
}


def with_known_seconds(raw_events: DataFrame) -> DataFrame:
    """Add ``known_seconds``: the duration if it is a number in the valid range, otherwise null."""
    parsed_df = raw_events.selectExpr(
        "*", f"{cells.number('duracion_seg')} AS known_seconds"
    )
    is_in_range = f"known_seconds BETWEEN {MIN_SECONDS} AND {MAX_SECONDS}"
    return derive_columns(
        parsed_df, {"known_seconds": f"IF({is_in_range}, known_seconds, NULL)"}
    )


@dataclass(frozen=True)
class DurationModel:
    """Median duration in seconds per predictor prefix. The median minimizes absolute error."""

    medians: Mapping[tuple[int, ...], float]

    @classmethod
    def fit(cls, raw_events: DataFrame, min_events: int = 30) -> DurationModel:
        """Compute the global median and the median of each group with at least ``min_events``.

        Durations are first counted in one-second bins to bound the memory used by exact medians.
        """
        histogram = (
            derive_columns(with_known_seconds(raw_events), _PREDICTOR_INDEX_EXPRESSIONS)
            .groupBy(
                *_PREDICTOR_INDEX_EXPRESSIONS, F.round("known_seconds").alias("seconds")
            )
            .count()
        )
        medians_df = (
            histogram.rollup(*_PREDICTOR_INDEX_EXPRESSIONS)
            .agg(
                expr("percentile(seconds, 0.5, count) AS median"),
                expr("sum(count) FILTER (WHERE seconds IS NOT NULL) AS events"),
            )
            .filter("median IS NOT NULL")
        )
        medians_by_prefix = {}
        for *levels, median, event_count in medians_df.collect():
            prefix = tuple(level for level in levels if level is not None)
            if event_count >= min_events or not prefix:
                medians_by_prefix[prefix] = median
        return cls(medians_by_prefix)

    def _estimate(self, levels: tuple[int, ...]) -> float:
        """Return the median of the longest matching prefix, falling back to ``MIN_SECONDS``."""
        prefixes = (levels[:length] for length in range(len(levels), -1, -1))
        return next(
            (self.medians[p] for p in prefixes if p in self.medians), float(MIN_SECONDS)
        )

    def predict(self, raw_events: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` without overwriting the measured duration."""
        level_combinations = product(
            *(range(len(values) + 1) for values in PREDICTORS.values())
        )
        estimates_df = create_local_df(
            raw_events.sparkSession,
            [(*levels, self._estimate(levels)) for levels in level_combinations],
            ", ".join(
                [
                    *(f"{name} int" for name in _PREDICTOR_INDEX_EXPRESSIONS),
                    "predicted_seconds double",
                ]
            ),
        )
        indexed_df = derive_columns(raw_events, _PREDICTOR_INDEX_EXPRESSIONS)
        return indexed_df.join(
            broadcast(estimates_df), list(_PREDICTOR_INDEX_EXPRESSIONS), "left"
        ).drop(*_PREDICTOR_INDEX_EXPRESSIONS)
