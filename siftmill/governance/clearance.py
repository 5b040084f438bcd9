"""Views that enforce row- and column-level access control by clearance level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftmill.schema import TableSpec
from siftmill.sources.conform import conform_to_schema
from siftmill.sources.dictionary import (
    CLASSIFICATION_LEVELS,
    DataDictionary,
    classification_level_sql,
)

ROW_CLASSIFICATION_COLUMN = "clasificacion_dato"


def publish_views_for_clearance(
    clean_tables: Mapping[TableSpec, DataFrame],
    dictionary: DataDictionary,
    clearance: str,
) -> dict[str, DataFrame]:
    """Create a temporary view per table with the typed columns and rows ``clearance`` permits.

    Table and column classifications come from the dictionary; row classifications come from the
    label retained in the clean layer. Anything unlisted or unlabeled defaults to the highest
    level. A table with no visible columns gets no view, and any existing view is dropped.
    """
    max_level = CLASSIFICATION_LEVELS.index(clearance) + 1
    views = {}
    for spec, df in clean_tables.items():
        visible_columns = {
            name: data_type
            for name, data_type in spec.typed_columns.items()
            if dictionary.level(spec.name, name) <= max_level
        }
        if visible_columns:
            authorized_df = df.filter(
                f"{classification_level_sql(ROW_CLASSIFICATION_COLUMN)} <= {max_level}"
            )
            views[spec.name] = conform_to_schema(authorized_df, visible_columns)
            views[spec.name].createOrReplaceTempView(spec.name)
        else:
            df.sparkSession.catalog.dropTempView(spec.name)
    return views
