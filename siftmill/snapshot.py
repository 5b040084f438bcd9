"""A point-in-time view of a folder of extracts, used as the input to every job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftmill.operators.frames import stack_tables
from siftmill.quality.chain import RuleChain
from siftmill.quality.screening import ValidationResult
from siftmill.schema import TableSpec
from siftmill.session import map_concurrently, once_each, run_concurrently
from siftmill.shop import AS_OF, TABLES
from siftmill.sources.conform import standardize_dates
from siftmill.sources.csv_files import read_tables_concurrently
from siftmill.sources.dictionary import DICTIONARY, DataDictionary, read_dictionary
from siftmill.sources.extracts import extract_exists, read_raw


@dataclass
class Snapshot:
    """Raw and clean tables of one input folder, as lazy DataFrames.

    ``salt`` and ``strict_dates`` are passed to each table's :class:`RuleChain`, and
    ``date_layouts`` to :func:`standardize_dates`. Without a data dictionary, no retention period
    applies and no column is authorized for any view.
    """

    spark: SparkSession
    folder: str
    now: datetime = AS_OF
    salt: str = field(default="", repr=False)
    strict_dates: bool = False
    date_layouts: Sequence[str] = ()

    def __post_init__(self) -> None:
        self._raw, self._dictionary = once_each(self._read), once_each(
            self._load_dictionary
        )

    def _read(self, spec: TableSpec) -> DataFrame:
        raw_df = read_raw(self.spark, self.folder, spec)
        return standardize_dates(raw_df, spec.date_columns, self.date_layouts)

    def _load_dictionary(self) -> DataDictionary:
        if not extract_exists(self.spark, self.folder, DICTIONARY):
            return DataDictionary()
        return DataDictionary.load(read_dictionary(self.spark, self.folder), TABLES)

    @property
    def dictionary(self) -> DataDictionary:
        return self._dictionary()

    def arrived(self) -> list[TableSpec]:
        """Return the specs of the shop tables found in the folder. Raise if there are none."""
        specs = [
            spec
            for spec in TABLES
            if extract_exists(self.spark, self.folder, spec.name)
        ]
        if not specs:
            raise FileNotFoundError(f"{self.folder} holds none of the extracts")
        return specs

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return the raw table, with source columns as strings and missing values as null."""
        return self._raw(spec)

    def raw_tables(self, *specs: TableSpec) -> dict[TableSpec, DataFrame]:
        """Read :meth:`raw` tables concurrently, reporting all malformed files in one error."""
        return dict(
            zip(
                specs,
                read_tables_concurrently(self.spark, self.raw, specs),
                strict=True,
            )
        )

    def chain(self, spec: TableSpec) -> RuleChain:
        """Build the rule chain, using the dictionary's retention period if the table has dates."""
        retention_days = (
            self.dictionary.policy(spec.name).retention_days
            if spec.dating_column
            else None
        )
        return RuleChain(spec, self.now, retention_days, self.salt, self.strict_dates)

    def _open(self, spec: TableSpec) -> list:
        """Load the raw table and its rule chain concurrently, since each triggers a Spark job."""
        return run_concurrently(
            self.spark, lambda: self.raw(spec), lambda: self.chain(spec)
        )

    def screened(self, spec: TableSpec) -> ValidationResult:
        """Validate every row against the table's rule chain."""
        raw_df, chain = self._open(spec)
        return chain.screen(raw_df)

    def clean(self, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
        """Return the clean, typed table, plus any ingestion columns listed in ``keep``."""
        raw_df, chain = self._open(spec)
        return chain.typed(chain.survivors(raw_df), keep)

    def clean_tables(self, *specs: TableSpec) -> list[DataFrame]:
        """Load :meth:`clean` tables concurrently and return them in the order of ``specs``."""
        return map_concurrently(self.spark, self.clean, specs)

    def per_table(
        self,
        build_report: Callable[[TableSpec], DataFrame],
        specs: Sequence[TableSpec] = TABLES,
    ) -> DataFrame:
        """Build a report for each table and union the results, labeled by a ``tabla`` column."""
        reports = map_concurrently(self.spark, build_report, specs)
        return stack_tables(
            {spec.name: df for spec, df in zip(specs, reports, strict=True)}
        )
