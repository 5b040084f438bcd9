"""Layout of the output folder shared by data quality runs.

::

    clean/TABLE/                                 valid rows with all source columns
    typed/TABLE/                                 typed table (see TypedTable)
    quarantine/TABLE/ejecucion=RUN/regla=RULE/   rejected rows with their rejection reason
    logs/audit/ejecucion=RUN/tabla=TABLE/        audit log
    logs/quarantine/ejecucion=RUN/tabla=TABLE/   quarantine index
    logs/progress/RUN/                           completed steps of a run
    results/NAME.csv/                            business results
    reports/ejecucion=RUN/                       quality report

Run-specific output is partitioned by run. Rewriting it overwrites only that run's partition
and leaves other runs unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.quoting import timestamp
from siftmill.schema import TableSpec
from siftmill.session import map_concurrently, scratch_folder
from siftmill.sources.conform import conform_to_schema
from siftmill.sources.csv_files import write_csv
from siftmill.sources.files import exists, validate_path_segment
from siftmill.sources.tables import overwrite_parquet
from siftmill.sources.typed_tables import TypedTable

RUN_NAME_FORMAT = "%Y-%m-%d_%H-%M-%S"
AUDIT_LOG, QUARANTINE_LOG = "audit", "quarantine"

_LOG_COLUMNS = {
    AUDIT_LOG: (
        "paso int, regla string, campo_evaluado string, total_recibidos bigint, "
        "pasan_a_calidad bigint, enviados_a_cuarentena bigint, removed_in_step bigint, "
        "tasa_error_pct double"
    ),
    QUARANTINE_LOG: (
        "regla_incumplida string, campo_detectado string, cantidad_rechazados bigint, "
        "ruta_evidencia string"
    ),
}


@dataclass(frozen=True)
class Run:
    """A pipeline run: the name that partitions its output and the timestamp used in its logs."""

    name: str
    time: datetime

    def __post_init__(self) -> None:
        validate_path_segment(self.name)

    @classmethod
    def at(cls, time: datetime, name: str | None = None) -> Run:
        """Create a run, named after its timestamp by default so that names sort chronologically."""
        return cls(name or time.strftime(RUN_NAME_FORMAT), time)


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the layers under one output folder.

    Attributes:
        protect_quarantine: Also pseudonymise rejected rows. By default they are stored unmasked
            so that data owners can diagnose them, and access to them must be restricted.
        csv_copies: Also export the clean layer as CSV.
    """

    spark: SparkSession
    folder: str
    protect_quarantine: bool = False
    csv_copies: bool = False

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def typed(self, spec: TableSpec) -> TypedTable:
        return TypedTable(
            self.spark,
            f"{self.folder}/typed/{validate_path_segment(spec.name)}",
            spec.key,
        )

    def typed_tables(self, specs: Sequence[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Read the current typed tables for ``specs``, skipping any that do not exist."""
        specs = [spec for spec in specs if self.typed(spec).exists()]
        tables = map_concurrently(
            self.spark, lambda spec: self.typed(spec).read(), specs
        )
        return dict(zip(specs, tables, strict=True))

    def write_clean(self, spec: TableSpec, passing: DataFrame) -> DataFrame:
        """Overwrite a table's clean layer and return the stored data."""
        path = f"{self.folder}/clean/{validate_path_segment(spec.name)}"
        stored = overwrite_parquet(passing, path)
        if self.csv_copies:
            write_csv(conform_to_schema(stored, spec.types), f"{path}.csv")
        return stored

    def refresh_csv_copy(self, spec: TableSpec) -> None:
        """Rewrite the CSV copy of a table's clean layer, if one exists."""
        path = f"{self.folder}/clean/{spec.name}.csv"
        if exists(self.spark, path):
            write_csv(conform_to_schema(self.read_clean(spec), spec.types), path)

    def read_clean(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/clean/{spec.name}")

    @staticmethod
    def evidence_folder(spec: TableSpec, run: Run) -> str:
        """Return the quarantine path for a table and run, relative to the output folder."""
        return f"quarantine/{validate_path_segment(spec.name)}/ejecucion={run.name}"

    def write_quarantine(
        self, spec: TableSpec, run: Run, rejected: DataFrame
    ) -> DataFrame:
        """Overwrite a table's rejected rows for a run. Rules with no rejects get no partition."""
        path = f"{self.folder}/{self.evidence_folder(spec, run)}"
        return overwrite_parquet(rejected, path, partition_by=["regla"])

    def read_quarantine(self, spec: TableSpec, run: Run) -> DataFrame:
        """Read a table's rejected rows for a run. The result is empty if there were none."""
        schema = (
            f"{spec.text_schema}, columna string, motivo_error string, regla string"
        )
        path = f"{self.folder}/{self.evidence_folder(spec, run)}"
        return self.spark.read.schema(schema).parquet(path)

    def write_log(
        self, log: str, spec: TableSpec, run: Run, entries: DataFrame
    ) -> DataFrame:
        """Write a table's log entries to the run's partition with its timestamp and return them."""
        path = (
            f"{self.folder}/logs/{log}/ejecucion={run.name}/tabla={spec.name.upper()}"
        )
        return overwrite_parquet(
            entries.selectExpr("*", f"{timestamp(run.time)} AS anotado"), path
        )

    def read_log(self, log: str, run: Run | None = None) -> DataFrame:
        """Read the log entries for ``run``, or for all runs if it is omitted."""
        root = f"{self.folder}/logs/{log}"
        schema = f"{_LOG_COLUMNS[log]}, anotado timestamp_ntz, ejecucion string, tabla string"
        reader = self.spark.read.schema(schema).option("basePath", root)
        entries = reader.parquet(f"{root}/ejecucion={run.name}" if run else root)
        leading_cols = ("ejecucion", "anotado", "tabla")
        return entries.selectExpr(
            *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
        )
