"""Shared export helpers: key columns, run metadata and output formatting."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from visitledger import __version__
from visitledger.functions.lists import to_comma_separated, list_true_conditions
from visitledger.functions.privacy import MASK
from visitledger.period import MonthRange, Period
from visitledger.sources.schemas import EXPORT_COLUMNS, VISIT_KEY
from visitledger.sources.tables import Tables

# Legacy columns still present in downstream tables, with the constants that consumers expect.
PLACEHOLDERS = {
    "provider_lname": MASK,
    "has_dent": "0",
    "list_dent_code": "0",
    "list_dent_name": "0",
}


@dataclass(frozen=True)
class RunStamp:
    """Timestamp and versions of an export run. Pass one explicitly for reproducible output."""

    run_time: datetime = field(default_factory=datetime.now)
    source_version: str = "unknown"
    job_version: str = __version__

    @classmethod
    def oldest_in(cls, export: DataFrame) -> RunStamp | None:
        """Return the earliest run stamp in an export, or ``None`` if the export is empty."""
        oldest = F.min(F.struct("export_stamp", "patient_fname", "patient_lname"))
        (stamp_row,) = export.agg(oldest).first()
        return stamp_row and cls(datetime.fromisoformat(stamp_row[0]), *stamp_row[1:])

    def cells(self) -> dict[str, str]:
        """Return the run metadata, keyed by export column name."""
        run_time = f"{self.run_time:%Y-%m-%d %H:%M:%S}"
        return {
            "export_stamp": run_time,
            "import_datetimestamp": run_time,
            "patient_fname": self.source_version,
            "patient_lname": self.job_version,
        }


# Constant stamp for runs whose output must depend only on the input tables.
FIXED_STAMP = RunStamp(datetime(2025, 8, 4, 12), "db", "v1")


def get_export_key(period: Period) -> list[str]:
    """Return the export's key columns: the visit key, plus ``start_date`` for a month range."""
    return [*VISIT_KEY, "start_date"] if isinstance(period, MonthRange) else VISIT_KEY


def with_export_key(df: DataFrame, period: Period) -> DataFrame:
    """Drop rows with a null visit number and add each row's period start as ``start_date``."""
    visit_rows = df.filter(F.col("vn").isNotNull())
    return visit_rows.withColumn("start_date", period.start_of(F.col("vstdate")))


def get_visit_rows(tables: Tables, table_name: str, period: Period) -> DataFrame:
    return with_export_key(tables.within(table_name, period), period)


def format_arrays_as_text(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: to_comma_separated(name) for name in array_columns})


def changed_column_names(new: Column, old: Column) -> Column:
    """List the columns that differ between two export rows. Null is distinct from ``''``."""
    return list_true_conditions(
        {name: ~new[name].eqNullSafe(old[name]) for name in EXPORT_COLUMNS}
    )


def render(visits: DataFrame, period: Period, stamp: RunStamp) -> DataFrame:
    """Add run metadata to typed visit summaries and format them as the 44 string columns."""
    constants = stamp.cells() | PLACEHOLDERS
    formatted = format_arrays_as_text(visits).withColumns(
        {
            "hdc_date": F.col("vn"),
            "seq": F.col("seq_id"),
            "date_serv": F.col("vstdate"),
            "start_date": period.start_of(F.col("vstdate")),
            "stop_date": period.stop_of(F.col("vstdate")),
            **{name: F.lit(value) for name, value in constants.items()},
        }
    )
    return formatted.selectExpr(
        [f"CAST({name} AS STRING) AS {name}" for name in EXPORT_COLUMNS]
    )
