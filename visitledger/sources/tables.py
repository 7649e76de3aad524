"""Access to the source tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.text import normalise_join_key
from visitledger.operators.joins import union_by_name
from visitledger.period import Period
from visitledger.sources import files
from visitledger.sources.schemas import (
    FACILITY_TABLES,
    LOCAL_KEYS,
    LOOKUP_COLUMNS,
    SCHEMAS,
    SERVICE_DATE_COLUMNS,
)

# Partition columns of a store written by ``source_load``.
OUTCOME_COLUMN = "outcome"
LOADED = "loaded"
SERVICE_MONTH_COLUMN = "service_month"

# The log that ``source_key_repair`` writes to its output folder.
REPAIR_LOG = "repaired_cells"


class Tables:
    """The source tables by name, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open = cache(open_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Tables:
        """Read tables from ``<folder>/<name>.parquet``, each a file or a folder of files."""

        def open_table(name: str) -> DataFrame:
            df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
            return (
                df.filter(F.col(OUTCOME_COLUMN) == LOADED)
                if OUTCOME_COLUMN in df.columns
                else df
            )

        return cls(open_table)

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> Tables:
        """Wrap existing DataFrames, such as tables from a catalog."""
        return cls(dataframes.__getitem__)

    @classmethod
    def of_one_facility(
        cls, open_table: Callable[[str], DataFrame], hospcode: str | None = None
    ) -> Tables:
        """Conform one facility's tables (separate lookups, no ``hospcode``) to the central schemas.

        If ``hospcode`` is omitted, it is read from the single row of the ``opdconfig`` table.
        """
        if hospcode is None:
            config_rows = open_table("opdconfig").select("hospitalcode").take(2)
            if len(config_rows) != 1 or config_rows[0][0] is None:
                raise ValueError(
                    "opdconfig does not hold exactly one code; pass hospcode"
                )
            hospcode = config_rows[0][0]
        load_columns = {"hospcode": F.lit(hospcode), "loaded_at": F.localtimestamp()}

        def build_central_table(name: str) -> DataFrame:
            if name != "lookups":
                return open_table(name).withColumns(load_columns).to(SCHEMAS[name])
            return union_by_name(
                open_table(table)
                .withColumns({**load_columns, "source_table": F.lit(table)})
                .to(SCHEMAS[name])
                for table in LOOKUP_COLUMNS
            )

        return cls(build_central_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._declared(name, self._open(name))

    def within(self, name: str, period: Period) -> DataFrame:
        """Return the rows whose own service date falls within the period."""
        df = self._open(name).filter(period.covers(service_date(name)))
        if SERVICE_MONTH_COLUMN in df.columns:
            df = df.filter(month_partition_filter(period))
        return self._declared(name, df)

    def lookup(self, lookup_name: str) -> DataFrame:
        """Return one lookup table from ``lookups``, with only ``hospcode`` and its own columns."""
        df = self["lookups"].filter(F.col("source_table") == lookup_name)
        return df.select("hospcode", *LOOKUP_COLUMNS[lookup_name])

    def facilities(self) -> list[str]:
        """Return the codes of the facilities that have at least one visit row."""
        return [
            code for (code,) in self["ovst"].select("hospcode").distinct().collect()
        ]

    def narrowed(self, transform: Callable[[str, DataFrame], DataFrame]) -> Tables:
        """Return the tables with ``transform(name, df)`` applied to each."""
        return Tables(lambda name: transform(name, self._open(name)))

    def of_facilities(self, facilities: Sequence[str] | None) -> Tables:
        """Filter every table to the given facilities; ``None`` keeps all."""
        if facilities is None:
            return self
        return self.narrowed(
            lambda _, df: df.filter(F.col("hospcode").isin(list(facilities)))
        )

    def with_loose_keys(self, facilities: Sequence[str] | None = None) -> Tables:
        """Normalise local join keys by uppercasing them and trimming trailing spaces.

        Keys then match as they do in a facility's own database, which ignores case and trailing
        spaces. Pass ``facilities`` to normalise only the keys of those facilities.
        """
        is_selected = (
            F.lit(True)
            if facilities is None
            else F.col("hospcode").isin(list(facilities))
        )

        def normalise_keys(name: str, df: DataFrame) -> DataFrame:
            keys = [
                key
                for key in df.columns
                if key in LOCAL_KEYS and name in FACILITY_TABLES
            ]
            return df.withColumns(
                {
                    key: F.when(is_selected, normalise_join_key(key)).otherwise(
                        F.col(key)
                    )
                    for key in keys
                }
            )

        return self.narrowed(normalise_keys)

    def without_lookup_copies(self) -> Tables:
        """Return the tables with ``lookups`` deduplicated."""
        return self.narrowed(
            lambda name, df: df.distinct() if name == "lookups" else df
        )

    @staticmethod
    def _declared(name: str, df: DataFrame) -> DataFrame:
        columns = SCHEMAS[name].names
        return df if df.columns == columns else df.select(columns)


Source = Tables | str | os.PathLike


def open_tables(
    spark: SparkSession, source: Source, loose_keys: bool = False
) -> Tables:
    tables = source if isinstance(source, Tables) else Tables.in_folder(spark, source)
    return tables.with_loose_keys() if loose_keys else tables


def has_repaired_keys(spark: SparkSession, source: Source) -> bool:
    return not isinstance(source, Tables) and files.exists(
        spark, f"{source}/{REPAIR_LOG}"
    )


def table_path(folder: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(folder)}/{name}.parquet"


def service_date(table: str) -> Column:
    """Return the table's service date column, cast to a date."""
    return F.col(SERVICE_DATE_COLUMNS[table]).cast("date")


def month_partition_filter(period: Period) -> Column:
    """Return a predicate that prunes service month partitions outside the period."""
    first_month, last_month = (
        day.isoformat()[:7] for day in (period.start, period.stop)
    )
    return F.col(SERVICE_MONTH_COLUMN).between(first_month, last_month)
