"""Build and write the visit export."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from visitledger.operators.joins import left_join_summaries
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.charges import summarise_charges
from visitledger.plans.export.diagnoses import summarise_diagnoses
from visitledger.plans.export.layout import RunStamp, get_export_key, render
from visitledger.plans.export.placement import PARTITION_BY_VISIT, PartitionStrategy
from visitledger.plans.export.procedures import summarise_procedures
from visitledger.plans.export.visits import build_masked_columns, select_eligible_visits
from visitledger.sources.export_store import ParquetExportStore
from visitledger.sources.tables import Source, Tables, has_repaired_keys, open_tables
from visitledger.sources.workspace import new_scratch_path

# Raw columns that must not be passed downstream alongside their masked or padded versions.
_SENSITIVE_COLUMNS = (
    "person_id pname nationality citizenship pttypeno cc diagnosis_hn line_hn".split()
)


def summarise_visits(
    tables: Tables, period: Period, placement: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    """Build masked visit summaries, preserving numeric, date and array types.

    Each detail table is aggregated to one row per visit before it is joined to the header. The
    summaries then share the header's partitioning, and join fan-out cannot inflate their sums.
    """
    summarisers = (summarise_diagnoses, summarise_charges, summarise_procedures)
    return left_join_summaries(
        select_eligible_visits(tables, period, placement).withColumns(
            build_masked_columns()
        ),
        placement.key(get_export_key(period)),
        *(
            placement.keep(summarise(tables, period, placement))
            for summarise in summarisers
        ),
    ).drop(*_SENSITIVE_COLUMNS, *placement.key([]))


def build_export(
    tables: Tables,
    period: Period,
    stamp: RunStamp,
    placement: PartitionStrategy = PARTITION_BY_VISIT,
) -> DataFrame:
    """Build a lazy plan for the export's 44 string columns without writing anything."""
    return render(summarise_visits(tables, period, placement), period, stamp)


def typed_visit_export(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the masked export with native numeric and array types for analysis.

    No parsing is needed, so commas in names are safe. Also includes fields that the fixed layout
    omits, such as the actual dental flags and the prescribers.
    """
    return summarise_visits(open_tables(spark, source), period)


def visit_export(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    facilities: Sequence[str] | None = None,
    stamp: RunStamp | None = None,
    loose_keys: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the masked outpatient export for one period: 44 string columns, one row per visit.

    A visit without diagnoses, charges or procedures has nulls in those columns, not zeros. A rerun
    overwrites only its own facilities and period in ``output_dir``. Returns the period's stored
    rows, filtered to ``facilities`` if given.

    Join keys match exactly by default. With ``loose_keys``, this run and later refreshes ignore
    case and trailing spaces. If ``stamp`` is omitted, rows are stamped with the current time.
    """
    tables = open_tables(spark, source, loose_keys).of_facilities(facilities)
    get_facilities = cache(lambda: facilities or tables.facilities())
    store = ParquetExportStore(spark, output_dir or new_scratch_path(spark, "export"))
    store.note_keys(
        period, get_facilities, loose_keys or has_repaired_keys(spark, source)
    )
    store.replace(
        build_export(tables, period, stamp or RunStamp()), period, get_facilities
    )
    return store.read(period, facilities)
