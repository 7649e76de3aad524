"""Audit the completeness of the central visit table by service."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.money import EXPORT_TOTAL_TYPE, zero_if_null, total
from visitledger.plans.inbox.conform import get_accepted_rows
from visitledger.plans.inbox.consolidate import newest_visits, with_service_month
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import SERVICE_MONTH_COLUMN, Source, open_tables
from visitledger.sources.workspace import new_scratch_path, write_table

# Maps each service to (column indicating that a visit included it, provider column).
SERVICE_COLUMNS = {
    "diagnosis": ("count_diag_use", "provider_fname"),
    "procedure": ("count_procedure_use", "list_procedure_provider"),
    "drug": ("count_drug_use", "list_drug_provider"),
    "diabetes": ("doctor_dm", "list_diagnosis_provider"),
}
NO_SERVICE = "none"

AUDITED_COLUMNS = [
    "date_serv",
    "pid",
    "price",
    "pdx_codes",
    *(name for names in SERVICE_COLUMNS.values() for name in names),
]


def explode_visit_services(visits: DataFrame) -> DataFrame:
    """Return one row per central visit and service, flagging a missing principal diagnosis or provider."""

    def build_entry(service: str, no_provider: Column) -> Column:
        return F.struct(
            F.lit(service).alias("service"), no_provider.alias("no_provider")
        )

    has_service = {
        name: zero_if_null(indicator) > 0
        for name, (indicator, _) in SERVICE_COLUMNS.items()
    }
    has_service["diabetes"] = F.col("doctor_dm").eqNullSafe(1)
    entries = F.array(
        *(
            F.when(has_service[name], build_entry(name, F.col(provider).isNull()))
            for name, (_, provider) in SERVICE_COLUMNS.items()
        ),
        F.when(
            ~reduce(or_, has_service.values()), build_entry(NO_SERVICE, F.lit(False))
        ),
    )
    no_pdx = (F.size("pdx_codes") == 0).alias("no_pdx")
    flagged = visits.select(
        *VISIT_KEY, "date_serv", "pid", "price", no_pdx, F.inline(entries)
    )
    return with_service_month(flagged.filter(F.col("service").isNotNull()))


def summarise_gaps(service_visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    return service_visits.groupBy(*keys).agg(
        F.count("*").alias("visits"),
        F.count_distinct("pid").alias("patients"),
        F.count_if("no_pdx").alias("no_pdx"),
        F.count_if("no_provider").alias("no_provider"),
        F.count_if(~F.col("no_pdx") & ~F.col("no_provider")).alias("complete_visits"),
        total("price", EXPORT_TOTAL_TYPE).alias("total_price"),
    )


def service_audit(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Count visits, and those missing a principal diagnosis or provider, by facility, month and service.

    A visit is counted at its full price under every service it included, or under ``none`` if it had
    no service. Writes the visits, partitioned by service, to ``visits`` for follow-up and the summary
    to ``summary``. Returns the summary.
    """
    output_dir = output_dir or new_scratch_path(spark, "audit")
    visits = newest_visits(
        get_accepted_rows(open_tables(spark, source), *AUDITED_COLUMNS)
    )
    service_visits = write_table(
        explode_visit_services(visits), f"{output_dir}/visits", ["service"]
    )
    summary = summarise_gaps(
        service_visits, ["hospcode", SERVICE_MONTH_COLUMN, "service"]
    )
    return write_table(summary, f"{output_dir}/summary")
