"""Weekly drug usage and spend, updated incrementally as charge lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitledger.functions.dates import week_start
from visitledger.functions.money import LEDGER_TOTAL_TYPE, zero_if_null, total
from visitledger.operators.joins import join_lookup
from visitledger.sources.schemas import ITEM_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.versioned import VersionedTable, last_write_wins
from visitledger.sources.workspace import new_scratch_path
from visitledger.streaming.feeds import DEFAULT_BATCHES, replay, start_upsert_stream

_ITEM_WEEK_KEY = [*ITEM_KEY, "week_start"]
_SCHEMA = (
    "hospcode string, icode string, week_start date, n_lines long, net_qty long, "
    f"billed {LEDGER_TOTAL_TYPE}, catalogue_cost {LEDGER_TOTAL_TYPE}"
)


def open_drug_spend_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/weeks", _SCHEMA, last_write_wins(_ITEM_WEEK_KEY)
    )


def start_drug_spend(
    charge_lines: DataFrame,
    tables: Tables,
    output_dir: str,
    *,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts weekly drug spend, using the drug catalogue in ``tables``.

    Lines are aggregated first and only updated totals are joined to the catalogue, so a popular
    item does not skew the join. There is no watermark, so a late line still updates its week.
    """
    unit_costs = (
        tables["drugitems"].groupBy(*ITEM_KEY).agg(F.max("unitcost").alias("unitcost"))
    )
    weekly_totals = (
        charge_lines.filter(F.col("vstdate").isNotNull() & F.col("icode").isNotNull())
        .groupBy(*ITEM_KEY, week_start("vstdate").alias("week_start"))
        .agg(
            F.count("*").alias("n_lines"),
            zero_if_null(F.sum("qty")).alias("net_qty"),
            total("sum_price").alias("billed"),
        )
    )
    catalogue_cost = (F.col("net_qty") * F.col("unitcost")).cast(LEDGER_TOTAL_TYPE)
    spend = join_lookup(weekly_totals, unit_costs, ITEM_KEY, "inner").withColumn(
        "catalogue_cost", catalogue_cost
    )
    table = open_drug_spend_table(charge_lines.sparkSession, output_dir)
    return start_upsert_stream(
        spend.drop("unitcost"), table, output_dir, trigger_interval
    )


def stream_drug_spend(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the charge lines into weekly quantity, billing and cost per facility and drug."""
    tables = open_tables(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "drug-spend")
    columns = [*ITEM_KEY, "vstdate", "qty", "sum_price"]
    charge_lines = replay(tables, "opitemrece", columns, output_dir, batches)
    start_drug_spend(charge_lines, tables, output_dir).awaitTermination()
    return open_drug_spend_table(spark, output_dir).read()
