"""Drug spend per facility, and variance between billed and catalogue prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.money import zero_if_null, total
from visitledger.operators.joins import join_lookup
from visitledger.sources.schemas import ITEM_KEY
from visitledger.sources.tables import Source, open_tables


def drug_abc_classes(
    spark: SparkSession, source: Source, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each facility's drugs by spend and assign ABC inventory classes.

    A drug is in class A if higher-ranked drugs account for less than ``a_percent`` of the spend,
    in B if less than ``b_percent``, and otherwise in C. Charge lines are aggregated first, so the
    ranking window only processes one row per catalogue entry.
    """
    tables = open_tables(spark, source)
    drugs = (
        tables["opitemrece"]
        .groupBy(*ITEM_KEY)
        .agg(
            zero_if_null(F.sum("qty")).alias("net_qty"),
            total(F.col("qty") * F.col("cost")).alias("spend"),
        )
        .filter(F.col("spend") > 0)
        .join(tables["drugitems"].select(ITEM_KEY).distinct(), ITEM_KEY, "left_semi")
    )
    facility_window = Window.partitionBy("hospcode")
    spend_window = facility_window.orderBy(F.desc("spend"), "icode")
    cumulative_spend = F.sum("spend").over(spend_window)
    total_spend = F.sum("spend").over(facility_window)
    prior_spend_x100 = (cumulative_spend - F.col("spend")) * 100
    abc_class = F.when(prior_spend_x100 < total_spend * a_percent, "A").when(
        prior_spend_x100 < total_spend * b_percent, "B"
    )
    return drugs.withColumns(
        {
            "spend_rank": F.row_number().over(spend_window),
            "cumulative_share": cumulative_spend.cast("double") / total_spend,
            "abc_class": abc_class.otherwise("C"),
        }
    )


def drug_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Return drugs whose billed prices differ from the catalogue price used in export totals."""
    tables = open_tables(spark, source)
    prices = (
        tables["drugitems"]
        .groupBy(*ITEM_KEY)
        .agg(F.max("unitprice").alias("unitprice"))
        .dropna()
    )
    lines = tables["opitemrece"].filter(
        (F.col("qty") > 0) & F.col("sum_price").isNotNull()
    )
    price_diff = F.col("gap")
    return (
        join_lookup(lines, prices, ITEM_KEY, "inner")
        .withColumn("gap", F.col("sum_price") - F.col("qty") * F.col("unitprice"))
        .groupBy(*ITEM_KEY, "unitprice")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(price_diff > 0).alias("over_lines"),
            F.count_if(price_diff < 0).alias("under_lines"),
            total(F.when(price_diff > 0, price_diff)).alias("over_amount"),
            total(F.when(price_diff < 0, -price_diff)).alias("under_amount"),
            F.count_if(F.col("sum_price") == 0).alias("free_lines"),
        )
        .filter(F.col("over_lines") + F.col("under_lines") > 0)
    )
