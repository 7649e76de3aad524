"""Compare visit prices and patient spend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.money import LEDGER_TOTAL_TYPE, total
from visitledger.functions.text import all_non_empty
from visitledger.operators.joins import join_lookup
from visitledger.operators.ranking import exact_percentiles, with_running_totals
from visitledger.plans.facts import get_principal_diagnoses, sum_visit_charges
from visitledger.sources.schemas import PATIENT_KEY, VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables
from visitledger.sources.workspace import materialize


def get_visit_prices_with_diagnosis(tables: Tables) -> DataFrame:
    """Return visits that have a price and a principal diagnosis, using the minimum ``category``."""
    min_category = F.min("category").alias("category")
    categories = get_principal_diagnoses(tables).groupBy(*VISIT_KEY).agg(min_category)
    priced_visits = categories.join(sum_visit_charges(tables), VISIT_KEY).filter(
        F.col("price").isNotNull()
    )
    return priced_visits.select(
        *VISIT_KEY, "category", F.col("price").cast(LEDGER_TOTAL_TYPE)
    )


def visit_price_outliers(
    spark: SparkSession, source: Source, *, min_peers: int = 20, fence: int = 3
) -> DataFrame:
    """Find high-price outliers among visits with the same principal diagnosis, across all facilities.

    An outlier is more than ``fence`` times the interquartile range above the upper quartile. The
    quartiles are exact. Diagnoses with fewer than ``min_peers`` visits are skipped.
    """
    visits = materialize(
        get_visit_prices_with_diagnosis(open_tables(spark, source)), "visit-prices"
    )
    histogram = visits.groupBy("category", "price").agg(F.count("*").alias("n_rows"))
    quartiles = exact_percentiles(
        histogram, ["category"], "price", {"q1": 25, "q3": 75}
    )
    eligible_quartiles = materialize(
        quartiles.filter(F.col("n_rows") >= min_peers), "quartiles"
    )
    q1, q3 = F.col("q1"), F.col("q3")
    return (
        join_lookup(visits, eligible_quartiles, ["category"], "inner")
        .filter(F.col("price") > q3 + fence * (q3 - q1))
        .select(*VISIT_KEY, "category", "price", q1, q3, F.col("n_rows").alias("peers"))
    )


def casemix_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each facility's billed total with what its peers bill for the same case mix.

    Each facility is excluded from its own benchmark (leave-one-out), so a large one cannot bias it.
    """
    category_totals = (
        get_visit_prices_with_diagnosis(open_tables(spark, source))
        .groupBy("hospcode", "category")
        .agg(F.count("*").alias("visits"), total("price").alias("billed"))
    )

    def sum_over_peers(name: str) -> Column:
        """Sum over the other facilities. Each window has one row per facility, not one per visit."""
        return F.sum(name).over(Window.partitionBy("category")) - F.col(name)

    peer_price = F.try_divide(
        sum_over_peers("billed").cast("double"), sum_over_peers("visits")
    )
    expected = F.col("expected")
    return (
        category_totals.withColumn("peer_price", peer_price)
        .filter(F.col("peer_price").isNotNull())
        .groupBy("hospcode")
        .agg(
            F.sum("visits").alias("visits"),
            total("billed").alias("observed"),
            F.sum(F.col("visits") * F.col("peer_price")).alias("expected"),
        )
        .withColumn("price_index", F.when(expected > 0, F.col("observed") / expected))
    )


def patient_spend_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Measure spend concentration by patient decile. Decile 1 holds the highest spenders.

    Patients are ranked across all facilities using a histogram of spend. Tied patients take
    consecutive ranks and are split across the deciles that those ranks span.
    """
    spend = F.col("spend")
    histogram = (
        open_tables(spark, source)["opitemrece"]
        .filter(all_non_empty("hn"))
        .groupBy(*PATIENT_KEY)
        .agg(total("sum_price").alias("spend"))
        .filter(spend > 0)
        .groupBy(spend)
        .agg(F.count("*").alias("n"), total(spend).alias("amount"))
    )
    ranked = with_running_totals(
        materialize(histogram, "spend"), [], -spend, ["n", "amount"]
    )

    total_patients = F.col("overall_n")
    decile = F.col("decile")
    start_rank = F.col("running_n") - F.col("n")
    end_rank = F.col("running_n")

    def get_decile(rank: Column) -> Column:
        return F.call_function("div", rank * 10, total_patients) + 1

    def get_decile_end_rank(decile_no: Column) -> Column:
        return F.call_function("div", decile_no * total_patients + 9, F.lit(10))

    overlap_end = F.least(end_rank, get_decile_end_rank(decile))
    n_patients = overlap_end - F.greatest(start_rank, get_decile_end_rank(decile - 1))
    cumulative_spend = F.col("running_amount") - spend * (end_rank - overlap_end)
    return (
        ranked.withColumn(
            "decile",
            F.explode(F.sequence(get_decile(start_rank), get_decile(end_rank - 1))),
        )
        .filter(n_patients > 0)
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.sum(n_patients).alias("patients"),
            F.min(spend).alias("min_spend"),
            F.max(spend).alias("max_spend"),
            total(spend * n_patients).alias("total_spend"),
            F.max(cumulative_spend.cast("double") / F.col("overall_amount")).alias(
                "cumulative_share"
            ),
        )
    )


def approx_visit_price_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 visit price, per facility and overall (null ``hospcode``).

    Each estimate is an actual visit price, with a rank error of at most ``visits / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    price = F.col("price").cast(LEDGER_TOTAL_TYPE)
    estimates = F.percentile_approx(price, list(quantiles.values()), accuracy)
    return (
        sum_visit_charges(open_tables(spark, source))
        .filter(price.isNotNull())
        .rollup("hospcode")
        .agg(
            F.count("*").alias("visits"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
