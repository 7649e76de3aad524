"""Reconcile exported amounts with the charge ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.money import LEDGER_TOTAL_TYPE, cut_to_cents, total
from visitledger.functions.text import all_non_empty
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.charges import join_drug_and_login_lookups
from visitledger.plans.export.visits import select_eligible_visits
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables


def charge_reconciliation(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile each facility's charge ledger for the period with its total exported price.

    ``ledger_total - unexported_total + inflation - cut_off = exported_total``. The adjustments cover
    unexported visits, fan-out from duplicate lookup keys, and truncation to two decimals per visit.
    """
    tables = open_tables(spark, source)
    visit_charges = (
        join_drug_and_login_lookups(tables.within("opitemrece", period), tables)
        .groupBy(*VISIT_KEY)
        .agg(
            total("sum_price").alias("billed"),
            total(F.col("sum_price") * F.col("copies")).alias("counted"),
        )
    )
    exported_visits = select_eligible_visits(tables, period).select(
        *VISIT_KEY, F.lit(True).alias("exported")
    )

    def sum_if_exported(amount: Column) -> Column:
        return total(F.when(F.col("exported"), amount))

    billed_amount = F.col("billed")
    inflated_amount = F.col("counted")
    return (
        visit_charges.join(exported_visits, VISIT_KEY, "left")
        .groupBy("hospcode")
        .agg(
            total(billed_amount).alias("ledger_total"),
            total(F.when(F.col("exported").isNull(), billed_amount)).alias(
                "unexported_total"
            ),
            sum_if_exported(inflated_amount - billed_amount).alias("inflation"),
            sum_if_exported(inflated_amount - cut_to_cents(inflated_amount)).alias(
                "cut_off"
            ),
            sum_if_exported(cut_to_cents(inflated_amount)).alias("exported_total"),
        )
    )


def repeated_charge_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate charge lines that were not reversed. The export lists them only once.

    A reversal is the same line with quantity and price negated, and cancels one copy.
    """
    qty, price = F.col("qty"), F.col("sum_price")
    is_charge = (qty > 0) & (price > 0)
    is_reversal = (qty < 0) & (price < 0)
    excess_copies = F.col("n_copies") - F.col("n_reversals") - 1
    return (
        open_tables(spark, source)["opitemrece"]
        .filter(all_non_empty("vn", "icode") & (is_charge | is_reversal))
        .groupBy(
            *VISIT_KEY,
            "icode",
            F.abs(qty.cast("long")).alias("qty"),
            F.abs(price).alias("sum_price")
        )
        .agg(
            F.count_if(is_charge).alias("n_copies"),
            F.count_if(is_reversal).alias("n_reversals"),
        )
        .filter(excess_copies > 0)
        .withColumns(
            {
                "qty": qty.cast("int"),
                "excess_amount": (price * excess_copies).cast(LEDGER_TOTAL_TYPE),
            }
        )
    )
