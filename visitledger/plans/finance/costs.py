"""Historical item costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.text import all_non_empty
from visitledger.sources.schemas import ITEM_KEY
from visitledger.sources.tables import Source, open_tables


def item_cost_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each item's unit cost history (SCD Type 2) from the charge lines.

    The catalogue holds only the current cost. The daily cost is the mode of that day's lines, so a
    single mistyped line does not start a new validity interval. Window functions run on one row per
    item and day rather than on the raw lines.
    """
    daily_costs = (
        open_tables(spark, source)["opitemrece"]
        .filter(
            all_non_empty("icode")
            & F.col("vstdate").isNotNull()
            & F.col("cost").isNotNull()
        )
        .groupBy(*ITEM_KEY, "vstdate", "cost")
        .count()
        .groupBy(*ITEM_KEY, "vstdate")
        .agg(F.min(F.struct(-F.col("count"), "cost"))["cost"].alias("unit_cost"))
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("vstdate")
    cost_changes = daily_costs.withColumns(
        {
            "previous_cost": F.lag("unit_cost").over(item_window),
            "day_no": F.row_number().over(item_window),
            "all_days": F.count("*").over(Window.partitionBy(*ITEM_KEY)),
        }
    ).filter(~F.equal_null("previous_cost", "unit_cost"))
    next_change_day_no = F.coalesce(
        F.lead("day_no").over(item_window), F.col("all_days") + 1
    )
    return cost_changes.select(
        *ITEM_KEY,
        F.col("vstdate").alias("valid_from"),
        F.lead("vstdate").over(item_window).alias("valid_to"),
        "unit_cost",
        "previous_cost",
        (next_change_day_no - F.col("day_no")).alias("n_days"),
    )
