"""Market basket analysis: item co-occurrence and frequent itemsets.

A basket is the sorted, distinct items of one visit or patient. Identical baskets are aggregated
into one row with a ``weight``, so a common combination is processed only once. No self-joins are
used and baskets are never truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.sources.workspace import materialize

# Baskets that generate more item pairs than this are rebalanced across tasks first.
WIDE_BASKET_THRESHOLD = 4_096


def aggregate_duplicate_baskets(baskets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct basket, with its occurrence count as ``weight``."""
    return baskets.groupBy(*columns).agg(F.count("*").alias("weight"))


def compute_item_support(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return the ``support`` of each ``item``: the total weight of the baskets containing it."""
    exploded = baskets.select(F.explode(items_col).alias("item"), "weight")
    return exploded.groupBy("item").agg(F.sum("weight").alias("support"))


def compute_associations(
    baskets: DataFrame, left: str, right: str, min_support: int
) -> DataFrame:
    """Compute co-occurrence counts and lift between the items in columns ``left`` and ``right``.

    Returns ``item``, ``partner``, ``together``, ``item_support``, ``partner_support`` and ``lift``
    where ``together`` is at least ``min_support``. If the two columns are the same, each pair
    appears once, smaller item first. ``baskets`` is read several times and should be materialized.

    Pairs are partially aggregated within each task, so the shuffle size is bounded by the item
    cardinality of the two columns, not by the number or size of the baskets.
    """
    partners = _slice_after_position(left) if left == right else F.col(right)

    def explode_items(df: DataFrame) -> DataFrame:
        exploded = df.select("*", F.posexplode(left).alias("position", "item"))
        return exploded.select("item", partners.alias("partners"), "weight")

    def get_frequent_items(items_col: str, alias: str) -> DataFrame:
        frequent = compute_item_support(baskets, items_col).filter(
            F.col("support") >= min_support
        )
        return frequent.toDF(alias, f"{alias}_support")

    is_wide = F.size(left).cast("long") * F.size(right) > WIDE_BASKET_THRESHOLD
    items = explode_items(baskets.filter(~is_wide)).union(
        explode_items(baskets.filter(is_wide)).hint("rebalance")
    )
    pair_counts = (
        join_lookup(items, get_frequent_items(left, "item"), ["item"], "inner")
        .withColumn("partner", F.explode("partners"))
        .transform(
            join_lookup, get_frequent_items(right, "partner"), ["partner"], "inner"
        )
        .groupBy("item", "partner", "item_support", "partner_support")
        .agg(F.sum("weight").alias("together"))
        .filter(F.col("together") >= min_support)
    )
    total_baskets = baskets.agg(F.sum("weight")).scalar()
    support_product = F.col("item_support").cast("double") * F.col("partner_support")
    lift = F.col("together").cast("double") * total_baskets / support_product
    return pair_counts.select(
        "item",
        "partner",
        "together",
        "item_support",
        "partner_support",
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, min_support: int
) -> DataFrame:
    """Return each ``itemset`` and its ``support``, where that is at least ``min_support``.

    Itemsets grow by one item per iteration. For each prefix, a basket is projected onto the items
    that follow the prefix and are frequent with its parent. The cost of a basket with hundreds of
    items is therefore bounded by the frequent itemsets it contains. MLlib's FP-growth is not used
    because it overflows the stack on such baskets.
    """
    empty_prefix = F.array().cast(baskets.schema[items_col].dataType)
    projected = baskets.select(
        empty_prefix.alias("stem"), F.col(items_col).alias("rest"), "weight"
    )
    levels = []
    while True:
        candidates = (
            projected.select("stem", F.explode("rest").alias("item"), "weight")
            .groupBy("stem", "item")
            .agg(F.sum("weight").alias("support"))
        )
        frequent = materialize(
            candidates.filter(F.col("support") >= min_support), "frequent-sets"
        )
        levels.append(frequent.select(F.array_append("stem", F.col("item")), "support"))

        siblings = frequent.groupBy("stem").agg(
            F.collect_list("item").alias("siblings")
        )
        siblings = siblings.filter(F.size("siblings") > 1)
        if siblings.isEmpty():
            return union_by_name(level.toDF("itemset", "support") for level in levels)

        if len(levels) == 1:
            # All baskets start with the empty prefix, so there is no join key yet.
            projected = projected.withColumn(
                "siblings", siblings.select("siblings").scalar()
            )
        else:
            projected = join_lookup(projected, siblings, ["stem"], "inner")
        projected = materialize(_extend_itemsets(projected), "followers")


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend the prefix ``stem`` by each frequent item in ``rest`` and aggregate duplicate rows."""
    return (
        projected.select(
            "stem", F.array_intersect("rest", "siblings").alias("rest"), "weight"
        )
        .select("*", F.posexplode("rest").alias("position", "item"))
        .filter(F.col("position") < F.size("rest") - 1)
        .groupBy(
            F.array_append("stem", F.col("item")).alias("stem"),
            _slice_after_position("rest").alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _slice_after_position(items_col: str) -> Column:
    return F.slice(items_col, F.col("position") + 2, F.size(items_col))
