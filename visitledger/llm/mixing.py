"""Mixing sources to target weights using pivotal sampling (dependent rounding).

A source's target implies a fractional number of copies of each document. The integer part is
guaranteed. For the fractional part, expected word counts are randomly transferred between two
documents until one is rounded up or down. The other carries over to the next pairwise step, first
within a small group and then up an aggregation tree. Each step preserves the total and both
expectations, so inclusion probabilities are exact, and a source deviates from its target by less
than the size of the one document left undecided at the root.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.columns import WHITESPACE_CHARS, bind_once, empty_if_null, row_key
from visitledger.llm.rows import unique_column_name
from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.operators.ranking import add_row_numbers
from visitledger.sources.workspace import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    round_last: bool = False,
    seed: int = 0,
    fan_in: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns each row's ID, ``size``, ``source_size``, ``target``, ``copies``, ``source`` and
    ``row_key``. Sizes are word counts, split on ASCII whitespace. ``weights`` has columns
    ``source`` and ``weight``. A budget of ``volume`` times the total word count is allocated by
    weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources. The result is deterministic for the same rows and ``seed``,
    regardless of partitioning. With ``round_last``, each source's last undecided document is
    rounded to nearest instead of randomly, which halves the worst-case error for small sources.

    Null is treated as a regular source. Sources without a positive weight get no copies, and a
    source with several weights uses the largest. Null and empty texts have size 0 and get only the
    guaranteed copies; long texts are not truncated. IDs may be null or duplicated. Rows with the
    same ID, text and source are rounded as one document. Other columns are ignored, and empty input
    produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.regexp_count(
        empty_if_null(text_col), F.lit(f"[^{WHITESPACE_CHARS}]+")
    )
    sizes_df = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            _mix_key(id_col, text_col, source_col).alias("key"),
            _null_safe_source_key(source_col),
            word_count.cast("long").alias("size"),
        ),
        "sizes",
    )
    targets_df = _add_source_targets(sizes_df, weights, volume, max_epochs)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    epochs_df = join_lookup(sizes_df, targets_df, ["pool"], "inner").withColumn(
        "epochs", F.least(epochs, F.lit(float(max_epochs)))
    )

    max_source_rows = targets_df.agg(F.max("n_rows")).first()[0] or 1
    extra_df = _sample_extra_copies(
        epochs_df, max_source_rows, fan_in, seed, round_last
    ).withColumn("extra", F.lit(1))
    return join_lookup(epochs_df, extra_df, ["key"]).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.floor("epochs") + F.coalesce("extra", F.lit(0))).alias("copies"),
        F.col("pool")[0].alias("source"),
        F.col("key").alias("row_key"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options: float,
) -> DataFrame:
    """Replicate each row according to ``plan_mix`` and append a 1-based ``copy_no`` column.

    If that column already exists, the new one is suffixed with underscores.
    """
    plan_df = plan_mix(
        docs,
        weights,
        id_col=id_col,
        text_col=text_col,
        source_col=source_col,
        **options,
    )
    key_col = unique_column_name(docs, "key")
    copy_no_col = unique_column_name(docs, "copy_no")
    selected_df = (
        plan_df.filter(F.col("copies") > 0).select("row_key", "copies").distinct()
    )
    return (
        docs.withColumn(key_col, _mix_key(id_col, text_col, source_col))
        .join(materialize(selected_df.toDF(key_col, copy_no_col), "mix"), key_col)
        .withColumn(
            copy_no_col, F.explode(F.sequence(F.lit(1), F.col(copy_no_col).cast("int")))
        )
        .drop(key_col)
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last.

    Sources can have high cardinality (e.g. web hosts), so row numbering is range-partitioned.
    """
    sources_df = materialize(
        docs.select(F.col(source_col).alias("source")).distinct(), "sources"
    )
    numbered_df = add_row_numbers(sources_df, [], [F.asc_nulls_last("source")], "place")
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered_df.select(
        "source", F.lit([*map(float, weights)])[weight_index].alias("weight")
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return F.array(F.col(source_col).cast("string")).alias("pool")


def _mix_key(id_col: str, text_col: str, source_col: str) -> Column:
    return row_key(id_col, empty_if_null(text_col), source_col)


def _add_source_targets(
    sizes_df: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until no new source is capped."""
    totals_df = sizes_df.groupBy("pool").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    max_weights_df = weights.groupBy(_null_safe_source_key("source")).agg(
        F.max("weight").alias("weight")
    )
    sources_df = materialize(
        totals_df.join(max_weights_df, "pool", "left"), "source-sizes"
    )
    # Sum only exact numeric types so that the targets do not depend on row order.
    weight = F.greatest("weight", F.lit(0)).cast("decimal(28,12)")
    size = F.col("source_size")
    cap = size * float(max_epochs)

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = (
            F.sum(size) * volume
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_epochs
        )
        n_capped, remaining_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            )
        words_per_weight = remaining_words / float(uncapped_weight)
        prev_n_capped = n_capped


def _sample_extra_copies(
    epochs_df: DataFrame, max_source_rows: int, fan_in: int, seed: int, round_last: bool
) -> DataFrame:
    """Return the keys sampled for one extra copy beyond their guaranteed count."""
    leaf_id = F.pmod(F.xxhash64("key", F.lit(seed)), F.ceil(F.col("n_rows") / fan_in))
    undecided_df = (
        epochs_df.withColumn("chance", F.col("epochs") % 1)
        .filter((F.col("chance") > 0) & (F.col("size") > 0))
        .groupBy("pool", leaf_id.alias("node"), "key", "chance")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "unit",
            _make_sampling_unit(
                F.struct("key", "size"), F.col("chance") * F.col("size")
            ),
        )
    )
    selected_dfs, level_width = [], max_source_rows
    while not selected_dfs or level_width > 1:
        groups_df = undecided_df.groupBy("pool", "node").agg(
            F.sort_array(F.collect_list("unit")).alias("units")
        )
        sampled_df = groups_df.withColumn(
            "end", _pivotal_sample(F.col("units"), f"{seed}/{len(selected_dfs)}")
        )
        level_df = materialize(sampled_df.select("pool", "node", "end.*"), "duels")
        selected_dfs.append(level_df.select(F.explode("won").alias("key")))
        undecided_df = level_df.withColumn("node", F.floor(F.col("node") / fan_in))
        level_width = math.ceil(level_width / fan_in)

    root_unit = F.col("unit")
    threshold = (
        F.lit(0.5)
        if round_last
        else _deterministic_uniform(root_unit["key"], f"{seed}/root")
    )
    is_selected = threshold * root_unit["size"] < root_unit["mass"]
    return union_by_name(
        [*selected_dfs, undecided_df.filter(is_selected).select("unit.key")]
    )


def _pivotal_sample(units: Column, salt: str) -> Column:
    """Return a struct of the keys rounded up (``won``) and the ``unit`` with the residual mass."""

    def round_pair(acc: Column, second: Column) -> Column:
        first = acc["unit"]
        total_mass = first["mass"] + second["mass"]
        upper = F.least(first["size"], total_mass)
        lower = F.greatest(total_mass - second["size"], F.lit(0.0))
        first_receives = (
            _deterministic_uniform(second["key"], salt) * (upper - lower)
            < first["mass"] - lower
        )

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            receiver_rounded_up = _state(
                F.array_append(acc["won"], receiver["key"]),
                _make_sampling_unit(donor, total_mass - receiver["size"]),
            )
            donor_rounded_down = _state(
                acc["won"], _make_sampling_unit(receiver, total_mass)
            )
            return F.when(
                total_mass >= receiver["size"], receiver_rounded_up
            ).otherwise(donor_rounded_down)

        pair = F.when(first_receives, F.array(first, second)).otherwise(
            F.array(second, first)
        )
        return bind_once(pair, transfer_mass)

    initial_state = _state(F.array().cast("array<string>"), units[0])
    return F.aggregate(F.slice(units, 2, F.size(units)), initial_state, round_pair)


def _make_sampling_unit(doc: Column, mass: Column) -> Column:
    """Build a struct of a document's key, size and ``mass`` (its expected word contribution)."""
    return F.struct(
        doc["key"].alias("key"), doc["size"].alias("size"), mass.alias("mass")
    )


def _state(selected_keys: Column, unit: Column) -> Column:
    return F.struct(selected_keys.alias("won"), unit.alias("unit"))


def _deterministic_uniform(key: Column, salt: str) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(salt)), 11) / 2.0**53
