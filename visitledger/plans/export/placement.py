"""Partitioning strategies for per-visit aggregations and joins."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.operators.joins import join_lookup

_SHARD_COLUMN = "shard"

# Hash facilities into a fixed number of buckets so the shard mapping stays small on any input.
_NUM_BUCKETS = 2**17
_SHARD_RANGE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("_slot", "_first", "_width")]
)

# Several shards per core balance the load, while a minimum shard size avoids small files.
_SHARDS_PER_CORE = 3
_MIN_VISITS_PER_SHARD = 10_000


class PartitionStrategy:
    """Default strategy: Spark partially aggregates each table map-side, then shuffles by visit."""

    def deal(self, df: DataFrame) -> DataFrame:
        """Partition rows for per-visit aggregation. A no-op by default."""
        return df

    def key(self, columns: Sequence[str]) -> list[str]:
        """Return the key for grouping or joining partitioned rows on ``columns``."""
        return list(columns)

    def keep(self, df: DataFrame) -> DataFrame:
        """Prepare a partitioned summary to be joined to another."""
        return df

    def look_up(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join partitioned rows to a per-facility ``lookup``."""
        return join_lookup(df, lookup, keys)


PARTITION_BY_VISIT = PartitionStrategy()


class FacilityShardStrategy(PartitionStrategy):
    """Bin-pack small facilities into shards and split large ones evenly by visit.

    Rows are shuffled once, while they are still narrow. Lookups, aggregations and joins then run
    within each partition, and each task can write its few facilities' files without shuffling the
    wide result. The shard count scales with the number of visits, so memory per task does not grow.
    However, all detail rows for a visit go to one task without map-side aggregation.
    """

    def __init__(self, visits: DataFrame, visits_per_shard: int = 100_000) -> None:
        spark = visits.sparkSession
        bucket_sizes = sorted(visits.groupBy(_facility_bucket()).count().collect())
        target_shards = _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
        target_size = max(
            sum(size for _, size in bucket_sizes) // target_shards,
            _MIN_VISITS_PER_SHARD,
        )
        shard_ranges = list(
            _assign_buckets_to_shards(bucket_sizes, min(visits_per_shard, target_size))
        )
        # Use at least two partitions; Spark would reshuffle a single partition for the joins.
        self._count = max(
            [2, *(first_shard + n_shards for _, first_shard, n_shards in shard_ranges)]
        )
        self._spans = spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(shard_ranges, _SHARD_RANGE_TYPE))
        )

    def deal(self, df: DataFrame) -> DataFrame:
        shard_id = F.col("_first") + F.pmod(F.hash("vn"), "_width")
        return self._send(df, shard_id)

    def key(self, columns: Sequence[str]) -> list[str]:
        return [*columns, _SHARD_COLUMN]

    def keep(self, df: DataFrame) -> DataFrame:
        # Both sides are already co-partitioned, so a broadcast would only add overhead.
        return df.hint("merge")

    def look_up(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        shard_ids = F.sequence("_first", F.col("_first") + F.col("_width") - 1)
        replicated_lookup = self._send(lookup, F.explode(shard_ids))
        return df.join(replicated_lookup.hint("shuffle_hash"), self.key(keys), "left")

    def _send(self, df: DataFrame, shard_id: Column) -> DataFrame:
        """Repartition rows by ``shard_id``.

        Buckets without visits have no shard. Their rows could never match, so they are dropped.
        """
        with_ranges = df.withColumn("_slot", _facility_bucket()).join(
            F.broadcast(self._spans), "_slot"
        )
        sharded = with_ranges.select(*df.columns, shard_id.alias(_SHARD_COLUMN))
        return sharded.repartitionById(self._count, _SHARD_COLUMN)


def _facility_bucket() -> Column:
    return F.pmod(F.hash("hospcode"), F.lit(_NUM_BUCKETS))


def _assign_buckets_to_shards(
    bucket_sizes: Iterable[tuple[int, int]], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(bucket, first_shard, n_shards)``. Buckets that fit in one shard are not split."""
    n_allocated, remaining_capacity = 0, 0
    for bucket, size in sorted(bucket_sizes, key=lambda entry: -entry[1]):
        n_shards = math.ceil(size / capacity)
        if size > remaining_capacity:
            n_allocated = n_allocated + n_shards
            remaining_capacity = capacity
        remaining_capacity -= size
        yield bucket, n_allocated - n_shards, n_shards
