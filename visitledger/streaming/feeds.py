"""Streaming sources and helpers for starting queries.

A feed is a landing directory where the loader writes one table's Parquet files. Every job in this
package has a ``start_`` function that consumes feeds directly, and a function that replays stored
tables through the same query. A stored table may have been rewritten since the last run, so file
names cannot identify new data. A replay maintains its own feed and appends any missing rows.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitledger.functions.dates import timestamp_ntz_literal
from visitledger.operators.checksums import checksum_aggregates
from visitledger.operators.joins import join_lookup
from visitledger.sources.run_log import Journal
from visitledger.sources.schemas import SCHEMAS
from visitledger.sources.tables import Tables
from visitledger.sources.versioned import VersionedTable
from visitledger.sources.workspace import materialize, read_table

DEFAULT_BATCHES = 3


def read_feed(
    spark: SparkSession, name: str, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's feed as a stream with its declared schema, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def replay(
    tables: Tables, name: str, columns: Sequence[str], output_dir: str, batches: int
) -> DataFrame:
    """Replay the given columns of a table's new rows as a stream of unordered micro-batches."""
    feed = _ReplayFeed(tables, name, columns, output_dir)
    new_rows = feed.unseen_rows()
    written_rows = feed.add(
        new_rows, rows_per_file=math.ceil(new_rows.count() / batches)
    )
    return feed.stream(math.ceil(len(written_rows.inputFiles()) / batches))


def replay_in_order(
    tables: Tables, columns: Mapping[str, Sequence[str]], output_dir: str, batches: int
) -> Iterator[list[DataFrame]]:
    """Yield one stream per table for each batch of new rows, in arrival order.

    The caller must drain the streams before the next batch is written, so ordering does not depend
    on file timestamps. New rows older than those already replayed all go in the first batch.
    """
    feeds = [
        _ReplayFeed(tables, name, table_columns, output_dir)
        for name, table_columns in columns.items()
    ]
    for feed_batches in zip_longest(*(feed.unseen_spans(batches) for feed in feeds)):
        for feed, batch_df in zip(feeds, feed_batches):
            if batch_df is not None:
                feed.add(batch_df)
        yield [feed.stream() for feed in feeds]


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval like ``"5 minutes"``, or ``availableNow`` if unset."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()


def start_update_stream(
    updates: DataFrame,
    apply_updates: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's changed rows to ``apply_updates``.

    Evaluating a batch updates the state store, so it must be evaluated exactly once, even when
    replayed. It is therefore staged to Parquet first; caching would not rule out recomputation.
    """
    staging_dir = f"{output_dir}/_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(staging_dir, mode="overwrite")
        # Read back with the caller's session, since AQE is disabled in the micro-batch session.
        apply_updates(
            read_table(updates.sparkSession, batch_df.schema, staging_dir), batch_id
        )

    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, output_dir, trigger_interval)


def start_upsert_stream(
    updates: DataFrame,
    table: VersionedTable,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the results of a streaming aggregation into ``table``."""
    return start_update_stream(
        updates,
        lambda df, batch_id: table.append(batch_id, df),
        output_dir,
        trigger_interval,
    )


class _ReplayFeed:
    """A feed of numbered directories. Partial writes are overwritten on restart and never read."""

    def __init__(
        self, tables: Tables, name: str, columns: Sequence[str], output_dir: str
    ) -> None:
        self._name = name
        self._arrival = "received_at" if name == "export_inbox" else "loaded_at"
        self._source = tables[name].select(*dict.fromkeys([*columns, self._arrival]))
        self._spark = self._source.sparkSession
        self._folder = f"{output_dir}/_feeds/{name}"
        self._written = Journal(self._spark, f"{self._folder}/_written")
        paths = (f"{self._folder}/{index}" for index in range(len(self._written)))
        self._fed = read_table(self._spark, self._source.schema, *paths)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_feed(self._spark, self._name, self._folder, files_per_batch)

    def add(self, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        path = f"{self._folder}/{len(self._written)}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, mode="overwrite"
        )
        self._written.add({})
        return read_table(self._spark, df.schema, path)

    def unseen_rows(self) -> DataFrame:
        """Return source ``EXCEPT ALL`` feed, shuffling only the days whose checksums differ."""
        if not self._written:
            return self._source
        day = F.coalesce(F.unix_date(F.to_date(self._arrival)), F.lit(0))
        source, replayed = (
            df.withColumn("day", day) for df in (self._source, self._fed)
        )
        source_checksums, replayed_checksums = (
            df.groupBy("day").agg(*checksum_aggregates(*df.columns))
            for df in (source, replayed)
        )
        changed_days = materialize(
            source_checksums.subtract(replayed_checksums), "changed-days"
        )
        source, replayed = (
            join_lookup(df, changed_days, ["day"], "left_semi")
            for df in (source, replayed)
        )
        return materialize(source.drop("day").exceptAll(replayed.drop("day")), "unseen")

    def unseen_spans(self, max_batches: int) -> list[DataFrame]:
        """Split unseen rows by arrival time into at most ``max_batches`` similar-sized batches."""
        new_rows = self.unseen_rows()
        arrival_time = F.col(self._arrival)
        percentiles = [(index + 1) / max_batches for index in range(max_batches)]
        (upper_bounds,) = new_rows.agg(
            F.percentile_approx(arrival_time, percentiles).cast("array<string>")
        ).first()
        (watermark,) = self._fed.agg(F.max(arrival_time).cast("string")).first()
        boundaries = sorted(
            {max(bound, watermark or bound) for bound in (upper_bounds or [])[:-1]}
        )
        if not boundaries:
            return [new_rows]
        is_after = [
            arrival_time > timestamp_ntz_literal(boundary) for boundary in boundaries
        ]
        is_between = (
            after_start & ~after_end for after_start, after_end in pairwise(is_after)
        )
        return [
            new_rows.filter(predicate)
            for predicate in (
                arrival_time.isNull() | ~is_after[0],
                *is_between,
                is_after[-1],
            )
        ]
