"""A Parquet table updated incrementally, with write cost proportional to the batch size.

Each batch writes its rows to a separate directory, called a run, and then commits the list of runs.
Until that commit exists, readers and restarted jobs see the previous version. Runs are merged on
read into one row per key. Runs at the same compaction level (``age``) are compacted eight at a
time, which keeps the run count low and write amplification logarithmic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitledger.operators.dedupe import max_row_per_key
from visitledger.operators.joins import union_by_name
from visitledger.sources import files
from visitledger.sources.run_log import LogRecord, Journal
from visitledger.sources.workspace import as_schema, read_table, write_table

Transform = Callable[[DataFrame], DataFrame]

_RUN_COLUMN = "_run"
_RUNS_PER_MERGE = 8


def last_write_wins(keys: Sequence[str]) -> Transform:
    """Return an upsert merge function that keeps the most recently written row for each key."""
    return lambda df: max_row_per_key(df, keys, [_RUN_COLUMN])


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A table that supports one writer at a time. Each ``writer`` has its own increasing batch IDs.

    ``fold`` merges rows across batches and must be associative. Each input batch must already be
    reduced in the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        fold: Transform = _identity,
        partition_by: Sequence[str] = (),
        writer: str = "main",
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = as_schema(schema)
        self._fold = fold
        self._partition_by = partition_by
        self._writer = writer
        self._commits = Journal(spark, f"{folder}/_commits")
        self._state = self._commits.last() or {"runs": [], "next": {}, "notes": {}}

    @property
    def notes(self) -> LogRecord:
        """Caller-supplied metadata stored with the latest commit."""
        return self._state["notes"]

    @property
    def next_batch(self) -> int:
        return self._state["next"].get(self._writer, 0)

    def has_applied(self, batch_id: int) -> bool:
        return batch_id < self.next_batch

    def read(self, prune: Transform = _identity) -> DataFrame:
        """Read the table. ``prune`` drops columns or entire keys before the merge shuffles them."""
        return self._combine(self._state["runs"], prune)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch's new and updated rows. Replaying a batch is a no-op."""
        if self.has_applied(batch_id):
            return
        runs = [*self._state["runs"], self._write(rows, age=0)]
        while (
            len(runs) >= _RUNS_PER_MERGE
            and runs[-_RUNS_PER_MERGE]["age"] == runs[-1]["age"]
        ):
            compacted_df = self._combine(runs[-_RUNS_PER_MERGE:], _identity)
            runs[-_RUNS_PER_MERGE:] = [self._write(compacted_df, runs[-1]["age"] + 1)]
        self._commit(batch_id, runs, self.notes)

    def replace(self, batch_id: int, rows: DataFrame, metadata: LogRecord) -> None:
        """Overwrite the table with ``rows``. Replaying a batch is a no-op."""
        if not self.has_applied(batch_id):
            self._commit(batch_id, [self._write(rows, age=0)], metadata)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories that a retention policy can clean up between batches."""
        active_run_names = {run["name"] for run in self._state["runs"]}
        names = files.list_names(self._spark, self._folder)
        return [
            f"{self._folder}/{name}" for name in names if name not in active_run_names
        ]

    def _combine(self, runs: Sequence[LogRecord], prune: Transform) -> DataFrame:
        paths = [f"{self._folder}/{run['name']}" for run in runs]
        if len(paths) < 2:
            return prune(read_table(self._spark, self._schema, *paths))
        combined_df = union_by_name(
            read_table(self._spark, self._schema, path).withColumn(
                _RUN_COLUMN, F.lit(run_index)
            )
            for run_index, path in enumerate(paths)
        )
        return self._fold(prune(combined_df)).drop(_RUN_COLUMN)

    def _write(self, rows: DataFrame, age: int) -> LogRecord:
        name = f"{len(self._commits):010d}-{age}"
        write_table(
            rows.select(self._schema.names),
            f"{self._folder}/{name}",
            self._partition_by,
        )
        return {"name": name, "age": age}

    def _commit(
        self, batch_id: int, runs: list[LogRecord], metadata: LogRecord
    ) -> None:
        next_batch_ids = self._state["next"] | {self._writer: batch_id + 1}
        state = {"runs": runs, "next": next_batch_ids, "notes": metadata}
        self._commits.add(state)
        self._state = state
