"""A checkpoint log of completed steps, which lets an interrupted job resume."""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from visitledger.sources import files

logger = logging.getLogger(__name__)

LogRecord = dict[str, Any]


class RunLog:
    """Tracks completed steps, with one small JSON file per step.

    A step is recorded only after its output is complete. Steps overwrite their own output, so
    an interrupted step is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def finished(self) -> list[str]:
        """Return the sorted names of the completed steps."""
        return [
            name.removesuffix(".json")
            for name in files.list_names(self._spark, self._folder)
        ]

    def has(self, step: str) -> bool:
        return files.exists(self._spark, self._path(step))

    def facts(self, step: str) -> LogRecord:
        return json.loads(files.read_text(self._spark, self._path(step)))

    def record(self, step: str, metadata: LogRecord) -> None:
        files.write_text_atomically(
            self._spark, self._path(step), json.dumps(metadata, sort_keys=True)
        )

    def run_once(self, step: str, action: Callable[[], LogRecord]) -> LogRecord:
        """Run the step unless it has already completed, and return its recorded metadata."""
        if self.has(step):
            logger.info("%s: already finished, skipped", step)
            return self.facts(step)
        metadata = action()
        self.record(step, metadata)
        logger.info("%s: finished %s", step, metadata)
        return metadata

    def _path(self, step: str) -> str:
        return f"{self._folder}/{step}.json"


class Journal:
    """A single-writer, append-only log. Binary search finds the latest record without listing files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = RunLog(spark, folder)
        upper_bound = 1
        while not self._is_free(upper_bound - 1):
            upper_bound *= 2
        self._length = bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._is_free
        )

    def __len__(self) -> int:
        return self._length

    def last(self) -> LogRecord | None:
        return self._log.facts(self._name(self._length - 1)) if self._length else None

    def add(self, record: LogRecord) -> None:
        self._log.record(self._name(self._length), record)
        self._length += 1

    def _is_free(self, index: int) -> bool:
        return not self._log.has(self._name(index))

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}"
