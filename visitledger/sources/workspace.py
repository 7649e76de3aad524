"""Scratch directories on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a path in the shared warehouse.

    In local mode, the fallback is the temporary directory that Spark deletes on shutdown.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*])?", sc.master):
        return SparkFiles.getRootDirectory()
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Jobs write here when no output directory is given."""
    return f"{get_scratch_root(spark)}/visitledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed once.

    This truncates lineage, survives executor loss, and gives downstream joins real size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and return a DataFrame that reads from it."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_table(rows.sparkSession, rows.schema, path)


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema. With no paths, return a statically empty DataFrame."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.range(0).limit(0).to(as_schema(schema))


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
