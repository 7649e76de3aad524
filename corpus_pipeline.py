"""Build a training mix from raw documents: ``python corpus_pipeline.py <tables> <new folder>``.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Null text is treated as empty, long text is not truncated, and IDs may be null or duplicated. All
input columns pass through unchanged regardless of name, and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitledger.llm import jobs
from visitledger.llm.decontamination import drop_contaminated
from visitledger.llm.exact_dedup import drop_exact_duplicates
from visitledger.llm.mixing import mix_sources, assign_round_robin_weights
from visitledger.llm.simhash import drop_near_duplicates
from visitledger.llm.toxicity import drop_toxic
from visitledger.session import build_session
from visitledger.sources.run_log import RunLog
from visitledger.sources.workspace import new_scratch_path, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Duplicate rows are kept or dropped together.
    """
    return drop_toxic(
        docs, jobs.fit_toxicity_model(spark, sf_dir), threshold=jobs.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **jobs.NEAR_DUPLICATE_OPTIONS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap.

    Duplicate rows are kept or dropped together.
    """
    benchmark = jobs.read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, **jobs.CONTAMINATION_OPTIONS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row at most twice to match the source weights, and add ``copy_no``."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS), **jobs.MIX_OPTIONS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the training mix from the input documents, checkpointing each stage to Parquet.

    Reuse ``work_dir`` to resume after the last completed stage. It is only valid for one snapshot
    of one input directory. Its ``_stages`` log records each stage's output row count.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    run_log = RunLog(spark, f"{work_dir}/_stages")
    docs = jobs.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not run_log.has(name):
            # Use a unique directory per attempt so interrupted output is never read or overwritten.
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{work_dir}/{attempt_dir}")
            n_rows = read_table(
                spark, stage_df.schema, f"{work_dir}/{attempt_dir}"
            ).count()
            metadata = {
                "folder": attempt_dir,
                "rows": n_rows,
                "schema": stage_df.schema.jsonValue(),
            }
            run_log.record(name, {"tables": str(sf_dir), **metadata})
        checkpoint = run_log.facts(name)
        if checkpoint["tables"] != str(sf_dir):
            raise ValueError(
                f"{work_dir} holds the stages of {checkpoint['tables']}, not of {sf_dir}"
            )
        schema = StructType.fromJson(checkpoint["schema"])
        docs = read_table(spark, schema, f"{work_dir}/{checkpoint['folder']}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    parser.add_argument(
        "--work-dir", help="a shared folder for the stages; reuse it to resume"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
