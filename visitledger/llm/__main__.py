"""Command-line interface: ``python -m visitledger.llm <report> <tables> <new output dir>``."""

import argparse

from visitledger.llm import jobs
from visitledger.session import build_session

REPORTS = (
    jobs.toxicity_scores,
    jobs.toxic_words,
    jobs.document_licenses,
    jobs.exact_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.source_mix,
    jobs.near_duplicate_components,
    jobs.page_texts,
    jobs.document_secrets,
    jobs.document_token_counts,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("tables", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a new folder for the report, as Parquet")
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    options.report(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
