"""Restore column types in export rows after a spreadsheet round trip."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions import cells
from visitledger.functions.lists import list_true_conditions
from visitledger.sources.schemas import EXPORT_COLUMNS, VISIT_KEY
from visitledger.sources.tables import OUTCOME_COLUMN, Source, Tables, open_tables
from visitledger.sources.workspace import new_scratch_path, write_table

# These columns identify and date a row. Rows missing any of them are quarantined.
REQUIRED_COLUMN_PARSERS = {
    "hospcode": partial(cells.read_code, width=5),
    "vn": cells.read_digits,
    "export_stamp": cells.read_timestamp,
    "start_date": cells.read_date,
    "stop_date": cells.read_date,
    "date_serv": cells.read_date,
}
OPTIONAL_COLUMN_PARSERS = {
    "pid": partial(cells.read_code, width=9),
    "cost": cells.read_amount,
    "price": cells.read_amount,
    "count_diag_use": cells.read_count,
    "count_procedure_use": cells.read_count,
    "count_drug_use": cells.read_count,
    "doctor_dm": cells.read_count,
}
# Only code lists are split. Names may contain commas, which the export does not escape.
CODE_LIST_COLUMNS = {
    "diag_codes": "list_diag_code",
    "pdx_codes": "pdx",
    "procedure_codes": "list_procedure_code",
}

# Sort order for selecting a visit's latest row. File arrival time does not indicate recency.
RECENCY_COLUMNS = ["export_stamp", "file_id", "row_no"]


def conform(raw_rows: DataFrame) -> DataFrame:
    """Parse raw inbox rows into typed columns and add ``problems``, ``accepted`` and ``raw``.

    Columns without a parser are trimmed and remain strings. Only the drug list is left untrimmed,
    because its length is used to detect truncation. ``raw`` holds the original values of rejected rows.
    """
    parsers = REQUIRED_COLUMN_PARSERS | OPTIONAL_COLUMN_PARSERS
    text_columns = [
        name for name in EXPORT_COLUMNS if name not in (*parsers, "list_drug_name")
    ]
    parsed = raw_rows.withColumn("vn", F.col("hdc_date")).withColumns(
        {
            **{name: cells.trim_to_null(name) for name in text_columns},
            **{
                name: cells.parse_cell(parser, name) for name, parser in parsers.items()
            },
            **{
                name: cells.read_code_list(cells.trim_to_null(column))
                for name, column in CODE_LIST_COLUMNS.items()
            },
            "raw": F.struct(*EXPORT_COLUMNS),
        }
    )
    failures = {name: F.col(name).isNull() for name in REQUIRED_COLUMN_PARSERS}
    failures |= {
        name: F.col(name).isNull() & (F.trim(f"raw.{name}") != "")
        for name in OPTIONAL_COLUMN_PARSERS
    }
    is_accepted = reduce(
        and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMN_PARSERS)
    )
    return parsed.withColumns(
        {
            "problems": list_true_conditions(failures),
            "accepted": is_accepted,
            "raw": F.when(~is_accepted, F.col("raw")),
        }
    )


def filter_accepted(conformed: DataFrame) -> DataFrame:
    return conformed.filter("accepted").drop("accepted", "raw", OUTCOME_COLUMN)


def filter_rejected(conformed: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their raw values and validation failures."""
    return conformed.filter(~F.col("accepted")).select(
        "file_id", "row_no", "problems", "raw.*"
    )


def get_accepted_rows(tables: Tables, *columns: str) -> DataFrame:
    """Return accepted inbox rows, optionally limited to ``columns`` plus the key and recency columns."""
    accepted = filter_accepted(conform(tables["export_inbox"]))
    return (
        accepted.select(*VISIT_KEY, *RECENCY_COLUMNS, *columns) if columns else accepted
    )


def with_outcome(conformed: DataFrame) -> DataFrame:
    """Add the outcome partition column, so accepted and quarantined rows are written in one pass."""
    outcome = F.when(F.col("accepted"), "accepted").otherwise("quarantined")
    return conformed.withColumn(OUTCOME_COLUMN, outcome)


def inbox_conform(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Conform all-string inbox rows to the central schema and flag validation failures.

    Restores leading zeros, converts Buddhist Era dates and splits code lists. An unparseable value
    becomes null and its column is listed in ``problems``. In the ``conformed`` folder, accepted rows
    are written to ``outcome=accepted`` and rejected rows, with their raw values, to
    ``outcome=quarantined``. Returns the typed columns of both partitions.
    """
    output_dir = output_dir or new_scratch_path(spark, "inbox")
    conformed = with_outcome(conform(open_tables(spark, source)["export_inbox"]))
    stored = write_table(conformed, f"{output_dir}/conformed", [OUTCOME_COLUMN])
    typed_columns = [
        *REQUIRED_COLUMN_PARSERS,
        *OPTIONAL_COLUMN_PARSERS,
        *CODE_LIST_COLUMNS,
    ]
    return stored.select("file_id", "row_no", *typed_columns, "problems", "accepted")
