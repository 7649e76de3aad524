"""Parse the drug lists in received exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.money import LEDGER_AMOUNT_TYPE
from visitledger.functions.text import is_full_match
from visitledger.plans.inbox.conform import get_accepted_rows
from visitledger.plans.inbox.consolidate import newest_visits
from visitledger.sources.schemas import VISIT_KEY
from visitledger.sources.tables import Source, open_tables

# Some facilities' databases truncate lists at this length, even in the middle of an entry.
TRUNCATION_LENGTH = 1024

_ENTRY_PATTERN = (
    r"(?s)(.+?)\|qty=(-?[0-9]{1,9})(?:\|sum_price=(-?[0-9]{1,12}\.[0-9]{3}))?"
)


def explode_drug_lists(visits: DataFrame) -> DataFrame:
    """Explode each visit's ``list_drug_name`` into one typed row per entry.

    Drug names may contain commas, so a comma is a delimiter only right after the numeric fields.
    The end of a truncated list does not terminate an entry, as its last number may be incomplete.
    """
    raw_entry = F.col("piece")
    is_truncated = F.col("was_cut")
    is_readable = F.col("readable")

    def split_entries(terminator: str) -> Column:
        """Split the list into its entries in order, followed by any unmatched trailing text."""
        return F.regexp_extract_all(
            "list_drug_name", F.lit(f"{_ENTRY_PATTERN}{terminator}|.+"), 0
        )

    def extract_group(group: int) -> Column:
        return F.when(
            is_readable, F.regexp_extract(raw_entry, rf"\A{_ENTRY_PATTERN},?\z", group)
        )

    entries = F.when(is_truncated, split_entries(",")).otherwise(
        split_entries(r"(?:,|\z)")
    )
    is_terminated = raw_entry.endswith(",") | ~is_truncated
    return (
        visits.withColumn("was_cut", F.length("list_drug_name") == TRUNCATION_LENGTH)
        .select(
            *VISIT_KEY, is_truncated, F.posexplode(entries).alias("position", "piece")
        )
        .withColumn(
            "readable", is_terminated & is_full_match(raw_entry, f"{_ENTRY_PATTERN},?")
        )
        .select(
            *VISIT_KEY,
            (F.col("position") + 1).alias("entry_no"),
            F.coalesce(extract_group(1), raw_entry).alias("drug_name"),
            extract_group(2).try_cast("int").alias("qty"),
            extract_group(3).try_cast(LEDGER_AMOUNT_TYPE).alias("sum_price"),
            is_readable,
        )
    )


def inbox_drug_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per drug in the latest version of each received visit.

    Unparseable text at the end of a list becomes a final row with ``readable`` set to false.
    """
    visits = newest_visits(
        get_accepted_rows(open_tables(spark, source), "list_drug_name")
    )
    return explode_drug_lists(visits)
