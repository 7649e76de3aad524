"""Select the visits eligible for export and format their patient and coverage fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.privacy import MASK, mask_if_equal, strip_separators
from visitledger.functions.text import single_line, zero_pad
from visitledger.operators.dedupe import min_row_per_key, min_nulls_first
from visitledger.operators.joins import join_lookup
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.layout import get_export_key, get_visit_rows
from visitledger.plans.export.placement import PARTITION_BY_VISIT, PartitionStrategy
from visitledger.plans.lookups import SCHEME_KEY, build_coverage_scheme_lookup
from visitledger.sources.schemas import PATIENT_KEY, VISIT_KEY
from visitledger.sources.tables import Source, Tables, open_tables

# Width of the chief complaint column in the downstream system.
COMPLAINT_WIDTH = 255

_NUM_RANGE_BUCKETS = 2**17
_RANGE_PREFIX_LENGTH = 16

_VISIT_FIELDS = ["hn", "vstdate", "pttype", "pttypeno", "hospmain", "hospsub"]
_PERSON_FIELDS = ["cid", "pname", "sex", "nationality", "citizenship"]


def select_eligible_visits(
    tables: Tables, period: Period, strategy: PartitionStrategy = PARTITION_BY_VISIT
) -> DataFrame:
    """Return one row per period and visit that has a sequence number, patient, person and screening.

    Duplicate join keys can give a visit several matching combinations, of which the minimum is kept.
    Each table is first deduplicated to its own minimum row, which selects the same combination
    without join fan-out.
    """
    persons = min_row_per_key(
        tables["person"].withColumnRenamed("patient_hn", "hn"),
        PATIENT_KEY,
        first_by="person_id",
    )
    registered = persons.join(tables["patient"].distinct(), PATIENT_KEY)
    visits = get_visit_rows(tables, "ovst", period)
    candidates = strategy.deal(join_lookup(visits, registered, PATIENT_KEY, "inner"))
    with_coverage = strategy.look_up(
        candidates, build_coverage_scheme_lookup(tables), SCHEME_KEY
    ).drop("loaded_at")
    export_key = strategy.key(get_export_key(period))
    visit_key = strategy.key(VISIT_KEY)
    seq_numbers = strategy.deal(filter_to_visit_range(visits, tables["ovst_seq"]))
    screenings = strategy.deal(filter_to_visit_range(visits, tables["opdscreen"]))
    return (
        min_row_per_key(with_coverage, export_key, _VISIT_FIELDS, first_by="person_id")
        .join(
            strategy.keep(
                seq_numbers.groupBy(*visit_key).agg(min_nulls_first("seq_id"))
            ),
            visit_key,
        )
        .join(strategy.keep(min_row_per_key(screenings, visit_key)), visit_key)
        .select(
            *export_key,
            "person_id",
            "seq_id",
            *_VISIT_FIELDS,
            *_PERSON_FIELDS,
            "scheme_name",
            "instype",
            "cc",
        )
    )


def build_masked_columns() -> dict[str, Column]:
    """Build the export's patient, coverage and complaint columns from ``select_eligible_visits`` rows."""
    insurance_number = mask_if_equal(strip_separators("pttypeno"), "cid")
    return {
        "pid": zero_pad("person_id", 9),
        "hn": mask_if_equal("hn", "cid"),
        "cid": F.lit(MASK),
        "patient_pname": F.col("pname"),
        "sex": F.col("sex"),
        "nation": zero_pad("nationality", 3),
        "race": zero_pad("citizenship", 3),
        "instype": F.col("instype"),
        "insid": F.concat_ws("|", "scheme_name", insurance_number),
        "main": F.col("hospmain"),
        "hsub": F.col("hospsub"),
        "chiefcomp": F.substring(single_line("cc"), 1, COMPLAINT_WIDTH),
    }


def eligible_visits(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's exportable visits with sequence number, person, coverage and complaint.

    Values are returned unmasked, as the facility stored them, including the citizen ID.
    """
    return select_eligible_visits(open_tables(spark, source), period)


def masked_visit_header(
    spark: SparkSession, source: Source, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's patient, coverage and complaint fields, masked and formatted for export.

    The citizen ID is masked, including where it was entered as the patient or insurance number.
    Codes are zero-padded and the complaint is collapsed to one line. This does not anonymise a
    visit: see ``citizen_id_leaks`` and ``reidentification_risk``.
    """
    columns = (column.alias(name) for name, column in build_masked_columns().items())
    return eligible_visits(spark, source, period=period).select(*VISIT_KEY, *columns)


def filter_to_visit_range(visits: DataFrame, undated: DataFrame) -> DataFrame:
    """Filter an undated table to rows whose visit number is within the range of ``visits``.

    Undated tables hold the full history. Visit numbers increase over time, so this prunes most rows
    before the shuffle; no potential match is dropped, however the numbers are assigned. Facilities
    are hashed into a fixed number of buckets with truncated bounds, so the broadcast stays under
    25 MB for any input.
    """
    bucket = F.pmod(F.hash("hospcode"), F.lit(_NUM_RANGE_BUCKETS)).alias("slot")
    vn_prefix = F.substring("vn", 1, _RANGE_PREFIX_LENGTH)
    ranges = visits.groupBy(bucket).agg(
        F.min(vn_prefix).alias("first"), F.max(vn_prefix).alias("last")
    )
    with_bounds = undated.select("*", bucket).join(F.broadcast(ranges), "slot")
    return with_bounds.filter(vn_prefix.between(F.col("first"), F.col("last"))).select(
        undated.columns
    )
