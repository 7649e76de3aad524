"""De-identified release of the export for external analysts."""

import logging
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.privacy import pseudonymize
from visitledger.operators.joins import join_lookup, union_by_name
from visitledger.period import DEFAULT_PERIOD, Period
from visitledger.plans.export.build import build_export
from visitledger.plans.export.layout import FIXED_STAMP
from visitledger.sources.export_store import EXPORT_KEY
from visitledger.sources.tables import Source, open_tables
from visitledger.sources.workspace import materialize, new_scratch_path, write_table

logger = logging.getLogger(__name__)

_QUASI_IDENTIFIERS = ["hospcode", "date_serv", "sex", "nation"]
_RELEASED_COLUMNS = [
    "pdx",
    "list_diag_code",
    "list_procedure_code",
    "doctor_dm",
    "price",
]
_WILDCARD = "*"


def deidentified_release(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    min_patients: int = 5,
    secret: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Release visits without direct identifiers or free text, enforcing k-anonymity per visit.

    Facility, date, sex and nationality are quasi-identifiers. A visit keeps them (level 0) if at
    least ``min_patients`` patients share them. For the remaining visits, the date is generalised to
    a month (1), then the nationality is masked (2), then the facility (3). The rest are suppressed.

    ``patient_token`` links a patient's visits and cannot be computed without ``secret``. If none is
    given, a single-use random secret is used, so the tokens cannot be linked across releases. The
    secret is never written to the output, but query plans contain a key derived from it, so protect
    Spark's event log.

    Writes three folders to ``output_dir``: ``release`` (the only one safe to share), ``withheld``
    (the keys of suppressed visits) and ``log`` (visit counts per level, with a null level for
    suppressed visits). Returns the release.
    """
    output_dir = output_dir or new_scratch_path(spark, "release")
    token = pseudonymize(F.to_json(F.struct("hospcode", "pid")), secret or token_hex())
    visits = build_export(open_tables(spark, source), period, FIXED_STAMP).select(
        *EXPORT_KEY,
        F.struct(*_QUASI_IDENTIFIERS).alias("traits"),
        token.alias("patient_token"),
        *_RELEASED_COLUMNS,
    )
    visits = materialize(visits, "release-visits")
    classified = join_lookup(
        visits, _compute_release_levels(visits, min_patients), ["traits"]
    )

    is_suppressed = F.col("release_level").isNull()
    write_table(
        classified.filter(is_suppressed).select(EXPORT_KEY), f"{output_dir}/withheld"
    )
    counts = classified.groupBy("release_level").agg(F.count("*").alias("visits"))
    logger.info(
        "visits per level: %s", dict(write_table(counts, f"{output_dir}/log").collect())
    )

    # Reorder the rows: in export order, adjacent rows would leak a row's facility and date.
    release = classified.filter(~is_suppressed).select(
        "release_level", "shown.*", "patient_token", *_RELEASED_COLUMNS
    )
    shuffled = release.hint("rebalance", "patient_token").sortWithinPartitions(
        *release.columns
    )
    return write_table(shuffled, f"{output_dir}/release")


def _compute_release_levels(visits: DataFrame, min_patients: int) -> DataFrame:
    """Return the ``release_level`` and generalised values (``shown``) of all releasable ``traits``.

    Visits with the same quasi-identifiers get the same level, so only distinct combinations of
    quasi-identifiers and patient are counted.
    """
    pending = materialize(
        visits.select("traits", "patient_token").distinct(), "release-patients"
    )
    released = []
    for level, generalisation in enumerate(_generalisation_hierarchy(F.col("traits"))):
        generalised = pending.withColumn("shown", generalisation)
        group_sizes = generalised.groupBy("shown").agg(
            F.count_distinct("patient_token").alias("patients")
        )
        releasable = join_lookup(
            generalised.select("traits", "shown").distinct(),
            group_sizes.filter(F.col("patients") >= min_patients),
            ["shown"],
            "left_semi",
        )
        released.append(
            materialize(
                releasable.withColumn("release_level", F.lit(level)), "released"
            )
        )
        pending = join_lookup(pending, released[-1], ["traits"], "left_anti")
    return union_by_name(released)


def _generalisation_hierarchy(quasi_ids: Column) -> list[Column]:
    by_month = quasi_ids.withField(
        "date_serv", F.substring(quasi_ids["date_serv"], 1, len("yyyy-MM"))
    )
    nation_masked = by_month.withField("nation", F.lit(_WILDCARD))
    return [
        quasi_ids,
        by_month,
        nation_masked,
        nation_masked.withField("hospcode", F.lit(_WILDCARD)),
    ]
