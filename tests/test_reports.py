"""Hand-computed test cases for each report's boundary conditions and non-default parameters."""

from datetime import date, timedelta
from decimal import Decimal

from tests.clinic import make_clinic_tables
from tests.support import collect_sorted_rows
from visitledger.functions.codes import CodeRange
from visitledger.plans import activity, drugs, export, finance, patients


def day(offset):
    """Return the date ``offset`` days after a fixed Monday."""
    return date(2025, 3, 3) + timedelta(days=offset)


def test_reconciliation_reports_inflation_from_duplicate_drug_items(spark, source):
    tables = make_clinic_tables()
    tables["drugitems"] *= 2
    tables["opitemrece"].append({"vn": None, "vstdate": "2025-07-02", "sum_price": "4"})
    amounts = map(Decimal, ["60.039", "4", "6.030", "0.009", "62.06"])
    assert collect_sorted_rows(
        finance.charge_reconciliation(spark, source(**tables))
    ) == [("00001", *amounts)]


def test_scorecard_counts_each_visit_once_per_month_under_lowest_person_id(
    spark, source
):
    persons = [
        ("A", 7),
        ("A", 1),
        ("B", 2),
        ("N", 3),
        ("N", None),
        ("unlisted", 0),
        (None, 4),
    ]
    visits = [
        *[("1", "A", day(0))] * 2,
        ("2", "B", day(0)),
        ("2", "A", day(1)),
        ("2", "B", day(31)),
        ("2", "unlisted", day(31)),
        ("3", "B", day(0)),
        ("3", "N", day(1)),
        ("4", None, day(0)),
        ("4", "B", None),
        ("unscreened", "B", day(0)),
        (None, "B", day(0)),
    ]
    source_dir = source(
        ovst=[
            {"vn": vn, "hn": hn, "vstdate": visit_date} for vn, hn, visit_date in visits
        ],
        ovst_seq=[{"vn": vn} for vn, _, _ in visits],
        opdscreen=[{"vn": vn} for vn in [*"12344", None]],
        patient=[{"hn": hn} for hn in [*"AABN", None]],
        person=[
            {"patient_hn": hn, "person_id": person_id} for hn, person_id in persons
        ],
    )
    scorecard = activity.facility_month_scorecard(spark, source_dir)
    assert collect_sorted_rows(
        scorecard, "service_month", "visits", "patients", "visit_change"
    ) == [
        ("2025-03", 3, 1, None),
        ("2025-04", 1, 1, -2),
    ]


def test_condition_flags_accept_custom_conditions_and_provider_prefix(spark, source):
    conditions = {"pressure": CodeRange("I10", "I10"), "any": CodeRange("A00", "Z99")}
    flags = export.condition_visit_flags(
        spark,
        source(**make_clinic_tables()),
        conditions=conditions,
        provider_prefix="03",
    )
    assert collect_sorted_rows(
        flags, "condition_name", "first_code", "by_physician"
    ) == [
        ("any", "E119", True),
        ("pressure", "I10", True),
    ]


def test_patients_with_tied_spend_are_split_across_deciles(spark, source):
    charges = [
        {"hn": str(n), "sum_price": str(spend)}
        for n, spend in enumerate([7, 1, 1, 1, 0])
    ]
    deciles = finance.patient_spend_deciles(spark, source(opitemrece=charges))
    assert collect_sorted_rows(deciles, "decile", "patients", "cumulative_share") == [
        (1, 1, 0.7),
        (3, 1, 0.8),
        (6, 1, 0.9),
        (8, 1, 1.0),
    ]


def test_weekly_count_equal_to_threshold_is_not_flagged(spark, source):
    # The baseline has mean 1 and standard deviation 1, so the threshold is 4.
    weekly_counts = {"A00": [2, 0] * 4 + [4], "B00": [2, 0] * 4 + [5]}
    diagnoses = [
        {"vn": f"{week}-{n}", "vstdate": day(7 * week + n), "icd10": code}
        for code, counts in weekly_counts.items()
        for week, cases in enumerate(counts)
        for n in range(cases)
    ]
    signals = activity.weekly_diagnosis_signals(spark, source(ovstdiag=diagnoses))
    assert collect_sorted_rows(signals.drop("hospcode")) == [
        ("A00", day(56), 4, 1.0, 1.0, False),
        ("B00", day(56), 5, 1.0, 1.0, True),
    ]


def test_uncounted_followups_do_not_reset_min_gap(spark, source):
    diagnoses = [
        {"hn": "H", "vstdate": day(n), "icd10": "e11"} for n in (0, 9, 10, 10, 19, 25)
    ]
    source_dir = source(ovstdiag=diagnoses)
    followups = patients.countable_diabetes_followups(
        spark, source_dir, min_gap_days=10
    )
    assert collect_sorted_rows(followups.drop("hospcode", "hn")) == [
        (day(0), True, day(0), 1),
        (day(9), False, day(0), 1),
        (day(10), True, day(10), 2),
        (day(19), False, day(10), 2),
        (day(25), True, day(25), 3),
    ]


def test_episode_continues_when_gap_equals_limit(spark, source):
    visits = [{"vn": str(n), "hn": "H", "vstdate": day(n)} for n in (0, 14, 28, 43)]
    episodes = patients.care_episodes(spark, source(ovst=visits))
    assert collect_sorted_rows(episodes, "episode_no", "last_date", "visits") == [
        (1, day(28), 3),
        (2, day(43), 1),
    ]


def test_drug_expires_from_rolling_window_after_thirty_days(spark, source):
    dispensed = [("A", 0), ("B", 29), ("B", 30), ("A", 59), ("C", 89), ("A", 89)]
    source_dir = source(
        opitemrece=[
            {"hn": "H", "icode": code, "vstdate": day(n), "qty": 1}
            for code, n in dispensed
        ],
        drugitems=[{"icode": code} for code in "ABC"],
    )
    result_df = drugs.polypharmacy_days(spark, source_dir, min_drugs=2).drop(
        "hospcode", "hn"
    )
    assert collect_sorted_rows(result_df) == [
        (day(29), 1, 2, 1),
        (day(59), 1, 2, 1),
        (day(89), 2, 2, 2),
    ]


def test_duplicate_and_invalid_drug_lines_do_not_affect_counts(spark, source):
    line = {"hn": "H", "icode": "A", "vstdate": day(0), "qty": 1}
    invalid_values = {
        "hn": [None, ""],
        "icode": [None, "X"],
        "vstdate": [None],
        "qty": [None, 0, -1],
    }
    source_dir = source(
        opitemrece=[
            *[line, line | {"icode": ""}, line | {"vstdate": day(1)}] * 3,
            *(
                line | {"icode": "B", name: value}
                for name in invalid_values
                for value in invalid_values[name]
            ),
            line | {"hospcode": "00002"},
        ],
        drugitems=[{"icode": code} for code in [*"AAB", "", None]],
    )

    def run_report(window_days):
        result_df = drugs.polypharmacy_days(
            spark, source_dir, min_drugs=0, window_days=window_days
        )
        return collect_sorted_rows(result_df.drop("hospcode"))

    assert run_report(2) == [("H", day(0), 2, 2, 2), ("H", day(1), 1, 2, 0)]
    assert run_report(1) == [("H", day(0), 2, 2, 2), ("H", day(1), 1, 1, 1)]


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark, source):
    costs = {"A": "80", "B": "15", "C": "5", "returned": "-1"}
    source_dir = source(
        opitemrece=[
            {"icode": code, "qty": 1, "cost": cost} for code, cost in costs.items()
        ],
        drugitems=[{"icode": code} for code in costs] * 2,
    )
    classes = collect_sorted_rows(
        drugs.drug_abc_classes(spark, source_dir), "icode", "abc_class"
    )
    assert classes == [("A", "A"), ("B", "B"), ("C", "C")]
