"""Hand-computed boundary cases for the inbox, privacy, price and catalogue reports.

All citizen IDs and malformed values are synthetic.
"""

import json
from datetime import date, datetime
from decimal import Decimal

from tests.clinic import make_clinic_tables
from tests.support import collect_sorted_rows
from visitledger.plans import activity, export, finance, inbox, patients, quality


def make_inbox_rows(*row_overrides):
    """Build one inbox row per dict of overrides, starting from valid defaults."""
    defaults = {
        "file_id": 1,
        "hdc_date": "1",
        "export_stamp": "2025-08-01 00:00:00",
        "start_date": "2025-07-01",
        "stop_date": "2025-07-31",
        "date_serv": "2025-07-01",
    }
    return [
        defaults | {"row_no": row_no} | overrides
        for row_no, overrides in enumerate(row_overrides, 1)
    ]


def july_date(day):
    return date(2025, 7, day)


def test_drug_list_is_treated_as_truncated_only_at_exactly_1024_code_points(
    spark, source
):
    def make_drug_list(length):
        return "a|qty=1,".ljust(length - 6, "😀") + "|qty=2"

    drug_lists = [
        "a, b|qty=-1|sum_price=2.500,c|qty=x,d|qty=3",
        make_drug_list(1024),
        make_drug_list(1025),
    ]
    rows = make_inbox_rows(
        *(
            {"hdc_date": str(n), "list_drug_name": drug_list}
            for n, drug_list in enumerate(drug_lists)
        )
    )
    assert collect_sorted_rows(
        inbox.inbox_drug_entries(spark, source(export_inbox=rows)).drop("hospcode")
    ) == [
        ("0", 1, "a, b", -1, Decimal("2.5"), True),
        ("0", 2, "c|qty=x,d", 3, None, True),
        ("1", 1, "a", 1, None, True),
        ("1", 2, "😀" * 1010 + "|qty=2", None, None, False),
        ("2", 1, "a", 1, None, True),
        ("2", 2, "😀" * 1011, 2, None, True),
    ]


def test_json_drug_list_round_trips_in_numeric_order(spark, source):
    line_item = {"vn": "1", "vstdate": "2025-07-01", "icode": "A", "qty": 1}
    folder = source(
        drugitems=[{"icode": "A", "name": ' É, "b"|\\\n'}],
        opitemrece=[
            line_item | {"sum_price": price} for price in ("10", "9.5", "10", None)
        ],
    )
    ((drugs, n_entries),) = collect_sorted_rows(
        export.drug_list_json(spark, folder), "drugs", "n_entries"
    )
    expected = [
        {"name": ' é, "b"|\\\n', "qty": 1, "sum_price": p} for p in ("9.500", "10.000")
    ]
    assert (json.loads(drugs), n_entries) == (expected, 2)


def test_id_leaks_flag_13_digits_and_flag_14_only_if_they_contain_patient_id(
    spark, source
):
    tables = make_clinic_tables()
    complaints = {"1": "1-2345 67890123", "2": "12345678901234", "3": "90000000000001"}
    tables["opdscreen"] = [{"vn": vn, "cc": text} for vn, text in complaints.items()]
    assert collect_sorted_rows(
        quality.citizen_id_leaks(spark, source(**tables)).drop("hospcode")
    ) == [
        ("1", "chiefcomp", "id_like"),
        ("3", "chiefcomp", "own_id"),
    ]


def test_resubmission_is_compared_with_previous_submission(spark, source):
    submitted = [
        (1, "1", "5"),
        (1, "2", "6"),
        (2, "1", "5.00"),
        (3, "1", "7"),
        (3, "2", "6"),
    ] * 2
    rows = make_inbox_rows(
        *(
            {"export_stamp": f"2025-08-0{n} 00:00:00", "hdc_date": v, "price": p}
            for n, v, p in submitted
        )
    )
    changes_df = inbox.resubmission_changes(spark, source(export_inbox=rows))
    assert collect_sorted_rows(
        changes_df, "previous_stamp", "vn", "change_type", "old_price", "new_price"
    ) == [
        (datetime(2025, 8, 1), "2", "removed", 6, None),
        (datetime(2025, 8, 2), "1", "changed", 5, 7),
        (datetime(2025, 8, 2), "2", "added", None, 6),
    ]


def test_completeness_deduplicates_overlapping_days_and_ignores_reversed_periods(
    spark, source
):
    periods = [
        ("02-20", "03-20"),
        ("03-10", "04-01"),
        ("05-02", "05-01"),
        ("08-02", "09-30"),
    ]
    rows = make_inbox_rows(
        *(
            {"file_id": n, "start_date": f"2025-{start}", "stop_date": f"2025-{stop}"}
            for n, (start, stop) in enumerate(periods)
        )
    )
    completeness_df = inbox.submission_completeness(spark, source(export_inbox=rows))
    assert collect_sorted_rows(
        completeness_df, "service_month", "days_covered", "n_files", "coverage"
    ) == [
        ("2025-03", 31, 2, "complete"),
        ("2025-04", 1, 1, "partial"),
        *((f"2025-0{month}", 0, 0, "missing") for month in (5, 6, 7)),
        ("2025-08", 30, 1, "partial"),
    ]


def test_outliers_exclude_prices_on_iqr_fence_and_peer_groups_under_20(spark, source):
    prices = {"I10": [*range(1, 19), "45", "45.001"], "J06": [*range(1, 19), 900]}
    visits = [
        (f"{code}/{price}", code, str(price))
        for code in prices
        for price in prices[code]
    ]
    folder = source(
        ovstdiag=[{"vn": vn, "icd10": code, "diagtype": "1"} for vn, code, _ in visits],
        opitemrece=[{"vn": vn, "sum_price": price} for vn, _, price in visits],
    )
    outliers_df = finance.visit_price_outliers(spark, folder)
    assert collect_sorted_rows(outliers_df, "vn", "q1", "q3", "peers") == [
        ("I10/45.001", 5, 15, 20)
    ]


def test_cost_history_spans_date_gaps_and_breaks_ties_by_lowest_cost(spark, source):
    costs = {1: "21", 5: "1", 6: "313", 9: "1"}
    line_items = [
        {"icode": "A", "vstdate": july_date(day), "cost": c}
        for day in costs
        for c in costs[day]
    ]
    history_df = finance.item_cost_history(spark, source(opitemrece=line_items))
    assert collect_sorted_rows(history_df.drop("hospcode", "icode")) == [
        (july_date(1), july_date(6), 1, None, 2),
        (july_date(6), july_date(9), 3, 1, 1),
        (july_date(9), None, 1, 3, 1),
    ]


def test_provider_workload_deduplicates_visits_across_tables(spark, source):
    def make_activity_row(vn, day):
        return {"doctor": "D", "vn": vn, "vstdate": july_date(day)}

    folder = source(
        ovstdiag=[
            make_activity_row("1", 2),
            make_activity_row("1", 2),
            make_activity_row("", 1),
        ],
        opitemrece=[
            make_activity_row("1", 2),
            make_activity_row("2", 2),
            make_activity_row("3", 31),
        ],
        doctor_operation=[
            {"doctor": "D", "vn": "1", "begin_date_time": "2025-07-31 23:59:59"}
        ],
        lookups=[
            {"source_table": "doctor", "code": "D", "provider_type_code": code}
            for code in (None, "02", "01")
        ],
    )
    assert collect_sorted_rows(activity.provider_workload(spark, folder)) == [
        ("00001", "D", "2025-07", "01", 1, 3, 0, 1, 3, 2, july_date(2), 2)
    ]


def test_identity_clusters_link_transitively_and_ignore_placeholder_ids(spark, source):
    records = [
        ("00002", "a", "1" * 13),
        ("00001", "z", "1-111111111111"),
        ("00001", "z", "2" * 13),
        ("00002", "b", "2" * 13),
        ("00001", "c", "0" * 13),
        ("00002", "c", "0" * 13),
    ]
    folder = source(
        person=[dict(zip(("hospcode", "patient_hn", "cid"), row)) for row in records]
    )
    assert collect_sorted_rows(patients.patient_identity_clusters(spark, folder)) == [
        ("00001", "c", "00001", "c", 1, 1, 0),
        ("00001", "z", "00001", "z", 3, 2, 2),
        ("00002", "a", "00001", "z", 3, 2, 2),
        ("00002", "b", "00001", "z", 3, 2, 2),
        ("00002", "c", "00002", "c", 1, 1, 0),
    ]


def test_procedures_are_counted_by_code_source_column(spark, source):
    tables = make_clinic_tables()
    tables["dtmain"].append({"tmcode": "unlisted"})
    tables["doctor_operation"].append({"icd9": " ", "er_oper_code": 1})
    assert collect_sorted_rows(
        quality.procedure_code_sources(spark, source(**tables)).drop("hospcode")
    ) == [
        ("dental", "catalogue_icd10", 1),
        ("dental", "empty", 1),
        ("dental", "uncatalogued", 1),
        ("eroper", "catalogue_icd10", 1),
        ("eroper", "keyed_icd9", 1),
        ("eroper", "none", 1),
    ]


def test_empty_amount_is_valid_and_only_invalid_required_fields_reject_rows(
    spark, source
):
    rows = make_inbox_rows(
        {"price": ""}, {"price": "#VALUE!"}, {"price": "x", "date_serv": "2025-02-30"}
    )
    report_df = inbox.inbox_problem_report(spark, source(export_inbox=rows))
    assert collect_sorted_rows(report_df) == [
        (1, "date_serv", 1, 1, 3),
        (1, "price", 2, 1, 2),
    ]


def test_crosswalk_ranks_mappings_by_facility_count_and_is_not_transitive(
    spark, source
):
    mappings = ["1AB", "2AB", "3A0", "3A0", "3A0", "1BD", "2BC"]
    folder = source(
        lookups=[
            {
                "hospcode": hospcode,
                "source_table": "er_oper_code",
                "icd10tm": source_code,
                "icd9cm": target_code,
            }
            for hospcode, source_code, target_code in mappings
        ],
        doctor_operation=[
            {"vn": vn, "icd9": code, "begin_date_time": "2025-07-01"}
            for vn, code in [("1", "A"), ("1", "B"), ("", "C")]
        ],
    )
    assert collect_sorted_rows(export.procedure_code_crosswalk(spark, folder)) == [
        ("2025-07", "B", 1, 1, 1, 1),
        ("2025-07", "C", 2, 1, 1, 1),
    ]
