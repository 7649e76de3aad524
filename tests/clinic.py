"""Test data for a small clinic and its hand-computed export. All names and IDs are synthetic."""

from visitledger.sources.schemas import LOOKUP_COLUMNS, SCHEMAS

# Tuples follow each table's schema order, excluding hospcode and loaded_at.
_TABLE_ROWS = {
    "ovst": [
        ("1", "H1", "2025-07-01", "10", "0-0000-00000-00-1", "00010", "00001"),
        ("2", "0000000000002", "2025-07-31"),
        ("3", "H1", "2025-07-15", "10"),
        ("4", "H1", "2025-08-01", "10"),
    ],
    "ovst_seq": [("1", 101), ("2", 102), ("3", 103), ("4", 104)],
    "opdscreen": [("1", " ไข้\r\nไอ\n"), ("2", None), ("4", "x")],
    "patient": [("H1",), ("0000000000002",)],
    "person": [
        (1, "H1", "0000000000001", "นาย", "1", "99", "99"),
        (7, "H1", "0000000000001", "นาง", "2", "48", "48"),
        (2, "0000000000002", "0000000000002", "นาง", "2", "1234", None),
    ],
    "ovstdiag": [
        ("1", "H1", "2025-07-01", "I10", "1", "DR3"),
        ("1", "H1", "2025-07-01", "E119", "4", "DR1"),
        ("1", "H1", "2025-07-01", "I10", "4", "DR3"),
        ("1", "H1", "2025-06-30", "Z000", "2", "DR1"),
    ],
    "opitemrece": [
        ("1", "H1", "2025-07-01", "M1", 3, "0.333", "3.015", "DR1", "clerk"),
        ("1", "H1", "2025-07-01", "M1", 3, "0.333", "3.015", "DR1", "clerk"),
        ("1", "H1", "2025-07-01", "S1", 1, "10.000", "50.009", None, "clerk"),
    ],
    "dtmain": [("1", "2025-07-01", "DR2", "TM1"), ("1", "2025-07-01", "DR2", "TM2")],
    "doctor_operation": [
        ("1", "2025-07-31 23:59:59", "DR3", "", 1, 1),
        ("1", "2025-07-01 09:00:00", "DR1", None, 99, None),
    ],
    "drugitems": [("M1", "Metformin", "0.333", "1.005")],
}
_LOOKUP_ROWS = {
    "opdconfig": [("00001",)],
    "pttype": [("10", "UC", "A1")],
    "provis_instype": [("A1", "0100")],
    "doctor": [("DR1", "Anan", "01"), ("DR2", "Busaba", "02"), ("DR3", "Chai", "03")],
    "provider_type": [("01", "Physician"), ("02", "Dentist"), ("03", "Nurse")],
    "opduser": [("clerk", "DR3")],
    "dttm": [("TM1", "2330010", "2309", "Y"), ("TM2", "", "2319", "N")],
    "er_oper_code": [(1, "", "9990001")],
    "er_oper_code_area": [(1, "8880001")],
}

_COMMON_EXPORT_FIELDS = {
    "export_stamp": "2025-08-04 12:00:00",
    "import_datetimestamp": "2025-08-04 12:00:00",
    "start_date": "2025-07-01",
    "stop_date": "2025-07-31",
    "hospcode": "00001",
    "cid": "xxx",
    "patient_fname": "db",
    "patient_lname": "v1",
    "provider_lname": "xxx",
    "has_dent": "0",
    "list_dent_code": "0",
    "list_dent_name": "0",
}

# Non-null values only. Visits 3 (no screening record) and 4 (in August) are excluded.
EXPECTED_JULY_EXPORT = [
    {
        **_COMMON_EXPORT_FIELDS,
        "hdc_date": "1",
        "seq": "101",
        "date_serv": "2025-07-01",
        "pid": "000000001",
        "hn": "H1",
        "patient_pname": "นาย",
        "sex": "1",
        "nation": "099",
        "race": "099",
        "instype": "0100",
        "insid": "UC|xxx",
        "main": "00010",
        "hsub": "00001",
        "chiefcomp": "ไข้ ไอ",
        "cost": "11.99",
        "price": "56.03",
        "pay_price": "6.03",
        "actualpay": "1.99",
        "count_diag_use": "2",
        "list_diag_code": "I10,E119",
        "pdx": "I10",
        "list_diagnosis_provider": "[03]Nurse-[DR3]Chai",
        "provider_id": "DR3,DR1",
        "providertype": "[03]Nurse,[01]Physician",
        "provider_fname": "[DR3]Chai,[DR1]Anan",
        "count_procedure_use": "3",
        "list_procedure_code": ",2330010,9990001",
        "list_procedure_provider": "[DR2]Busaba,[DR3]Chai",
        "count_drug_use": "1",
        "list_drug_name": "metformin|qty=3|sum_price=3.015",
        "list_drug_provider": "[DR3]Chai",
        "doctor_dm": "1",
    },
    {
        **_COMMON_EXPORT_FIELDS,
        "hdc_date": "2",
        "seq": "102",
        "date_serv": "2025-07-31",
        "pid": "000000002",
        "hn": "xxx",
        "patient_pname": "นาง",
        "sex": "2",
        "nation": "123",
        "insid": "",
    },
]


def make_clinic_tables(*hospcodes: str) -> dict[str, list[dict]]:
    """Return the clinic's rows by table name, replicated for each facility code."""
    tables = {
        name: [dict(zip(SCHEMAS[name].names[1:], row)) for row in rows]
        for name, rows in _TABLE_ROWS.items()
    }
    tables["lookups"] = [
        dict(zip(LOOKUP_COLUMNS[name], row), source_table=name)
        for name, rows in _LOOKUP_ROWS.items()
        for row in rows
    ]
    return {
        name: [
            row | {"hospcode": code} for code in hospcodes or ["00001"] for row in rows
        ]
        for name, rows in tables.items()
    }


def collect_non_null_cells(export_df) -> list[dict]:
    rows = export_df.orderBy("hospcode", "hdc_date").collect()
    return [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ]
