"""Generate random tables with low-cardinality columns, so duplicates and key collisions are common.

All names, IDs and malformed values are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta

from visitledger.sources.schemas import EXPORT_COLUMNS, LOOKUP_COLUMNS, SCHEMAS

_CITIZEN_IDS = [f"9{number:012d}" for number in range(70)]
_CODES = ["1", "2", "3", "a", ""]
_PROCEDURES = ["8601", "2330010", "", "", " "]
_AMOUNTS = ["0", "0.333", "1.005", "1.005", "12.5", "-1.005", "-0.009"]
_DRUGS = [
    "Metformin 500 mg",
    "metformin  500mg",
    "Metformim 500 mg",
    "Metformin 850 mg",
    "Zinc",
    'Éther, 5% "a\\b"',
    'Ether, 5% "a\\b"',
    "ยาแก้ไอ|qty=1",
    "zinc ",
    "",
    " ",
]

_VALUES_BY_COLUMN = {
    "hospcode": ["00001", "00001", "00002", "00030"],
    "hn": [
        *(f"H{n}" for n in range(20)),
        *["WALK-IN"] * 10,
        " H1",
        "h1",
        "",
        *_CITIZEN_IDS[:2],
    ],
    "pttype": _CODES,
    "pttypeno": [
        "R 1",
        "-",
        "",
        _CITIZEN_IDS[0],
        "9-0000-00000-00-1",
        "1234567890123",
        "12345678901234",
    ],
    "hospmain": ["00950", " 950 ", ""],
    "hospsub": ["00001", "00002", "00030", "2", ""],
    "seq_id": [1, 2, 10, -3],
    "cc": [
        " ไข้\r\nไอ\n",
        "a\n\rb\tc",
        '"x", \\N',
        "",
        " ",
        " 😀" * 200,
        "x" * 254 + " y",
        f"id {_CITIZEN_IDS[0]}",
        "9 0000 00000 00 1",
    ],
    "person_id": [*range(12), 12345678901],
    "cid": [
        *_CITIZEN_IDS,
        *_CITIZEN_IDS[:2] * 9,
        "",
        "0" * 13,
        "123",
        "9-0000-00000-00-1",
        f" {_CITIZEN_IDS[1]} ",
    ],
    "pname": ["นาย", "นาง", ""],
    "sex": ["1", "2"],
    "nationality": ["99", "099", "1234", ""],
    "citizenship": ["99", "8"],
    "icd10": [
        *["E119", "I10", "J069"] * 3,
        "e149",
        "E100",
        "E099",
        "E15",
        " E11",
        "E1",
        "i10",
        "J06.9",
        "I10\n",
        "8601",
        "",
        " ",
    ],
    "diagtype": [*"11112244", "01", "1 ", "1.0", "10", "1e0", "1\n", "P", ""],
    "doctor": [*_CODES, " 1", "A", "9"],
    "icode": [*"ABCDEFGHIJAB", ""],
    "qty": [1, 1, 1, 2, 30, -1, 0],
    "cost": _AMOUNTS,
    "sum_price": [*_AMOUNTS * 9, "9000.999"],
    "staff": [*_CODES, "A"],
    "tmcode": [*_CODES, "9"],
    "icd9": _PROCEDURES,
    "er_oper_code": [1, 2, 3, 4, 5],
    "er_oper_code_area_id": [1, 2, 3, 4, 5],
    "name": _DRUGS,
    "unitcost": _AMOUNTS,
    "unitprice": _AMOUNTS,
    "hospitalcode": ["00001", "2"],
    "nhso_code": _CODES,
    "code": _CODES,
    "pttype_std_code": ["0100", "4200", ""],
    "fname": ["Anan", "บุษบา", "C, D", ""],
    "provider_type_code": ["01", "011", "02", "03", ""],
    "provider_type_name": ["Physician", "Nurse", ""],
    "loginname": _CODES,
    "doctorcode": _CODES,
    "icd10tm_operation_code": [*_PROCEDURES, None],
    "icd9cm": _PROCEDURES,
    "icd10tm": _PROCEDURES,
    "treatment": ["Y", "y", "N", "y "],
}
_VALUES_BY_COLUMN["patient_hn"] = _VALUES_BY_COLUMN["hn"]

_COUNT_CELLS = ["0", "1", "1", "2", " 01 ", "1.0", "-1", "๑", "1234567890", ""]
_MONEY_CELLS = [
    "12.50",
    "1,200.5",
    "-3",
    "0",
    "1.234",
    ".5",
    ",",
    "1E3",
    "#VALUE!",
    "9" * 17,
]
_CODE_CELLS = ["I10", "I10,E119", "E119,I10", ",i10,, J00", ",", ""]
_CELLS_BY_COLUMN = {
    "hdc_date": [*map(str, range(25)), "007", " 7", "7\n", "6.8E+11", "hdc_date", ""],
    "date_serv": [
        *["2025-07-03", "3/7/2568", "2025-06-30", "01/08/2568"] * 6,
        "29/2/2567",
        "29/2/2568",
        "2025-02-30",
        "2025-7-3",
        "1/1/0543",
        "########",
    ],
    "pid": ["1", "000000001", "22", "1234567890", "x"],
    "patient_fname": ["5.5", " 5.5 ", "10.1", "xxx", ""],
    "patient_lname": ["[2024]", "[2025]", "xxx"],
    "list_drug_name": [
        "a|qty=1|sum_price=1.000,b, 5 ml|qty=-2|sum_price=-0.500",
        " a|qty=1,a|qty=1,",
        "|qty=1",
        "a|qty=1|sum_price=1.0",
        "a\n|qty=1|qty=2,rest",
        "a|qty=1234567890,b|qty=1",
        "a|qty=1\n",
        ("ยา😀|qty=10," * 100)[:1024],
        "x" * 1018 + "|qty=1",
        "x" * 1017 + "|qty=1,",
        "",
        " ",
    ],
    **dict.fromkeys(["cost", "price"], _MONEY_CELLS),
    **dict.fromkeys(["list_diag_code", "pdx", "list_procedure_code"], _CODE_CELLS),
    **dict.fromkeys(
        ["count_diag_use", "count_procedure_use", "count_drug_use"], _COUNT_CELLS
    ),
    "doctor_dm": _COUNT_CELLS,
}
_PERIODS = [
    *[("2025-07-01", "2025-07-31"), ("1/7/2568", "31/7/2568")] * 2,
    ("2025-05-20", "2025-06-10"),
    ("2025-06-05", "2025-06-30"),
    ("2025-04-30", "2025-04-01"),
]

_ROW_COUNTS = {
    "ovst": 700,
    "ovst_seq": 800,
    "opdscreen": 800,
    "patient": 200,
    "person": 170,
    "ovstdiag": 1500,
    "opitemrece": 3000,
    "dtmain": 400,
    "doctor_operation": 400,
    "drugitems": 50,
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def generate_facility_row(columns):
        # Most rows of a visit share a date. About 20% of rows go to one visit to create key skew.
        visit_number = 60 if rng.random() < 0.2 else rng.randrange(110)
        visit_date = date(2025, 5, 14) + timedelta(
            days=visit_number + rng.choice([0] * 9 + [1, -7, -190])
        )
        load_delay = timedelta(
            days=rng.choice([1] * 6 + [-1, 8, 9, 40]), seconds=rng.randrange(2)
        )
        overrides = {
            "hospcode": rng.choice(_VALUES_BY_COLUMN["hospcode"]),
            "vn": sample_or_null(
                [f"{visit_number:03d}"] * 30 + ["", f"{visit_number:03d} "]
            ),
            "vstdate": sample_or_null([visit_date]),
            "begin_date_time": sample_or_null(
                [datetime.combine(visit_date, t) for t in (time.min, time.max)]
            ),
            "loaded_at": datetime.combine(visit_date, time(2, 30)) + load_delay,
        }
        return {
            name: (
                overrides[name]
                if name in overrides
                else sample_or_null(_VALUES_BY_COLUMN[name])
            )
            for name in columns
        }

    def generate_inbox_rows(file_id):
        start, stop = rng.choice(_PERIODS)
        file_metadata = {
            "file_id": file_id,
            "received_at": datetime(2025, rng.choice([7, 8, 9]), rng.randrange(1, 29)),
            "hospcode": rng.choice(["00001", "1", " 01000", "1000", "01000", "123456"]),
            "export_stamp": f"2025-08-0{rng.randrange(3, 7)} {rng.choice([12] * 9 + [24])}:00:00",
            "start_date": start,
            "stop_date": stop,
        }
        for row_no in range(1, rng.randrange(2, 30)):
            cells = {
                name: sample_or_null(_CELLS_BY_COLUMN.get(name, ["[1]Anan", " ", ""]))
                for name in EXPORT_COLUMNS
            }
            yield cells | file_metadata | {
                "row_no": row_no,
                "chiefcomp": sample_or_null(_VALUES_BY_COLUMN["cc"]),
            }

    tables = {
        name: [generate_facility_row(SCHEMAS[name].names) for _ in range(count)]
        for name, count in _ROW_COUNTS.items()
    }
    tables["lookups"] = [
        generate_facility_row(["hospcode", *columns]) | {"source_table": name}
        for name, columns in LOOKUP_COLUMNS.items()
        for _ in range(3 if name == "opdconfig" else 22)
    ]
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
    tables["export_inbox"] = [
        row for file_id in range(1, 41) for row in generate_inbox_rows(file_id)
    ]
    return tables
