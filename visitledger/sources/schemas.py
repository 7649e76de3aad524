"""Explicit schemas for every table. No job infers a schema, so leading zeros are preserved."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Visit, patient and item numbers are local to a facility, so its code is part of every key.
VISIT_KEY = ["hospcode", "vn"]
PATIENT_KEY = ["hospcode", "hn"]
ITEM_KEY = ["hospcode", "icode"]

# Export columns, in the order downstream consumers expect. All are strings. Some have legacy names:
# hdc_date holds the visit number, patient_fname the source database version, patient_lname the job
# version, and pay_price and actualpay the drug amounts at catalogue price and cost respectively.
EXPORT_COLUMNS = """
    hdc_date export_stamp start_date stop_date hospcode seq date_serv
    pid hn cid patient_pname patient_fname patient_lname sex nation race
    instype insid main hsub chiefcomp
    cost price pay_price actualpay
    count_diag_use list_diag_code pdx list_diagnosis_provider
    provider_id providertype provider_fname provider_lname
    count_procedure_use list_procedure_code list_procedure_provider
    count_drug_use list_drug_name list_drug_provider
    has_dent list_dent_code list_dent_name doctor_dm import_datetimestamp
""".split()

# Columns of the nine small lookup tables that are unioned into ``lookups``. The key comes first.
LOOKUP_COLUMNS = {
    "opdconfig": ["hospitalcode"],
    "pttype": ["pttype", "name", "nhso_code"],
    "provis_instype": ["code", "pttype_std_code"],
    "doctor": ["code", "fname", "provider_type_code"],
    "provider_type": ["provider_type_code", "provider_type_name"],
    "opduser": ["loginname", "doctorcode"],
    "dttm": ["code", "icd10tm_operation_code", "icd9cm", "treatment"],
    "er_oper_code": ["er_oper_code", "icd9cm", "icd10tm"],
    "er_oper_code_area": ["er_oper_code_area_id", "icd10tm_operation_code"],
}

_TABLE_COLUMNS = {
    "ovst": "hospcode vn hn vstdate pttype pttypeno hospmain hospsub loaded_at".split(),
    "ovst_seq": "hospcode vn seq_id".split(),
    "opdscreen": "hospcode vn cc".split(),
    "patient": "hospcode hn".split(),
    "person": "hospcode person_id patient_hn cid pname sex nationality citizenship".split(),
    "ovstdiag": "hospcode vn hn vstdate icd10 diagtype doctor loaded_at".split(),
    "opitemrece": "hospcode vn hn vstdate icode qty cost sum_price doctor staff loaded_at".split(),
    "dtmain": "hospcode vn vstdate doctor tmcode loaded_at".split(),
    "doctor_operation": (
        "hospcode vn begin_date_time doctor icd9 er_oper_code er_oper_code_area_id loaded_at"
    ).split(),
    "drugitems": "hospcode icode name unitcost unitprice".split(),
    "lookups": [
        "hospcode",
        "source_table",
        *dict.fromkeys(name for names in LOOKUP_COLUMNS.values() for name in names),
    ],
    "export_inbox": ["file_id", "row_no", "received_at", *EXPORT_COLUMNS],
}

# A column name has the same type in all facility tables. Unlisted columns are strings.
_FACILITY_TYPES = {
    "vstdate": DateType(),
    "begin_date_time": TimestampNTZType(),
    "loaded_at": TimestampNTZType(),
    "seq_id": LongType(),
    "person_id": LongType(),
    "er_oper_code": LongType(),
    "er_oper_code_area_id": LongType(),
    "qty": IntegerType(),
    "cost": DecimalType(15, 3),
    "sum_price": DecimalType(15, 3),
    "unitcost": DecimalType(15, 3),
    "unitprice": DecimalType(15, 3),
}
_INBOX_TYPES = {
    "file_id": LongType(),
    "row_no": IntegerType(),
    "received_at": TimestampNTZType(),
}

# Column types of a parsed inbox row in the central table. Columns not in the inbox are appended.
_CENTRAL_TYPES = {
    **_INBOX_TYPES,
    "export_stamp": TimestampNTZType(),
    **dict.fromkeys(["start_date", "stop_date", "date_serv"], DateType()),
    **dict.fromkeys(["cost", "price"], DecimalType(18, 2)),
    **dict.fromkeys(
        ["count_diag_use", "count_procedure_use", "count_drug_use"], IntegerType()
    ),
    "doctor_dm": IntegerType(),
    "vn": StringType(),
    **dict.fromkeys(
        ["diag_codes", "pdx_codes", "procedure_codes"], ArrayType(StringType())
    ),
    "problems": StringType(),
}


def _schema(names: list[str], types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


SCHEMAS = {
    table: _schema(names, _INBOX_TYPES if table == "export_inbox" else _FACILITY_TYPES)
    for table, names in _TABLE_COLUMNS.items()
}
EXPORT_SCHEMA = _schema(EXPORT_COLUMNS, {})
CENTRAL_SCHEMA = _schema(
    list(dict.fromkeys([*_TABLE_COLUMNS["export_inbox"], *_CENTRAL_TYPES])),
    _CENTRAL_TYPES,
)

FACILITY_TABLES = [table for table in SCHEMAS if table != "export_inbox"]
DETAIL_TABLES = ["ovstdiag", "opitemrece", "dtmain", "doctor_operation"]

# The required key column of each facility table. Rows without it are unusable.
ROW_KEY = {table: "vn" for table in FACILITY_TABLES} | {
    "patient": "hn",
    "person": "patient_hn",
    "drugitems": "icode",
    "lookups": "source_table",
}

# The string columns used as join keys between facility tables.
LOCAL_KEYS = """
    vn hn patient_hn icode tmcode pttype nhso_code code
    doctor doctorcode provider_type_code staff loginname
""".split()

# The service date column of each table that has one.
SERVICE_DATE_COLUMNS = {
    "ovst": "vstdate",
    "ovstdiag": "vstdate",
    "opitemrece": "vstdate",
    "dtmain": "vstdate",
    "doctor_operation": "begin_date_time",
}


def with_text_columns(schema: StructType, *names: str) -> StructType:
    """Return the schema with extra string columns appended, such as partition columns."""
    return StructType([*schema, *_schema(list(names), {})])
