"""Tests for loading drop folders. All files, including the corrupt ones, are synthetic."""

import csv
import io
import os
import re
import sys
import zipfile
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, get_sample_dir, count_python_calls
from visitledger.plans.inbox import (
    load_csv_uploads,
    load_workbook_uploads,
    workbook_table_load,
)
from visitledger.plans.inbox.staging import StagingArea, _validate_files
from visitledger.sources.export_csv import read_csv_lines
from visitledger.sources.schemas import EXPORT_COLUMNS
from visitledger.sources.workbooks import NO_XLS_READER, _lines, read_workbook_lines
from visitledger.sources.workspace import materialize

NUM_COLUMNS = len(EXPORT_COLUMNS)
EDGE_CASE_CELLS = [" 007 ", 'say "a", b\\', "line\nbreak", "ไข้😀"]
SAMPLE_ROW = (EDGE_CASE_CELLS * NUM_COLUMNS)[:NUM_COLUMNS]


def make_csv_bytes(*rows, encoding="utf-8", lineterminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=lineterminator).writerows(rows)
    return buffer.getvalue().encode(encoding)


def text_row(cells):
    return "".join(f'<c t="inlineStr"><is><t>{cell}</t></is></c>' for cell in cells)


def make_xlsx_bytes(*rows, shared=(), from_1904=False, more_sheets=()):
    """Build an XLSX file as spreadsheet apps do, using shared strings and omitting empty cells."""
    shared_strings = [*shared, *(f"<t>{name}</t>" for name in EXPORT_COLUMNS)]
    header = "".join(
        f'<c t="s"><v>{len(shared) + n}</v></c>' for n in range(NUM_COLUMNS)
    )
    sheets = dict(zip("zyxwv", [(header, *rows), *more_sheets]))
    sheets_xml = "".join(
        f'<sheet xmlns:r="urn:links" r:id="{name}"/>' for name in sheets
    )
    parts = {
        "workbook.xml": f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets>',
        "_rels/workbook.xml.rels": "".join(
            f'<Relationship Id="{name}" Target="/xl/worksheets/{name}.xml"/>'
            for name in sheets
        ),
        "sharedStrings.xml": "".join(f"<si>{text}</si>" for text in shared_strings),
    }
    for name, sheet_rows in sheets.items():
        parts[f"worksheets/{name}.xml"] = "".join(
            f"<row>{row}</row>" for row in sheet_rows
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, body in parts.items():
            archive.writestr(f"xl/{name}", f'<part xmlns="urn:sheets">{body}</part>')
    return buffer.getvalue()


@pytest.fixture
def drop(tmp_path):
    return str(tmp_path / "drop")


@pytest.fixture
def upload(tmp_path):
    def write_upload(file_id, name, content):
        path = tmp_path / "drop" / f"file_id={file_id}" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        return path

    return write_upload


def test_csv_load_is_idempotent_and_rejects_invalid_files(spark, upload, drop, out):
    concatenated_csv = make_csv_bytes(
        EXPORT_COLUMNS, SAMPLE_ROW, EXPORT_COLUMNS, [""] * NUM_COLUMNS, SAMPLE_ROW
    )
    upload(1, "july [final] 100%.csv", concatenated_csv)
    upload(
        2,
        "a.csv",
        make_csv_bytes(
            EXPORT_COLUMNS, SAMPLE_ROW, encoding="utf-8-sig", lineterminator="\r\n"
        ),
    )
    upload(3, "a.csv", make_csv_bytes(EXPORT_COLUMNS))
    upload(4, "a.csv", make_csv_bytes(EXPORT_COLUMNS[::-1], SAMPLE_ROW))
    upload(5, "a.csv", make_csv_bytes([*EXPORT_COLUMNS, "extra"], [*SAMPLE_ROW, "x"]))
    upload("x", "a.csv", make_csv_bytes(EXPORT_COLUMNS, SAMPLE_ROW))

    row_chars = sum(map(len, SAMPLE_ROW))
    expected_counts = [
        (1, 4, 1, 1, 2, 2 * row_chars),
        (2, 1, 0, 0, 1, row_chars),
        (3, 0, 0, 0, 0, 0),
    ]
    staging = StagingArea(spark, out)
    for _ in range(2):
        assert (
            collect_sorted_rows(load_csv_uploads(spark, drop, output_dir=out))
            == expected_counts
        )
        staged_rows = collect_sorted_rows(staging.rows().drop("received_at"))
        assert staged_rows == [
            (1, 1, *SAMPLE_ROW),
            (1, 4, *SAMPLE_ROW),
            (2, 1, *SAMPLE_ROW),
        ]
    assert collect_sorted_rows(
        staging.ledger().dropna(subset="fault"), "file_id", "fault"
    ) == [
        (None, "no_file_id"),
        (4, "wrong_header"),
        (5, "wrong_cell_count"),
    ]

    os.utime(upload(4, "a.csv", make_csv_bytes(EXPORT_COLUMNS, SAMPLE_ROW)), (1e9, 1e9))
    upload(2, "copy.csv", make_csv_bytes(EXPORT_COLUMNS, SAMPLE_ROW))
    reloaded_df = load_csv_uploads(spark, drop, output_dir=out)
    assert collect_sorted_rows(reloaded_df) == [
        *expected_counts,
        (4, 1, 0, 0, 1, row_chars),
    ]


def test_file_validation_checks_first_line_without_sorting(spark, upload, drop):
    upload(1, "a.csv", make_csv_bytes(EXPORT_COLUMNS, SAMPLE_ROW, EXPORT_COLUMNS))
    upload(2, "a.csv", make_csv_bytes(SAMPLE_ROW, EXPORT_COLUMNS))
    upload(3, "a.csv", make_csv_bytes(EXPORT_COLUMNS, SAMPLE_ROW[1:], SAMPLE_ROW))
    lines = materialize(read_csv_lines(spark, [drop], check_header=False), "lines")
    uploads = lines.selectExpr(
        "file_path",
        "int(regexp_extract(file_path, 'file_id=(.)', 1)) AS file_id",
        "NULL AS received_at",
        "NULL AS id_fault",
    )
    validated_df = _validate_files(uploads.distinct(), lines)
    expected_faults = [(1, None), (2, "wrong_header"), (3, "wrong_cell_count")]
    assert collect_sorted_rows(validated_df, "file_id", "fault") == expected_faults

    plan = spark._jvm.PythonSQLUtils.explainString(
        validated_df._jdf.queryExecution(), "formatted"
    )
    assert not re.search(r"\) Sort\nInput .*\bposition#", plan)


def test_restart_loads_only_remaining_files(
    spark, upload, drop, out, stop_before_recording
):
    for file_id in (1, 2, 3):
        upload(file_id, "a.csv", make_csv_bytes(EXPORT_COLUMNS, SAMPLE_ROW))
    stop_before_recording("00000001")
    with pytest.raises(InterruptedError):
        load_csv_uploads(spark, drop, output_dir=out, files_per_batch=2)
    assert collect_sorted_rows(StagingArea(spark, out).rows(), "file_id") == [
        (1,),
        (2,),
    ]

    load_csv_uploads(spark, drop, output_dir=out)
    assert collect_sorted_rows(StagingArea(spark, out).rows(), "file_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_workbook_cells_are_converted_to_display_text(spark, upload, drop, out):
    shared = [
        "<r><t> ไข้_x000D_</t></r><r><t>\n&amp; _x005F_x0041_</t></r><rPh><t>x</t></rPh>"
    ]
    row = (
        '<c r="A2"><v>6.80701000001E+11</v></c><c r="B2"><v>45873.5</v></c>'
        '<c r="E2" t="inlineStr"><is><t>00107</t></is></c><c r="G2"><v>45839</v></c>'
        '<c r="U2" t="s"><v>0</v></c><c r="V2" t="e"><v>#VALUE!</v></c>'
        '<c r="W2"><v>56.029999999999994</v></c><c r="AZ2"/>'
    )
    upload(1, "a.xlsx", make_xlsx_bytes(row, "", shared=shared))
    upload(2, "a.xlsx", make_xlsx_bytes('<c r="G2"><v>44377</v></c>', from_1904=True))
    upload(3, "a.xlsx", make_xlsx_bytes(row, "<c>", shared=shared))
    upload(4, "a.xlsx", b"not a workbook")
    upload(5, "a.xls", b"\xd0\xcf\x11\xe0 cut short")

    loaded_df = load_workbook_uploads(spark, drop, output_dir=out)
    assert collect_sorted_rows(loaded_df, "file_id", "n_rows", "staged_rows") == [
        (1, 2, 1),
        (2, 1, 1),
    ]
    staging = StagingArea(spark, out)
    first, second = staging.rows().orderBy("file_id").collect()
    assert (first.hdc_date, first.hospcode) == ("680701000001", "00107")
    assert (first.cost, first.price) == ("#VALUE!", "56.03")
    assert first.export_stamp == "2025-08-04 12:00:00"
    assert first.chiefcomp == " ไข้\r\n& _x0041_"
    assert first.date_serv == second.date_serv == "2025-07-01"
    assert collect_sorted_rows(staging.ledger().dropna(subset="fault"), "file_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_all_sheets_are_staged_in_tab_order(spark, upload, drop, out):
    def make_row(number):
        return [str(number), *"x" * (NUM_COLUMNS - 1)]

    notes_sheet = [text_row(["a note"]), text_row(["by", "Anan"])]
    reversed_column_rows = [
        text_row([*cells[::-1], "remarks"])
        for cells in (EXPORT_COLUMNS, make_row(3), make_row(4))
    ]
    sheets = [
        notes_sheet,
        [],
        ["", *reversed_column_rows],
        map(text_row, [EXPORT_COLUMNS, make_row(5)]),
    ]
    upload(
        1,
        "a.xlsx",
        make_xlsx_bytes(
            text_row(make_row(1)), text_row(make_row(2)), more_sheets=sheets
        ),
    )
    upload(
        2,
        "a.xlsx",
        make_xlsx_bytes(text_row(make_row(6)), more_sheets=[[text_row(make_row(7))]]),
    )

    load_workbook_uploads(spark, drop, output_dir=out)
    staging = StagingArea(spark, out)
    assert collect_sorted_rows(staging.rows().drop("received_at")) == [
        (1, n, *make_row(n)) for n in range(1, 6)
    ]
    assert collect_sorted_rows(staging.ledger(), "file_id", "fault") == [
        (1, None),
        (2, "wrong_header"),
    ]


def test_large_sheet_is_fully_read_without_per_cell_python_calls():
    rows = [
        [f"ไข้ {number}.{column}" for column in range(NUM_COLUMNS)]
        for number in range(500)
    ]
    rows[250][0] = "long " * 10_000
    content = make_xlsx_bytes(*map(text_row, rows))
    lines, call_count = count_python_calls(lambda: list(_lines(content)))
    assert lines == [(None, cells) for cells in (EXPORT_COLUMNS, *rows)]
    assert call_count < len(rows) * NUM_COLUMNS / 2


def test_wrong_header_is_reported_even_when_followed_by_malformed_xml():
    content = make_xlsx_bytes(more_sheets=[[text_row("abcd"), "<c>"]])
    assert [fault for fault, _ in _lines(content)] == [None, "wrong_header"]


def test_file_rejected_for_missing_reader_is_retried(spark, upload, drop, out):
    def simulate_missing_reader(session, paths):
        return read_workbook_lines(session, paths).withColumn(
            "fault", F.lit(NO_XLS_READER)
        )

    upload(1, "a.xls", make_xlsx_bytes(text_row(["1"])))
    staging = StagingArea(spark, out)
    for _ in range(2):
        staging.load(drop, "*", simulate_missing_reader, files_per_batch=10)
    assert collect_sorted_rows(staging.ledger(), "fault") == [(NO_XLS_READER,)]
    load_workbook_uploads(spark, drop, output_dir=out)
    assert collect_sorted_rows(staging.ledger(), "fault", "staged_rows") == [(None, 1)]


def test_workbook_table_load_is_idempotent_and_reports_every_file(spark, out):
    source_dir = get_sample_dir("sf0.001")
    first_run, second_run = (
        collect_sorted_rows(workbook_table_load(spark, source_dir, output_dir=out))
        for _ in range(2)
    )
    uploads = pq.read_table(f"{source_dir}/workbook_uploads.parquet")
    assert first_run == second_run and [row[0] for row in first_run] == sorted(
        uploads["file_id"].to_pylist()
    )
    assert (
        StagingArea(spark, out).rows().count() == sum(row[5] for row in first_run) > 0
    )


def test_xls_converts_cells_like_xlsx_and_reports_missing_reader(monkeypatch):
    """xlrd is stubbed, so this covers cell conversion but not file format parsing."""
    content = b"\xd0\xcf\x11\xe0"
    monkeypatch.setitem(sys.modules, "xlrd", None)
    assert list(_lines(content)) == [("xls_reader_missing", [])]

    cells = [(2, 680701000001.0), (3, 45873.5), (0, ""), (5, 15), (1, " 00107")]
    row = [SimpleNamespace(ctype=cell_type, value=value) for cell_type, value in cells]
    header = [SimpleNamespace(ctype=1, value=name) for name in EXPORT_COLUMNS]
    sheet = SimpleNamespace(get_rows=lambda: [header, row])
    xlrd_stub = SimpleNamespace(
        open_workbook=lambda **_: SimpleNamespace(datemode=0, sheets=lambda: [sheet]),
        sheet=SimpleNamespace(Cell=SimpleNamespace),
        XL_CELL_ERROR=5,
        error_text_from_code={15: "#VALUE!"},
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    _, (fault, cell_values) = _lines(content)
    assert fault is None
    assert cell_values[:5] == [
        "680701000001",
        "2025-08-04 12:00:00",
        None,
        "#VALUE!",
        " 00107",
    ]
