"""Read export rows from every sheet of uploaded workbooks, including hidden sheets.

Spark distributes the files across tasks, and each task streams rows back as Arrow batches.
``.xlsx`` needs only the standard library. Legacy ``.xls`` requires the optional ``xlrd`` package
on the executors; without it, those files are reported as faults instead of being loaded.
"""

import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.sources.export_csv import WRONG_HEADER, WRONG_CELL_COUNT
from visitledger.sources.schemas import EXPORT_COLUMNS

UNREADABLE = "unreadable_workbook"
NO_XLS_READER = "xls_reader_missing"

# Rows with at most this many cells cannot be visits. Above the header, they are titles or notes.
_MAX_NOTE_CELLS = 3

# Spreadsheets store dates as serial numbers. These columns are formatted back to strings.
_DATE_FORMATS = {
    name: pattern
    for pattern, names in {
        "%Y-%m-%d": ["start_date", "stop_date", "date_serv"],
        "%Y-%m-%d %H:%M:%S": ["export_stamp", "import_datetimestamp"],
    }.items()
    for name in names
}
_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"
_ESCAPED_CHARACTER_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_ROWS_PER_BATCH = 2_000
_XML_CHUNK_BYTES = 16_384
_PASSTHROUGH_TYPES = {str, type(None)}

# Cells maps column index to value. Sheet pairs the rows with a flag for the 1904 date system.
Cells = dict[int, str | float]
Sheet = tuple[Iterator[Cells], bool]

# Pickle this module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbook_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    workbooks = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return workbook_lines(workbooks.select("_metadata.file_path", "content"))


def workbook_lines(workbooks: DataFrame) -> DataFrame:
    """Parse each ``file_path`` and ``content`` into rows with the ``read_csv_lines`` schema.

    The header is emitted once, followed by the rows of every sheet in tab order. An unreadable
    workbook produces a line with ``fault`` set and does not affect the other workbooks.
    """
    lines = workbooks.select("file_path", "content").mapInArrow(
        _read_batches,
        "file_path string, position long, fault string, cells array<string>",
    )
    cells = (
        F.get("cells", index).alias(name) for index, name in enumerate(EXPORT_COLUMNS)
    )
    return lines.select("file_path", "position", "fault", *cells)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "position": pa.int64(),
            "fault": pa.string(),
            "cells": pa.list_(pa.string()),
        }
    )
    lines = (
        (path.as_py(), position, *line)
        for batch in batches
        for path, content in zip(*batch.columns)
        for position, line in enumerate(_lines(content.as_py() or b""))
    )
    while chunk := list(itertools.islice(lines, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _lines(content: bytes) -> Iterator[tuple[str | None, list[str | None]]]:
    read_sheets = (
        _iter_xls_sheets if content.startswith(_XLS_SIGNATURE) else _iter_xlsx_sheets
    )
    try:
        yield from _iter_export_lines(read_sheets(content))
    except ImportError:
        yield NO_XLS_READER, []
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: corrupt uploads raise different errors in the zip, XML and text layers.
        yield f"{UNREADABLE}: {type(error).__name__}", []


def _iter_export_lines(
    sheets: Iterator[Sheet],
) -> Iterator[tuple[str | None, list[str | None]]]:
    """Yield ``(fault, values)`` pairs, matching columns by name and ignoring extra columns."""
    header_emitted = False
    for rows, uses_1904_epoch in sheets:
        header_candidates = (
            cells
            for cells in rows
            if sum(v != "" for v in cells.values()) > _MAX_NOTE_CELLS
        )
        if not (header := next(header_candidates, None)):
            continue
        if sorted(n for n in header.values() if n in EXPORT_COLUMNS) != sorted(
            EXPORT_COLUMNS
        ):
            yield WRONG_HEADER, []
            return
        if not header_emitted:
            yield None, EXPORT_COLUMNS
        header_emitted = True
        index_by_name = {name: index for index, name in header.items()}
        export_indices = [index_by_name[name] for name in EXPORT_COLUMNS]
        named_indices = {index for index, name in header.items() if name}
        for cells in rows:
            has_extra_cells = any(
                cells[index] != "" for index in cells.keys() - named_indices
            )
            values = list(map(cells.get, export_indices))
            if not _PASSTHROUGH_TYPES.issuperset(map(type, values)):
                values = [
                    (
                        value
                        if type(value) in _PASSTHROUGH_TYPES
                        else _format_number(value, name, uses_1904_epoch)
                    )
                    for value, name in zip(values, EXPORT_COLUMNS)
                ]
            yield WRONG_CELL_COUNT if has_extra_cells else None, values
    if not header_emitted:
        yield WRONG_HEADER, []


def _iter_xlsx_sheets(content: bytes) -> Iterator[Sheet]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )

        # Namespace-qualified tag lookups are much faster than wildcard lookups.
        namespace = workbook.tag[: workbook.tag.find("}") + 1]
        shared_strings = []
        if _SHARED_STRINGS_PATH in archive.namelist():
            items = _iter_xml_elements(archive, _SHARED_STRINGS_PATH, namespace + "si")
            shared_strings = [_extract_text(item, namespace) for item in items]

        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            rel_id = next(
                value for key, value in sheet.attrib.items() if key.endswith("}id")
            )
            member = posixpath.join("xl", targets[rel_id]).lstrip("/")
            rows = _iter_xml_elements(archive, member, namespace + "row")
            yield _iter_xlsx_rows(rows, namespace, shared_strings), uses_1904_epoch


def _iter_xlsx_rows(
    rows: Iterator[ElementTree.Element], namespace: str, shared_strings: list[str]
) -> Iterator[Cells]:
    """Yield each row's cells. The inner loop is a hot path, so plain cells avoid Python calls."""
    cell_tag, value_tag, inline_tag, text_tag = (
        namespace + name for name in ("c", "v", "is", "t")
    )
    column_index = cache(_column_index)
    for row in rows:
        cells, index = {}, -1
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            index = column_index(address.rstrip("0123456789")) if address else index + 1
            if (inline := cell.find(inline_tag)) is not None:
                text = inline.findtext(text_tag)
                cells[index] = (
                    _extract_text(inline, namespace)
                    if text is None or "_x" in text
                    else text
                )
            elif value := cell.findtext(value_tag):
                if (cell_type := cell.get("t", "n")) == "s":
                    cells[index] = shared_strings[int(value)]
                else:
                    cells[index] = float(value) if cell_type == "n" else value
        yield cells


def _iter_xls_sheets(content: bytes) -> Iterator[Sheet]:
    import xlrd

    def get_cell_value(cell: xlrd.sheet.Cell) -> str | float:
        if cell.ctype == xlrd.XL_CELL_ERROR:
            return xlrd.error_text_from_code[cell.value]
        return cell.value

    workbook = xlrd.open_workbook(file_contents=content)
    for sheet in workbook.sheets():
        rows = (enumerate(map(get_cell_value, row)) for row in sheet.get_rows())
        yield (
            {index: value for index, value in row if value != ""} for row in rows
        ), workbook.datemode == 1


def _iter_xml_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag``, freeing them once they have been consumed.

    Elements are popped from the partial tree because ``iterparse`` would also emit every cell tag.
    """
    builder = ElementTree.TreeBuilder()
    tree = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as stream:
        while chunk := stream.read(_XML_CHUNK_BYTES):
            try:
                parser.feed(chunk)
            finally:
                # Yield parsed elements first so a later parse error does not mask a wrong header.
                yield from _pop_completed_elements(tree, tag)
    parser.close()
    yield from tree.iter(tag)


def _pop_completed_elements(
    node: ElementTree.Element, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield and remove fully parsed elements. Only the last child per level can be incomplete."""
    while len(node) and node.tag != tag:
        for child in node[:-1]:
            yield from child.iter(tag)
        del node[:-1]
        node = node[0]


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Return an element's unescaped text, whether stored as a plain string or rich text runs."""
    raw_text = element.findtext(namespace + "t")
    if raw_text is None:
        raw_text = "".join(
            run.findtext(namespace + "t", "")
            for run in element.findall(namespace + "r")
        )
    return _ESCAPED_CHARACTER_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), raw_text
    )


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. ``A`` to 0 and ``AB`` to 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _format_number(value: float, column: str, uses_1904_epoch: bool) -> str:
    """Format a number as a spreadsheet displays it: as a date, or to 15 significant digits."""
    if column in _DATE_FORMATS and 0 < value < 1_000_000:
        epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        timestamp = epoch + timedelta(seconds=round(value * 86_400))
        return timestamp.strftime(_DATE_FORMATS[column])
    return f"{value:.15g}"
