"""Spreadsheet sources: a folder of XLSX workbooks read in parallel across files.

The utility sales report is a workbook whose sheet has a three-row header:
a group (``Utility Characteristics``, ``RESIDENTIAL``), a sub-group (blank
for the characteristics; ``Revenues``, ``Sales``, ``Customers``) and a
column name.  Columns are addressed by that header path, not by position.

The driver deals out paths alone.  Each task reads its workbooks' compressed
bytes itself, unzips the sheet as a stream and passes rows on in batches, so
its memory grows with a workbook's compressed size and distinct texts but not
with its rows.  A single workbook cannot be split; parallelism is across files.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zipmart.schemas import UTILITY_SALES

# Header path (group, sub-group, name) of each utility sales column, as printed in the report.
UTILITY_SALES_HEADERS: dict[tuple[str, str, str], str] = {
    ("Utility Characteristics", "", "Data Year"): "data_year",
    ("Utility Characteristics", "", "Utility Number"): "utility_number",
    ("Utility Characteristics", "", "Utility Name"): "utility_name",
    ("Utility Characteristics", "", "Part"): "part",
    ("Utility Characteristics", "", "Service Type"): "service_type",
    ("Utility Characteristics", "", "Data Type"): "data_type",
    ("Utility Characteristics", "", "State"): "state",
    ("Utility Characteristics", "", "Ownership"): "ownership",
    ("Utility Characteristics", "", "BA Code"): "ba_code",
    ("RESIDENTIAL", "Revenues", "Thousand Dollars"): "residential_revenues_thousand_dollars",
    ("RESIDENTIAL", "Sales", "Megawatthours"): "residential_sales_megawatthours",
    ("RESIDENTIAL", "Customers", "Count"): "residential_customers_count",
}

HEADER_ROWS = 3
#: Data rows that a task passes on at a time.
BATCH_ROWS = 5000
#: Scans that the files are dealt to; with more files, Spark splits each scan by size.
MOST_SCANS = 64

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _cell_value(cell, strings: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find("m:is", _NS)
        return _text(inline) if inline is not None else None
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind in ("str", "e"):
        return value.text
    if kind == "b":
        return value.text == "1"
    number = float(value.text)
    return int(number) if number.is_integer() else number


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """The first sheet's rows as they stand in the file: number from 1, and values by column index (empty cells absent).

    The sheet is unzipped and parsed piece by piece; a row is forgotten once it was passed on.
    """
    row_tag, cell_tag = (f"{{{_NS['m']}}}{name}" for name in ("row", "c"))
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        with book.open(_first_sheet_path(book)) as sheet:
            number, parents = 0, []
            for event, element in ElementTree.iterparse(sheet, events=("start", "end")):
                if event == "start":
                    parents.append(element)
                    continue
                parents.pop()
                if element.tag != row_tag:
                    continue
                # Rows and cells without a reference follow the one before.
                number, column, cells = int(element.get("r") or number + 1), -1, {}
                for cell in element.iterfind(cell_tag):
                    reference, value = cell.get("r"), _cell_value(cell, strings)
                    column = _column_index(reference) if reference else column + 1
                    if value is not None:
                        cells[column] = value
                yield number, cells
                parents[-1].remove(element)


def _label(value) -> str:
    return " ".join(str(value).split()) if value is not None else ""


def header_paths(header: list[dict[int, object]]) -> dict[tuple[str, str, str], int]:
    """Map each (group, sub-group, name) path to its column index.

    A group label spans the columns to its right until the next label (a
    merged cell stores it once); a sub-group spans likewise but never beyond
    its group.
    """
    width = 1 + max((max(r) for r in header if r), default=-1)
    paths = {}
    group = sub = ""
    for col in range(width):
        top, middle, name = (_label(header[level].get(col)) for level in range(HEADER_ROWS))
        if top:
            group, sub = top, ""
        if middle:
            sub = middle
        if name:
            paths[(group, sub, name)] = col
    return paths


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _as_long(value) -> int | None:
    if value is None or value == "":
        return None
    number = float(value)
    if not number.is_integer():
        raise ValueError(f"not a whole number: {value!r}")
    return int(number)


def _positions(header: list[dict[int, object]], headers: dict[tuple[str, str, str], str]) -> dict[str, int]:
    paths = header_paths(header)
    for path in headers:
        if path not in paths:
            raise ValueError(f"workbook lacks the column {' / '.join(path)}")
    return {column: paths[path] for path, column in headers.items()}


def decode_workbook(
    content: bytes, schema: T.StructType, headers: dict[tuple[str, str, str], str]
) -> Iterator[pd.DataFrame]:
    """The data rows of one workbook in pandas frames of bounded size with ``schema``'s columns.

    The first three sheet rows are the header; one that is blank may be missing from the file.
    """
    rows = sheet_rows(content)
    header: list[dict[int, object]] = [{} for _ in range(HEADER_ROWS)]
    first = []
    for number, cells in rows:
        if number > HEADER_ROWS:
            first = [cells]
            break
        header[number - 1] = cells
    if not any(header) and not first:
        return
    positions = _positions(header, headers)
    rows = chain(first, (cells for _, cells in rows))
    while batch := list(islice(rows, BATCH_ROWS)):
        out = {}
        for field in schema.fields:
            column, convert = positions[field.name], _as_long if isinstance(field.dataType, T.LongType) else _as_text
            out[field.name] = pd.Series([convert(cells.get(column)) for cells in batch], dtype=object)
        yield pd.DataFrame(out)


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = UTILITY_SALES,
    headers: dict[tuple[str, str, str], str] | None = None,
    glob: str = "*.xlsx",
) -> DataFrame:
    """All data rows of every workbook in ``folder``, with flat column names from ``headers``."""
    headers = headers or UTILITY_SALES_HEADERS
    listed = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    paths = [r.path for r in listed.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    count = min(len(paths), MOST_SCANS)
    scans = [spark.read.format("binaryFile").load(paths[i::count]).select("content") for i in range(count)]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_workbook(bytes(content), schema, headers)

    return reduce(DataFrame.union, scans).mapInPandas(decode, schema)
