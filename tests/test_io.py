"""Round trips of the readers and writers through fresh temporary folders."""

from __future__ import annotations

import io
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmart.sinks import star as star_tables
from zipmart.sources.snapshot import read_through_snapshot
from zipmart.sources.workbooks import scan_workbooks

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("at", T.TimestampType()),
    ]
)


def _write_text(path: str, text: str, encoding: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as handle:
        handle.write(text)


def test_failed_write_keeps_the_old_tables(spark, scratch_dir):
    star_tables.create_database(spark, "replace_test", f"{scratch_dir}/db")
    star_tables.replace_tables({"notes": spark.range(3)}, "replace_test")
    broken = spark.range(2).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        star_tables.replace_tables({"notes": spark.range(5), "more": broken}, "replace_test")
    assert star_tables.table(spark, "replace_test", "notes").count() == 3
    star_tables.replace_tables({"notes": spark.range(5)}, "replace_test")
    assert star_tables.table(spark, "replace_test", "notes").count() == 5


def test_snapshot_hit_equals_recompute_and_partial_is_ignored(spark, scratch_dir):
    calls = []

    def compute():
        calls.append(1)
        return spark.createDataFrame([("00501", None), ("02134", 2)], "zip_code string, n long")

    path = f"{scratch_dir}/snap"
    os.makedirs(path)
    _write_text(f"{path}/part-00000.parquet", "left by a stopped run", "utf-8")
    first = read_through_snapshot(spark, compute, path)
    second = read_through_snapshot(spark, compute, path)
    assert len(calls) == 1
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect())) == [("00501", None), ("02134", 2)]
    assert first.schema == second.schema
    read_through_snapshot(spark, compute, path, load=False)
    assert len(calls) == 2


def test_stage_and_bulk_load_star_tables(spark, scratch_dir):
    # Made-up dimension rows with quotes, commas, accents and nulls.
    tables = {
        "zipcodes": spark.createDataFrame(
            [("00501", "HOLTSVILLE", "NY", 40.8, -73.0), ("02134", "O'NEIL, \"X\"", None, None, None)],
            "zip_code string, city_name string, state_name string, latitude double, longitude double",
        ),
        "installer": spark.createDataFrame([(0, "-9999", None), (1, "Café Solar", "-9999")],
                                           "installer_id long, installer_name string, installer_primary_module_manufacturer string"),
    }
    counts = {r.table_name: r.rows_written for r in star_tables.stage_star_csv(spark, tables, f"{scratch_dir}/stage").collect()}
    assert counts == {"zipcodes": 2, "installer": 2}
    star_tables.create_database(spark, "load_test", f"{scratch_dir}/db")
    star_tables.reset_tables(spark, "load_test")
    staged = {t: f"{scratch_dir}/stage/{t}" for t in tables}
    loaded = {r.table_name: r.rows_loaded for r in star_tables.bulk_load_csv(spark, staged, "load_test").collect()}
    assert loaded == {"zipcodes": 2, "installer": 2}
    got = sorted(map(tuple, star_tables.table(spark, "load_test", "zipcodes").collect()))
    assert got == sorted(map(tuple, tables["zipcodes"].collect()))
    again = {r.table_name: r.rows_loaded for r in star_tables.bulk_load_csv(spark, staged, "load_test").collect()}
    assert again == {"zipcodes": 4, "installer": 4}


def test_insert_rows_binds_by_name(spark, scratch_dir):
    star_tables.create_database(spark, "insert_test", f"{scratch_dir}/db2")
    star_tables.reset_tables(spark, "insert_test")
    shuffled = spark.createDataFrame([("Acme", "Brand", 7)], "installer_name string, installer_primary_module_manufacturer string, installer_id long")
    counts = {r.table_name: r.rows_after for r in star_tables.insert_rows({"installer": shuffled}, "insert_test").collect()}
    assert counts == {"installer": 1}
    row = star_tables.table(spark, "insert_test", "installer").first()
    assert (row.installer_id, row.installer_name) == (7, "Acme")


def _sheet_xml(rows):
    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, int):
            return f'<c r="{ref}"><v>{value}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows, start=1)
        if any(v is not None for v in r)  # files may leave out blank rows
    )
    return (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f'<sheetData>{body}</sheetData><mergeCells count="1"><mergeCell ref="A1:B1"/></mergeCells></worksheet>'
    )


def _workbook(rows) -> bytes:
    buffer = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", _sheet_xml(rows))
    return buffer.getvalue()


def test_workbooks_are_read_by_header_path(spark, scratch_dir):
    headers = {
        ("Utility Characteristics", "", "Utility Number"): "utility_number",
        ("Utility Characteristics", "", "Utility Name"): "utility_name",
        ("RESIDENTIAL", "Customers", "Count"): "residential_customers_count",
    }
    schema = T.StructType(
        [
            T.StructField("utility_number", T.LongType()),
            T.StructField("utility_name", T.StringType()),
            T.StructField("residential_customers_count", T.StringType()),
        ]
    )
    header = [["Utility Characteristics", None, "RESIDENTIAL"], [None, None, "Customers"], ["Utility Number", "Utility Name", "Count"]]
    os.makedirs(f"{scratch_dir}/books")
    # Made-up utilities; the second workbook has the name column first.
    with open(f"{scratch_dir}/books/a.xlsx", "wb") as handle:
        handle.write(_workbook([*header, [1, " Alpha  Power ", "."], [2, None, "12"]]))
    swapped = [["Utility Characteristics", None, "RESIDENTIAL"], [None, None, "Customers"], ["Utility Name", "Utility Number", "Count"]]
    with open(f"{scratch_dir}/books/b.xlsx", "wb") as handle:
        handle.write(_workbook([*swapped, ["Beta", 3, "0"]]))
    rows = sorted(scan_workbooks(spark, f"{scratch_dir}/books", schema, headers).collect(), key=lambda r: r.utility_number)
    assert [tuple(r) for r in rows] == [(1, " Alpha  Power ", "."), (2, None, "12"), (3, "Beta", "0")]
    assert scan_workbooks(spark, f"{scratch_dir}/books", schema, headers).select(F.count("*")).first()[0] == 3


def test_workbook_with_shared_strings_and_skipped_cells(spark, scratch_dir):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    strings = ["Utility Characteristics", "RESIDENTIAL", "Customers", "Utility Number", "Utility Name", "Count", "Gamma Co-op", "."]
    shared = "".join(f"<si><t>{escape(t)}</t></si>" for t in strings)

    def s(ref, index):
        return f'<c r="{ref}" t="s"><v>{index}</v></c>'

    rows = [
        f'<row r="1">{s("A1", 0)}{s("C1", 1)}</row>',
        f'<row r="2">{s("C2", 2)}</row>',
        f'<row r="3">{s("A3", 3)}{s("B3", 4)}{s("C3", 5)}</row>',
        # Made-up utilities: a shared-string name, a number kept as text, a skipped cell.
        f'<row r="4"><c r="A4"><v>10</v></c>{s("B4", 6)}<c r="C4"><v>1234</v></c></row>',
        f'<row r="5"><c r="A5"><v>11</v></c>{s("C5", 7)}</row>',
    ]
    sheet = f'<worksheet xmlns="{main}"><sheetData>{"".join(rows)}</sheetData></worksheet>'
    os.makedirs(f"{scratch_dir}/shared")
    with zipfile.ZipFile(f"{scratch_dir}/shared/book.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId7" Type="{rel}/worksheet" Target="/xl/worksheets/data.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{shared}</sst>')
        book.writestr("xl/worksheets/data.xml", sheet)
    headers = {
        ("Utility Characteristics", "", "Utility Number"): "utility_number",
        ("Utility Characteristics", "", "Utility Name"): "utility_name",
        ("RESIDENTIAL", "Customers", "Count"): "residential_customers_count",
    }
    schema = T.StructType(
        [
            T.StructField("utility_number", T.LongType()),
            T.StructField("utility_name", T.StringType()),
            T.StructField("residential_customers_count", T.StringType()),
        ]
    )
    rows = sorted(tuple(r) for r in scan_workbooks(spark, f"{scratch_dir}/shared", schema, headers).collect())
    assert rows == [(10, "Gamma Co-op", "1234"), (11, None, ".")]


def test_workbook_rows_are_read_as_a_stream():
    """Memory stays flat over many rows; a blank header row that the file leaves out shifts nothing."""
    import tracemalloc

    from zipmart.sources.workbooks import BATCH_ROWS, decode_workbook

    header = [["Utility Characteristics", None], [None, None], ["Utility Name", "Utility Number"]]
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("number", T.LongType())])
    headers = {("Utility Characteristics", "", "Utility Name"): "name", ("Utility Characteristics", "", "Utility Number"): "number"}

    def peak(rows: int) -> int:
        content = _workbook([*header, *[[f"Made-up utility {i}", i] for i in range(rows)]])
        tracemalloc.start()
        sizes = [len(frame) for frame in decode_workbook(content, schema, headers)]
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sum(sizes) == rows and max(sizes) <= BATCH_ROWS
        return used

    assert peak(6 * BATCH_ROWS) < 1.5 * peak(2 * BATCH_ROWS)
