"""Builders for small test inputs: raw tables, report grids, workbooks and city datasets."""

import io
import random
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from kerbwatt.runtime import create_local_dataframe
from kerbwatt.sources.raw import SCHEMAS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Columns that identify a raw row or are otherwise guaranteed to be non-null.
_NON_NULL_COLUMNS = {
    "zone_list": {"cod_bar", "coddis"},
    "zone_geography": {"cod_bar", "coddis"},
    "belt_weights": {"cod_bar", "cod_dis"},
    "traffic_report": {"line_text"},
    "source_files": {"dataset", "payload"},
}
_POSITION_COLUMNS = {
    "row_id",
    "point_id",
    "line_no",
    "file_name",
    "row_idx",
    "file_year",
}
_TABLES_ALLOWING_DUPLICATES = {"vehicle_register", "air_stations", "belt_weights"}


def raw_table(spark, table, *rows):
    """Build a raw table DataFrame from dicts, filling missing columns with null."""
    schema = SCHEMAS[table]
    values = [[row.get(name) for name in schema.names] for row in rows]
    return create_local_dataframe(spark, values, schema.toDDL())


def grid(spark, **files):
    """Build a report grid DataFrame from ``file={row_idx: cells}`` arguments."""
    rows = [
        (name, idx, cells)
        for name, sheet in files.items()
        for idx, cells in sheet.items()
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["housing_grid"].toDDL())


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and collect the results."""
    df = create_local_dataframe(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def _build_relationships_xml(*targets):
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, start=1)
    )
    return f"<Relationships>{relationships}</Relationships>"


def workbook_from_xml(rows_xml, shared_strings_xml=""):
    """Build a workbook with the given ``<row>`` elements in its first tab, stored as sheet2.xml."""
    decoy_row_xml = '<row r="1"><c r="A1"><v>999</v></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Datos" sheetId="2" r:id="rId2"/>'
            '<sheet name="Notas" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for sheet_number, rows in enumerate((decoy_row_xml, rows_xml), start=1):
        sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_number}.xml"] = sheet
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return payload.getvalue()


def make_workbook(rows):
    """Build a workbook of text cells from a list of rows or a dict keyed by row index."""

    def build_cell(value):
        cell_xml = f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        return "<c/>" if value is None else cell_xml

    items = sorted(rows.items()) if isinstance(rows, dict) else enumerate(rows)
    return workbook_from_xml(
        "".join(
            f'<row r="{i + 1}">{"".join(map(build_cell, cells))}</row>'
            for i, cells in items
        )
    )


def make_source_files(spark, payloads):
    """Build a DataFrame of binary files from a mapping of file name to bytes."""
    return create_local_dataframe(
        spark, payloads.items(), "file_name string, payload binary"
    )


def copy_raw_tables(source_dir, target_dir, transform):
    """Copy a directory of raw tables, applying ``transform(table, rows)`` to each table."""
    for table in SCHEMAS:
        original = pq.read_table(f"{source_dir}/{table}.parquet")
        transformed = pa.Table.from_pylist(
            transform(table, original.to_pylist()), original.schema
        )
        pq.write_table(transformed, f"{target_dir}/{table}.parquet")
    return str(target_dir)


def inject_dirty_data(table, rows):
    """Shuffle rows, duplicate some and corrupt a few cells. All defects are synthetic."""
    rng = random.Random(table)
    protected_columns = _POSITION_COLUMNS | _NON_NULL_COLUMNS.get(table, set())

    def corrupt(value):
        if isinstance(value, list):
            return [corrupt(cell) for cell in value]
        if rng.random() > 0.01:
            return value
        if isinstance(value, str):
            return rng.choice(
                [None, "", " ", "n/d", "0", "-3", f"\t{value}\xa0", value.lower()]
            )
        return None

    dirty_rows = [
        {
            name: value if name in protected_columns else corrupt(value)
            for name, value in row.items()
        }
        for row in rows
    ]
    if table in _TABLES_ALLOWING_DUPLICATES:
        dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 10)
    rng.shuffle(dirty_rows)
    return dirty_rows
