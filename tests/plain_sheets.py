"""Pure-Python reference for workbook parsing and validation, used to verify the Spark jobs.

A sheet maps row numbers to rows. A row maps column numbers to str, float or date values.
"""

import io
import zipfile
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from orderloom.model import ORDER_COLUMNS, REQUIRED_COLUMNS

TEXT_COLUMNS = [
    name for name, sql_type in ORDER_COLUMNS.items() if sql_type == "string"
]


def read_first_sheet(content):
    """Read a workbook's first sheet (at most 26 columns), or return None for a non-ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, path):
        names = [name for name in package.namelist() if name.endswith(part.lstrip("/"))]
        roots = [ElementTree.fromstring(package.read(name)) for name in names]
        return [
            element
            for root in roots
            for element in root.findall(path.replace("/", "/{*}"))
        ]

    sheet_attrs = find_elements("xl/workbook.xml", "./sheets/sheet")[0].attrib.values()
    (sheet_rel,) = [
        x
        for x in find_elements("workbook.xml.rels", "./Relationship")
        if x.get("Id") in sheet_attrs
    ]
    shared_strings = [
        "".join(item.itertext()) for item in find_elements("sharedStrings.xml", "./si")
    ]
    format_codes = {
        x.get("numFmtId"): x.get("formatCode")
        for x in find_elements("styles.xml", "./numFmts/numFmt")
    }
    format_ids = [
        style.get("numFmtId") for style in find_elements("styles.xml", "./cellXfs/xf")
    ]

    def parse_cell(cell):
        text = "".join(cell.itertext())
        format_id = format_ids[int(cell.get("s", 0))]
        if cell.get("t") in ("s", "inlineStr"):
            return shared_strings[int(text)] if cell.get("t") == "s" else text
        if format_id in ("14", "22") or "yy" in format_codes.get(format_id, ""):
            return date(1899, 12, 30) + timedelta(days=int(float(text)))
        return float(text)

    rows = find_elements(sheet_rel.get("Target"), "./sheetData/row")
    return {
        int(r.get("r")): {ord(c.get("r")[0]) - 64: parse_cell(c) for c in r}
        for r in rows
        if len(r)
    }


def extract_order_cells(sheet):
    """Return each data row's cells keyed by order column, omitting columns absent from the sheet."""
    first_positions = {
        name: column for column, name in sorted(sheet.get(1, {}).items(), reverse=True)
    }
    order_positions = {
        name: first_positions[name] for name in ORDER_COLUMNS if name in first_positions
    }
    return {
        row_number: {name: row.get(column) for name, column in order_positions.items()}
        for row_number, row in sheet.items()
        if row_number > 1
    }


def cast_cell(cell, sql_type):
    match cell, sql_type:
        case (str(), "string") | (float(), "double") | (date(), "date"):
            return cell
        case float(), "string":
            return format(Decimal(repr(cell)), "f").removesuffix(".0")
        case float(), "int" if cell.is_integer() and -(2**31) <= cell < 2**31:
            return int(cell)
        case str(), "date":
            for date_format in ("%Y-%m-%d", "%d/%m/%Y"):
                with suppress(ValueError):
                    if (
                        datetime.strptime(cell, date_format).strftime(date_format)
                        == cell
                    ):
                        return datetime.strptime(cell, date_format).date()
    return None


def parse_order_lines(sheet):
    return {
        row_number: {
            name: cast_cell(cells.get(name), sql_type)
            for name, sql_type in ORDER_COLUMNS.items()
        }
        for row_number, cells in extract_order_cells(sheet or {}).items()
    }


def infer_column_types(sheet):
    for column, name in (sheet or {}).get(1, {}).items():
        cells = [row.get(column) for row_number, row in sheet.items() if row_number > 1]
        cell_types = {type(cell) for cell in cells if cell is not None}
        inferred_type = (
            "DATE"
            if cell_types == {date}
            else "FLOAT" if cell_types <= {float} else "TEXT"
        )
        if cell_types == {float} and all(
            cell is not None and cell.is_integer() for cell in cells
        ):
            inferred_type = "BIGINT"
        yield column, name, name in ORDER_COLUMNS, len(cells) - cells.count(
            None
        ), inferred_type


def validate_sheet(sheet):
    """Return the sheet's validation status and quality counts.

    The counts are data rows, duplicate order numbers, required columns containing nulls,
    columns with type mismatches and incorrect totals.
    """
    if sheet is None or not set(sheet.get(1, {}).values()) >= set(ORDER_COLUMNS):
        return "unreadable" if sheet is None else "missing_column", *[None] * 5
    lines = list(parse_order_lines(sheet).values())
    cells = list(extract_order_cells(sheet).values())
    order_numbers = [
        line["order_number"] for line in lines if line["order_number"] is not None
    ]
    checked_columns = [
        name for name in TEXT_COLUMNS if name != "delivery_contact_number"
    ]
    error_counts = (
        len(order_numbers) - len(set(order_numbers)),
        sum(any(line[name] is None for line in lines) for name in REQUIRED_COLUMNS),
        sum(
            not any(isinstance(row[name], str) for row in cells)
            for name in checked_columns
        )
        + all(line["payment_date"] is None for line in lines),
    )
    amounts = [
        (x["unit_price"], x["product_quantity"], x["total_price"]) for x in lines
    ]
    wrong_totals = sum(None not in row and row[0] * row[1] != row[2] for row in amounts)
    return (
        "failed" if any(error_counts) else "passed",
        len(lines),
        *error_counts,
        wrong_totals,
    )
