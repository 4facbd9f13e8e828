"""Serialize rows to a single-sheet xlsx file (ECMA-376), since Spark has no xlsx writer.

Like the reader, this module imports nothing from the package, so it can be shipped to executors.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable
from datetime import date
from xml.sax.saxutils import escape

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_PART_CONTENT_TYPES = {
    "workbook": "sheet.main",
    "worksheets/sheet1": "worksheet",
    "styles": "styles",
}
_EXCEL_EPOCH = date(1899, 12, 30)
# Numeric cells have 15 digits of precision, so longer integers are written as strings.
_MAX_EXACT_NUMBER = 10**15
# Matches characters invalid in XML, and underscores that would be read as starting an escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


def serialize_workbook(rows: Iterable[Iterable], comment: bytes = b"") -> bytes:
    """Serialize rows as xlsx string, numeric and date cells, omitting None and empty strings.

    `comment` is stored as the zip archive comment, which forms the last bytes of the file.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.comment = comment
        for name, xml in _build_static_parts().items():
            package.writestr(zipfile.ZipInfo(name), xml)
        with package.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f"<worksheet {_MAIN_XMLNS}><sheetData>".encode())
            for row_number, row in enumerate(rows, 1):
                cells = (
                    _build_cell_xml(f"{_to_column_letters(n)}{row_number}", value)
                    for n, value in enumerate(row, 1)
                )
                sheet.write(f'<row r="{row_number}">{"".join(cells)}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def _build_cell_xml(address: str, value: object) -> str:
    if value is None or value == "":
        return ""
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - _EXCEL_EPOCH).days}</v></c>'
    if isinstance(value, float) or (
        isinstance(value, int) and abs(value) < _MAX_EXACT_NUMBER
    ):
        return f'<c r="{address}"><v>{value!r}</v></c>'
    text = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    inline_string = (
        f'<is><t xml:space="preserve">{escape(text, {"\r": "&#13;"})}</t></is>'
    )
    return f'<c r="{address}" t="inlineStr">{inline_string}</c>'


def _to_column_letters(column_number: int) -> str:
    quotient, remainder = divmod(column_number - 1, 26)
    return (_to_column_letters(quotient) if quotient else "") + chr(
        ord("A") + remainder
    )


def _build_relationships_xml(**targets: str) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{elements}</Relationships>'


def _build_static_parts() -> dict[str, str]:
    """Return the workbook's static XML parts, keyed by path. Cell style 1 is the date format."""
    overrides = "".join(
        f'<Override PartName="/xl/{part}.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{content_type}+xml"/>'
        for part, content_type in _PART_CONTENT_TYPES.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
            f"{overrides}</Types>"
        ),
        "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Sheet1" sheetId="1" r:id="worksheet"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f"<styleSheet {_MAIN_XMLNS}><fonts><font/></fonts><fills><fill/></fills>"
            "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
            '<cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
        ),
    }
