"""Builds small ``.xlsx`` files and archives in memory."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

HEADER = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]


class RawCell(str):
    """Raw XML that follows a cell's address attribute, such as ``t="e"><v>#N/A</v>``."""


def make_sale_row(
    invoice="1", customer=7, quantity=2, price=1.5, date_serial=45292.5
) -> list:
    return [invoice, "A", "mug", quantity, date_serial, price, customer, "UK"]


def build_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook(
    sheets: dict[str, list[list]], shared_strings: tuple[str, ...] = ()
) -> bytes:
    """Build an ``.xlsx`` file from a mapping of sheet names to rows.

    Sheet files are numbered in reverse, so the first tab is ``sheet1.xml`` only in a single-sheet workbook.
    """
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>'
        for name, n in zip(sheets, sheet_ids)
    )
    targets = {f"r{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids}
    targets["strings"] = ("sharedStrings", "/xl/sharedStrings.xml")
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    return build_zip(
        {
            "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>',
            "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>',
            **{
                f"xl/worksheets/sheet{n}.xml": _build_sheet_xml(rows)
                for rows, n in zip(sheets.values(), sheet_ids)
            },
        }
    )


def _build_sheet_xml(rows: list[list]) -> str:
    body = ""
    for row_number, row in enumerate(rows, start=1):
        cells = {
            f"{chr(65 + index)}{row_number}": value
            for index, value in enumerate(row)
            if value is not None
        }
        content = "".join(
            f'<c r="{address}" {_build_cell_xml(value)}</c>'
            for address, value in cells.items()
        )
        body += f'<row r="{row_number}">{content}</row>'
    return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'


def _build_cell_xml(value) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    return f"><v>{value}</v>"
