"""Slow, single-process reference readers for the source files, implemented independently of the library."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from tillsight.schemas import LINE_SCHEMA

_HEADER_TO_FIELD = {"invoiceno": "invoice", "unitprice": "price"} | {
    field.replace("_", ""): field for field in LINE_SCHEMA
}


def resolve_field_name(header: str) -> str | None:
    name = header.strip().lower().replace(" ", "_")
    return name if name in LINE_SCHEMA else _HEADER_TO_FIELD.get(name)


def is_valid(line: dict) -> bool:
    amounts_positive = (line["quantity"] or 0) > 0 and (line["price"] or 0) > 0
    return (
        line["customer_id"] is not None
        and amounts_positive
        and (line["invoice"] or "")[:1] != "C"
    )


def read_csv_files(data_dir: str) -> Iterator[tuple[str, list[str], list[list[str]]]]:
    for file in pq.read_table(f"{data_dir}/csv_exports.parquet").to_pylist():
        text = io.StringIO(
            file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        if records := [record for record in csv.reader(text, strict=True) if record]:
            yield file["file_name"], records[0], records[1:]


def read_csv_lines(data_dir: str) -> list[dict]:
    return [
        {"file_name": name, **_parse_record(header, record)}
        for name, header, records in read_csv_files(data_dir)
        for record in records
        if len(record) == len(header)
    ]


def sheets(data_dir: str) -> Iterator[tuple[dict, list, list[dict]]]:
    """Yield the source metadata, header and parsed records of each worksheet."""
    for file in pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist():
        members = {"": file["content"]} if file["file_name"].endswith(".xlsx") else {}
        if file["file_name"].endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            members = {
                name: archive.read(name)
                for name in archive.namelist()
                if name.endswith(".xlsx")
            }
        for member, content in members.items():
            if zipfile.is_zipfile(io.BytesIO(content)):
                for sheet_no, (name, rows) in enumerate(_read_sheets(content), start=1):
                    header = rows.pop(1, [])
                    non_empty_rows = {
                        row_no: row
                        for row_no, row in rows.items()
                        if set(row) - {None, ""}
                    }
                    metadata = {
                        "file_name": file["file_name"],
                        "member": member,
                        "sheet_no": sheet_no,
                        "sheet_name": name,
                    }
                    yield metadata, header, [
                        {"row_no": row_no, **_parse_record(header, row)}
                        for row_no, row in non_empty_rows.items()
                    ]


def _read_sheets(content: bytes) -> Iterator[tuple[str, dict[int, list]]]:
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = f"xl/{part}" in package.namelist()
        return (
            minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell) -> str | float | None:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        return float(raw_value) if raw_value and not cell_type else get_text(cell, "t")

    def parse_row(row) -> list:
        cells = {
            ord(cell.getAttribute("r")[0]) - 65: parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        return [cells.get(index) for index in range(26)]

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = find_elements(parts[sheet.getAttribute("r:id")], "row")
        yield sheet.getAttribute("name"), {
            int(row.getAttribute("r")): parse_row(row) for row in rows
        }


def _parse_record(header: list, record: list) -> dict:
    cells = {
        resolve_field_name(name or ""): value
        for name, value in reversed(list(zip(header, record)))
    }
    texts = {field: _to_text(cells.get(field)) for field in LINE_SCHEMA}
    quantity = _parse_number(texts["quantity"])
    price = _parse_number(texts["price"])
    return texts | {
        "quantity": (
            int(quantity)
            if quantity is not None and quantity % 1 == 0 and abs(quantity) < 2**31
            else None
        ),
        "price": (
            price.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if price is not None and abs(price) < 10**8
            else None
        ),
        "invoice_date": _parse_timestamp(cells.get("invoice_date")),
    }


def _to_text(value: str | float | None) -> str | None:
    return repr(value).removesuffix(".0") if isinstance(value, float) else value or None


def _parse_number(text: str | None) -> Decimal | None:
    return Decimal(text) if re.fullmatch(r"-?\d+(\.\d+)?", text or "") else None


def _parse_timestamp(value: str | float | None) -> datetime | None:
    try:
        if isinstance(value, float):
            return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
        return datetime.strptime(value or "", "%Y-%m-%d %H:%M:%S")
    except (ValueError, OverflowError):
        return None
