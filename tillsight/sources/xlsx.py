"""Extract cell text from an ``.xlsx`` file. Runs on executors; Spark maps headers and casts the values."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

# Exceptions raised when reading a truncated, encrypted or corrupt archive or workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_COLUMNS = 16_384
_READ_BYTES = 16_384

# Row number, cell values as text, and indexes of the numeric cells.
SheetRow = tuple[int, list[str | None], list[int]]


def sheets(content: bytes) -> Iterator[tuple[str, Iterator[SheetRow]]]:
    """Yield the name and rows of each sheet in tab order. Rows are decoded lazily."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts, shared_strings = {}, []
    for relationship in _iter_children(package, "xl/_rels/workbook.xml.rels", "*"):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _join_text_runs(item) for item in _iter_children(package, part, "*")
            ]
    for sheet in _iter_children(package, "xl/workbook.xml", "*/{*}sheets"):
        attributes = {
            key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
        }
        yield attributes["name"], _iter_rows(
            package, parts[attributes["id"]], shared_strings
        )


def _iter_children(
    package: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream an element's children, discarding them once yielded so the full XML tree is never in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while data := stream.read(_READ_BYTES):
            parser.feed(data)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(parent_path):
        yield from parent


def _iter_rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_no, column_indexes = 0, {}
    for row in _iter_children(package, part, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        cell_tag = row.tag[:-3] + "c"
        value_tag = row.tag[:-3] + "v"
        cell_values, numeric_indexes = [], []
        for cell in row.findall(cell_tag):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_indexes:
                column_indexes[letters] = _column_index(letters)
            if letters and column_indexes[letters] > len(cell_values):
                cell_values += [None] * (column_indexes[letters] - len(cell_values))
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "n" and value:
                numeric_indexes.append(len(cell_values))
                cell_values.append(_normalize_number(value))
            else:
                cell_values.append(
                    _get_cell_text(cell, cell_type, value, shared_strings) or None
                )
        yield row_no, cell_values, numeric_indexes


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"No such column: {letters}")
    return number - 1


def _get_cell_text(
    cell: ElementTree.Element,
    cell_type: str,
    value: str | None,
    shared_strings: list[str],
) -> str | None:
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell))
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value.replace("T", " ") if cell_type == "d" else value


def _join_text_runs(text: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs, skipping phonetic hints."""
    joined = ""
    for child in text:
        if child.tag.endswith("}t"):
            joined += child.text or ""
        elif child.tag.endswith("}r"):
            joined += _join_text_runs(child)
    return joined


def _normalize_number(raw_value: str) -> str | None:
    """Return a number's shortest form, without an exponent or trailing ``.0``, or ``None`` if not numeric."""
    if raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    try:
        shortest = repr(float(raw_value))
    except ValueError:
        return None
    return (
        format(Decimal(shortest), "f")
        if "e" in shortest
        else shortest.removesuffix(".0")
    )
