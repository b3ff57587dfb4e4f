"""Read cell text from an ``.xlsx`` workbook, a zip archive of XML parts (ECMA-376)."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ADDRESS = re.compile(r"([A-Z]{1,3})([0-9]{1,7})")


def read_sheets(content: bytes) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Return each sheet's name and ``(row, column, text)`` cells, in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(name: str) -> Element:
            path = posixpath.normpath(posixpath.join("/xl", name))
            return ElementTree.fromstring(archive.read(path.lstrip("/")))

        targets_by_id, shared_strings = {}, []
        for rel in read_part("_rels/workbook.xml.rels"):
            targets_by_id[rel.get("Id")] = rel.attrib["Target"]
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared_strings = [
                    _rich_text(item)
                    for item in read_part(rel.get("Target")).iterfind("{*}si")
                ]

        sheets = []
        for sheet in read_part("workbook.xml").iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            cells = _iter_cells(
                read_part(targets_by_id[attributes["id"]]), shared_strings
            )
            sheets.append((_unescape(attributes["name"]), list(cells)))
        return sheets


def _iter_cells(
    sheet: Element, shared_strings: list[str]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(row, column, text)``. A row or cell with no address follows the previous one."""
    row_number = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        for cell in _find_children(row, "c"):
            address = _ADDRESS.fullmatch(cell.get("r", ""))
            if address:
                row_number = int(address[2])
                column_number = _column_number(address[1])
            else:
                column_number += 1
            yield row_number - 1, column_number - 1, _cell_text(cell, shared_strings)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, shared_strings: list[str]) -> str:
    if cell.get("t") == "inlineStr":
        return "".join(map(_rich_text, _find_children(cell, "is")))
    raw_value = "".join(value.text or "" for value in _find_children(cell, "v"))
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else _unescape(raw_value)
    )


def _rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    text_nodes = (
        node
        for run in (item, *_find_children(item, "r"))
        for node in _find_children(run, "t")
    )
    return "".join(_unescape(node.text or "") for node in text_nodes)


def _find_children(parent: Element, name: str) -> list[Element]:
    """Find child elements by name, using the parent's namespace to avoid a slow wildcard search."""
    namespace, brace, _ = parent.tag.rpartition("}")
    return parent.findall(namespace + brace + name)


def _unescape(text: str) -> str:
    """Decode escape sequences such as ``_x000D_``, each of which is one UTF-16 code unit."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
