"""Reading the rows of an XLSX workbook, one landed file at a time.

An XLSX file is a ZIP archive of XML parts: ``xl/workbook.xml`` names the
sheets, its relationships part maps each sheet to a worksheet part,
``xl/sharedStrings.xml`` holds the shared string table and
``xl/styles.xml`` the cell formats. Worksheets are read with ``iterparse``
so a sheet is never held in memory as a tree; each finished ``<row>`` is
turned into text cells and then cleared.

This is the per-file helper of the Bronze decoder: Spark spreads the files
over tasks and this module only turns one file's bytes into rows.
"""

from __future__ import annotations

import datetime as dt
import io
import lzma
import posixpath
import re
import struct
import zipfile
from xml.sax.saxutils import escape
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number format ids that display a date (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 22}
# Day zero of spreadsheet serial dates, and of workbooks in the 1904 system.
EPOCH_1900 = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)
# What damaged, encrypted or unusually compressed files raise while they are read.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, ET.ParseError, LookupError, EOFError, OSError, ValueError,
    OverflowError, RuntimeError, NotImplementedError, struct.error,
)

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]*)$")


class WorkbookError(Exception):
    """The bytes are not a workbook this reader can decode."""


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``B3`` or ``AA``."""
    m = _CELL_REF.match(ref.upper())
    if not m:
        raise WorkbookError(f"bad cell reference {ref!r}")
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    """A number format displays a date when, outside quoted text, escapes and
    bracketed parts, it uses a day, month or year token. An ``m`` next to hours or
    seconds means minutes; bracketed hours, minutes or seconds are elapsed time."""
    shown = re.sub(r'"[^"]*"|\\.|AM/PM|A/P|\[(?!(?:h+|m+|s+)\])[^\]]*\]', "", code, flags=re.IGNORECASE).lower()
    if "general" in shown:
        return False
    for section in shown.split(";"):
        units = [m[1] for m in re.finditer(r"([dmyhs])\1*", section)]
        for before, unit, after in zip(["", *units], units, [*units[1:], ""]):
            if unit in "dy" or (unit == "m" and before != "h" and after != "s"):
                return True
    return False


def _part(z: zipfile.ZipFile, name: str):
    return z.open(name)


def _text_of(el: ET.Element) -> str:
    """Concatenated ``<t>`` texts of a string item, rich runs included and
    phonetic runs (``<rPh>``) left out."""
    out: list[str] = []

    def walk(node: ET.Element) -> None:
        for child in node:
            if child.tag == f"{MAIN}rPh":
                continue
            if child.tag == f"{MAIN}t":
                out.append(child.text or "")
            else:
                walk(child)

    walk(el)
    return "".join(out)


def _shared_strings(z: zipfile.ZipFile, names: set[str]) -> list[str]:
    if "xl/sharedStrings.xml" not in names:
        return []
    strings = []
    for _, el in ET.iterparse(_part(z, "xl/sharedStrings.xml")):
        if el.tag == f"{MAIN}si":
            strings.append(_text_of(el))
            el.clear()
    return strings


def _date_styles(z: zipfile.ZipFile, names: set[str]) -> set[int]:
    """Indexes into ``cellXfs`` whose number format displays a date."""
    if "xl/styles.xml" not in names:
        return set()
    root = ET.parse(_part(z, "xl/styles.xml")).getroot()
    custom = {}
    fmts = root.find(f"{MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{MAIN}numFmt"):
            custom[int(f.get("numFmtId", "-1"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
    return out


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, worksheet part) in workbook order, and whether the
    workbook counts dates from 1904."""
    wb = ET.parse(_part(z, "xl/workbook.xml")).getroot()
    pr = wb.find(f"{MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    targets = {}
    rels_name = "xl/_rels/workbook.xml.rels"
    if rels_name in z.namelist():
        for rel in ET.parse(_part(z, rels_name)).getroot().findall(f"{PKG_REL}Relationship"):
            target = rel.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            targets[rel.get("Id")] = path
    out = []
    sheets = wb.find(f"{MAIN}sheets")
    for i, sh in enumerate([] if sheets is None else sheets.findall(f"{MAIN}sheet")):
        rid = sh.get(f"{REL}id")
        part = targets.get(rid, f"xl/worksheets/sheet{i + 1}.xml")
        out.append((sh.get("name", f"Sheet{i + 1}"), part))
    return out, date1904


def _serial_to_text(value: str, epoch: dt.date) -> str:
    try:
        days = int(float(value) // 1)
        return (epoch + dt.timedelta(days=days)).strftime("%d/%m/%Y")
    except (ValueError, OverflowError):
        return value


def _cell_text(c: ET.Element, strings: list[str], date_styles: set[int], epoch: dt.date) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        inline = c.find(f"{MAIN}is")
        return None if inline is None else _text_of(inline)
    v = c.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        try:
            return strings[int(v.text)]
        except (ValueError, IndexError) as e:
            raise WorkbookError(f"bad shared string index {v.text!r}") from e
    if kind == "n" and int(c.get("s", "0")) in date_styles:
        return _serial_to_text(v.text, epoch)
    return v.text


def _sheet_rows(z, part, strings, date_styles, epoch) -> Iterator[tuple[int, dict[int, str]]]:
    """(1-based row number, {column index: text}) for every row with at
    least one non-empty cell."""
    next_row = 1
    for _, el in ET.iterparse(_part(z, part)):
        if el.tag != f"{MAIN}row":
            continue
        r = el.get("r")
        row_number = int(r) if r else next_row
        next_row = row_number + 1
        cells: dict[int, str] = {}
        next_col = 0
        for c in el.findall(f"{MAIN}c"):
            ref = c.get("r")
            col = column_index(ref) if ref else next_col
            next_col = col + 1
            text = _cell_text(c, strings, date_styles, epoch)
            if text is not None and text != "":
                cells[col] = text
        el.clear()
        if cells:
            yield row_number, cells


def workbook_rows(content: bytes, header_row: int = 1) -> Iterator[tuple[str, int, list[str], list[str]]]:
    """Every data row of every sheet as (sheet, row_number, header texts,
    cell texts), where the two lists pair each non-empty cell with the header
    of its column. Rows up to ``header_row`` are not data; a cell in a column
    without a header is left out. Raises :class:`WorkbookError` for bytes
    that are not a readable workbook."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = set(z.namelist())
        if "xl/workbook.xml" not in names:
            raise WorkbookError("no xl/workbook.xml part")
        strings = _shared_strings(z, names)
        date_styles = _date_styles(z, names)
        sheets, date1904 = _sheets(z)
        epoch = EPOCH_1904 if date1904 else EPOCH_1900
        for name, part in sheets:
            if part not in names:
                raise WorkbookError(f"sheet {name!r} has no part {part}")
            header: dict[int, str] = {}
            for row_number, cells in _sheet_rows(z, part, strings, date_styles, epoch):
                if row_number == header_row:
                    header = cells
                    continue
                if row_number < header_row:
                    continue
                keys, values = [], []
                seen = set()
                for col in sorted(cells):
                    h = header.get(col)
                    if h is None or h in seen:
                        continue
                    seen.add(h)
                    keys.append(h)
                    values.append(cells[col])
                yield name, row_number, keys, values
    except WorkbookError:
        raise
    except UNREADABLE as e:
        raise WorkbookError(f"{type(e).__name__}: {e}") from e


def sheet_header(content: bytes, sheet: str, header_row: int = 1) -> list[str] | None:
    """The non-empty cell texts of row ``header_row`` of the named sheet, in
    column order; None when the workbook has no sheet of that name. Raises
    :class:`WorkbookError` for bytes that are not a readable workbook."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = set(z.namelist())
        if "xl/workbook.xml" not in names:
            raise WorkbookError("no xl/workbook.xml part")
        sheets, date1904 = _sheets(z)
        part = next((p for n, p in sheets if n == sheet), None)
        if part is None:
            return None
        if part not in names:
            raise WorkbookError(f"sheet {sheet!r} has no part {part}")
        strings = _shared_strings(z, names)
        date_styles = _date_styles(z, names)
        epoch = EPOCH_1904 if date1904 else EPOCH_1900
        for row_number, cells in _sheet_rows(z, part, strings, date_styles, epoch):
            if row_number == header_row:
                return [cells[c] for c in sorted(cells)]
            if row_number > header_row:
                break
        return []
    except WorkbookError:
        raise
    except UNREADABLE as e:
        raise WorkbookError(f"{type(e).__name__}: {e}") from e


_SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_MIME}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MIME}.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">'
    f'<Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_SHEET}" xmlns:r="{_OFFICE}">'
    '<sheets><sheet name="Records" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">'
    f'<Relationship Id="rId1" Type="{_OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}
_NOT_IN_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


class WorkbookWriter:
    """A workbook of one sheet of texts, written row by row. Characters that XML
    can't hold become replacement characters."""

    def __init__(self, header: list[str]):
        self._file = io.BytesIO()
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_DEFLATED)
        for name, text in _PARTS.items():
            self._zip.writestr(name, text)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self._sheet.write(f'<worksheet xmlns="{_SHEET}"><sheetData>'.encode())
        self._rows = 0
        self.add(header)

    def add(self, texts: list[str | None]) -> None:
        self._rows += 1
        cells = []
        for i, text in enumerate(texts):
            if text is not None:
                shown = escape(_NOT_IN_XML.sub("\ufffd", text), {"\r": "&#13;"})
                cells.append(f'<c r="{chr(65 + i)}{self._rows}" t="inlineStr"><is><t xml:space="preserve">{shown}</t></is></c>')
        self._sheet.write(f'<row r="{self._rows}">{"".join(cells)}</row>'.encode())

    def content(self) -> bytes:
        self._sheet.write(b"</sheetData></worksheet>")
        self._sheet.close()
        self._zip.close()
        return self._file.getvalue()
