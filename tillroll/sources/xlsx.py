"""Minimal Office Open XML (XLSX) cell reader, run inside Spark tasks.

Spark has no spreadsheet source, so this module only extracts stored cell values from
one workbook's bytes: sheet list and order, shared and inline strings, number formats
(to recognise date-styled serial numbers) and the cells of each sheet.  Everything
else (headers, column mapping, typing, aggregation) is done with Spark expressions by
:mod:`tillroll.sources.workbooks`.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cached_property
from typing import BinaryIO
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display a date or time (ECMA-376 part 1, 18.8.30, plus
# the East Asian date formats 27-36 and 50-58).
DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)])

# Day 0 of the 1900 date system as used by spreadsheet serial numbers.
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def is_date_format(code: str) -> bool:
    """Whether a custom number format code displays a date or time."""
    # Drop quoted literals, escaped characters and bracketed colours or conditions.
    stripped = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE)) and "General" not in stripped


def column_index(letters: str) -> int:
    """'A' -> 1, 'Z' -> 26, 'AA' -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def serial_to_text(serial: float) -> str:
    """A date serial as 'YYYY-MM-DD HH:MM:SS', rounded to the nearest second."""
    return (SERIAL_EPOCH + dt.timedelta(seconds=round(serial * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def number_to_text(x: float) -> str:
    """Shortest decimal text of a number, without '.0' when it is whole."""
    if x == int(x) and abs(x) < 2**63:
        return str(int(x))
    return np.format_float_positional(x, trim="-")


def _text_of(node) -> str:
    # Concatenate the text runs of a string item, leaving out phonetic hints.
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            t = child.find(_MAIN + "t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


class Workbook:
    """The sheet list, shared strings and date styles of one XLSX file.

    ``source`` is the file's bytes or the open file, of which only the parts asked for are read.
    """

    def __init__(self, source: bytes | BinaryIO):
        self.zip = zipfile.ZipFile(io.BytesIO(source) if isinstance(source, bytes) else source)
        self._names = set(self.zip.namelist())
        self._related = rels = self._rels("xl/_rels/workbook.xml.rels")
        root = ET.fromstring(self.zip.read("xl/workbook.xml"))
        self.sheets: list[tuple[str, str]] = []
        for sheet in root.iter(_MAIN + "sheet"):
            target = rels.get(sheet.get(_REL + "id"), (None, None))[1]
            if target is not None:
                self.sheets.append((sheet.get("name"), target))

    def _part(self, kind: str) -> str:
        return next((t for k, t in self._related.values() if k.endswith(f"/{kind}")), f"xl/{kind}.xml")

    @cached_property
    def strings(self) -> list[str]:
        path, out = self._part("sharedStrings"), []
        if path in self._names:
            with self.zip.open(path) as part:
                for _, el in ET.iterparse(part):
                    if el.tag == _MAIN + "si":
                        out.append(_text_of(el))
                        el.clear()
        return out

    def _rels(self, path: str) -> dict[str, tuple[str, str]]:
        out = {}
        base = posixpath.dirname(posixpath.dirname(path))
        for rel in ET.fromstring(self.zip.read(path)).iter(_PKG + "Relationship"):
            target = rel.get("Target")
            full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(base, target))
            out[rel.get("Id")] = (rel.get("Type", ""), full)
        return out

    @cached_property
    def date_styles(self) -> set[int]:
        path = self._part("styles")
        if path not in self._names:
            return set()
        root = ET.fromstring(self.zip.read(path))
        custom = {}
        fmts = root.find(_MAIN + "numFmts")
        if fmts is not None:
            for f in fmts.iter(_MAIN + "numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        out = set()
        xfs = root.find(_MAIN + "cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(_MAIN + "xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in DATE_FORMAT_IDS or (fid in custom and is_date_format(custom[fid])):
                    out.add(i)
        return out

    def _value(self, c) -> str | None:
        t = c.get("t", "n")
        v = c.find(_MAIN + "v")
        if t == "inlineStr":
            node = c.find(_MAIN + "is")
            return None if node is None else _text_of(node)
        if v is None or v.text is None:
            return None
        if t == "s":
            return self.strings[int(v.text)]
        if t == "b":
            return "TRUE" if v.text.strip() == "1" else "FALSE"
        if t in ("str", "e", "d"):
            return v.text
        x = float(v.text)
        if int(c.get("s", "0")) in self.date_styles:
            return serial_to_text(x)
        return number_to_text(x)

    def rows(self, position: int) -> Iterator[tuple[int, list[int], list[str]]]:
        """Rows of the sheet at ``position`` (from 1): row number, column numbers, values."""
        last_row = 0
        with self.zip.open(self.sheets[position - 1][1]) as sheet:
            for _, el in ET.iterparse(sheet):
                if el.tag != _MAIN + "row":
                    continue
                r = el.get("r")
                row_number = int(r) if r else last_row + 1
                last_row = row_number
                cols, values, last_col = [], [], 0
                for c in el.iter(_MAIN + "c"):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = column_index(m.group(1)) if m else last_col + 1
                    last_col = col
                    value = self._value(c)
                    if value is not None:
                        cols.append(col)
                        values.append(value)
                el.clear()
                if cols:
                    yield row_number, cols, values


# Arrow schema of the decoded rows: one record per stored sheet row.  Data rows of first
# sheets also carry the cells of row 1, their header.
ROW_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("sheet_name", pa.string()),
        ("sheet_position", pa.int32()),
        ("row_number", pa.int32()),
        ("cells", pa.map_(pa.int32(), pa.string())),
        ("header", pa.map_(pa.int32(), pa.string())),
    ]
)


def sheet_batches(book: Workbook, path: str, position: int, batch_rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """The rows of one sheet of the workbook at ``path``."""
    out = {k: [] for k in ROW_ARROW_SCHEMA.names}
    header = None
    for row_number, cols, values in book.rows(position):
        out["path"].append(path)
        out["sheet_name"].append(book.sheets[position - 1][0])
        out["sheet_position"].append(position)
        out["row_number"].append(row_number)
        out["cells"].append(list(zip(cols, values)))
        out["header"].append(header)
        if position == 1 and row_number == 1:
            header = out["cells"][-1]
        if len(out["path"]) >= batch_rows:
            yield pa.RecordBatch.from_pydict(out, schema=ROW_ARROW_SCHEMA)
            out = {k: [] for k in out}
    if out["path"]:
        yield pa.RecordBatch.from_pydict(out, schema=ROW_ARROW_SCHEMA)


def decode_batches(all_sheets: bool):
    """A ``mapInArrow`` function: (path, content) batches -> sheet-row batches."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, contents = batch.column("path"), batch.column("content")
            # One workbook in Python memory at a time; Spark already bounds the bytes
            # of each incoming Arrow batch (spark.sql.execution.arrow.maxBytesPerBatch).
            for i in range(batch.num_rows):
                book = Workbook(contents[i].as_py())
                last = len(book.sheets) if all_sheets else min(1, len(book.sheets))
                for position in range(1, last + 1):
                    yield from sheet_batches(book, paths[i].as_py(), position)

    return decode
