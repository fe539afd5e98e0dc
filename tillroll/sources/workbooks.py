"""Reading spreadsheet workbooks (.xlsx) on the executors.

A workbook is a zip of XML parts, so the standard library reads it inside a task and the driver never sees
contents. Sheets are read as a stream: a task holds one workbook's packed bytes, its shared texts and a few
thousand rows. The first row of the first sheet names the columns, in any order; every later row with a filled cell
becomes one row with its cells as text, the workbook's path and the row's position in the sheet.

Spreadsheet programs differ in what they write. Positions of rows and cells may be left out and are then counted.
Text stands in a shared table, in the cell, or as the result of a formula, perhaps in pieces of different format.
Invoice times are day numbers counted from 1900 or 1904, or text. Error cells such as ``#N/A`` are NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schemas import HEADER_TO_COLUMN

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_WHOLE = re.compile(r"-?\d+")
_LETTERS = re.compile(r"[A-Z]+")

HEADERS = list(HEADER_TO_COLUMN)
BATCH_ROWS = 5_000

WORKBOOK_ROWS_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("sheet_row", LongType()),
        *[StructField(header, StringType()) for header in HEADERS],
    ]
)


def column_index(letters: str) -> int:
    """0-based column number of a column name such as 'A' or 'AB'."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(value: str) -> str:
    """A number cell as it reads: '2.5499999999999998' is 2.55 and '1E-3' is 0.001."""
    return value if _WHOLE.fullmatch(value) else format(Decimal(repr(float(value))), "f")


def day_number_to_text(value: str, from_1904: bool) -> str:
    """A day number as 'yyyy-MM-dd HH:mm:ss', rounded to the second."""
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
    return (start + dt.timedelta(seconds=round(float(value) * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def _text(element: ElementTree.Element) -> str:
    """The text of an element in pieces, without the reading aids that may stand beside them."""
    own = [element.find(f"{_MAIN}t"), *element.iterfind(f"{_MAIN}r/{_MAIN}t")]
    return "".join(t.text or "" for t in own if t is not None)


class Workbook:
    """The first sheet of a workbook, row by row."""

    def __init__(self, content: bytes) -> None:
        self._parts = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(self._parts.read("xl/workbook.xml"))
        properties = book.find(f"{_MAIN}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        links = ElementTree.fromstring(self._parts.read("xl/_rels/workbook.xml.rels"))
        targets = {link.get("Id"): link.get("Target").removeprefix("/xl/") for link in links}
        self._sheet = "xl/" + targets[book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(f"{_LINK}id")]
        self._shared: list[str] = []
        if "xl/sharedStrings.xml" in self._parts.namelist():
            self._shared = [_text(item) for item in self._elements("xl/sharedStrings.xml", "sst", "si")]

    def _elements(self, part: str, parent: str, child: str) -> Iterator[ElementTree.Element]:
        """Each child of an XML part in turn; those passed are let go."""
        with self._parts.open(part) as stream:
            within = None
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                if event == "start" and element.tag == _MAIN + parent:
                    within = element
                elif event == "end" and element.tag == _MAIN + child:
                    yield element
                    within.clear()

    def _cell(self, cell: ElementTree.Element) -> tuple[str | None, bool]:
        """A cell's text, and whether it is a number."""
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return (None if inline is None else _text(inline)), False
        value = cell.findtext(f"{_MAIN}v")
        if value is None or kind == "e" or (kind == "n" and not value):
            return None, False
        if kind == "s":
            return self._shared[int(value)], False
        if kind == "b":
            return ("TRUE" if value == "1" else "FALSE"), False
        return value, kind == "n"

    def rows(self) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
        """Each row's position from 1 and its cells by column."""
        position = 0
        for row in self._elements(self._sheet, "sheetData", "row"):
            position = int(row.get("r", position + 1))
            column, cells = -1, {}
            for cell in row.iterfind(f"{_MAIN}c"):
                name = cell.get("r")
                column = column_index(_LETTERS.match(name)[0]) if name else column + 1
                cells[column] = self._cell(cell)
            yield position, cells


def workbook_lines(content: bytes) -> Iterator[tuple]:
    """Position and the eight cells of every row below the headers that has a filled cell."""
    book = Workbook(content)
    rows = book.rows()
    _, first = next(rows, (0, {}))
    columns = {(text or "").strip(): column for column, (text, _) in first.items()}
    places = [columns.get(header, -1) for header in HEADERS]
    for position, cells in rows:
        values = []
        for header, place in zip(HEADERS, places):
            text, is_number = cells.get(place, (None, False))
            if is_number:
                text = day_number_to_text(text, book.from_1904) if header == "InvoiceDate" else number_text(text)
            values.append(text)
        if any(v is not None for v in values):
            yield position, *values


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), *[pa.string()] * len(HEADERS)]
    names = WORKBOOK_ROWS_SCHEMA.names

    def batch(lines: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*lines), kinds)], names)

    for files in batches:
        for path, content in zip(files.column("source_file"), files.column("content")):
            waiting = []
            for line in workbook_lines(content.as_py()):
                waiting.append((path.as_py(), *line))
                if len(waiting) == BATCH_ROWS:
                    yield batch(waiting)
                    waiting = []
            if waiting:
                yield batch(waiting)


def read_workbooks(files: DataFrame) -> DataFrame:
    """The rows of all workbooks in a table of ``source_file`` and ``content``, the bytes of the file.

    A workbook is read by one task, as a zip can't be split; files are dealt out by path, so that large ones
    stored side by side don't meet in a task. A file that is no workbook fails the read.
    """
    dealt = files.select("source_file", "content").repartition("source_file")
    return dealt.mapInArrow(_decode, WORKBOOK_ROWS_SCHEMA)


def workbook_folder(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The workbooks under ``folder`` as a table for :func:`read_workbooks`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return files.load(folder).select(F.col("path").alias("source_file"), "content")
