"""Folders of XLSX files as a format of Spark's reader, with one task for each sheet.

``register(spark)`` once, then ``spark.read.format("workbook").load(folder)`` returns the rows
that :func:`tillroll.sources.workbooks.sheet_rows` does. A task opens its workbook in place and
reads the parts its sheet needs, so the sheets of a large workbook are decoded side by side and
no file passes through Spark as one binary value.

Options: ``sheets`` is ``first`` (default) or ``all``; ``path`` is a folder, searched with its
subfolders, or one file, on any file system that pyarrow knows. For others, such as those only
Spark's own readers can open, use :func:`tillroll.sources.workbooks.ingest_workbooks`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillroll.sources import xlsx

ROW_SCHEMA = "path string, sheet_name string, sheet_position int, row_number int, cells map<int,string>, header map<int,string>"
#: Workbooks whose sheet lists are read at once while planning.
LISTING_THREADS = 32

# Sent to the Python workers by value: executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)


class WorkbookFormat(DataSource):
    """The ``workbook`` format."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return ROW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SheetReader(self.options)


class SheetReader(DataSourceReader):
    """Plans a partition for each sheet and decodes it."""

    def __init__(self, options: dict[str, str]):
        if "path" not in options:
            raise ValueError("the workbook format needs a path")
        self.path, self.sheets = options["path"], options.get("sheets", "first")
        if self.sheets not in ("first", "all"):
            raise ValueError(f"sheets must be 'first' or 'all', not {self.sheets!r}")

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        listed = [found] if found.is_file else files.get_file_info(fs.FileSelector(root, recursive=True))
        # Names that begin so are lock files of open workbooks, or hidden as in Spark's other sources.
        paths = sorted(f.path for f in listed if f.is_file and f.path.endswith(".xlsx") and not f.base_name.startswith(("~$", ".", "_")))

        def count(path: str) -> int:
            with files.open_input_file(path) as file:
                return len(xlsx.Workbook(file).sheets)

        if self.sheets == "first":
            return [InputPartition((path, 1)) for path in paths]
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            return [InputPartition((path, k)) for path, n in zip(paths, pool.map(count, paths), strict=True) for k in range(1, n + 1)]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's single task for a plan without partitions
            return
        path, position = partition.value
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(path) as file:
            book = xlsx.Workbook(file)
            if position <= len(book.sheets):
                yield from xlsx.sheet_batches(book, path, position)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("workbook")`` known to the session."""
    spark.dataSource.register(WorkbookFormat)
