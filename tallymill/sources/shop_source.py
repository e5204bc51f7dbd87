"""The ``shop_folders`` data source, which exposes the files in ``DATA<number>`` folders as a table.

Filters on ``dataset`` and ``file_name`` are pushed down, so a plain ``where`` avoids listing other
shops' folders and opening other files. Planning only lists shop names; the folders' contents are
listed by the tasks, with many small shops per task.
"""

from __future__ import annotations

import math
import operator
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds

from tallymill.sources.files import StoredFile, resolve_filesystem
from tallymill.sources.filesystem import qualify_path

_SHOP = re.compile("DATA[0-9]+")
_SHOPS_PER_TASK = 256
_BATCH_BYTES = 8 << 20

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.EqualNullSafe: operator.eq,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, choices: value in choices,
}
_COLUMNS = {
    "dataset": pa.string(),
    "file_name": pa.string(),
    "file_path": pa.string(),
    "size_bytes": pa.int64(),
    "content": pa.binary(),
}


class _Reader(ds.DataSourceReader):
    def __init__(self, root: str, content_bytes: int, min_tasks: int):
        self.root = root
        self.content_bytes = content_bytes
        self.min_tasks = min_tasks
        # Pushed filters as (column, comparison, value, expected result).
        self.conditions: list[tuple[str, Callable, object, bool]] = []
        self.named_shops: Sequence[str] | None = None

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Record the filters that only need file metadata. Spark still applies every filter."""
        for predicate in filters:
            inner = predicate.child if isinstance(predicate, ds.Not) else predicate
            compare = _COMPARISONS.get(type(inner))
            if compare and inner.attribute != ("content",):
                self.conditions.append(
                    (*inner.attribute, compare, inner.value, inner is predicate)
                )
            if isinstance(predicate, ds.EqualTo | ds.In) and predicate.attribute == (
                "dataset",
            ):
                self.named_shops = (
                    predicate.value
                    if isinstance(predicate, ds.In)
                    else [predicate.value]
                )
        return filters

    def _wants(self, **metadata: object) -> bool:
        return all(
            compare(metadata[column], value) == expected
            for column, compare, value, expected in self.conditions
            if column in metadata
        )

    def partitions(self) -> list[ds.InputPartition]:
        names = self.named_shops
        if names is None:
            filesystem, base_path = resolve_filesystem(self.root)
            names = (
                entry.base_name
                for entry in filesystem.get_file_info(fs.FileSelector(base_path))
            )
        shops = sorted(
            {n for n in names if _SHOP.fullmatch(n or "") and self._wants(dataset=n)}
        )
        num_tasks = max(
            1, min(len(shops), self.min_tasks), math.ceil(len(shops) / _SHOPS_PER_TASK)
        )
        return [
            ds.InputPartition(shops[index::num_tasks]) for index in range(num_tasks)
        ]

    def _files(self, shops: Sequence[str]) -> Iterator[dict]:
        filesystem, base_path = resolve_filesystem(self.root)
        for shop in shops:
            folder = posixpath.join(base_path, shop)
            if filesystem.get_file_info(folder).type != fs.FileType.Directory:
                continue
            for entry in filesystem.get_file_info(
                fs.FileSelector(folder, recursive=True)
            ):
                name = entry.path[len(folder) + 1 :]
                row = dict(zip(_COLUMNS, (shop, name, f"{shop}/{name}", entry.size)))
                if entry.is_file and self._wants(**row):
                    if entry.size <= self.content_bytes:
                        with StoredFile(filesystem, entry.path) as file:
                            row["content"] = file.read(entry.size)
                    yield row

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(_COLUMNS)
        buffer = []
        buffered_bytes = 0
        for row in self._files(partition.value):
            buffer.append(row)
            buffered_bytes += len(row.get("content", b"")) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


class ShopFolders(ds.DataSource):
    """Shop file data source. Takes the options of :func:`scan_shop_files` plus ``min_tasks``."""

    @classmethod
    def name(cls) -> str:
        return "shop_folders"

    def schema(self) -> str:
        return "dataset string, file_name string, file_path string, size_bytes long, content binary"

    def reader(self, schema) -> _Reader:
        int_options = (
            int(self.options[name]) for name in ("content_bytes", "min_tasks")
        )
        return _Reader(self.options["path"], *int_options)


def scan_shop_files(
    spark: SparkSession, folder: str, content_bytes: int = 1 << 30
) -> DataFrame:
    """Return one row per shop file in ``folder``, with its relative path and size.

    Files larger than ``content_bytes`` are not opened and have null ``content``. Spark keeps one
    reader per loaded DataFrame, so a query that scans with two different filters needs two calls.
    """
    root = qualify_path(spark, folder)
    filesystem, base_path = resolve_filesystem(root)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise NotADirectoryError(f"{folder} is not a folder")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ShopFolders)
    reader = spark.read.format(ShopFolders.name())
    reader.options(
        content_bytes=content_bytes, min_tasks=spark.sparkContext.defaultParallelism
    )
    # With no filter to push down, Spark would reuse the reader from the DataFrame's previous query.
    return reader.load(root).filter("startswith(dataset, 'DATA')")
