"""Recursive file listing and file I/O on the executors.

Spark's ``binaryFile`` source silently skips empty files and names that start with an underscore,
and both matter for a fingerprint. This source lists one directory level per job and reads
through PyArrow, which supports shared mounts, S3, GCS, Azure and HDFS.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.columns import with_sql_columns
from tallymill.operators.joins import union_all
from tallymill.scratch import materialize
from tallymill.sources.filesystem import qualify_path

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_TASK_BYTES = 128 << 20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a scheme-qualified path to a PyArrow file system and the path within it."""
    scheme, host, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", folder
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host}{quote(path)}"
    )


class StoredFile(io.RawIOBase):
    """A read-only file wrapper that raises ``RuntimeError`` on storage failures.

    Parsers report corrupt content as ``OSError``. A lost connection must not be mistaken for
    corruption: it has to fail the task so that Spark retries it.
    """

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self._path = path
        self._file = self._guarded(filesystem.open_input_file, path)

    def _guarded(self, operation: Callable, argument: object):
        try:
            return operation(argument)
        except OSError as error:
            raise RuntimeError(f"could not read {self._path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        return self._guarded(self._file.readinto, buffer)


def _list_level(folders: DataFrame, root: str) -> DataFrame:
    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base_path, folder))
            )
            entries = [
                entry
                for entry in entries
                if entry.is_file or entry.type == fs.FileType.Directory
            ]
            paths = [posixpath.join(folder, entry.base_name) for entry in entries]
            yield pa.record_batch(
                {
                    "file_path": pa.array(paths, pa.string()),
                    "is_folder": pa.array(
                        [not entry.is_file for entry in entries], pa.bool_()
                    ),
                    "size_bytes": pa.array(
                        [entry.size for entry in entries], pa.int64()
                    ),
                    "modified_at": pa.array(
                        [entry.mtime for entry in entries], pa.timestamp("us")
                    ),
                }
            )

    return materialize(
        folders.select("file_path").mapInArrow(list_children, _ENTRY_SCHEMA)
    )


def list_files(spark: SparkSession, folder: str, subpath: str = "") -> DataFrame:
    """Recursively list the files in ``folder`` with their size and modification time.

    ``subpath`` limits the listing to one subfolder. ``file_path`` is always relative to ``folder``.
    """
    root = qualify_path(spark, folder)
    filesystem, base_path = resolve_filesystem(root)
    if (
        filesystem.get_file_info(posixpath.join(base_path, subpath)).type
        != fs.FileType.Directory
    ):
        raise NotADirectoryError(f"{posixpath.join(folder, subpath)} is not a folder")
    levels = [_list_level(spark.sql("SELECT ? AS file_path", [subpath]), root)]
    while num_subfolders := (subfolders := levels[-1].where("is_folder")).count():
        num_partitions = min(num_subfolders, spark.sparkContext.defaultParallelism)
        levels.append(
            _list_level(subfolders.repartition(num_partitions, "file_path"), root)
        )
    return union_all(*levels).where("NOT is_folder").drop("is_folder")


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing to balance reads across tasks, regardless of directory layout."""
    num_files, cost_bytes = listing.selectExpr(
        "count(*)", f"sum(size_bytes + {_OPEN_COST_BYTES})"
    ).first()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, max(parallelism, (cost_bytes or 0) // _TASK_BYTES))
    )
    return listing.repartition(num_partitions)


def split_into_blocks(listing: DataFrame, block_bytes: int) -> DataFrame:
    """Split non-empty files into blocks, each with a ``start`` offset and ``size_bytes``.

    The total file size is kept in ``file_bytes``.
    """
    files = listing.withColumnRenamed("size_bytes", "file_bytes")
    blocks = with_sql_columns(
        files, start=f"explode(sequence(0L, file_bytes - 1, {block_bytes}L))"
    )
    return with_sql_columns(
        blocks, size_bytes=f"least({block_bytes}L, file_bytes - start)"
    )


def map_files(
    listing: DataFrame,
    folder: str,
    read_fn: Callable[[io.RawIOBase, dict], Iterable[dict]],
    schema_ddl: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Apply ``read_fn`` to each listed file on the executors, returning one row per record.

    ``read_fn`` receives the open file and its listing row, and yields records matching
    ``schema_ddl``. Output rows have the listing columns followed by the record's. A file may be
    listed once per split. A task buffers at most ``batch_rows`` records at a time.
    """
    root = qualify_path(listing.sparkSession, folder)
    record_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(record_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                with StoredFile(
                    filesystem, posixpath.join(base_path, row["file_path"])
                ) as file:
                    for records in itertools.batched(read_fn(file, row), batch_rows):
                        data_batch = pa.RecordBatch.from_pylist(
                            list(records), arrow_schema
                        )
                        listing_batch = batch.take(
                            pa.repeat(row_index, len(data_batch))
                        )
                        names = listing_batch.column_names + data_batch.column_names
                        yield pa.record_batch(
                            listing_batch.columns + data_batch.columns, names=names
                        )

    return repartition_by_size(listing).mapInArrow(
        read_partition, StructType([*listing.schema, *record_schema])
    )


def with_content(listing: DataFrame, folder: str) -> DataFrame:
    """Add the raw bytes of each listed file as ``content``."""

    def read_content(file: io.RawIOBase, _: dict) -> Iterator[dict]:
        size = file.seek(0, io.SEEK_END)
        file.seek(0)
        yield {"content": file.read(size)}

    return map_files(listing, folder, read_content, "content binary")


def filter_hidden_files(files: DataFrame) -> DataFrame:
    """Filter out files whose names start with a dot."""
    return files.where(~F.substring_index("file_path", "/", -1).startswith("."))


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``content`` to its ``file_path`` in ``folder``.

    Returns the remaining columns; the writes run when that DataFrame is evaluated. Each file is
    written to a temporary path and renamed once complete, so failed or retried tasks are safe.
    """
    root = qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path} would leave the folder")
                parent = posixpath.join(base_path, posixpath.dirname(path))
                temp_path = posixpath.join(parent, f".partial-{uuid.uuid4().hex}")
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_py())
                filesystem.move(temp_path, posixpath.join(base_path, path))
            yield batch.drop_columns("content")

    return files.mapInArrow(write_partition, files.drop("content").schema)
