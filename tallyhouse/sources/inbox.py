"""A landing directory for complete files delivered by upstream systems."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import BINARY_FILES_SCHEMA
from tallyhouse.scratch import materialize
from tallyhouse.session import register_module_by_value, create_small_dataframe

register_module_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_HIDDEN_PREFIXES = ("_", ".")
_UNSAFE_PATH_CHARS = re.compile(r"[\x00-\x1f%+/:\\*?\[\]{}]")
_MAX_FILE_NAME_LENGTH = 255


@dataclass(frozen=True)
class Inbox:
    """A source for files directly under ``path``, ignoring in-progress uploads (``_name``, ``.name``).

    Set ``escaped_names`` to decode the percent-encoded names that :func:`unpack_archive` writes.
    """

    path: str
    escaped_names: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per file, with ``file_name``, ``modified``, ``length`` and ``content``.

        A file is opened only if its content is selected and it passes any filter on ``modified``.
        """
        return self._named(self._scan(spark)).unionByName(self.empty_files(spark))

    def read_lines(self, files: DataFrame) -> DataFrame | None:
        """Return one row per ``line`` of the given files, reading each file's blocks in parallel.

        Line order is given by ``block``, then ``place``; ``length`` is the file size. Files smaller
        or older than all of ``files`` are pruned from the scan. Return None if ``files`` is empty.
        """
        min_size, min_modified_micros = files.agg(
            F.min("length"), F.min(F.unix_micros("modified"))
        ).first()
        if min_size is None:
            return None
        metadata = F.col("_metadata")
        name = F.url_decode(F.replace(metadata["file_name"], F.lit("+"), F.lit("%2B")))
        text_df = files.sparkSession.read.text(self.path, lineSep="\n").filter(
            (metadata["file_size"] >= min_size)
            & (
                metadata["file_modification_time"]
                >= F.timestamp_micros(F.lit(min_modified_micros))
            )
        )
        lines = text_df.select(
            self._given_name(name),
            metadata["file_size"].alias("length"),
            metadata["file_block_start"].alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        return lookup(
            lines, materialize(files.select("file_name")), ["file_name"], "left_semi"
        )

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream the non-empty files, with the same columns as :meth:`read`."""
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # Raise maxFileAge so Spark does not skip files that arrive with an old modification time.
        return self._named(reader.load(self.path, maxFileAge="36500d"))

    def empty_files(self, spark: SparkSession) -> DataFrame:
        """Return the zero-byte files, which Spark's readers skip but which still need validation."""
        names = Folder(spark, self.path).empty_files()
        rows = [(name, b"") for name in names if not name.startswith(_HIDDEN_PREFIXES)]
        files = create_small_dataframe(
            spark, rows, BINARY_FILES_SCHEMA
        ).withColumnRenamed("file_name", "path")
        return self._named(
            files.withColumns(
                {"modificationTime": F.current_timestamp(), "length": F.lit(0)}
            )
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("binaryFile").load(self.path)

    def _named(self, files: DataFrame) -> DataFrame:
        name = self._given_name(F.substring_index("path", "/", -1))
        return files.select(
            name, F.col("modificationTime").alias("modified"), "length", "content"
        )

    def _given_name(self, stored_name: Column) -> Column:
        return (F.url_decode(stored_name) if self.escaped_names else stored_name).alias(
            "file_name"
        )


def unpack_archive(files: DataFrame, path: str) -> Inbox:
    """Write each (``file_name``, ``content``) row to a file, directly from the executors."""
    folder = Folder(files.sparkSession, path)
    folder.create()
    uri = quote(folder.path, safe="/:@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                _write_file_if_absent(
                    fs, root, _escape_file_name(name.as_py()), content.as_buffer()
                )
            yield batch.select(["file_name"])

    contents = files.select("file_name", F.col("content").cast("binary"))
    written_files = contents.hint("rebalance", "file_name").mapInArrow(
        write_files, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
    return Inbox(folder.path, escaped_names=True)


def _write_file_if_absent(
    fs: FileSystem, folder: str, name: str, content: pa.Buffer
) -> None:
    """Write a file atomically, without overwriting an existing one.

    Skip an identical file so that task retries are idempotent. Raise if the content differs.
    """
    target_path = f"{folder}/{name}"
    if fs.get_file_info(target_path).is_file:
        with fs.open_input_file(target_path) as existing_file:
            if existing_file.read_buffer() != content:
                raise FileExistsError(target_path)
        return
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)


def _escape_file_name(name: str) -> str:
    """Percent-encode a file name so it cannot cause path traversal or be treated as hidden."""
    escaped = quote(name, safe="")
    # ASCII names work in any locale, but percent-encoding triples the size of non-ASCII characters.
    if len(escaped) > _MAX_FILE_NAME_LENGTH - 2:
        escaped = _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
    return (
        f"%{ord(name[0]):02X}{escaped[1:]}"
        if name.startswith(_HIDDEN_PREFIXES)
        else escaped
    )
