"""Hadoop FileSystem helpers for directory listings and small metadata files."""

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_MAX_CONCURRENT_READS = 16


class Folder:
    """A path on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path()).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path())

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._hadoop_path()):
            raise OSError(f"cannot create {self.path}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `*/*.json`."""
        matches = self._file_system.globStatus(self._hadoop_path(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this path within its file system. Fails if the target already exists."""
        destination = target._hadoop_path()
        if self._file_system.exists(destination):
            raise FileExistsError(target.path)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._hadoop_path(), destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        (self / temp_name).move_to(self / name)

    @cached_property
    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_path(self, name: str = ""):
        return getattr(self.spark._jvm, _PATH_CLASS)(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory. Cleanup never deletes anything outside it."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path(), True)

    def remove_inside(self, path: str) -> None:
        """Delete a path under this directory. Raises `ValueError` for any other path."""
        relative_path = path.removeprefix(f"{self.path}/")
        if relative_path == path or ".." in relative_path.split("/"):
            raise ValueError(f"{path} is not inside {self.path}")
        self._file_system.delete(self._hadoop_path(relative_path), True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application's process exits."""
        self._file_system.deleteOnExit(self._hadoop_path())


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def read_first_bytes(
    spark: SparkSession, paths: Iterable[str], num_bytes: int
) -> list[bytes]:
    """Read the first `num_bytes` bytes of each file, after decompression."""
    conf = spark._jsc.hadoopConfiguration()
    codecs = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(conf)

    def read_prefix(path) -> bytes:
        codec = codecs.getCodec(path)
        raw_stream = path.getFileSystem(conf).open(path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    return _map_files(spark, paths, read_prefix)


def read_parquet_schemas(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return each file's physical Parquet schema as a string, empty if it has no columns."""
    conf = spark._jsc.hadoopConfiguration()
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    converter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )

    def read_schema(path) -> str:
        footer = reader.readFooter(conf, path, converter.SKIP_ROW_GROUPS)
        return footer.getFileMetaData().getSchema().getFields().toString().strip("[]")

    return _map_files(spark, paths, read_schema)


def _map_files(spark: SparkSession, paths: Iterable[str], read_file: Callable) -> list:
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return list(pool.map(lambda path: read_file(hadoop_path(path)), paths))
