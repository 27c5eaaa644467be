"""JSON Lines storage in `YYYY/MM/DD` partitions, used for the raw archive and landing zones."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake import schema
from spendlake.session import run_concurrently
from spendlake.sources.days import distinct_log_dates, logged_on
from spendlake.sources.files import (
    Folder,
    TemporaryFolder,
    read_first_bytes,
    literal_path,
)
from spendlake.sources.journal import Journal
from spendlake.sources.tables import STRICT_READ_OPTIONS, empty_table

DAY_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"

_BYTE_ORDER_MARK = "\ufeff"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_STAGED_FILE_PATTERN = re.compile(
    r"source=([^/]+)/start=(\d+)/part-(\d+)-[-0-9a-f]+\.c(\d+)\."
)


def log_date_from_path(path: Column | str) -> Column:
    """Extract the log date from the `YYYY/MM/DD` directories in a file path."""
    date_path = F.substring(F.substring_index(path, "/", -4), 1, 10)
    return F.translate(date_path, "/", "-").cast("date")


def day_partition_path(day: date) -> str:
    """Return a day's partition path, relative to the archive root."""
    return day.isoformat().replace("-", "/")


def day_of_folders(name: str) -> date:
    """Parse the date from the `YYYY/MM/DD` prefix of a relative path."""
    return date.fromisoformat(name[:10].replace("/", "-"))


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Renumber `line_id` from 1 across each day's files, in file name order.

    Expects materialized output of `RawArchive.read`, whose ids depend on how Spark split the input.
    Rows from `read_files` are numbered per file, and rows from a table keep their ids.
    """
    if "split" not in df.columns:
        return df
    split_window = Window.partitionBy("split.counted_in").orderBy("split")
    preceding_lines = F.sum("lines").over(split_window) - F.col("lines")
    offsets_df = (
        df.groupBy("split")
        .agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
        .withColumn("lines", F.col("last") - F.col("first") + 1)
        .select("split", (preceding_lines + 1 - F.col("first")).alias("shift"))
    )
    numbered_df = df.join(offsets_df, "split").withColumn(
        "line_id", F.col("line_id") + F.col("shift")
    )
    return numbered_df.drop("split", "shift")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _staged_file_sort_key(drafted: str) -> tuple[str, int, int, int]:
    """Return a staged file's sort key: source file, split offset, task id and file counter."""
    source_file, split_offset, task_id, file_counter = _STAGED_FILE_PATTERN.match(
        drafted
    ).groups()
    return unquote(source_file), int(split_offset), int(task_id), int(file_counter)


class RawArchive:
    """Stores lines exactly as fetched. A line's date comes only from its partition path.

    With `compress`, partitions are written as gzip. Reads always handle both plain and gzip files.
    """

    def __init__(self, spark: SparkSession, path: str, *, compress: bool = False):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.compress = compress

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return list(map(day_of_folders, self.folder.glob(DAY_GLOB)))

    def compressed_days(self) -> set[date]:
        """Return the dates of partitions that contain a gzip file."""
        return set(map(day_of_folders, self.folder.glob(f"{DAY_GLOB}/*.gz")))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `log_date` and `line_text` for the given days, or all days by default.

        `line_id` increases within each `split` of a file; see `with_line_numbers`.
        """
        selected = self.days() if days is None else sorted(set(days) & set(self.days()))
        return self._lines(
            [(self.folder / day_partition_path(day)).path for day in selected],
            per_file=False,
        )

    def read_files(self, paths: list[str]) -> DataFrame:
        """Read individual archive files, returning the same columns as `read`."""
        return self._lines(paths, per_file=True)

    def checksums(self) -> DataFrame:
        """Compute each day's `line_count`, `byte_count` (excluding newlines) and CRC-32 sum."""
        return (
            self.read()
            .groupBy("log_date")
            .agg(
                F.count("*").alias("line_count"),
                F.sum(F.octet_length("line_text")).alias("byte_count"),
                F.sum(F.crc32(F.col("line_text").cast("binary"))).alias("checksum"),
            )
        )

    def stream_arrivals(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the `path` and `log_date` of each arriving file without reading its contents."""
        schema_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.spark.readStream.format("binaryFile").schema(schema_ddl)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files_df = reader.load((self.folder / DAY_GLOB).path)
        return files_df.select("path", log_date_from_path("path").alias("log_date"))

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        *,
        in_order: bool = False,
    ) -> None:
        """Overwrite the partitions for `days` with `df`. Defaults to the dates present in `df`.

        Each day must have at least one line.
        Read in name order, a day's files hold its lines in `line_id` order. This requires a full
        shuffle unless the input partitions are already `in_order`, as those from `read` are.
        """
        days = distinct_log_dates(df) if days is None else sorted(days)
        if not days:
            return
        filtered_df = df.filter(logged_on(days))
        sort = filtered_df.sortWithinPartitions if in_order else filtered_df.orderBy
        sorted_df = sort("log_date", "line_id").select("line_text", "log_date")
        with self._table_over(days) as table:
            sorted_df.write.insertInto(table, overwrite=True)

    def empty_days(self, days: Iterable[date]) -> None:
        """Truncate the partitions for `days`, leaving one empty file in each."""
        empty_df = empty_table(self.spark, schema.LOG_LINES).select("line_text")
        for day in days:
            empty_df.write.mode("overwrite").text(
                (self.folder / day_partition_path(day)).path
            )

    def write_draft(
        self, df: DataFrame, staging: Folder, *, compress: bool, in_order: bool = False
    ) -> None:
        """Append lines from `read` to `staging` in their final format, ready for `publish_draft`.

        Set `in_order` to skip the shuffle if the lines are still in their input partitions.
        """
        output_df = df.select(
            "log_date",
            F.substring_index("split.file", "/", -1).alias("source"),
            "split.start",
            "line_id",
            "line_text",
        )
        partition_cols = ["log_date", "source", "start"]
        sort = output_df.sortWithinPartitions if in_order else output_df.orderBy
        writer = (
            sort(*partition_cols, "line_id")
            .drop("line_id")
            .write.partitionBy(*partition_cols)
        )
        writer.options(**(_GZIP_OPTIONS if compress else {})).mode("append").text(
            staging.path
        )

    def publish_draft(self, staging: Folder, days: Iterable[date]) -> None:
        """Replace the partitions for `days` with the staged files. After a crash, call it again."""
        if not staging.exists():
            raise FileNotFoundError(staging.path)
        run_concurrently(
            self.spark, [partial(self._swap_in, staging, day) for day in days]
        )

    def _swap_in(self, staging: Folder, day: date) -> None:
        source = staging / f"log_date={day}"
        target = self.folder / day_partition_path(day)
        journal = Journal(source / "_journal")
        # A moved file exists only in the target partition, so a retry must not truncate it again.
        if "files" not in journal.read():
            files = sorted(
                source.glob("source=*/start=*/part-*"), key=_staged_file_sort_key
            )
            self.empty_days([day])
            journal.update({"files": files})
        for index, name in enumerate(journal.read()["files"]):
            if (source / name).exists():
                suffix = name.rpartition("/")[2].split("-", 2)[2]
                (source / name).move_to(target / f"part-{index:08d}-{suffix}")

    @contextmanager
    def _table_over(self, days: list[date]) -> Iterator[str]:
        """Yield a temporary external table whose partitions point to the directories for `days`.

        Spark names partition directories `column=value` by default; custom locations let a single
        job write any number of days in the `YYYY/MM/DD` layout. The table has a separate root
        directory, so writes cannot affect other days.
        """
        table = f"spendlake_raw_{uuid.uuid4().hex}"
        root = self.folder.qualified()
        partitions = " ".join(
            f"PARTITION (log_date = '{day}') LOCATION {_sql_string_literal(f'{root}/{day_partition_path(day)}')}"
            for day in days
        )
        options = {"partitionOverwriteMode": "dynamic"} | (
            _GZIP_OPTIONS if self.compress else {}
        )
        options_sql = ", ".join(
            f"'{name}' '{value}'" for name, value in options.items()
        )
        with TemporaryFolder(self.folder, "staging") as staging:
            self.spark.sql(
                f"CREATE TABLE {table} (line_text STRING, log_date DATE) USING text "
                f"OPTIONS ({options_sql}) PARTITIONED BY (log_date) "
                f"LOCATION {_sql_string_literal(staging.qualified())}"
            )
            try:
                self.spark.sql(f"ALTER TABLE {table} ADD {partitions}")
                yield table
            finally:
                self.spark.sql(f"DROP TABLE {table}")

    def _lines(self, paths: list[str], per_file: bool) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema.LOG_LINES).drop("run_id")
        raw_df = self.spark.read.options(**STRICT_READ_OPTIONS).text(
            list(map(literal_path, paths))
        )
        rel_path = F.substring_index("_metadata.file_path", "/", -4)
        split = F.struct(
            (rel_path if per_file else F.substring_index(rel_path, "/", 3)).alias(
                "counted_in"
            ),
            rel_path.alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
        )
        lines_df = raw_df.select(
            F.monotonically_increasing_id().alias("line_id"),
            log_date_from_path(rel_path).alias("log_date"),
            F.col("value").alias("line_text"),
            split.alias("split"),
        )
        return self._with_byte_order_marks(lines_df, raw_df.inputFiles())

    def _with_byte_order_marks(self, df: DataFrame, file_uris: list[str]) -> DataFrame:
        """Restore the byte order mark (BOM) that Spark's reader strips from the start of a file."""
        bom = _BYTE_ORDER_MARK.encode()
        prefixes = read_first_bytes(self.spark, map(unquote, file_uris), len(bom))
        rel_paths = ("/".join(uri.split("/")[-4:]) for uri in file_uris)
        bom_files = [
            rel_path for rel_path, prefix in zip(rel_paths, prefixes) if prefix == bom
        ]
        if not bom_files:
            return df
        first_splits_df = df.filter(
            F.col("split.file").isin(bom_files) & (F.col("split.start") == 0)
        )
        first_lines_df = first_splits_df.groupBy("split").agg(
            F.min("line_id").alias("first")
        )
        # The array holds only one id per file with a BOM.
        first_line_ids = first_lines_df.agg(F.collect_list("first")).scalar()
        is_first_line = F.array_contains(first_line_ids, F.col("line_id"))
        text_with_bom = F.when(
            is_first_line, F.concat(F.lit(_BYTE_ORDER_MARK), "line_text")
        )
        return df.withColumn("line_text", text_with_bom.otherwise(F.col("line_text")))
