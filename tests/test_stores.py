"""Storage tests covering data integrity, partition overwrites and failure recovery."""

import gzip
import zlib
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendlake.plans.loads import raw_day_archive
from spendlake.sources import scratch
from spendlake.sources.files import Folder
from spendlake.sources.journal import Journal
from spendlake.sources.lake import Lake
from tests.comparing import data_files, read_table_rows, collect_sorted_tuples, values
from tests.rows import DAY, day, frame, lines, requests
from tests.settings import setting
from tests.traffic import traffic

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_requests_for_days(spark, *offsets, **overrides):
    return requests(
        spark, *({"log_date": day(offset)} | overrides for offset in offsets)
    )


def with_failing_column(df, column):
    """Replace `column` with an expression that raises an error during task execution."""
    return scratch.materialize(df).withColumn(
        column, F.raise_error(F.col(column)).cast("string")
    )


def test_date_range_is_inclusive_and_skips_missing_partitions(spark, lake):
    lake.clean.replace_days(make_requests_for_days(spark, 0, 1, 3, 4))
    in_range_df = lake.clean.read(day(1), day(3))
    assert values(in_range_df, "log_date") == [day(1), day(3)]
    assert len(in_range_df.inputFiles()) == 2


def test_empty_read_preserves_schema(spark, lake):
    assert lake.clean.read().dtypes == requests(spark).dtypes
    assert lake.requests().isEmpty()


def test_replace_days_overwrites_or_clears_only_specified_partitions(spark, lake):
    lake.clean.replace_days(make_requests_for_days(spark, 0, 1, 1, 2, request_id="old"))
    untouched_files = {
        name for name in data_files(lake.clean.folder) if str(day(0)) in name
    }
    lake.clean.replace_days(
        make_requests_for_days(spark, 0, 1, request_id="new"), [day(1), day(2)]
    )
    assert collect_sorted_tuples(lake.clean.read(), "log_date", "request_id") == [
        (day(0), "old"),
        (day(1), "new"),
    ]
    assert untouched_files <= data_files(lake.clean.folder)
    assert spark.read.parquet(lake.clean.folder.path).count() == 2


def test_skewed_partition_is_written_by_multiple_tasks_and_small_partition_by_one(
    spark, lake
):
    df = spark.range(600_000, numPartitions=8).select(
        F.col("id").cast("string").alias("request_id"),
        F.when(F.col("id") % 1000 == 0, day(1)).otherwise(day(0)).alias("log_date"),
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"):
        lake.clean.replace_days(df)
    skewed_count, small_count = (
        len(lake.clean.read_days([log_date]).inputFiles())
        for log_date in (day(0), day(1))
    )
    assert skewed_count > 2 and small_count == 1


def test_replace_days_avoids_shuffle_for_large_input_clustered_by_date(spark, lake):
    df = spark.range(600_000, numPartitions=4).select(
        F.col("id").cast("string").alias("request_id"),
        F.date_add(F.lit(DAY), (F.col("id") / 200_000).cast("int")).alias("log_date"),
    )
    with traffic(spark) as metrics:
        lake.clean.replace_days(df)
    counts_df = lake.clean.read().groupBy("log_date").count()
    assert collect_sorted_tuples(counts_df) == [
        (day(offset), 200_000) for offset in range(3)
    ]
    assert metrics["written_rows"] == 600_000 and metrics["shuffled_bytes"] < 10_000


def test_failed_write_preserves_existing_partitions_and_publishes_nothing(spark, lake):
    lake.clean.replace_days(make_requests_for_days(spark, 0, request_id="old"))
    with pytest.raises(SPARK_ERRORS):
        lake.clean.replace_days(
            with_failing_column(make_requests_for_days(spark, 0, 1), "model")
        )
    assert collect_sorted_tuples(lake.clean.read(), "log_date", "request_id") == [
        (day(0), "old")
    ]


def test_empty_overwrite_does_not_restore_dropped_partition(spark, lake):
    lake.clean.replace_days(make_requests_for_days(spark, 0))
    lake.clean.drop_days([DAY])
    assert lake.clean.unused_folders() == [f"{lake.clean.folder.path}/log_date={DAY}"]
    lake.clean.replace_days(requests(spark), [DAY])
    assert lake.clean.read().isEmpty()


def test_corrupt_file_fails_read_even_with_ignore_corrupt_files_enabled(spark, lake):
    lake.clean.replace_days(make_requests_for_days(spark, 0, 1))
    # Deliberately corrupted for the test.
    Path(lake.clean.folder.path, f"log_date={DAY}", "part-broken.parquet").write_text(
        "not Parquet"
    )
    with setting(spark, "spark.sql.files.ignoreCorruptFiles", "true"):
        assert lake.clean.read(day(1), day(1)).count() == 1
        with pytest.raises(SPARK_ERRORS):
            lake.clean.read().collect()


def test_append_batch_is_idempotent_after_partial_failure(spark, lake, monkeypatch):
    original_move_to = Folder.move_to

    def crash_on_second_day(source, target):
        if str(day(1)) in target.path:
            raise ConnectionError
        original_move_to(source, target)

    batch_df = make_requests_for_days(spark, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", crash_on_second_day)
        lake.clean.append_batch(batch_df, "stream", 0)
    for _ in range(2):
        lake.clean.append_batch(batch_df, "stream", 0)
    lake.clean.append_batch(make_requests_for_days(spark, 1), "stream", 1)
    assert values(lake.clean.read(), "log_date") == [day(0), day(1), day(1)]


def test_archive_preserves_line_content_and_order_across_files(spark, lake):
    raw_lines = [
        "",
        " \t",
        "a\u2028b",
        '"quoted", \\ \x00',
        *(f"line {n}" for n in range(50)),
        "",
        "",
    ]
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "10"):
        lake.raw.replace_days(lines(spark, {DAY: raw_lines}).repartition(5))
    files = sorted(Path(lake.path("raw/2025/03/10")).glob("part-*"))
    assert len(files) > 1
    assert (
        b"".join(path.read_bytes() for path in files)
        == "\n".join([*raw_lines, ""]).encode()
    )
    assert collect_sorted_tuples(lake.raw.read(), "log_date", "line_text") == sorted(
        (DAY, text) for text in raw_lines
    )


def test_compressed_archive_preserves_lines(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), compress_raw=True)
    raw_lines = ["\ufeffb", "", "a\u2028", "c"]
    lake.raw.replace_days(lines(spark, {DAY: raw_lines}).repartition(3))
    files = sorted(Path(lake.path("raw/2025/03/10")).glob("part-*"))
    content = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    assert content == "\n".join([*raw_lines, ""]).encode()
    assert values(Lake(spark, str(tmp_path)).raw.read(), "line_text") == sorted(
        raw_lines
    )


def test_publishing_missing_draft_raises_and_preserves_partition(spark, lake):
    lake.raw.replace_days(lines(spark, {DAY: ["a"]}))
    with pytest.raises(FileNotFoundError):
        lake.raw.publish_draft(lake.root / "gone", [DAY])
    assert values(lake.raw.read(), "line_text") == ["a"]


def test_archive_overwrites_individual_partitions_and_leaves_no_catalog_table(
    spark, lake
):
    lake.raw.replace_days(
        lines(spark, {day(0): ["a", "b"], day(1): ["c"], day(2): ["d"]})
    )
    lake.raw.replace_days(lines(spark, {day(0): ["e"]}))
    assert values(lake.raw.read([day(0), day(1), day(9)]), "line_text") == ["c", "e"]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_archive_checksums_match_source_lines(spark, any_dir):
    lines_by_date = {}
    for row in read_table_rows(any_dir, "spend_log_lines"):
        lines_by_date.setdefault(row["log_date"], []).append(row["line_text"].encode())
    assert collect_sorted_tuples(raw_day_archive(spark, any_dir)) == [
        (
            log_date,
            f"raw/{log_date:%Y/%m/%d}",
            len(raw_lines),
            sum(map(len, raw_lines)),
            sum(map(zlib.crc32, raw_lines)),
        )
        for log_date, raw_lines in sorted(lines_by_date.items())
    ]


def test_journal_preserves_other_keys_and_ignores_uncommitted_writes(spark, tmp_path):
    journal, reopened = (Journal(Folder(spark, str(tmp_path))) for _ in range(2))
    journal.update({"a": 1, "b": "é"})
    reopened.update({"a": 2})
    (tmp_path / ".draft-unfinished").write_text("{")
    assert journal.read() == {"a": 2, "b": "é"}


def test_staged_data_is_deleted_on_context_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        folder = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staged_df.count() == 3
    assert not folder.exists()
    assert folder.is_relative_to(urlparse(scratch.shared_folder(spark)).path)


def test_remove_inside_rejects_paths_outside_application_folder(spark, tmp_path):
    app_folder = scratch.application_folder(spark)
    for path in (
        str(tmp_path),
        f"{app_folder.path}/../other",
        f"{app_folder.path}-other",
    ):
        with pytest.raises(ValueError, match="not inside"):
            app_folder.remove_inside(path)


def test_shared_folder_has_no_local_fallback_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_conf = {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    assert (
        scratch.shared_folder(make_fake_session("yarn", checkpoint_conf))
        == "hdfs:///shared"
    )
    assert scratch.shared_folder(make_fake_session("local[2]", {})).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
            scratch.shared_folder(make_fake_session(master, {}))
