"""Tests for legacy imports, warehouse loads, message deduplication and user erasure."""

import gzip
from collections import defaultdict
from datetime import datetime
from hashlib import sha512
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from spendlake.jobs import ingest
from spendlake.jobs.imports import import_legacy_store
from spendlake.jobs.message_store import MessageStore, StorageSavings
from spendlake.jobs.warehouse import DIMENSIONS, ReferentialIntegrityError, Warehouse
from spendlake.plans import upkeep
from spendlake.sources import tables
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
    values,
)
from tests.rows import DAY, day, frame, history, line, lines, records, requests


def write_legacy_file(root, log_date, **columns):
    partition_dir = root / f"{log_date:%Y/%m/%d}"
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), partition_dir / "requests.parquet")


def users(spark, *names):
    return frame(spark, "user_name string", [(name,) for name in names])


def test_import_handles_mixed_timestamp_units_and_files_without_columns(lake, tmp_path):
    start_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    timestamp_types = [
        pa.timestamp("ns"),
        pa.timestamp("us"),
        pa.timestamp("us", "UTC"),
    ]
    for offset, timestamp_type in enumerate(timestamp_types):
        timestamps = {"date": [datetime(2025, 3, 9)], "start_time": [start_time]}
        arrays = {
            name: pa.array(value, timestamp_type) for name, value in timestamps.items()
        }
        write_legacy_file(
            tmp_path / "old", day(offset), user=["ada "], turns=[4], **arrays
        )
    write_legacy_file(tmp_path / "old", day(3))

    columns = "request_date", "start_time", "user_name", "user_message_count", "model"
    for _ in range(2):
        report = import_legacy_store(lake, str(tmp_path / "old"))
        assert report == {day(0): 1, day(1): 1, day(2): 1, day(3): 0}
        assert (
            collect_sorted_tuples(lake.requests(), *columns)
            == [(day(-1), start_time, "ada ", 4, None)] * 3
        )


def test_import_warns_on_no_partitions_and_fails_on_corrupt_file(
    lake, tmp_path, caplog
):
    assert import_legacy_store(lake, str(tmp_path / "old")) == {}
    assert "No day" in caplog.text
    write_legacy_file(tmp_path / "old", DAY, user=["ada"])
    # Deliberately corrupted for the test.
    (tmp_path / "old/2025/03/10/broken.parquet").write_text("not Parquet at all")
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        import_legacy_store(lake, str(tmp_path / "old"))
    assert lake.clean.days() == []


def test_legacy_lake_layout_logs_warning(lake, caplog):
    write_legacy_file(Path(lake.clean.folder.path), DAY, user=["ada"])
    assert lake.requests().isEmpty() and "import it first" in caplog.text


def test_star_schema_accounts_for_every_request_in_every_dimension(spark, any_dir):
    facts_by_member = defaultdict(list)
    for load_id, table in enumerate(["early_interactions", "interactions"], 1):
        for row in read_table_rows(any_dir, table):
            for name, column in DIMENSIONS.items():
                fact = load_id, row["total_tokens"], row["cost_usd"] or 0.0
                facts_by_member[name, row[column]].append(fact)
    expected = []
    for member, facts in facts_by_member.items():
        load_ids, tokens, costs = zip(*facts)
        expected.append((*member, min(load_ids), len(facts), sum(tokens), sum(costs)))

    actual = collect_sorted_tuples(upkeep.load_star_schema(spark, any_dir))
    assert_same_rows(
        [(name, member, *rest) for name, member, _, *rest in actual], expected
    )
    assert len({(name, key) for name, _, key, *_ in actual if key}) == len(expected)


def test_failed_load_preserves_surrogate_keys_and_can_be_retried(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.load(1, requests(spark, {"user_name": "zoe"}))
    initial_members = collect_sorted_tuples(warehouse.dimensions["user"].read())
    with pytest.raises(ReferentialIntegrityError):
        warehouse.load(2, requests(spark, {}, {"model": None}))
    retry_df = requests(spark, {}, {"user_name": "zoe"})
    assert [warehouse.load(2, retry_df) for _ in range(2)] == [True, False]
    assert (warehouse.applied_loads(), warehouse.facts.read().count()) == ([1, 2], 3)
    assert (
        collect_sorted_tuples(warehouse.dimensions["user"].read())[1:]
        == initial_members
    )


def test_message_store_round_trips_records_and_message_lists(spark, any_dir, tmp_path):
    source_df = tables.records(spark, any_dir)
    store = MessageStore(spark, str(tmp_path / "store"))
    store.write(source_df)
    source_records = collect_dicts(source_df.orderBy("record_id"))
    # Compare reprs so that NaN values compare equal.
    assert repr(collect_dicts(store.records().orderBy("record_id"))) == repr(
        source_records
    )

    occurrences_by_message = defaultdict(list)
    for record in source_records:
        body = record["proxy_server_request"] or {}
        for index, message in enumerate(body.get("messages") or []):
            occurrences_by_message[message and tuple(message.values())].append(
                (record["record_id"], index + 1)
            )
    messages_df = upkeep.store_messages_once(spark, any_dir)
    assert_same_rows(
        collect_sorted_tuples(messages_df.drop("message_key")),
        [
            (
                *occurrence,
                *(message or (None, None)),
                len(occurrences) if message else 0,
            )
            for message, occurrences in occurrences_by_message.items()
            for occurrence in occurrences
        ],
    )
    assert len(set(values(messages_df, "message_key"))) == len(occurrences_by_message)


def test_storage_savings_count_duplicate_messages(spark, tmp_path):
    # The chat turns are synthetic.
    conversation_df = records(spark, history("größe"), history("größe", "and?"))
    assert MessageStore(spark, str(tmp_path)).write(conversation_df) == StorageSavings(
        4, 3, 20, 13
    )


def write_archive_files(lake, log_date, line_counts, compress=False):
    """Write a day's raw files, assigning every third line to eve. Return the rest in order."""
    partition_dir = Path(lake.path(f"raw/{log_date:%Y/%m/%d}"))
    retained_lines = []
    partition_dir.mkdir(parents=True)
    for file_index, line_count in enumerate(line_counts):
        # The lines are synthetic and use hashes as notes so that they compress poorly.
        notes = (
            sha512(f"{log_date} {file_index} {n}".encode()).hexdigest()
            for n in range(line_count)
        )
        texts = [
            line(user="ada" if n % 3 else "eve", note=note)
            for n, note in enumerate(notes)
        ]
        texts[1] = f"\ufeff{texts[1]}"
        name = f"log {file_index:02d}=%.jsonl"
        content = "\n".join(texts).encode()
        if compress:
            name = f"{name}.gz"
            content = gzip.compress(content)
        (partition_dir / name).write_bytes(content)
        retained_lines += [text for n, text in enumerate(texts) if n % 3]
    return retained_lines


def archived(lake, log_date, decode=bytes):
    files = sorted(Path(lake.path(f"raw/{log_date:%Y/%m/%d}")).glob("[!._]*"))
    return b"".join(decode(file.read_bytes()) for file in files).decode().splitlines()
