"""End-to-end CLI tests, from ingesting inbox files to printing metrics."""

import gzip

import pytest

from spendlake.cli import EXIT_NEEDS_ATTENTION, main
from tests.comparing import collect_sorted_tuples
from tests.rows import line


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    return lambda *args: (
        main([str(arg) for arg in args], spark),
        capsys.readouterr().out,
    )


@pytest.fixture
def inbox(tmp_path):
    # The records and the malformed line are synthetic.
    files = {
        "10/log.jsonl": f"{line(request_id='a', spend=1.5)}\r\n\r\n".encode(),
        "11/log.jsonl.gz": gzip.compress(
            f"{line(request_id='b', spend=2)}\noops".encode()
        ),
    }
    for name, content in files.items():
        path = tmp_path / "inbox/2025/03" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    return tmp_path / "inbox"


def test_lake_lifecycle_from_initial_load_to_archive(run, inbox, tmp_path):
    lake = tmp_path / "lake"
    assert run("scheduled", lake, inbox, "--at", "2025-03-11T00:00:05") == (0, "")
    assert run("ingest", lake, inbox, "--day", "2025-03-11", "--strict") == (
        EXIT_NEEDS_ATTENTION,
        "",
    )
    backfill_result = run(
        "backfill", lake, inbox, "--start", "2025-03-10", "--end", "2025-03-12"
    )
    assert backfill_result == (EXIT_NEEDS_ATTENTION, "2025-03-12\n")
    assert (
        run("resume", lake) == run("summarize", lake, "--day", "2025-03-10") == (0, "")
    )
    assert "updated" in run("upsert", lake, inbox, "--day", "2025-03-11")[1]

    assert run("archive", lake, "--before", "2025-03-11") == (0, "")
    assert run("unused", lake) == (0, f"{lake}/clean/log_date=2025-03-10\n")
    assert "3.5" in run("sql", lake, "SELECT sum(cost_usd) FROM clean_requests")[1]
    assert "3.5" in run("dashboard", lake, "--end", "2025-03-31", "--sources")[1]
    assert run("dashboard", lake, "--start", "2020-01-01") == (EXIT_NEEDS_ATTENTION, "")
    filters = "--models", "unknown", "--turns", 3, 9
    assert "3.5" not in run("dashboard", lake, "--end", "2025-03-31", *filters)[1]
    assert run("warehouse", lake, "--day", "2025-03-10") == (0, "")
    assert run("import", lake, tmp_path / "nothing") == (EXIT_NEEDS_ATTENTION, "")


def test_query_results_and_exports_are_written_to_new_directories(
    spark, run, odd_dir, tmp_path
):
    assert run(
        "query", odd_dir, "token_totals_by_type", "--output", tmp_path / "tokens"
    ) == (0, "")
    assert len(collect_sorted_tuples(spark.read.parquet(str(tmp_path / "tokens")))) == 2

    secret_file = tmp_path / "secret"
    secret_file.write_text("made up for the test\n")
    assert run(
        "export-usage", odd_dir, tmp_path / "usage", "--secret-file", secret_file
    ) == (0, "")
    assert spark.read.parquet(str(tmp_path / "usage")).count() == 300
