"""Tests that each pipeline stage consumes the previous stage's output and keeps clean documents."""

import pytest

import corpus_pipeline
from spendlake.llm.tables import DOCUMENTS_SCHEMA
from spendlake.operators import joins
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import documents, random_text, table
from tests.settings import setting

LEAKED_TEXT = random_text(12, seed="leak", letters="aeklmn")
STAGES = dict(corpus_pipeline.STAGES)
CLEAN_TEXTS = {
    n: random_text(120, n, "aeklmn" if n % 2 else "iourst") for n in range(24)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("pipeline")
    duplicate_text = random_text(50, "mirrored", "iourst")
    rows = [
        (n, f"{CLEAN_TEXTS[n]}\nAll rights reserved", f"lang{n % 2}", f"site{n}")
        for n in CLEAN_TEXTS
    ]
    rows += [(100 + n, duplicate_text, "lang0", f"site{n}") for n in range(12)]
    rows += [
        (200, "12345 !!!", "lang0", "site0"),
        (201, f"{CLEAN_TEXTS[1]} name", "lang1", "site0"),
        (202, f"{random_text(60, 'leaky', 'aeklmn')} {LEAKED_TEXT}", "lang1", "site0"),
    ]
    documents(spark, rows).coalesce(2).write.parquet(
        str(input_dir / "documents.parquet")
    )
    benchmark_df = table(spark, "item_id bigint, text string", [(1, LEAKED_TEXT)])
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run the test with broadcast joins (small corpus) and shuffle joins (both sides large)."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.usefixtures("either_join")
def test_packs_only_clean_documents_with_boilerplate_removed(spark, folder, ids_of):
    packed = collect_sorted_tuples(
        corpus_pipeline.run(spark, folder), "doc_id", "length"
    )
    expected_texts = CLEAN_TEXTS | {100: random_text(50, "mirrored", "iourst")}
    assert packed == [
        (doc_id, len(ids_of(text)) + 1) for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("language_id", 7),
        ("line_dedup", 11),
        ("near_dedup", 5),
        ("decontamination", 11),
    ],
)
def test_stage_preserves_document_schema_for_edge_case_rows(
    spark, folder, odd_docs, stage, staying
):
    result = STAGES[stage](spark, odd_docs, folder)
    assert ", ".join(map(" ".join, result.dtypes)) == DOCUMENTS_SCHEMA
    assert len(collect_sorted_tuples(result)) == staying


def test_packs_all_edge_case_rows(spark, folder, odd_docs):
    assert STAGES["packing"](spark, odd_docs, folder).filter("piece = 0").count() == 11


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, folder, no_docs, stage):
    assert collect_sorted_tuples(STAGES[stage](spark, no_docs, folder)) == []
