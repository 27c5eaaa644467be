"""Named queries. Each takes `(spark, data_dir)` and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import tables
from spendlake.llm.decontamination import find_contamination
from spendlake.llm.exact_dedup import find_exact_duplicates
from spendlake.llm.language_id import fit_language_identifier, identify_languages
from spendlake.llm.language_model import fit_language_model, score_texts
from spendlake.llm.line_dedup import remove_boilerplate
from spendlake.llm.near_dedup import cluster_near_duplicates
from spendlake.llm.packing import pack_pieces, tokenize_into_pieces
from spendlake.llm.personal_data import find_personal_data, fit_span_model
from spendlake.llm.span_labelers import CERTAIN_KINDS
from spendlake.llm.words import WHITE_SPACE


def duplicate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the longest document with identical text, ignoring whitespace."""
    docs = tables.documents(spark, data_dir)
    duplicates = find_exact_duplicates(docs, ignore=WHITE_SPACE, rank=-F.length("text"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and checksum."""
    pieces = tokenize_into_pieces(tables.documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of three folds `held_out` from training."""
    docs = tables.documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, with one of seven folds `held_out` from training."""
    docs = tables.documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the `certain` ones."""

    def count_certain_spans(kind: str) -> Column:
        matching_spans = F.filter("certain", lambda span: span["kind"] == kind)
        return F.array_size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(column: str) -> Column:
        formatted = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    with_spans = find_personal_data(docs, fit_span_model(docs))
    return with_spans.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_certain_spans, CERTAIN_KINDS),
        F.sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    overlap = find_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        F.array_size("hit_words").cast("bigint").alias("n_hit"),
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.array_size("hit_words") > 0).alias("contaminated"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(tables.documents(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(tables.documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "lines_removed")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
