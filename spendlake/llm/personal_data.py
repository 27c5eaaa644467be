"""Personal data (PII) detection using weak supervision, with no labelled spans required.

Pattern, dictionary and context labelers vote on every candidate span in the corpus. Spark counts
the distinct vote patterns (a few thousand at most), and expectation-maximisation estimates each
labeler's accuracy from those counts. A classifier with additional span shape and context features
is trained on the consensus labels and makes the final prediction. No text is shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import iter_text_slices
from spendlake.llm.frames import prepare_for_python_stage, sanitized_text
from spendlake.llm.span_labelers import (
    KINDS,
    LABELERS,
    Span,
    find_candidates,
    find_certain_spans,
)
from spendlake.llm.weak_supervision import (
    estimate_accuracies,
    features,
    fit_span_weights,
    predict_span_probabilities,
)
from spendlake.sources.scratch import staged

SAMPLE_SPANS = 50_000

_VOTE_SCHEMA = "kind bigint, votes array<bigint>, traits array<bigint>"
_SPANS_TYPE = "array<struct<kind string, start bigint, end bigint, certain boolean, score double>>"
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_ARROW_SPAN = pa.struct(_SPAN_FIELDS | {"certain": pa.bool_(), "score": pa.float64()})


class SpanModel(NamedTuple):
    """Labeler accuracies per span kind, and the classifier weights."""

    accuracies: np.ndarray
    weights: np.ndarray


def fit_span_model(docs: DataFrame, sample_spans: int = SAMPLE_SPANS) -> SpanModel:
    """Estimate labeler accuracies from all of `text`, then fit the span classifier.

    The classifier is trained on at most `sample_spans` distinct feature vectors. If there are no
    candidate spans, as with empty input, every labeler keeps its prior accuracy.
    """
    texts = prepare_for_python_stage(docs.select(sanitized_text(docs)))
    with staged(texts.mapInArrow(_collect_votes, _VOTE_SCHEMA)) as span_votes:
        patterns = span_votes.groupBy("kind", "votes").count().toArrow()
        feature_counts = span_votes.groupBy("traits").count()
        sample = (
            feature_counts.orderBy(F.xxhash64("traits")).limit(sample_spans).toArrow()
        )
    votes = np.array(patterns["votes"].to_pylist(), np.int64).reshape(-1, len(LABELERS))
    kinds = patterns["kind"].to_numpy()
    counts = patterns["count"].to_numpy()
    accuracies = estimate_accuracies(kinds, votes, counts)
    weights = fit_span_weights(
        accuracies, sample["traits"].to_pylist(), sample["count"].to_numpy()
    )
    return SpanModel(accuracies, weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, min_score: float = 0.5
) -> DataFrame:
    """Add a `spans` column with the PII found in each row's full `text`, sorted by kind and start.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `score`. Well-formed
    email addresses, IPv4 addresses, card numbers and international phone numbers are flagged
    `certain` and reported regardless of the model, even if they overlap. The classifier adds
    non-overlapping spans in descending score order: the same kinds in other formats, national ids,
    bank accounts, secrets, names and street addresses.

    Null or empty text has no spans. An existing `spans` column is replaced, duplicate rows get
    identical spans, and empty input returns no rows.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def spans_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            yield _detect_spans(batch["text"], model.weights, min_score)

    prepared = prepare_for_python_stage(docs)
    # Mark the UDF nondeterministic so a downstream filter does not evaluate it a second time.
    return prepared.withColumn(
        "spans", spans_udf.asNondeterministic()(sanitized_text(prepared))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first one's kind."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"])
        )
        masked = F.concat(
            acc["text"], gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        redacted = F.when(span["start"] >= acc["end"], masked).otherwise(acc["text"])
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, (acc["end"] + 1).cast("int")))

    sorted_spans = F.array_sort(
        spans, lambda a, b: F.signum(a["start"] - b["start"]).cast("int")
    )
    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(sorted_spans, initial, mask_span, append_remainder)


def _collect_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        if candidates := [candidate for _, candidate in find_candidates(batch["text"])]:
            yield pa.record_batch(
                {
                    "kind": [
                        KINDS.index(candidate.span.kind) for candidate in candidates
                    ],
                    "votes": [candidate.votes for candidate in candidates],
                    "traits": list(map(features, candidates)),
                }
            )


def _detect_spans(texts: pa.Array, weights: np.ndarray, min_score: float) -> pa.Array:
    scored: list[list[tuple[bool, float, Span]]] = [[] for _ in range(len(texts))]
    for text_idx, span in find_certain_spans(texts):
        scored[text_idx].append((True, 1.0, span))
    for text_idx, candidate in find_candidates(texts):
        if (
            score := float(predict_span_probabilities(weights, features(candidate)))
        ) >= min_score:
            scored[text_idx].append((False, score, candidate.span))
    return pa.array(map(_resolve_overlaps, scored), pa.list_(_ARROW_SPAN))


def _resolve_overlaps(scored: list[tuple[bool, float, Span]]) -> list[tuple]:
    covered = bytearray(max((span.end for _, _, span in scored), default=0))
    selected = []
    for certain, score, (kind, start, end) in sorted(scored, reverse=True):
        if certain or covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            selected.append((kind, start, end, certain, score))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))
