"""Language identification, trained on the corpus's own labels.

The classifier is fitted on a bounded sample and then applied to the full text of every document
without a shuffle. Its probabilities are calibrated on held-out documents, so a text is rejected
when the probability that its predicted language is correct falls below the confidence threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import iter_text_slices
from spendlake.llm.frames import document_id, prepare_for_python_stage, sanitized_text
from spendlake.llm.subword_classifier import SubwordClassifier, fit_classifier

UNDETERMINED = "und"
# Accept predictions that are more likely right than wrong, so texts that quote another language
# are retained.
MIN_CONFIDENCE = 0.5
SAMPLE_DOCUMENTS = 2000
SAMPLE_PASSAGES = 6000
MAX_LANGUAGES = 256

_PASSAGE_PATTERN = r"(?s).{1,160}\S{0,40}"
_CALIBRATION_MODULUS = 5
_SLICE_BYTES = 2**20


def fit_language_identifier(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
) -> SubwordClassifier:
    """Fit a classifier that predicts `lang` from `text`, ignoring rows with no label or no letters.

    About `sample_documents` rows are sampled by hash, stratified equally across languages. Their
    full texts are split into passages of at most 200 characters, and up to `sample_passages`
    distinct passages are used. Raises `ValueError` if there are more than 256 distinct labels.
    """
    labelled = docs.select(document_id(docs), "lang", "text").filter("lang IS NOT NULL")
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")

    fractions = {
        lang: sample_documents / len(lang_counts) / count
        for lang, count in lang_counts.items()
    }
    fraction = F.coalesce(
        *(F.when(F.col("lang") == k, v) for k, v in fractions.items()), F.lit(0.0)
    )
    hashed = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40))
    )
    passages = F.explode(
        F.regexp_extract_all(sanitized_text(hashed), F.lit(_PASSAGE_PATTERN), 0)
    )
    sample = (
        hashed.filter(F.col("draw") < fraction * 2**40)
        .select("lang", "draw", passages.alias("passage"))
        .filter(F.col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg((F.min("draw") % _CALIBRATION_MODULUS == 0).alias("calibrates"))
        .orderBy(F.xxhash64("lang", "passage"))
        .limit(sample_passages)
        .toArrow()
    )
    passage, lang, is_calibration = (
        sample[name] for name in ("passage", "lang", "calibrates")
    )
    return fit_classifier(
        passage.combine_chunks(), lang.to_pylist(), is_calibration.to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: SubwordClassifier, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score` and a `rejected` flag.

    Predictions use only `text`, without truncation. Rows scoring below `min_confidence` are marked
    rejected but keep their most likely language, with ties broken alphabetically. Text that is null
    or has no letters gets `und`, scores 0 and is rejected. A model with no labels returns `und` and
    0, and rejects only texts without letters. Existing columns with these three names are replaced,
    duplicate rows get the same prediction, and empty input produces no rows.
    """

    @F.arrow_udf("struct<lang_pred string, score double, rejected boolean>")
    def predict_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in iter_text_slices(
            batches, _SLICE_BYTES * 4 // max(4, len(model.labels))
        ):
            yield _predict_languages(batch["text"], model, min_confidence)

    df = prepare_for_python_stage(docs.drop("lang_pred", "score", "rejected"))
    # Mark the UDF as nondeterministic so a downstream filter does not evaluate it a second time.
    prediction = predict_udf.asNondeterministic()(sanitized_text(df))
    return df.select(F.struct("*").alias("row"), prediction.alias("new")).select(
        "row.*", "new.*"
    )


def _predict_languages(
    texts: pa.Array, model: SubwordClassifier, min_confidence: float
) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = pa.array([*model.labels, UNDETERMINED])
    label_indices = np.full(len(texts), len(model.labels))
    score = np.zeros(len(texts))
    rejected = ~has_letter
    if model.labels:
        probabilities = model.probabilities(texts)[has_letter]
        label_indices[has_letter] = probabilities.argmax(axis=1)
        score[has_letter] = probabilities.max(axis=1)
        rejected |= score < min_confidence
    columns = [labels.take(label_indices), pa.array(score), pa.array(rejected)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])
