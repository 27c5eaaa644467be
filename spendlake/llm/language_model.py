"""Text scoring with a class-based neural language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A
token's probability is P(class | context), from the log-bilinear model, times P(token | class), from
exact counts. The most frequent tokens each have their own class, and the rest are bucketed by
suffix. Every word in the corpus therefore has its own probability, and the probabilities sum to 1.

Both counting and training use every training text. Each task trains on its partition, and the
resulting vectors are averaged. The counts stay in a DataFrame: tasks receive only a bounded
vocabulary of common words, and rare words are looked up with a join.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    list_sums,
    to_list_array,
    mix64,
    lengths_to_offsets,
    get_string_buffers,
    iter_text_slices,
)
from spendlake.llm.frames import document_id, prepare_for_python_stage, sanitized_text
from spendlake.llm.log_bilinear import (
    DIMENSIONS,
    ROLES,
    NoiseContrastiveTrainer,
    NormalisedScorer,
)
from spendlake.llm.words import WHITE_SPACE, split_words
from spendlake.sources.scratch import materialize

WORD_CLASSES = 255
ENDING_CLASSES = 256
COMMON_WORDS = 100_000

# Class ids are ordered: suffix classes, the end-of-text class, then single-word classes.
_END_CLASS = ENDING_CLASSES
# Words never contain a space, so it is a safe end-of-text sentinel in the counts.
_END_TOKEN = b" "
_ENDING_BYTES = 2
_COUNTS_PER_FLUSH = 1_000_000
_LEVELS_PER_DOUBLING = 8
_COUNT_COLUMNS = ["word", "count", "ending"]
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_common bigint, log_counts double, log_classes double, "
    "rare_words array<binary>"
)


class Lexicon(NamedTuple):
    """Vocabulary sent to tasks: the common words, most frequent first, and each class's mass.

    A token's mass is its add-one smoothed count. Each suffix class reserves an additional mass of 1
    for out-of-vocabulary words.
    """

    words: pa.Array
    counts: np.ndarray
    texts: int
    masses: np.ndarray

    def frequencies(self) -> np.ndarray:
        """Return each class's fraction of the total mass."""
        return self.masses / self.masses.sum()


class LanguageModel(NamedTuple):
    """Fitted model: the `word`/`count` table, total and distinct tokens, lexicon and vectors."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    vectors: np.ndarray


def fit_language_model(
    docs: DataFrame, common_words: int = COMMON_WORDS
) -> LanguageModel:
    """Count words and train the model on the full `text` of every row, in two scans.

    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces an
    empty vocabulary. `common_words` limits the counts sent to tasks and does not affect scores.
    """
    texts = prepare_for_python_stage(docs.select(sanitized_text(docs)))
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, count bigint, ending int"
    )
    counts = partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    counts = materialize(counts)
    lexicon, total_tokens, distinct_tokens = _build_lexicon(counts, common_words)

    partition_vectors = texts.mapInArrow(
        partial(_train_partition, lexicon),
        "class bigint, examples bigint, vector array<float>",
    )
    averaged = (
        partition_vectors.select(
            "class", "examples", F.posexplode("vector").alias("entry", "value")
        )
        .groupBy("class", "entry")
        .agg(F.expr("sum(examples * double(value)) / sum(examples)").alias("value"))
        .toArrow()
    )
    vectors = np.zeros((ROLES, len(lexicon.masses), DIMENSIONS), np.float32)
    role, dimension = np.divmod(averaged["entry"].to_numpy(), DIMENSIONS)
    vectors[role, averaged["class"].to_numpy(), dimension] = averaged[
        "value"
    ].to_numpy()
    return LanguageModel(counts, total_tokens, distinct_tokens, lexicon, vectors)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `n_known` counts the tokens seen in training. Both scores are log10 probabilities of the full
    text: `score` under the model, and `base_score` under an add-one smoothed unigram baseline. Null
    or empty text consists of just the end-of-text token. Rows with null or duplicate ids are each
    scored, other columns are ignored, and empty input produces no rows.
    """
    texts = prepare_for_python_stage(
        docs.select(document_id(docs), sanitized_text(docs))
    )
    scored = texts.mapInArrow(
        partial(_score_partition, model.lexicon, model.vectors), _SCORE_SCHEMA
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )


def _build_lexicon(counts: DataFrame, common_words: int) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total token count and the distinct token count."""
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING).alias("level")
    # Suffix classes and frequency levels have low cardinality, so this is always safe to collect.
    histogram = (
        counts.groupBy("ending", level).agg(F.count("*"), F.sum("count")).toArrow()
    )
    suffix_classes, levels, distinct_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )

    vocab_sizes = np.cumsum(np.bincount(levels, distinct_counts)[::-1])[::-1]
    min_level = int(np.count_nonzero(vocab_sizes > common_words))
    words = counts.filter(F.col("ending") != _END_CLASS)
    if min_level < len(vocab_sizes) and vocab_sizes[min_level] > WORD_CLASSES:
        words = words.filter(level >= min_level)
    else:
        words = words.orderBy(F.desc("count"), "word").limit(WORD_CLASSES)
    vocab = words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])

    vocab_counts = vocab["count"].to_numpy()
    word_class_masses = vocab_counts[:WORD_CLASSES] + 1
    masses = (
        np.bincount(suffix_classes, token_counts + distinct_counts, _END_CLASS + 1)
        + 1.0
    )
    np.subtract.at(masses, vocab["ending"].to_numpy()[:WORD_CLASSES], word_class_masses)
    num_texts = int(token_counts[suffix_classes == _END_CLASS].sum())
    masses[_END_CLASS] = num_texts + 1
    vocab_words = vocab["word"].cast(pa.binary()).combine_chunks()
    lexicon = Lexicon(
        vocab_words, vocab_counts, num_texts, np.append(masses, word_class_masses)
    )
    return lexicon, int(token_counts.sum()), int(distinct_counts.sum())


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.Table] = []
    num_texts = 0
    for batch in iter_text_slices(batches):
        word_counts = split_words(batch["text"], WHITE_SPACE)[0].value_counts()
        pending.append(pa.table(word_counts.flatten(), ["word", "count"]))
        num_texts += batch.num_rows
        if sum(map(len, pending)) > _COUNTS_PER_FLUSH:
            yield from _sum_word_counts(pending)
            pending = []
    if pending:
        yield from _sum_word_counts(pending)
    if num_texts:
        yield pa.record_batch(
            [[_END_TOKEN], [num_texts], np.int32([_END_CLASS])], _COUNT_COLUMNS
        )


def _sum_word_counts(counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
    for batch in by_word.aggregate([("count", "sum")]).to_batches():
        words = batch["word"]
        yield pa.record_batch(
            [words, batch["count_sum"], _get_ending_classes(words)], _COUNT_COLUMNS
        )


def _get_ending_classes(words: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return (mix64(suffixes) % ENDING_CLASSES).astype(np.int32)


class _TokenizedTexts(NamedTuple):
    """A batch's words, their lexicon ranks (-1 if absent), and a class trigram for each token."""

    words: pa.Array
    word_offsets: np.ndarray
    ranks: np.ndarray
    trigrams: np.ndarray


def _tokenize(texts: pa.Array, lexicon: Lexicon) -> _TokenizedTexts:
    words, offsets = split_words(texts, WHITE_SPACE)
    ranks = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    has_own_class = (ranks >= 0) & (ranks < WORD_CLASSES)
    classes = np.where(
        has_own_class, ranks + _END_CLASS + 1, _get_ending_classes(words)
    )

    # The batch ends with an end-of-text token, so rolling places one before every text.
    targets = np.insert(classes, offsets[1:], _END_CLASS)
    prev1 = np.roll(targets, 1)
    prev2 = np.where(prev1 == _END_CLASS, _END_CLASS, np.roll(prev1, 1))
    return _TokenizedTexts(words, offsets, ranks, np.stack([prev2, prev1, targets]))


def _train_partition(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trainer = NoiseContrastiveTrainer(
        lexicon.frequencies(), TaskContext.get().partitionId()
    )
    for batch in iter_text_slices(batches):
        trainer.learn(_tokenize(batch["text"], lexicon).trigrams)
    seen_classes = np.flatnonzero(trainer.examples)
    flat_vectors = trainer.vectors.transpose(1, 0, 2)[seen_classes].ravel()
    vectors = to_list_array(
        flat_vectors, np.arange(len(seen_classes) + 1) * ROLES * DIMENSIONS
    )
    yield pa.record_batch(
        {
            "class": seen_classes,
            "examples": trainer.examples[seen_classes],
            "vector": vectors,
        }
    )


def _score_partition(
    lexicon: Lexicon, vectors: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scorer = NormalisedScorer(vectors, lexicon.frequencies())
    log_masses = np.log10(lexicon.masses)
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    for batch in iter_text_slices(batches):
        words, offsets, ranks, trigrams = _tokenize(batch["text"], lexicon)
        n_words = np.diff(offsets)
        n_rare = list_sums(ranks < 0, offsets, np.int64)
        log_classes = (
            scorer.log_probabilities(trigrams) / np.log(10) - log_masses[trigrams[-1]]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_words + 1,
                "n_common": n_words - n_rare + (lexicon.texts > 0),
                "log_counts": list_sums(log_counts[ranks], offsets)
                + log10(lexicon.texts + 1),
                "log_classes": list_sums(log_classes, lengths_to_offsets(n_words + 1)),
                "rare_words": to_list_array(
                    words.filter(ranks < 0), lengths_to_offsets(n_rare)
                ),
            }
        )
