"""Linear softmax classifier over averaged embeddings of hashed subwords (Joulin et al., 2017)."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)
from spendlake.llm.words import NOT_ALPHABETIC, sliding_uint64_windows, split_words

SUBWORD_BYTES = (2, 3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 16

_STEPS = 1200
_PASSAGES_PER_STEP = 4
_EMBEDDING_RATE, _OUTPUT_RATE = 10.0, 0.1
_SCALES = np.geomspace(0.25, 8, 11)
_SHRINKAGE_CONSTANTS = (0, 10, 30, 100, 300)


class SubwordClassifier(NamedTuple):
    """Linear classifier that stores each bucket's embedding as precomputed per-label logits.

    Calibration multiplies a text's mean logits by `scale * n / (n + half_trust)` for `n` subwords.
    This shrinks the logits of short texts, whose means are less reliable.
    """

    labels: tuple[str, ...]
    logits: np.ndarray
    scale: float = 1.0
    half_trust: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated label probabilities for each text, using all of its words."""
        words, offsets = _tokenize(texts)
        encoded = words.dictionary_encode()
        buckets, bucket_offsets = _hash_subwords(encoded.dictionary)
        word_logits = list_sums(self.logits.take(buckets, axis=0), bucket_offsets)
        word_ids = encoded.indices.to_numpy()
        logit_sums = list_sums(word_logits.take(word_ids, axis=0), offsets, np.float64)
        return self.calibrated(
            logit_sums, list_sums(np.diff(bucket_offsets)[word_ids], offsets)
        )

    def calibrated(
        self, logit_sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Convert summed logits and subword counts to calibrated probabilities."""
        smoothed_counts = np.maximum(subword_counts + self.half_trust, 1)[:, None]
        return _softmax(self.scale * logit_sums / smoothed_counts)


def fit_classifier(
    passages: pa.Array, labels: Sequence[str], is_calibration: np.ndarray, seed: int = 0
) -> SubwordClassifier:
    """Train on short labelled passages and calibrate on those held out by `is_calibration`.

    If a label has only calibration passages, they are used for training instead.
    """
    classes, targets = np.unique(np.array(labels, object), return_inverse=True)
    if not len(classes):
        return SubwordClassifier((), np.zeros((2**BUCKET_BITS, 0), np.float32))
    words, word_offsets = _tokenize(passages)
    buckets, bucket_offsets = _hash_subwords(words)
    offsets = bucket_offsets[word_offsets]
    starts, lengths = offsets[:-1], np.diff(offsets)

    rng = np.random.default_rng(seed)
    is_train = ~is_calibration | ~np.isin(targets, targets[~is_calibration])
    logits = _train_sgd(
        buckets, starts[is_train], lengths[is_train], targets[is_train], rng
    )
    model = SubwordClassifier(tuple(classes), logits)
    if is_train.all():
        return model
    return _calibrate(
        model, buckets, starts[~is_train], lengths[~is_train], targets[~is_train], rng
    )


def _train_sgd(
    buckets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit per-bucket logits by SGD on the cross-entropy loss, with class-balanced sampling."""
    class_counts = np.bincount(targets)
    # Zero-initialize the embeddings so that subwords unseen in training favor no label.
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(DIMENSIONS, len(class_counts))).astype(np.float32)
    steps = _STEPS * max(1, len(class_counts) // _PASSAGES_PER_STEP)
    probs = 1 / class_counts[targets] / len(class_counts)
    for step, batch in enumerate(
        rng.choice(len(targets), (steps, _PASSAGES_PER_STEP), p=probs)
    ):
        subwords = buckets[concat_ranges(starts[batch], lengths[batch])]
        active, col_idx = np.unique(subwords, return_inverse=True)
        flat_idx = (
            np.repeat(np.arange(len(batch)), lengths[batch]) * len(active) + col_idx
        )
        counts = np.bincount(flat_idx, minlength=len(batch) * len(active)).reshape(
            len(batch), len(active)
        )
        freqs = (counts / np.maximum(lengths[batch], 1)[:, None]).astype(np.float32)

        means = freqs @ embeddings[active]
        errors = _softmax(means @ output_weights)
        errors[np.arange(len(batch)), targets[batch]] -= 1
        errors *= (1 - step / steps) / len(batch)
        embeddings[active] -= _EMBEDDING_RATE * freqs.T @ (errors @ output_weights.T)
        output_weights -= _OUTPUT_RATE * means.T @ errors
    return embeddings @ output_weights


def _calibrate(
    model: SubwordClassifier,
    buckets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> SubwordClassifier:
    """Grid-search the scale and shrinkage by likelihood on random-length passage prefixes.

    Prefixes range from about one word to the whole passage.
    """
    prefix_lens = np.ceil(lengths * rng.uniform(0.15, 1, len(lengths)) ** 2).astype(
        np.int64
    )
    sums = list_sums(
        model.logits[buckets[concat_ranges(starts, prefix_lens)]],
        lengths_to_offsets(prefix_lens),
    )

    def log_loss(candidate: SubwordClassifier) -> float:
        target_probs = candidate.calibrated(sums, prefix_lens)[
            np.arange(len(targets)), targets
        ]
        # The epsilon stops a few mislabelled passages from making the model underconfident.
        return -np.log(target_probs + 1e-3).sum()

    param_grid = product(_SCALES, _SHRINKAGE_CONSTANTS)
    return min(
        (model._replace(scale=s, half_trust=h) for s, h in param_grid), key=log_loss
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts), NOT_ALPHABETIC)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each space-padded word's byte n-grams, with per-word offsets."""
    data, offsets = get_string_buffers(words)
    lengths = np.diff(offsets) + 2
    offsets = lengths_to_offsets(lengths)
    padded = np.full(offsets[-1], ord(" "), np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths - 2)] = data

    masks = np.array([256**size - 1 for size in SUBWORD_BYTES], np.uint64)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    ngrams = (sliding_uint64_windows(padded)[:, None] & masks)[
        remaining[:, None] >= SUBWORD_BYTES
    ]
    counts = np.maximum(lengths[:, None] - SUBWORD_BYTES + 1, 0).sum(axis=1)
    return (ngrams * GOLDEN_RATIO_64 >> 64 - BUCKET_BITS).astype(
        np.int32
    ), lengths_to_offsets(counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
