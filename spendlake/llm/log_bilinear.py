"""A log-bilinear trigram model over word classes (Mnih and Teh, 2012).

The two context embeddings are summed into a predicted vector. A class's logit is the dot product
of that vector with its target embedding, plus its log frequency. The predicted vector's last
component is fixed at 1, so the last component of a target embedding acts as the class bias.
"""

import numpy as np

DIMENSIONS = 16
# Each class has one embedding per trigram position: two for the context and one for the target.
ROLES = 3

_NOISE_SAMPLES = 16
# This many tokens share one set of noise samples, so they are scored in one matrix multiplication.
_TOKENS_PER_DRAW = 32
_MAX_DRAWS_PER_STEP = 128
_MIN_STEPS = 48
_LEARNING_RATE = 0.15
_CONTEXTS_PER_PRODUCT = 128


class NoiseContrastiveTrainer:
    """Trains embeddings by noise-contrastive estimation (NCE) with unigram noise and Adagrad.

    All trainers use the same initialisation, so their embeddings can be averaged.
    """

    def __init__(self, frequencies: np.ndarray, seed: int):
        self._classes = len(frequencies)
        self._cumulative = np.cumsum(frequencies)[:-1]
        self._random = np.random.default_rng(seed)
        shape = (ROLES, self._classes, DIMENSIONS)
        self.vectors = (
            np.random.default_rng(0).normal(0, 0.05, shape).astype(np.float32)
        )
        self.examples = np.zeros(self._classes, np.int64)
        self._squares = np.ones(self.vectors.size, np.float32)

    def learn(self, trigrams: np.ndarray) -> None:
        """Train for one shuffled epoch. Each column of `trigrams` holds three class ids."""
        num_examples = trigrams.shape[1]
        self.examples += np.bincount(trigrams[-1], minlength=self._classes)
        num_draws = -(-num_examples // _TOKENS_PER_DRAW)
        order = np.resize(
            self._random.permutation(num_examples), (num_draws, _TOKENS_PER_DRAW)
        )
        indices = trigrams + self._classes * np.arange(ROLES)[:, None]
        draws_per_step = min(_MAX_DRAWS_PER_STEP, -(-num_draws // _MIN_STEPS))
        for start in range(0, num_draws, draws_per_step):
            self._step(indices.take(order[start : start + draws_per_step], axis=1))

    def _step(self, indices: np.ndarray) -> None:
        embeddings = self.vectors.reshape(-1, DIMENSIONS)
        uniform = self._random.random((indices.shape[1], _NOISE_SAMPLES))
        noise_indices = (
            np.searchsorted(self._cumulative, uniform) + (ROLES - 1) * self._classes
        )
        prev2, prev1, target = embeddings.take(indices, axis=0)
        noise = embeddings.take(noise_indices, axis=0)
        predicted = prev2 + prev1
        predicted[..., -1] = 1

        # The model and noise frequency terms cancel, leaving odds of exp(dot product) to k.
        target_error = (
            _nce_posterior(np.einsum("gtd,gtd->gt", predicted, target))[..., None] - 1
        )
        noise_error = _nce_posterior(predicted @ noise.transpose(0, 2, 1))
        context_grad = target_error * target + noise_error @ noise
        context_grad[..., -1] = 0
        noise_grad = noise_error.transpose(0, 2, 1) @ predicted

        gradient = np.zeros(self.vectors.size, np.float32)
        row_grads = context_grad, context_grad, target_error * predicted, noise_grad
        flat_indices = np.arange(self.vectors.size).reshape(-1, DIMENSIONS)
        for row_indices, row_grad in zip((*indices, noise_indices), row_grads):
            np.add.at(
                gradient,
                flat_indices.take(row_indices, axis=0).ravel(),
                row_grad.ravel(),
            )
        self._squares += gradient * gradient
        embeddings -= (_LEARNING_RATE * gradient / np.sqrt(self._squares)).reshape(
            embeddings.shape
        )


class NormalisedScorer:
    """Computes exact log-probabilities, caching each context's softmax normaliser on first use."""

    def __init__(self, vectors: np.ndarray, frequencies: np.ndarray):
        self._earlier, self._last, self._next = vectors.astype(np.float32)
        self._earlier[:, -1], self._last[:, -1] = 0, 1
        self._next[:, -1] += np.log(frequencies)
        self._classes = len(frequencies)
        self._normalisers = np.full(self._classes**2, np.nan, np.float32)

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each column's target class given its context."""
        prev2_ids, prev1_ids, target_ids = trigrams
        contexts = prev2_ids * self._classes + prev1_ids
        is_uncached = np.zeros(len(self._normalisers), bool)
        is_uncached[contexts] = np.isnan(self._normalisers[contexts])
        uncached_contexts = np.flatnonzero(is_uncached)
        output_weights = np.ascontiguousarray(self._next.T)
        for start in range(0, len(uncached_contexts), _CONTEXTS_PER_PRODUCT):
            batch = uncached_contexts[start : start + _CONTEXTS_PER_PRODUCT]
            logits = self._predict(*np.divmod(batch, self._classes)) @ output_weights
            maxima = logits.max(axis=1, keepdims=True)
            logits -= maxima
            self._normalisers[batch] = maxima[:, 0] + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        targets = self._next.take(target_ids, axis=0)
        logits = np.einsum("td,td->t", self._predict(prev2_ids, prev1_ids), targets)
        return logits - self._normalisers[contexts]

    def _predict(self, prev2_ids: np.ndarray, prev1_ids: np.ndarray) -> np.ndarray:
        return self._earlier.take(prev2_ids, axis=0) + self._last.take(
            prev1_ids, axis=0
        )


def _nce_posterior(dot_products: np.ndarray) -> np.ndarray:
    return 1 / (1 + _NOISE_SAMPLES * np.exp(np.minimum(-dot_products, 50)))
