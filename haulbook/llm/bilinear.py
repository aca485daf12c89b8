"""Log-bilinear language model with noise-contrastive estimation (NCE) and normalised predictions.

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models", ICML 2012. The predicted vector is the sum of the context symbol embeddings, each
multiplied by its position matrix. A class's score is the dot product of its embedding with that
vector plus its log unigram probability, so an untrained network is the unigram model.
"""

from dataclasses import dataclass

import numpy as np

from haulbook.llm.batches import parent_indices

NOISE_SAMPLES = 16
LEARNING_RATE = 0.1
BATCH_TOKENS = 1024
# Number of tokens that share noise samples, so noise scores can be computed as matrix products.
_NOISE_GROUP_SIZE = 32
# Small enough for the scores of all classes to fit in the CPU cache.
_SCORING_BATCH_SIZE = 512


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add each update vector to its row of a C-contiguous matrix in place. Indices may repeat."""
    # Use the scalar type: add.at is ten times slower on the dtype copy created by unpickling.
    scalar_type = matrix.dtype.type
    # Viewing adjacent pairs as complex numbers gives the same sums with half the lookups.
    view_dtype = (
        scalar_type
        if matrix.shape[1] % 2
        else np.result_type(scalar_type, np.complex64)
    )
    flat_matrix = matrix.reshape(-1).view(view_dtype)
    flat_indices = (
        np.arange(len(flat_matrix)).reshape(len(matrix), -1).take(row_indices, axis=0)
    )
    np.add.at(
        flat_matrix, flat_indices.reshape(-1), updates.reshape(-1).view(view_dtype)
    )


def _group_equal_contexts(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal contexts together, and each group's start offset.

    Contexts are sorted by hash but compared exactly, so a hash collision can only split a group.
    """
    keys = np.zeros(len(contexts), np.uint64)
    for symbols in contexts.T:
        keys += symbols.astype(np.uint64)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
    # Packing the index into each key's low bits and sorting is several times faster than argsort.
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask).view(
        np.int64
    )
    is_group_start = np.arange(len(order)) == 0
    for symbols in contexts.take(order, axis=0).T:
        is_group_start[1:] |= symbols[1:] != symbols[:-1]
    return order, np.flatnonzero(is_group_start)


@dataclass
class Network:
    """A log-bilinear model with all weights stored in a single matrix.

    Attributes:
        weights: Class embeddings, position matrices and symbol embeddings, stacked in that order.
        squares: Adagrad accumulator holding each row's sum of squared gradients.
        unigram: Unigram probability of each class, also used as the noise distribution.
        context: Context window size, as a number of preceding symbols.
    """

    weights: np.ndarray
    squares: np.ndarray
    unigram: np.ndarray
    context: int

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, n_symbols: int, context: int, dim: int, seed: int
    ) -> "Network":
        """Initialise small random embeddings and position matrices that average the context."""
        n_rows = len(unigram) + context * dim + n_symbols
        weights = np.random.default_rng(seed).normal(0, 0.05, (n_rows, dim))
        network = cls(
            weights.astype(np.float32), np.ones(n_rows, np.float32), unigram, context
        )
        network.weights[network._positions] = np.tile(
            np.eye(dim) / context, (context, 1)
        )
        return network

    @property
    def _positions(self) -> slice:
        return slice(
            len(self.unigram), len(self.unigram) + self.context * self.weights.shape[1]
        )

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        embeddings = self.weights[self._positions.stop :].take(contexts, axis=0)
        return embeddings.reshape(len(contexts), -1)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target class's natural log probability in its context, using a full softmax.

        The normaliser needs an exponential per class, so tokens with equal contexts share it.
        """
        class_emb = np.ascontiguousarray(self.weights[: len(self.unigram)])
        unigram = self.unigram.astype(np.float32)
        order, starts = _group_equal_contexts(contexts)
        distinct = contexts.take(order[starts], axis=0)
        offsets = np.append(starts, len(order))
        sorted_targets = targets[order]
        context_ids = parent_indices(np.diff(offsets))
        log_ratios = np.empty(len(order), class_emb.dtype.type)
        for start in range(0, len(distinct), _SCORING_BATCH_SIZE):
            batch = distinct[start : start + _SCORING_BATCH_SIZE]
            span = slice(offsets[start], offsets[start + len(batch)])
            scores = class_emb @ (self._embed(batch) @ self.weights[self._positions]).T
            scores -= scores.max(axis=0)
            columns = context_ids[span] - start
            target_scores = scores.take(sorted_targets[span] * len(batch) + columns)
            log_ratios[span] = (
                target_scores - np.log(unigram @ np.exp(scores, out=scores))[columns]
            )
            # Free the buffer now so the next batch reuses the same cached memory.
            del scores
        log_probs = np.log(self.unigram)[targets]
        log_probs[order] += log_ratios
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood with respect to the weights.

        Tokens are split into equal-sized groups, and `noise` has one row of sampled classes each.
        """
        dim = self.weights.shape[1]
        log_k = np.float32(np.log(noise.shape[1]))
        context_emb = self._embed(contexts)
        predicted = context_emb @ self.weights[self._positions]
        grouped = predicted.reshape(len(noise), -1, dim)
        target_emb = self.weights.take(targets, axis=0)
        noise_emb = self.weights.take(noise, axis=0)
        target_error = _sigmoid(log_k - np.einsum("td,td->t", predicted, target_emb))[
            :, None
        ]
        noise_error = -_sigmoid(grouped @ noise_emb.mT - log_k)
        pred_grad = target_error * target_emb + (noise_error @ noise_emb).reshape(
            predicted.shape
        )

        grad = np.zeros_like(self.weights, order="C")
        class_grad = grad[: self._positions.start]
        symbol_grad = grad[self._positions.stop :]
        _scatter_add(class_grad, targets, target_error * predicted)
        _scatter_add(class_grad, noise, noise_error.mT @ grouped)
        grad[self._positions] = context_emb.T @ pred_grad
        context_grad = np.matmul(
            pred_grad, self.weights[self._positions].T, out=context_emb
        )
        _scatter_add(symbol_grad, contexts, context_grad)
        return grad

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad epoch over the shuffled tokens, repeating a few to pad the last group."""
        n_groups = -(-len(targets) // _NOISE_GROUP_SIZE)
        order = np.resize(rng.permutation(len(targets)), (n_groups, _NOISE_GROUP_SIZE))
        counts = rng.multinomial(n_groups * NOISE_SAMPLES, self.unigram)
        noise = rng.permutation(np.repeat(np.arange(len(counts)), counts)).reshape(
            n_groups, -1
        )
        groups_per_batch = BATCH_TOKENS // _NOISE_GROUP_SIZE
        for start in range(0, n_groups, groups_per_batch):
            batch_indices = order[start : start + groups_per_batch].reshape(-1)
            examples = contexts.take(batch_indices, axis=0), targets.take(batch_indices)
            grad = self.gradient(*examples, noise[start : start + groups_per_batch])
            self.squares += np.einsum("rd,rd->r", grad, grad) / grad.shape[1]
            grad *= (LEARNING_RATE / np.sqrt(self.squares))[:, None]
            self.weights += grad
