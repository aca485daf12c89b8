"""Test that the log-bilinear network's batched computations match per-token results."""

import numpy as np
import pytest

from haulbook.llm import bilinear

CLASSES, DIMENSIONS = 20, 8


def random_case(
    symbols: int, context: int
) -> tuple[bilinear.Network, np.ndarray, np.ndarray]:
    """Return a network with skewed class priors, plus contexts and classes for several batches."""
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(CLASSES + context * DIMENSIONS + symbols, DIMENSIONS))
    class_mass = np.geomspace(1, 1e-12, CLASSES)
    network = bilinear.Network(weights, None, class_mass / class_mass.sum(), context)
    contexts = rng.integers(symbols, size=(3000, context))
    return network, contexts, rng.integers(CLASSES, size=len(contexts))


@pytest.mark.parametrize("symbols, context", [(1, 4), (6, 4), (5000, 1), (5000, 7)])
def test_log_probabilities_match_per_token_reference(symbols, context):
    network, contexts, classes = random_case(symbols, context)
    outputs, positions, inputs = np.split(network.weights, [CLASSES, -symbols])
    predicted = inputs[contexts].reshape(len(contexts), -1) @ positions
    logits = predicted @ outputs.T + np.log(network.unigram)
    expected = logits[np.arange(len(classes)), classes] - np.logaddexp.reduce(
        logits, axis=1
    )

    assert network.log_probabilities(contexts, classes) == pytest.approx(
        expected, abs=1e-5
    )


def test_duplicate_contexts_are_normalised_once(monkeypatch):
    network, contexts, classes = random_case(symbols=6, context=4)
    sizes, original_exp = [], np.exp

    def exp_spy(values, **kwargs):
        sizes.append(values.size)
        return original_exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", exp_spy)
    network.log_probabilities(contexts, classes)

    assert sum(sizes) == len(np.unique(contexts, axis=0)) * CLASSES


@pytest.mark.parametrize("width", [3, 16])
@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_scatter_add_matches_sequential_addition(width, kind):
    rng = np.random.default_rng(0)
    rows = rng.integers(5, size=100)
    vectors = rng.normal(size=(100, width)).astype(kind)
    sums, expected = np.zeros((2, 7, width), kind)
    for row, vector in zip(rows, vectors):
        expected[row] += vector

    bilinear._scatter_add(sums, rows, vectors)

    np.testing.assert_array_equal(sums, expected)
