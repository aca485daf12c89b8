"""Fixtures for the generated, edge-case and empty corpus directories."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, random_text, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic corpus with duplicates, long texts and nulls in every nullable column."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(1, 200) + f" end{n}" for n in range(5)),
    ]
    sources = ["a", "b", None]
    labels = [0, 1, 1, None]
    payloads = [*texts, *["é" * 500, "é" * 499 + "e"] * 3]
    urls = ["https://a.example/x y\r\n", None, "no url", "http://user@B.example:80/é"]
    roles = ["user", "assistant", None, "system", "[INST]"]
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"),
        documents=[
            (7 * n - 20, text, None, sources[n % 3], None)
            for n, text in enumerate(texts)
        ],
        labels=[(7 * n - 20, labels[n % 4], labels[n % 3 - 1]) for n in range(50)],
        pages=[(n, urls[n % 4], html) for n, html in enumerate(payloads)],
        conversations=[
            (n % 4, [n, 300 * n, -n, 1, None][n % 5], roles[n % 5 - n % 2], text)
            for n, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["data_dir", "awkward_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    """Run a test against the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
