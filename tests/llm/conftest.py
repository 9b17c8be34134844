"""Corpus fixtures shared by all operator tests."""

import pytest

from tests.llm.corpora import Corpus, make_edge_case_docs


@pytest.fixture(scope="session")
def sample_corpus(medium) -> Corpus:
    return Corpus.read(medium)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> Corpus:
    return Corpus.write(tmp_path_factory.mktemp("odd"), make_edge_case_docs())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> Corpus:
    return Corpus.write(tmp_path_factory.mktemp("none"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(f"{request.param}_corpus")
