"""Input directory fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=corpus.make_edge_case_documents(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample_dir):
    return sample_dir


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
