import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents numbered from 0, with a column that clashes with names used inside the operators."""
    def make(texts):
        rows = [(k, text, "extra") for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, component string")
    return make
