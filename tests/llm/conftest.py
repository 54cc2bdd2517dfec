"""Tables with odd rows, shared by the tests of this folder. All texts are made up for the tests."""

import os

import pytest

ODD_TEXTS = [
    None, "", " ", "one", "two  spaces and   more ", "line one\nline two\n\n \n\tlast", "café naïve 漢字 \U0001f600 ▁x",
    "same text twice", "same text twice", "!!! ??? ...", "x" * 5000, "many words " * 3000, "<|endoftext|> inside <|endoftext|>",
    "\r\n     end", "don't we'll  it's 12,345.67",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """doc_id, text and columns whose names an operator might use itself; ids repeat and may be null."""
    rows = [(k, t, "site" if k % 2 else None, k, "x") for k, t in enumerate(ODD_TEXTS)]
    rows += [(3, "one", "site", 1, None), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, `host` string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
