import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and empty texts, a repeated row, a very long text and an extra column."""
    words = " ".join(f"word{n % 977}" for n in range(60_000))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", None), (4, "one two", "x"), (5, words, "x"), (5, words, "x"), (6, "<|endoftext|> it's a\xa0b 日本", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")
