import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null and empty texts, copies, repeated rows, short, long and unusual ones."""
    base = " ".join(f"word{i % 97} of{i}" for i in range(120))
    texts = [None, "", " \n ", "one", "one", "Two words", base, base + " end", base.upper(), "intro " + base,
             "x" * 5000, "é à ü 漢字 it's\x1codd　space  ,, 12 'll\n" * 3, "same line\nsame line\n\nother line\nsame line",
             " ".join(["spam"] * 900), "A. B! C?\nD " * 400]
    rows = [(i, t, "en", "made-up", -1, "clash") for i, t in enumerate(texts)]
    rows += [rows[7], (None, base, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, key string")
