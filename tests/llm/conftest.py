import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder with the public vocabulary files, from TOKENIZER_DIR."""
    root = os.environ.get("TOKENIZER_DIR")
    if not root:
        pytest.skip("TOKENIZER_DIR is not set")
    return root


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, blanks, copies, a very long text and columns with clashing names."""
    sentence = "the quick brown fox jumps over the lazy dog while seven wizards mix black quartz in Zürich "
    long_text = " ".join(f"word{i % 977} term{i}" for i in range(30_000))
    texts = [None, "", "  \n\t ", "one", "one", sentence * 3, sentence * 3, sentence * 3 + "today", long_text,
             "12345 !!! 678", "x" * 20_000, None]
    rows = [(i, t, None if i % 4 == 3 else "en", None, i, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, key int, component int")
