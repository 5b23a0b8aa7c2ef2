import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up texts with nulls, empties, repeats, a very long one and clashing column names."""
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [
        (1, passage, "x"), (2, passage, "x"), (3, f"before {passage} after", None), (4, None, "y"), (5, "", "y"), (6, "one", "z"),
        (7, "ONE", "z"), (8, " ".join(f"long{i % 977}" for i in range(30000)), "z"), (9, "x" * 50000, None), (9, "x" * 50000, None),
        (10, passage.replace("w7 ", "changed "), "x"), (None, passage, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, `key` string")
