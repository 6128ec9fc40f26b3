import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Small rows made up for the tests: nulls, empty and very long texts, repeated rows
    and columns whose names operators use themselves."""
    word = [f"w{i * 7919 % 1009}" for i in range(30_000)]
    texts = [
        None, "", " \n", "Same text, twice over, and long enough to be found again somewhere else.",
        "SAME text, twice over, and long enough to be found again somewhere else.", " ".join(word), "é" * 70 + " ünï",
        "before " + " ".join(word[100:130]) + " after", "<|endoftext|> x<|endoftext|>", "one",
    ]
    rows = [(i, t, "src", i) for i, t in enumerate(texts)] + [(9, "one", "src", 9), (None, "one", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words long")
