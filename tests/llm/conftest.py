"""Small made-up tables for the text operators."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, __site string, key string"
SYLLABLES = ["ba", "ko", "ri", "tu", "ne", "sal", "mor", "vin", "dex", "ula"]


def sentence(rng, words=40):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    """Documents with extra columns whose names operators might want for themselves."""
    return spark.createDataFrame([(i, t, None, s, None, "x", "y", "z") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for these tests: nulls, blanks, repeats, copies and one long text."""
    rng = random.Random(3)
    base = [sentence(rng, 80) for _ in range(30)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(100 + i, t.replace("ko", "Ko", 1) + " end", None) for i, t in enumerate(base[:5])]
    rows += [(200, None, "s0"), (201, "", "s0"), (202, " \n\t ", None), (203, "a", "s1"), (203, "a", "s1"),
             (None, base[0], "s1"), (204, sentence(rng, 9000), "s2"), (205, "x" * 50_000, "s2"),
             (206, "é ü   日本 \U0001f600 \u0085" * 9, "s0"), (207, "go go go\ngo go go\n" * 20, "s1")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return table(spark, odd_rows).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
