import os
import random

import pytest

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(TOKENIZERS, name)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, and mixed scripts and spacing."""
    rng = random.Random(7)
    words = ["the", "ing", "don't", "Größe", "你好", "12", "!!", "a", "🙂", "re", "'s", "#", "x|y"]
    joints = [" ", " ", " ", "\n", "  ", "\t", " ", "\x1c", "\r\n"]
    mixed = ["".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    line = "one line that is said again and again"
    return [None, "", " ", "\n\n", "word", line, line, "\n".join([line] * 5), "A B C D E f g h i j", "a b c d e F G H I J",
            "z" * 30_000, " ".join(rng.choice(words) for _ in range(60_000)), "<|endoftext|> x<|endoftext|>", *mixed]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents with repeated rows and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else f"src{i % 3}", None, "clash", 1.5) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[:9], "doc_id long, text string, source string, lang string, "
                                                  "fingerprint string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
