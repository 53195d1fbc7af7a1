import random

import pytest

WORDS = "the of and ein der ist que los une dans Shard river idiot99 é1 naïve 東京 #tag | &c a.b don't".split()
SPACES = [" ", " ", " ", "  ", "\n", "\t", "\n\n", "\xa0"]


def sentence(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice(SPACES) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented texts: ordinary, null, empty, blank, very long, repeated, nearly
    repeated, and with control strings of vocabularies and chat templates."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    long_text = sentence(rng, 6000)
    near = long_text.split(" ")
    near[100] = "changed"
    odd = [None, "", "   ", "\n\n", "x" * 5000, "<|endoftext|> a <|endoftext|>", "!!! ???", "line\nline\nline\nother\nline"]
    return [*base, long_text, " ".join(near), long_text, *odd, None, "", base[0], base[0]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with repeated rows and columns whose names clash
    with those of the operators."""
    rows = [(k, t, "s%d" % (k % 3) if k % 7 else None, 1, "x", k) for k, t in enumerate(texts)]
    rows += rows[-2:]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, shard string, score long").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
