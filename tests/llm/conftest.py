"""Small corpora with odd rows. All texts are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_dropped string, score string"


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the of and river stone Lamp bird, cloud. paper green walks under old gate".split()) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> dict[int, str | None]:
    """Texts by id: null, empty, white space, repeated, nearly repeated, very long, and with shared lines."""
    rng = random.Random(7)
    base = _sentence(rng, 120)
    footer = "All visitors must leave the garden before it closes at night."
    texts = [None, "", " \t\n\x0b", "7 8 9", "one", "two words", base, base, base.upper(), base.replace("river", "brook", 1)]
    texts += [f"{_sentence(rng, 30)}\n{footer}\n{_sentence(rng, 9)}" for _ in range(6)]
    texts += [f"{footer}\n  {footer.upper()} \n\n", "漢字 é 😀 ▁x", "a" * 3000, _sentence(rng, 8000)]
    texts += [_sentence(rng, rng.randint(3, 80)) for _ in range(40)]
    return {i * 3 + 1: text for i, text in enumerate(texts)}


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table, with nulls in other columns and extra columns whose names clash."""
    rows = [
        (i, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else f"s{i % 4}", None, "extra", "extra")
        for i, t in corpus.items()
    ]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
