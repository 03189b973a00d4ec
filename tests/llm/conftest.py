import os
import random

import pytest


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts made up for the tests, with nulls, copies, near copies, shared passages and extreme lengths.

    Columns ``n_words``, ``score`` and ``id`` clash with names that the operators use.
    """
    r = random.Random(4)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "tu", "re", "né", "ß"]) for _ in range(r.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, base = text(40), text(300)
    texts = [None, "", " ", "\n\t", "one", "one", "two words", "a\x0bb\x1cc d e", shared, text(5), text(13), text(12),
             "x" * 20_000, text(20_000), "the same again " * 200, base, base, base + " ", None]
    texts += [f"{text(r.randint(0, 60))} {shared}\n{text(r.randint(0, 60))}" for _ in range(12)]
    for _ in range(12):
        words = base.split(" ")
        words[r.randrange(300)] = word()
        texts.append(" ".join(words))
    ids = r.sample(range(-20, 1000), len(texts))
    rows = [(i, t, None if i % 5 == 0 else "en", 1, 2.0, "z") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, score double, id string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
