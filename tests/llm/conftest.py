"""Small document tables made up for these tests, odd rows included."""

import random

import pytest

LICENSE = "Licensed to everyone under the Example Licence, version 2."
TOKEN_LINE = "api_key = ZXhhbXBsZS1vbmx5"  # made up for the test


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice(["ta", "ri", "on", "es", "é", "mu"]) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    passage = _words(rng, 40)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "short", 4: "ab " * 30_000}
    for i in range(5, 40):
        out[i] = _words(rng, rng.randint(20, 200))
        if i % 3 == 0:
            out[i] = f"{out[i][:100]}\n  {LICENSE.upper() if i % 2 else LICENSE}\t\n{out[i][100:]}"
        if i % 5 == 0:
            out[i] = out[i][:60] + passage + out[i][60:]
    out[40], out[41] = out[10], out[10] + " more"
    out[42] = f"日本語のテキスト 🙂 \x00\n{TOKEN_LINE}\n\n▁x   y"
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those that the operators add."""
    rows = [(i, text, "own", i) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_lines long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
