"""Small documents, made up for the tests, with every odd case that the operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "row string, id string, size long, key string, piece int"
)


def made_up_text(rng: random.Random, n: int) -> str:
    words = ["the", "of", "Ñandú", "straße", "river", "stone", "light", "winter"]
    rare = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(3, 8))) for _ in range(n)]
    return " ".join(rng.choice([rng.choice(words), r]) + rng.choice(["", "", ",", ".\n"]) for r in rare)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(4)
    plain = [made_up_text(rng, rng.randint(60, 160)) for _ in range(30)]
    near = plain[0].split(" ")
    near[50] = "changed"
    return [
        *plain, plain[3], plain[3], " ".join(near), plain[5] + " " + plain[6], None, None, "", " \n\t", "one",
        "go " * 400, "😀 é　x " * 30, "x" * 5000, plain[7] + "\nMail a.b@mail.example.com or +1 (555) 010-0199.",
        "Cards 4111 1111 1111 1111 and 4111 1111 1111 1112, host 10.0.0.256 or 10.0.0.25.7; a@b c@d.e_f@g.h",
        made_up_text(rng, 20_000),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [
        (None if i == 20 else i, t, "en", None if i % 7 == 6 else f"host{i % 3}", 1, "r", "i", 2, "k", 3)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)  # one row stands twice
