import os
import random
from pathlib import Path

import pytest

# Python workers import the library too, wherever they start.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).parents[2]), *filter(None, [os.environ.get("PYTHONPATH")])]
)

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, id bigint, key string, size int"

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, count: int = 60) -> str:
    """Made-up text: the same random words for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.randrange(20)}" for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows with nulls, empty and long texts, ties and repeats; four column names clash on purpose."""
    texts = {
        1: prose(1),
        2: prose(1),
        3: prose(1) + " ",
        4: None,
        5: "",
        6: " \n\t ",
        7: prose(2, 20_000),
        8: prose(3) + "\n" + prose(4),
        9: prose(5) + "\n" + prose(4) + "\n" + prose(3),
        10: "x",
        11: "Ünï 😀 cödé " + prose(6),
    }
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "k", i, "k", 1) for i, text in texts.items()]
    return [*rows, rows[0], (None, prose(9), None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
