"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import pytest

from made_up_texts import edited, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, N_WORDS string"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    base = prose(1, 200)
    rows = [(i, prose(100 + i, 60 + i)) for i in range(20)]
    rows += [(20, base), (21, base), (22, edited(base, 1, 5)), (23, edited(base, 2, 9)), (24, edited(base, 3, 30))]
    rows += [(25, None), (26, ""), (27, " \n\t "), (28, "two words"), (29, "TWO words"), (30, "é 漢字 \U0001f600 ñandú, it's <|endoftext|>")]
    rows += [(31, prose(7, 30_000)), (32, base.upper()), (33, "word " * 300), (None, base), (2, rows[2][1])]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a null language and source here and there, and a column whose name clashes."""
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else f"s{(i or 0) % 3}", None, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
