"""Small corpora that the tests build themselves."""

import random

import pytest

from orderlens.llm.tables import DOCUMENT_COLUMNS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows, with extra columns whose names clash."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        clash = "1 as size, 'x' as score, 2 as kept, 3 as id, 4 as part, 5 as shard, 6 as target, 7 as _rank"
        return spark.createDataFrame(full, SCHEMA).repartition(3).selectExpr(*DOCUMENT_COLUMNS, *clash.split(", "))
    return make


def prose(seed, words):
    """Made-up text of short random words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 5))) for _ in range(words))


# NULL and empty texts, white space only, equal texts, a repeated row, a very long text and a NULL identifier.
ODD_ROWS = [(1, None), (2, ""), (3, " \t\n"), (4, prose(1, 60)), (5, prose(1, 60)), (6, prose(2, 9_000)), (7, "one"),
            (8, prose(3, 40)), (8, prose(3, 40)), (-9, prose(4, 80)), (None, prose(5, 30))]
