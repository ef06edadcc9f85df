import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from llm_texts import prose

SCHEMA = "doc_id long, text string, lang string, k string, score string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain, copied, nearly copied, sharing passages, null, blank, odd and long."""
    shared = prose(99, 30)
    rows: dict[int, str | None] = {i: prose(i, 60 + i) for i in range(1, 25)}
    rows |= {30: rows[3], 31: rows[3], 32: rows[4] + " tail", 33: "x " + shared + " y", 34: shared + rows[5][:200]}
    rows |= {40: None, 41: "", 42: " \t\n ", 43: "É", 44: "a" * 3000, 45: "the " * 900, 46: "∅▁ 漢字   é🙂 x"}
    return rows | {47: prose(7, 20_000), 48: shared[:49], 49: shared[10:60]}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "xx", "clash", "clash") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
