"""Synthetic test data, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.tables import create_df

SYLLABLES = "ka to mi ren sol ve du pla nor is ber ou".split()
STOP_WORDS = "the of and to in is".split()

# Names that collide with the operators' own columns or need special handling in Spark.
COLLIDING_COLUMNS = (
    *"key row result node block item seed digest digests label votes spans tiles count".split(),
    *(
        "SCORE",
        "_slice",
        "_left_slices",
        "a.b",
        "n_words",
        "threshold",
        "removed",
        "length",
    ),
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    words = [generate_word() for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long or Unicode text and null, negative or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, generate_prose(9005, 30_000)),
        (9006, "z" * 100_000),
        (9007, "İstanbul ΟΔΟΣ straße\u00a0nbsp 😀 \x00 漢字かな \u2028 e\u0301"),
        (9008, generate_prose(9008, 60)),
        (9008, generate_prose(9008, 60)),
        (9008, generate_prose(9009, 60)),
        (-5, generate_prose(9010, 60)),
        (None, generate_prose(9011, 60)),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add COLLIDING_COLUMNS as map columns, which Spark can neither hash nor compare."""
    return df.withColumns(
        {name: create_map(lit(1), lit(2)) for name in COLLIDING_COLUMNS}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
