"""Small corpora. All texts, including the garbled ones, are made up for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewledger.llm import corpus
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "  Padded  on both\tsides \n",
    "It's THE end's 'll <|endoftext|> <s> </s> <0x0A> ▁mark",
    "no break    wide 　 \x85next \x1c  ",
    "ÉCOLE école İstanbul ǅ é ́",
    "漢字とかな \U0001f600 \U0002070e \x00 � \U0010ffff",
    " " * 70 + "indented" + " " * 1_500,
    "ab" * 20_000,
    "line\n" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    score size row held_out set digest key kept ids lot weight target place rank cell capture
    prefix queue group taken start
""".split()


def tokenize(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(corpus.WORD_PATTERN, (text or "").encode().lower().decode())


def random_sentence(
    rng: random.Random, num_words: int, syllables: str = "the an re on ing st ea ly"
) -> str:
    """Generate a sentence of random words built from the given syllables."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` to test for name collisions with the operators' internal columns."""
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows and add conflicting columns."""
    return with_conflicting_columns(create_df(spark, rows, corpus.TABLES["documents"]))


def edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return a row per edge-case text, plus a duplicate row, an ID with two texts and a null ID."""
    duplicates = [
        (first_id - 1, "twice over"),
        (first_id - 1, "twice over"),
        (first_id - 1, "other"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *duplicates, (None, "nobody's text")]
