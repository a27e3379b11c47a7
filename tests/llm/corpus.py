"""Helpers for building small test corpora. All texts are synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.tables import local_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu lan mer sin tor qué".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "Éa ÉA éa",
    "no\N{NO-BREAK SPACE}break\x85here\x1fand\x00there",
    "\N{GRINNING FACE} 漢字 e\N{COMBINING ACUTE ACCENT}\r\n\r\nend\n",
    "12 34 #*$ <>|&%",
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    kept score row document text_hash version removed label features probability count key weight value digest
    piece length ids offset shard content _hash _cell _bits _may_occur
""".split()


def generate_text(
    random: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random text in which one-syllable words are frequent and longer words are rare."""
    return " ".join(
        "".join(random.choices(syllables, k=random.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    )


def mutate_text(random: Random, text: str, n_replacements: int) -> str:
    words = text.split(" ")
    for index in random.sample(range(len(words)), n_replacements):
        words[index] = f"new{random.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    lower_ascii = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(lower_ascii if lower else {})
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with doc_id, text and any extra columns."""
    return local_table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("theirs").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]),
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
