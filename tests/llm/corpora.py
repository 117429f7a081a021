"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sources.inputs import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one two",
    "ONE  Two\n",
    "a b c\x1cd\x85e",
    "naïve 東京 🙂 é \x00 it's we'll 'd ''s  's\n's",
    "x" * 30_000,
    "la " * 2_000,
    "before<|endoftext|>after  <|endoftext|><|endoftext|>'s <|endof",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    size count key row rank hash bucket group label site region part offset length start kept quality spans chains
    repeats copies seed speaker col _spread
""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]] | dict
) -> DataFrame:
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are very unlikely to overlap with those from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(seed + 10**6, num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return words


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Return the texts keyed by unordered, random signed 64-bit ids."""
    rng = random.Random(seed)
    return {rng.randrange(-(2**63), 2**63): text for text in texts}


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
