"""Helpers for generating small synthetic corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    band best block bucket chunk group ids kept key license name passage position row salt score
    size start whole width words
""".split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéß"
]


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(3, 6))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(Random(seed), count))


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_deleted] = generate_words(rng, num_inserted)
    return words


def create_documents_df(
    spark: SparkSession, *rows: tuple, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with internal column names."""
    return create_df(spark, schema, *rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))
    )


def split_ascii_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()
