"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hireledger.sources.literals import create_literal_df

# Column names the operators also use, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "text_key kept score size bucket count copies weight component rank spans key lot part rows "
    "statistics token_ids lang_pred record norm turns fingerprint cell point serial carried code "
    "error whitened deviation"
).split()


def generate_prose(
    seed: object,
    num_words: int,
    consonants: str = "bdgklmnprstv",
    vowels: str = "aeiou",
) -> str:
    """Generate deterministic sentences of pronounceable pseudo-words."""
    rng = random.Random(str(seed))

    def generate_word(index: int) -> str:
        syllables = (
            rng.choice(consonants) + rng.choice(vowels)
            for _ in range(rng.randint(1, 4))
        )
        text = "".join(syllables)
        return {0: text.title(), 8: f"{text}."}.get(index % 9, text)

    return " ".join(map(generate_word, range(num_words)))


def edited(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = generate_prose("long", 120_000)

# (doc_id, text) rows covering nulls, blanks, special characters, long text, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r "),
    (-4, "one"),
    (-5, "ONE"),
    (-6, "École İstanbul straße ΣΑΣ\u00a0日本語 \U0001fae0\x00 a\u2028b\x1cc"),
    (-7, "école İstanbul straße ΣΑΣ\u00a0日本語 \U0001fae0\x00 a\u2028b\x1cc"),
    (-8, LONG_TEXT),
    (-9, "w" * 70_000),
    (-10, generate_prose("repeated", 60)),
    (-10, generate_prose("repeated", 60)),
    (-11, generate_prose("shared id", 50)),
    (-11, generate_prose("shared id again", 50)),
    (None, generate_prose("no id", 50)),
    (None, None),
    (2**63 - 1, generate_prose("largest id", 50)),
]

# Embeddings that are invalid for every operator: null, or containing null, NaN or infinity.
INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("inf")],
    [-float("inf")],
]


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of vec_id and embedding, plus conflicting columns."""
    df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.repartition(3))


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame of doc_id, text, extra string and conflicting columns."""
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return with_conflicting_columns(
        create_literal_df(spark, rows, schema).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def query_documents(path: str, sql: str, view_name: str = "documents") -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {view_name} AS FROM read_parquet('{path}')")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
