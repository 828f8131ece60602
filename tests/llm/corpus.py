"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be bo da de di fa fe ka ko la le lo ma me mi na ne no pa ra re ri sa se ta te to va ve zu ñé".split()
_FUNCTION_WORDS = "the of and to in is a it".split()

# Extra columns whose names collide with the operators' output and intermediate columns, or need quoting.
CONFLICTING_COLUMNS = "N_Words n_tokens score kept votes row_key document size hit_spans kept_text place weight a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if pos % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for pos in range(n_words)
    ]
    return " ".join(
        word + "." * (pos % 11 == 10 or pos == n_words - 1)
        for pos, word in enumerate(words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return the text with ``mark`` appended to the words at the given positions."""
    return " ".join(
        word + mark * (pos in positions) for pos, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: list, partitions: int = 2) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    records = [
        (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def to_multiset(df: DataFrame, *column_names: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison, converting lists to tuples."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


# Covers nulls in every column, empty and blank texts, a duplicate row, a duplicate ID and a text longer than a chunk.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, generate_text(1, 60), "web"),
    (4, generate_text(1, 60), "web"),
    (5, generate_text(2, 50), None),
    (5, generate_text(3, 45), "Books"),
    (None, generate_text(4, 40), "école"),
    (None, None, None),
    (-7, "Two  WORDS\N{NO-BREAK SPACE}É 🌧\x00<|endoftext|>", "web"),
    (2**62, generate_text(5, 380_000), "Books"),
]
