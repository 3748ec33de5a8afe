"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from starcast.operators.tables import create_local_df

SYLLABLES = "ba ne to ri lu sa mo ke di fa ün é ño".split()
FUNCTION_WORDS = "the of and a in to is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\xa0break and\x85odd\x1cspaces \x1f here",
    "ÉCOLE İstanbul ΟΔΟΣ straße é J̌ ́",
    "日本語のテキスト 😀😀 ٣٤٥ ½",
    'it\'s  they\'ll\n\n  x 12345 <|endoftext|> "quoted""" end  ',
    "nul\x00byte \x00",
]


def generate_prose(seed, num_words):
    """Generate synthetic sentences. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)

    def generate_word(index):
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + "." * (
            index % 9 == 8
        )

    return " ".join(map(generate_word, range(num_words)))


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame from a list of texts (IDs start at 0) or a dict of texts keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def rows_by_id(df):
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def run_sql(sql, docs):
    """Run a DuckDB query with ``docs`` registered as ``documents`` and return all rows."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(sql).fetchall()
