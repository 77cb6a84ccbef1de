"""Synthetic texts and tables for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.sources.tables import create_local_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "Two  words",
        "two\twords\n",
        "12 345",
        "?!",
    ),
    *(
        "no\xa0break\u2003here",
        "ÄÖ äö ß İ",
        "漢字 かな 😀",
        "nul\x00byte \x1f",
        "x" * 5000,
        "a " * 40,
    ),
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    key row rows copies size col label host path score slot node root origin weight group place
    values block body first digest evidence family tree _salt a.b
""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from (id, text) pairs, with three partitions and conflicting columns."""
    documents_df = table(spark, "documents", ((*row, "en", "web") for row in rows))
    return with_conflicting_columns(documents_df).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_tables(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, Iterable]
) -> str:
    """Write all input tables and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        df = table(spark, name, tables.get(name, []))
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int = 5000
) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words) + 1), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_removed] = [random_text(rng, 1, vocab_size)] * num_added
    return " ".join(words)


def words_of(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Tokenize the text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
