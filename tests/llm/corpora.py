"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "  Two\twords \n",
    "ÄRGER ärger İstanbul ΣΟΦΟΣ 漢字 🙂🙂 no break wide\u0085next",
    "nul\x00byte \x1c\x1f nul\x00 nul",
    "x" * 70_000,
    "x" * 69_999 + "y",
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row key size salt batch hashes lines dropped kept n_lines n_words score digest original "
    "host_key row_hash id_hash source_key taken target epoch spans ids n_links a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build documents from (id, text[, source]) rows, adding columns to expose name collisions."""
    return with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_duckdb_query(query: str, data_dir: str, table: str = "documents") -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(query))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
