"""Builders for small test corpora. All words and texts are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kerbwatt.runtime import create_local_dataframe

LONG_TEXT = " ".join(f"word{i % 5_003} and." for i in range(60_000))

# Null, empty, blank, non-alphabetic, duplicate, non-Latin, one huge word, and longer than a block.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 !? 34",
    *["So it is."] * 2,
    "日本語 🙂",
    "x" * 9_000,
    LONG_TEXT,
]


def make_documents(spark, texts):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark, *extra_columns):
    """Build ``EDGE_CASE_TEXTS`` documents plus a duplicate, a null ID and extra string columns."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "So it is."), (None, "No id here.")]
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def words(rng, count, alphabet="abcdefghijklmnop"):
    """Generate random words, nearly all distinct."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def stored(data_dir, table):
    """Read a table from a sample directory into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def run_sql(statement, **tables):
    """Run a DuckDB statement against the named pandas or Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))
