"""Small test corpora. All text is synthetic."""

import random
from itertools import product

import duckdb
import pyarrow as pa

from cuadre.statements import build_statement

# Column names that the operators also use, to test for name collisions.
CONFLICTING_COLUMNS = [
    "text_hash",
    "row",
    "pos",
    "slot",
    "shard",
    "score",
    "lang_pred",
    "group",
    "kept",
    "words",
    "line",
    "rank",
    "removed_runs",
    "is_first",
    "token_ids",
    "matches",
    "a.b",
]

_WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lnrst", ["", "a", "ine"])
]


def prose(seed, words=80):
    return " ".join(random.Random(seed).choices(_WORDS, k=words))


def make_edge_case_rows(first_id=9000):
    """Return (id, text) rows covering nulls, blank and very long text, duplicate rows and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "x" * 70_000,
        prose("long", 30_000),
        "ñ\u00a0😀 \x00 中文",
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, prose("repeated row"))] * 2,
        (first_id + 11, prose("one id")),
        (first_id + 11, prose("same id, other text")),
        (None, prose("no id")),
        (None, None),
    ]


def documents(spark, rows, clashing=True):
    """Create a DataFrame from tuples of ID, text and optionally language and source."""
    column_names = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(
        zip(column_names, [pa.int64(), pa.string(), pa.string(), pa.string()])
    )
    table = pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)
    conflicting_exprs = [
        f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing
    ]
    return spark.createDataFrame(table).selectExpr("*", *conflicting_exprs)


def run_reference_sql(statement_name, data_dir):
    """Run the named SQL statement in DuckDB over the documents in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(build_statement(statement_name)).fetchall()
