"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flagfall import crosscheck
from flagfall.sources.workspace import create_small_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "id",
        "version",
        "row",
        "hash",
        "keep",
        "n_lines",
        "node",
        "block",
        "repeat",
        "score",
        "good",
        "quality",
    ),
    *(
        "spans",
        "start",
        "length",
        "ids",
        "item_id",
        "kept",
        "stratum",
        "words",
        "count",
        "a.b c",
    ),
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random sentences. Texts from different seeds are unlikely to share a phrase."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeilnorstuméß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


# Null, empty, blank, short and very long texts, a duplicate row, two texts with the same id, and null and negative ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\r\n"),
    (9004, "Ünï 😀 çode\x00"),
    (9005, "\n".join(generate_prose(seed, 100) for seed in range(9100, 9400))),
    (9006, generate_prose(9006, 60)),
    (9006, generate_prose(9006, 60)),
    (9007, generate_prose(9007, 30)),
    (9007, generate_prose(9008, 40)),
    (None, generate_prose(9009, 50)),
    (None, None),
    (-9010, generate_prose(9010, 20)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding null metadata columns and `CLASHING_COLUMNS`."""
    metadata_columns = {
        "lang": expr("string(NULL)"),
        "source": expr("string(NULL)"),
        "n_chars": expr("bigint(NULL)"),
    }
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("unrelated"))
    return create_small_df(spark, list(rows), "doc_id BIGINT, text STRING").withColumns(
        metadata_columns | extra_columns
    )


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id BIGINT, quality INT")


def items(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, list(rows), "item_id BIGINT, text STRING")


def write_corpus(
    spark: SparkSession,
    corpus_dir: Path,
    rows: Iterable = (),
    labels: Iterable = (),
    benchmark: Iterable = (),
) -> str:
    tables = dict(
        documents=make_documents_df(spark, rows),
        labels=make_labels_df(spark, labels),
        benchmark=items(spark, benchmark),
    )
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def read_stored_rows(corpus_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a sample table as row tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{corpus_dir}/{table}.parquet").columns[:2]
            )
        )
    )


def run_reference_query(corpus_dir: str, query_name: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    return connection.sql(crosscheck.load_sql_statements()[query_name]).to_arrow_table()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, ignoring order but counting duplicates. Arrays become tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, (df.selectExpr(*columns) if columns else df).collect())
    )
