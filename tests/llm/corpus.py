"""Small synthetic corpora and helpers for the tests in this package."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCS_SCHEMA = "doc_id bigint, text string"


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (id, vector, label) rows."""
    schema = pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float32())),
            ("label", pa.int32()),
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def read_embedding_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def generate_language_text(rng: random.Random, num_words: int, language: str) -> str:
    """Generate text from a synthetic 200-word vocabulary seeded by ``language``."""
    return " ".join(
        rng.choices(
            generate_random_text(random.Random(language), 200).split(), k=num_words
        )
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def add_conflicting_columns(rows: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return rows.withColumns({name: F.lit("theirs") for name in column_names.split()})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the DataFrame's first column."""
    table = df.toArrow()
    return table.sort_by(table.column_names[0])[column].to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("EvalPython", "InArrow", "InPandas"))


def run_sql_on_table(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run a DuckDB query against one table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted(connection.sql(sql).fetchall())
