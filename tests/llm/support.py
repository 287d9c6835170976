"""Small test corpora and helpers. All texts are synthetic, and many are deliberately malformed."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import staymix.llm
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "?!... 123",
    "Café Café ́ ΣΟΦΟΣ İstanbul 日本語のテキスト \U0001f3e8\U0001f3e8",
    "no break line\x85next\x1cfield \x00 nul",
    "it's <|endoftext|> they'll </s> ##ing",
    "x" * 20_000,
    "very long text " * 20_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "record key bucket position size item fold gram first copies kept added origin count a.b".split()


def random_text(rng: Random, num_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` edits, each deleting a word or replacing it with one or two random words."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_dicts(df: DataFrame, *sort_cols: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    """Run a query's reference SQL, stored next to its module, against `tables` in DuckDB."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(
        Path(staymix.llm.__file__).with_name(f"{query_name}.sql").read_text()
    ).to_arrow_table()
