"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymix.definitions import build_sql_statement
from staymix.sources.avro import AVRO, stream_avro
from staymix.sources.schemas import STAMPED_BOOKING_SCHEMA, WEATHER_READING_SCHEMA

TABLE_NAMES = (
    "bookings",
    "booking_changes",
    "hotel_weather",
    "weather_revisions",
    "hotels",
    "stay_bands",
)

# A live family booking for one night at hotel 1. Tests override only the fields under test.
DEFAULT_BOOKING = {
    "id": 1,
    "hotel_id": 1,
    "date_time": "2017-01-01 00:00:00",
    "srch_ci": "2017-01-05",
    "srch_co": "2017-01-06",
    "srch_children_cnt": 1,
}
HISTORY_STAY_DATES = {"srch_ci": "2016-10-06", "srch_co": "2016-10-09"}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for `scale`, or skip the test if `TEST_DATA_DIR` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries. Missing fields default to null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_bookings(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(
        spark,
        STAMPED_BOOKING_SCHEMA,
        (DEFAULT_BOOKING | fields for fields in overrides),
    )


def make_warm_weather(spark: SparkSession) -> DataFrame:
    """Build one warm reading per hotel (1 to 3) and check-in date of `DEFAULT_BOOKING` and `HISTORY_STAY_DATES`."""
    days = (DEFAULT_BOOKING["srch_ci"], HISTORY_STAY_DATES["srch_ci"])
    return make_df(
        spark,
        WEATHER_READING_SCHEMA,
        ((hotel, f"Inn {hotel}", day, 9.5) for hotel in (1, 2, 3) for day in days),
    )


def collect_multiset(df: DataFrame, *expressions: str) -> Counter:
    """Collect the given SQL expressions (all columns by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.selectExpr(*(expressions or ["*"])).collect()))


def executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class LandingFolder:
    """An Avro landing directory that tests append to one file at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: StructType = STAMPED_BOOKING_SCHEMA,
    ) -> None:
        folder.mkdir()
        self.folder = str(folder)
        self._spark = spark
        self._schema = schema

    def receive(self, df: DataFrame) -> DataFrame:
        """Append `df` as a single Avro file and return a streaming DataFrame over the directory."""
        df.coalesce(1).write.save(self.folder, format=AVRO, mode="append")
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_avro(self._spark, self.folder, self._schema)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared SQL definitions."""
    return connect_duckdb(data_dir).sql(build_sql_statement(query)).fetchall()


def _canonicalize(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability constraints, then sort by non-float columns followed by rounded floats."""
    dtypes = {field.name: field.type for field in table.schema}
    dtypes |= {
        name: pa.timestamp("us")
        for name, dtype in dtypes.items()
        if pa.types.is_timestamp(dtype)
    }
    table = table.cast(pa.schema(dtypes.items()))
    sort_keys = {
        name: table[name]
        for name, dtype in dtypes.items()
        if not pa.types.is_floating(dtype)
    }
    sort_keys |= {
        name: pc.round(table[name], 6) for name in dtypes if name not in sort_keys
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _canonicalize(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nshould be\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:1]
        assert (
            not mismatch.size
        ), f"{name}: {actual.take(mismatch).to_pylist()} should be {expected.take(mismatch).to_pylist()}"
