"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.jobs import JOBS
from riskloom.operators import joins, matching, similarity
from riskloom.sources import schemas, scratch
from riskloom.sources.inputs import parse_columns
from riskloom.sources.schemas import Table
from riskloom.statements import build_statement

ALL_TABLES = [table for table in vars(schemas).values() if isinstance(table, Table)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

RATINGS = [
    {"country": "Lowland", "risk_level": "Low", "aml_compliance_score": 90},
    {"country": "Midland", "risk_level": "Medium", "aml_compliance_score": 70},
    {"country": "Highland", "risk_level": "High", "aml_compliance_score": 30},
    {"country": "Peak, The", "risk_level": "High", "aml_compliance_score": None},
    {"country": "Fogland", "risk_level": None, "aml_compliance_score": 55},
]


def transaction(transaction_id: int, **fields) -> dict:
    """Build a default transaction row for client 1, applying ``fields`` as overrides."""
    defaults = {
        "client_id": 1,
        "transaction_amount": "100",
        "transaction_date": "2025-03-01",
        "transaction_type": "Deposit",
        "status": "Completed",
        "origin_country": "Lowland",
        "destination_country": "Lowland",
        "posted_at": datetime(2025, 3, 1, 12),
    }
    return {"transaction_id": transaction_id, **defaults, **fields}


def make_transfer(
    transaction_id: int,
    sender: int,
    receiver: int,
    amount: object = 20_000,
    day: object = "2025-03-01",
) -> dict:
    """Build a transaction row for a completed internal transfer."""
    overrides = {
        "transaction_type": "Transfer",
        "transaction_amount": str(amount),
        "transaction_date": str(day),
    }
    return transaction(
        transaction_id, client_id=sender, counterparty_id=receiver, **overrides
    )


def client(client_id: int, **fields) -> dict:
    """Build a default synthetic client row, applying ``fields`` as overrides."""
    defaults = {
        "name": f"Person {client_id}",
        "date_of_birth": "1980-01-01",
        "age": 45,
        "country": "Lowland",
        "email": f"person{client_id}@mail.example",
        "registration_date": "2020-01-01",
        "kyc_status": "Verified",
        "customer_type": "Individual",
    }
    return {"client_id": client_id, **defaults, **fields}


def make_catalog_row(
    rule_id: int,
    condition: str | None,
    name="CLIENT RULE - Test",
    weight=0.5,
    active=True,
) -> dict:
    """Build a row for a user-supplied rule catalog."""
    return {
        "rule_id": rule_id,
        "rule_name": name,
        "rule_condition": condition,
        "risk_weight": weight,
        "active": active,
    }


def create_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Create an Arrow table with the declared schema, filling missing fields with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_typed_df(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with columns parsed to the types that operators expect."""
    return parse_columns(
        spark.createDataFrame(create_arrow_table(table, rows), table.ddl), table
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema. Requires at least one row."""
    return scratch.create_parameter_table(
        spark, dict(zip(StructType.fromDDL(schema).names, zip(*rows))), schema
    )


def write_inputs(input_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet. Country ratings default to ``RATINGS``, other tables to empty."""
    input_dir.mkdir(exist_ok=True)
    rows_by_table = {"country_ratings": RATINGS, **rows_by_table}
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            input_dir / f"{table.name}.parquet",
        )
    return str(input_dir)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def lowered_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the code paths for large datasets."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with pytest.MonkeyPatch.context() as patch, session_options(spark, options):
        patch.setattr(scratch, "TINY_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 20)
        patch.setattr(matching, "TILE_ROWS", 3)
        patch.setattr(similarity, "SMALL_GROUP", 2)
        yield


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, input_dir: Path | str
) -> dict[str, Future]:
    """Run the jobs for the selected tests that use a fixture, returning futures of Arrow tables by job name.

    Jobs run concurrently because one small job leaves most cores idle. Errors are raised when a test gets the result.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    run_job = inheritable_thread_target(spark)(
        lambda name: JOBS[name](spark, str(input_dir)).toArrow()
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def create_database(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table in the directory."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(input_dir) / f"{table.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, input_dir: Path | str
) -> int:
    """Assert that columns, types and rows match a DuckDB query on the same inputs. Return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = create_database(input_dir).sql(sql).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
    return expected.num_rows


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, input_dir: Path | str
) -> int:
    """Run :func:`assert_matches_sql` with the named SQL statement from the library."""
    return assert_matches_sql(result, build_statement(name), input_dir)
