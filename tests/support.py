"""Shared test helpers."""

import io
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookhouse.schemas import RAW_SCHEMA, TYPED_SCHEMA
from bookhouse.sources.parquet_deliveries import DELIVERY_SCHEMA
from bookhouse.sources.snapshot import SNAPSHOT_TABLES
from bookhouse.storage.frames import create_small_dataframe

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample data {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def connect_duckdb(snapshot_dir: str):
    connection = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        # Use a table, not a view: Parquet statistics exclude NaN, so predicate pushdown would miss it.
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{snapshot_dir}/{table}.parquet'"
        )
    return connection


def fetch_sql_rows(snapshot_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(snapshot_dir).execute(sql).fetchall()


def to_multiset(rows: Iterable[Sequence] | DataFrame) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding doubles to 11 significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10e}")
        return value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} extra rows such as {list(extra)[:3]}, "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def assert_matches_sql(result: DataFrame, snapshot_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the DuckDB query's schema (names, types and order) and rows."""
    connection = connect_duckdb(snapshot_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    columns = connection.execute("DESCRIBE expected").fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in columns
    ]
    assert_same_rows(result, connection.execute("FROM expected").fetchall())


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 4, day, hour, minute)


_RAW_DEFAULTS = {
    "type": "hotel",
    "location": "Northport",
    "name": "Blue Inn",
    "category": "budget",
    "rating": "4.5",
    "price": "100",
    "loaded_at": at(1),
    "source_file": "file:///drop/north_1.json",
}


def raw_row(booking_id: object, **values: object) -> tuple:
    """Build a raw row from valid defaults, with ``values`` as overrides."""
    return (
        None if booking_id is None else str(booking_id),
        *(_RAW_DEFAULTS | values).values(),
    )


def typed_row(booking_id: int | None, **values: object) -> tuple:
    """Build the staging equivalent of :func:`raw_row`, with ``values`` as overrides."""
    return (
        booking_id,
        *(_RAW_DEFAULTS | {"rating": 4.5, "price": 100} | values).values(),
    )


def make_raw_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, RAW_SCHEMA)


def make_typed_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, TYPED_SCHEMA)


def booking(
    booking_id: object, booking_type: str | None = "hotel", **metadata: object
) -> dict:
    """Build one booking record for a JSON delivery."""
    metadata = {
        "name": "Blue Inn",
        "category": "budget",
        "rating": 4.5,
        "price": 100,
    } | metadata
    return {
        "booking_id": booking_id,
        "type": booking_type,
        "location": "Northport",
        "metadata": metadata,
    }


def write_json_delivery(path: Path, *bookings: dict | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps({"bookings": bookings}, indent=2))


def write_parquet_delivery(path: Path, *ids: int | None, price: float = 200.0) -> None:
    defaults = {
        "type": "flight",
        "location": "Southby",
        "name": "Red Jet",
        "category": "charter",
    }
    rows = [
        {"booking_id": id_, **defaults, "rating": 4.0, "price": price} for id_ in ids
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(DELIVERY_SCHEMA)), file)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def brute_force_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> dict[object, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted([components[src], components[dst]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure_once(
    monkeypatch, target: object, method: str, after: bool = False
) -> None:
    """Make the next call to ``method`` raise ``Stopped``, running it first if ``after`` is true."""
    original = getattr(target, method)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(target, method, original)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method, fail_once)


def within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a == b[1:] or a[1:] == b
