"""Catalog schemas, tables and views that expose a warehouse to SQL users.

The warehouse directory is the source of truth and the catalog only references it, so the library
behaves the same with a metastore and with a session's in-memory catalog.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookhouse.storage.files import Location

TABLE, VIEW = "table", "view"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} cannot name a layer or table: use letters, digits and '_'."
        )
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Layer:
    """A warehouse directory and its corresponding catalog schema."""

    def __init__(
        self, spark: SparkSession, name: str, folder: Location, prefix: str = ""
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.sql_name = _quote_identifier(prefix + name)
        self._created = False

    def create(self) -> None:
        """Create the layer's directory and catalog schema if they do not exist."""
        if self._created:
            return
        self.folder.make_folder()
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.sql_name} LOCATION {_quote_literal(self.folder.uri)}"
        )
        database = self.spark.catalog.getDatabase(self.sql_name)
        db_location = Location(self.spark, unquote(database.locationUri))
        if db_location.uri != self.folder.uri:
            raise ValueError(
                f"Schema {self.sql_name} belongs to {db_location.uri}, not to {self.folder.uri}. "
                "Give this warehouse a prefix of its own."
            )
        self._created = True

    def relation_names(self) -> list[str]:
        """Return the sorted names of the tables and views registered in this layer."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.sql_name}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)


class Relation:
    """A table or view in a layer."""

    def __init__(self, layer: Layer, name: str):
        self.spark = layer.spark
        self.layer = layer
        self.name = name
        self.sql_name = f"{layer.sql_name}.{_quote_identifier(name)}"

    def __str__(self) -> str:
        return self.sql_name

    def read(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def publish(self) -> None:
        """Ensure this relation is registered in the catalog if its data is stored externally."""

    def kind(self) -> str | None:
        """Return the catalog type, ``"table"`` or ``"view"``, or None if not registered."""
        if not self.spark.catalog.tableExists(self.sql_name):
            return None
        return (
            VIEW
            if self.spark.catalog.getTable(self.sql_name).tableType == "VIEW"
            else TABLE
        )

    def _list_as_table(self, path: str, schema: str) -> None:
        """Register an external Parquet table at ``path``. The catalog does not own the data."""
        self.layer.create()
        kind = self.kind()
        if kind == TABLE and self.spark.table(
            self.sql_name
        ).schema == StructType.fromDDL(schema):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET LOCATION {_quote_literal(path)}"
            )
            return
        if kind:
            self.spark.sql(f"DROP {kind} {self.sql_name}")
        self._create_table(path, schema)

    def _create_table(self, path: str, schema: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({schema}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_literal(path)}"
        )

    def _list_as_view(self, query: str) -> None:
        self.layer.create()
        if self.kind() == TABLE:
            self.spark.sql(f"DROP TABLE {self.sql_name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")


class View(Relation):
    """A SQL view, which always reflects the current contents of its source tables."""

    def define(self, query: str) -> None:
        self._list_as_view(query)
