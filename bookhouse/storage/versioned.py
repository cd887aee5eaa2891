"""Versioned tables that support overwrites and upserts: staging, the mart and reports.

Overwriting plain Parquet in place makes the table unavailable during the job and loses it if the
job fails. Instead, each write goes to a new numbered directory and is committed by a marker file::

    stg_bookings/00000007-full/       stg_bookings/00000007-full.done
    stg_bookings/00000008-changes/    stg_bookings/00000008-changes.done

The current state is the latest full snapshot merged with all subsequent change sets. Concurrent
writers to the same table are not supported.

A catalog cannot convert a table to a view without dropping it, so the relation type stays fixed.
A merge-on-read table (see ``expect_patches``) is always registered as a view, which can include
pending change sets. All others are registered as tables and compact each change set immediately.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from bookhouse.operators.key_filter import KeyFilter
from bookhouse.operators.lookup import memory_size_aggregates
from bookhouse.operators.skew import HotKeys, find_hot_keys
from bookhouse.settings import max_broadcast_bytes
from bookhouse.storage.catalog import Layer, Relation
from bookhouse.storage.files import Location
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import cached

_FULL = "-full"
_CHANGES = "-changes"
_DONE = ".done"
_EXPECTS_PATCHES_MARKER = "expects-patches"
_KEY_BYTES = "_key_bytes"
_REPLACING_KEY_BYTES = "_replacing_key_bytes"

# Tombstone flag for change set rows that delete their key.
DELETED = "_deleted"

# Insert flag for change set rows whose key is new to the table. They replace no existing row.
_NEW_KEY = "_new_key"

# Minimum in-memory size of a key: one slot for the row and one for a field.
_MIN_KEY_BYTES = 16

# Compact at this many change sets, or once two or more together exceed the snapshot's size.
MAX_CHANGE_SETS = 48


class VersionedTable(Relation):
    """A versioned table. :meth:`apply_changes` matches rows on ``key`` with null-safe equality.

    If ``schema`` is given, reads before the first write return an empty DataFrame.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        key: Sequence[str] = (),
        schema: str | None = None,
    ):
        super().__init__(layer, name)
        self.key = tuple(key)
        self.schema = schema
        self.location = layer.folder / name
        self._hot_keys: dict[str, HotKeys] = {}
        self._key_filters: dict[str, KeyFilter] = {}

    def versions(self) -> list[str]:
        """List the latest committed snapshot, followed by the change sets committed after it."""
        versions: list[str] = []
        for name in self._names():
            if name.endswith(_FULL + _DONE):
                versions.clear()
            if name.endswith(_DONE):
                versions.append(name.removesuffix(_DONE))
        return versions

    def exists(self) -> bool:
        return bool(self.versions())

    def expect_patches(self) -> None:
        """Enable merge-on-read: keep change sets pending and register the table as a view.

        If it is already registered as a table, it is briefly unavailable during this one-time switch.
        """
        if not self.expects_patches():
            (self.location / _EXPECTS_PATCHES_MARKER).make_empty_file()
            self.publish()

    def expects_patches(self) -> bool:
        return (self.location / _EXPECTS_PATCHES_MARKER).exists()

    def has_few_changes(self, without_new_keys: bool = False) -> bool:
        """Return whether the pending change keys fit in a broadcast, so reads need no shuffle."""
        size_files = self._pending_files(
            _REPLACING_KEY_BYTES if without_new_keys else _KEY_BYTES
        )
        if not all(file.exists() for file in size_files):
            return False
        return sum(file.read_number() for file in size_files) <= max_broadcast_bytes(
            self.spark
        )

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        return self._read(self._schema())

    @contextmanager
    def read_part(
        self, filter_by_key: Callable[[DataFrame], DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield the rows whose keys pass ``filter_by_key``, cached for a ``with`` block.

        All versions are filtered in a single scan, and only the matching rows are merged.
        """
        versions, schema = self.versions(), self._schema()
        if len(versions) <= 1:
            with cached(filter_by_key(self._read(schema))) as subset:
                yield subset
            return
        query = self._standing_sql("{rows}", "{changes}", schema)
        with cached(filter_by_key(self._read_versions(versions, schema))) as matched:
            # Populate the cache first, or both sides of the join would compute it concurrently.
            matched.count()
            rows = matched.where(~col(DELETED))
            changes = matched.where("_version > 0")
            with cached(self.spark.sql(query, rows=rows, changes=changes)) as subset:
                yield subset

    def read_with(self, extra_schema: str) -> DataFrame:
        """Read the table with extra columns from pending changes, null for all other rows."""
        return self._read(f"{self._schema()}, {extra_schema}")

    def net_changes(self, change_sets: Sequence[str]) -> DataFrame:
        """Return the latest change per key in a subset of :meth:`versions`, with ``_deleted``."""
        changes = self._read_change_sets(change_sets, self._schema())
        query = self._last_per_key_sql("{changes}", "{changes}", self.has_few_changes())
        return self.spark.sql(query, changes=changes).drop("_version", _NEW_KEY)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from this table."""
        self._finish(self._write(rows, _FULL))
        self.schema = rows.schema.toNullable().toDDL()
        self.publish()

    def apply_changes(
        self,
        changes: DataFrame,
        delete: Column | None = None,
        is_new: str | None = None,
    ) -> DataFrame:
        """Upsert ``changes`` (one row per key), deleting the keys for which ``delete`` is true.

        A merge-on-read table writes only the changes; that mode is enabled if this is the table's
        first write. Return the changes as stored, including columns outside the table's schema.
        Applying the same changes is idempotent.

        ``is_new`` optionally names a column that is true only for keys not currently in the table.
        Readers treat those rows as plain inserts, so the flag must be recomputed before a retry.
        """
        if not self.key or not (self.schema or self.exists()):
            raise ValueError(
                f"{self.sql_name} needs a key and a schema to take changes."
            )
        if not self.exists():
            self.expect_patches()
        if is_new:
            changes, flagged = changes.drop(is_new), changes.withColumnRenamed(
                is_new, _NEW_KEY
            )
        else:
            flagged = changes.withColumn(_NEW_KEY, lit(False))
        if self.exists() or delete is not None:
            version = self._add_change_set(
                flagged, lit(False) if delete is None else delete
            )
        else:
            # With no deletes, the changes can serve as the initial snapshot.
            version = self._write(changes, _FULL)
            self._finish(version)
        if self._is_due_for_folding():
            self.replace(self.read())
        else:
            self.publish()
        return self.spark.read.schema(changes.schema).parquet(self._uri(version))

    def publish(self) -> None:
        """Atomically point the catalog entry at the current version."""
        versions = self.versions()
        if len(versions) > 1 and not self.expects_patches():
            self.replace(self.read())
        elif len(versions) > 1:
            self._list_as_view(self._view_sql(versions, self._schema()))
        elif versions and self.expects_patches():
            source = f"parquet.`{self._uri(versions[0])}`"
            self._list_as_view(f"SELECT {_column_list(self._schema())} FROM {source}")
        elif versions:
            self._list_as_table(self._uri(versions[0]), self._schema())

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, for a retention job to expire."""
        versions = self.versions()
        return [
            self._uri(name) for name in self._names() if versions and name < versions[0]
        ]

    def _uri(self, name: str) -> str:
        return f"{self.location.uri}/{name}"

    def _names(self) -> list[str]:
        names = self.location.names() if self.location.exists() else []
        return [name for name in names if name.partition("-")[0].isdigit()]

    def _schema(self) -> str:
        """Return the declared schema, falling back to the schema of the stored snapshot."""
        if self.schema:
            return self.schema
        if not self.exists():
            raise FileNotFoundError(
                f"{self.sql_name} is not built at {self.location.uri}."
            )
        return self.spark.read.parquet(self._uri(self.versions()[0])).schema.toDDL()

    def _read(self, schema: str) -> DataFrame:
        versions = self.versions()
        if not versions:
            return create_small_dataframe(self.spark, [], schema)
        snapshot, *change_sets = versions
        if not change_sets:
            return self.spark.read.schema(schema).parquet(self._uri(snapshot))
        older = self._read_versions(versions[:-1], schema).where(~col(DELETED))
        changes = self._read_change_sets(change_sets, schema)
        query = self._overlay_sql("{older}", "{changes}", schema, versions[-1])
        if self.has_few_changes(without_new_keys=self._new_keys_are_marked()):
            return self.spark.sql(query, older=older, changes=changes)
        likely_changed, unchanged = self._changed_keys(change_sets).split(older)
        merged = self.spark.sql(query, older=likely_changed, changes=changes)
        return unchanged.drop(DELETED, _NEW_KEY, "_version").unionByName(merged)

    def _changed_keys(self, change_sets: Sequence[str]) -> KeyFilter:
        """Return a key filter for ``change_sets`` so most existing rows can skip the shuffle."""
        latest_version = change_sets[-1]
        if latest_version not in self._key_filters:
            changes = self._read_change_sets(change_sets, self._schema())
            keys = changes.where(f"{_NEW_KEY} IS NOT TRUE").select(*self.key)
            self._key_filters = {latest_version: KeyFilter.of(keys, keys.count())}
        return self._key_filters[latest_version]

    def _pending_files(self, name: str) -> list[Location]:
        return [self.location / f"{version}/{name}" for version in self.versions()[1:]]

    def _new_keys_are_marked(self) -> bool:
        """Return whether all pending change sets have ``_new_key``; older releases omitted it."""
        return all(file.exists() for file in self._pending_files(_REPLACING_KEY_BYTES))

    def _read_change_sets(self, change_sets: Sequence[str], schema: str) -> DataFrame:
        meta_ddl = f"{DELETED} boolean, {_NEW_KEY} boolean, _version int"
        return self.spark.read.schema(f"{schema}, {meta_ddl}").parquet(
            *map(self._uri, change_sets)
        )

    def _read_versions(self, versions: Sequence[str], schema: str) -> DataFrame:
        """Read ``versions`` in a single scan, treating snapshot rows as upserts at version 0.

        With a union of scans, Spark would repeat a semi or anti join for each branch.
        """
        is_change = col("_version").isNotNull()
        meta_columns = {
            DELETED: is_change & col(DELETED),
            "_version": zeroifnull("_version"),
        }
        return self._read_change_sets(versions, schema).withColumns(meta_columns)

    def _next_number(self) -> int:
        return 1 + max(map(_parse_version_number, self._names()), default=0)

    def _write(self, rows: DataFrame, kind: str) -> str:
        version = f"{self._next_number():08d}{kind}"
        rows.write.parquet(self._uri(version))
        return version

    def _finish(self, version: str) -> None:
        (self.location / (version + _DONE)).make_empty_file()

    def _add_change_set(self, changes: DataFrame, delete: Column) -> str:
        """Write a change set. An empty one is left uncommitted to avoid read overhead."""
        if not self.exists():
            self.replace(self.read())
        meta_columns = {
            DELETED: delete.eqNullSafe(True),
            _NEW_KEY: col(_NEW_KEY).eqNullSafe(True),
            "_version": lit(self._next_number()),
        }
        metrics = Observation()
        size_aggs = [
            agg.alias(name)
            for name, agg in memory_size_aggregates(changes[self.key]).items()
        ]
        n_new = count_if(_NEW_KEY).alias("n_new")
        version = self._write(
            changes.withColumns(meta_columns).observe(metrics, *size_aggs, n_new),
            _CHANGES,
        )
        if metrics.get["n_rows"]:
            n_bytes = metrics.get["n_bytes"]
            replacing_bytes = n_bytes - metrics.get["n_new"] * _MIN_KEY_BYTES
            (self.location / f"{version}/{_KEY_BYTES}").write_number(n_bytes)
            (self.location / f"{version}/{_REPLACING_KEY_BYTES}").write_number(
                replacing_bytes
            )
            self._finish(version)
        return version

    def _size(self, version: str) -> int:
        return (self.location / version).size_bytes()

    def _is_due_for_folding(self) -> bool:
        snapshot_size, *sizes = map(self._size, self.versions())
        return len(sizes) >= MAX_CHANGE_SETS or (
            len(sizes) > 1 and sum(sizes) > snapshot_size
        )

    def _last_per_key_sql(self, rows: str, changes: str, can_broadcast: bool) -> str:
        """Build SQL for ``rows`` not superseded by later ``changes``, reading only change keys."""
        join_condition = " AND ".join(
            f"old.`{column}` <=> new.`{column}`" for column in self.key
        )

        def anti_join_sql(key_predicate: str, join_hint: str) -> str:
            return f"""
                SELECT /*+ {join_hint}(new) */ * FROM (SELECT * FROM {rows} WHERE {key_predicate}) old
                ANTI JOIN (SELECT * FROM {changes} WHERE {key_predicate}) new
                ON {join_condition} AND new._version > old._version
            """

        if can_broadcast:
            return anti_join_sql("true", "BROADCAST")
        # Hot keys are safe to broadcast: the list is bounded, with at most one row each per change set.
        is_hot = self._find_hot_keys().contain_sql(self.key)
        return f"{anti_join_sql(f'NOT {is_hot}', 'MERGE')} UNION ALL {anti_join_sql(is_hot, 'BROADCAST')}"

    def _find_hot_keys(self) -> HotKeys:
        """Find the snapshot's hot keys. Only snapshots can repeat keys, e.g. after manual edits."""
        snapshot = self.versions()[0]
        if snapshot not in self._hot_keys:
            snapshot_df = self.spark.read.schema(self._schema()).parquet(
                self._uri(snapshot)
            )
            self._hot_keys = {snapshot: find_hot_keys(snapshot_df, self.key)}
        return self._hot_keys[snapshot]

    def _standing_sql(self, rows: str, changes: str, schema: str) -> str:
        """Build SQL selecting the table's columns from ``rows`` not superseded by ``changes``."""
        has_flag = self._new_keys_are_marked()
        superseding = (
            f"(SELECT * FROM {changes} WHERE NOT {_NEW_KEY})" if has_flag else changes
        )
        can_broadcast = self.has_few_changes(without_new_keys=has_flag)
        latest_sql = self._last_per_key_sql(rows, superseding, can_broadcast)
        return f"SELECT {_column_list(schema)} FROM ({latest_sql})"

    def _overlay_sql(
        self, older: str, changes: str, schema: str, latest_version: str
    ) -> str:
        """Build SQL to union still-current ``older`` rows with the latest upserts (no join needed)."""
        return f"""
            {self._standing_sql(older, changes, schema)}
            UNION ALL
            SELECT {_column_list(schema)} FROM {changes}
            WHERE NOT {DELETED} AND _version = {_parse_version_number(latest_version)}
        """

    def _view_sql(self, versions: Sequence[str], schema: str) -> str:
        """Build the merge-on-read view SQL. Each path reference costs a listing and a Spark job."""
        snapshot, *change_sets = versions
        columns = _column_list(schema)
        pattern = "{" + ",".join(change_sets) + "}"
        return f"""
            WITH changes AS (SELECT * FROM parquet.`{self._uri(pattern)}`),
            older AS (
                SELECT {columns}, 0 AS _version FROM parquet.`{self._uri(snapshot)}`
                UNION ALL
                SELECT {columns}, _version FROM changes
                WHERE NOT {DELETED} AND _version < {_parse_version_number(versions[-1])}
            )
            {self._overlay_sql("older", "changes", schema, versions[-1])}
        """


def _column_list(schema: str) -> str:
    return ", ".join(f"`{name}`" for name in StructType.fromDDL(schema).names)


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])
