"""A file-based table store whose overwrites never expose partially written data.

Each table is a plain directory of Parquet or CSV files, optionally partitioned, that any tool can read::

    <root>/cur_session/part-*.parquet
    <root>/_staging/<run>/...      uncommitted output of a running job
    <root>/_history/<run>/...      data replaced by that job
    <root>/_versions/<run>/...     fixed-location table versions backing the SQL views

A job writes to ``_staging``, records the directories to replace in a journal, and renames them into
place. If it fails before the journal is written, nothing changes. If it fails afterwards, the next run
completes the renames. In the meantime:

* ``TableStore`` resolves paths through the journal and returns the new data for every table.
* A SQL view returns either all old or all new rows; see ``sql_names``.
* A tool reading the directory directly gets all old rows, all new rows or an error. During a full
  overwrite the table is missing between two renames. During a partition overwrite it contains a
  marker file that makes Parquet readers fail.

Nothing is deleted: cleanup of the three underscore-prefixed directories is left to a retention policy.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from caretrail.sources import files
from caretrail.sources.sql_names import TableVersion
from caretrail.sources.tables import read_csv, write_csv
from caretrail.sources.workspace import run_concurrently

# Column used only for partitioning. It is dropped from full-table reads.
BUCKET_COLUMN = "bucket"

# Sentinel partition that marks a table as incomplete, and the marker file it contains.
INCOMPLETE = "__INCOMPLETE__"
_MARKER_FILE = "publication-under-way.parquet"
_MARKER_TEXT = "Partitions of this table are being replaced. Read it again later, or run its job to finish that.\n"

_DESCRIPTION = "_table.json"
_VERSION = "_version.json"
_commit_lock = RLock()


def get_affected_partitions(
    df: DataFrame, partition_col: Column | str = BUCKET_COLUMN
) -> list[str]:
    """Return the sorted, distinct partition values in ``df``, formatted as in partition directory names."""
    values_df = (
        df.select(partition_col)
        .toDF("value")
        .select(col("value").cast("string"))
        .distinct()
    )
    return sorted(row.value for row in values_df.collect())


class _Journal(NamedTuple):
    run: str
    paths: Mapping[
        str, bool
    ]  # Path relative to the root -> whether it has a staged replacement
    markers: Sequence[str] = ()
    versions: Sequence[dict] = ()


class _Snapshot(NamedTuple):
    description: dict
    folder: str
    partitions: dict[
        str, str
    ]  # Partition value -> table directory that currently contains it


class TableStore:
    """Manages the tables under ``root``. Requires directory rename support and one writer process at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._journal = f"{self.root}/_staging/journal.json"

    def __contains__(self, name: str) -> bool:
        return self._read_json(name, _DESCRIPTION) is not None

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        pending_tables = (path.partition("/")[0] for path in self._pending().paths)
        return sorted(
            name
            for name in {*pending_tables, *files.list_names(self.spark, self.root)}
            if name in self
        )

    def partitions(self, name: str) -> list[str]:
        """Return the table's partition values, or an empty list if the table does not exist."""
        return sorted(self._snapshot(name).partitions) if name in self else []

    def refreshed_at(self, name: str) -> datetime:
        """Return the time the table was last written."""
        return datetime.fromisoformat(self._describe(name)["refreshed_at"])

    def notes(self, name: str) -> dict:
        """Return the table's custom metadata and metrics, or an empty dict if the table does not exist."""
        return (self._read_json(name, _DESCRIPTION) or {}).get("notes", {})

    def version(self, name: str) -> TableVersion | None:
        """Return the version backing the table's SQL view, or None if it has no view."""
        version_fields = self._read_json(name, _VERSION)
        return version_fields and TableVersion(**version_fields)

    def read(self, name: str) -> DataFrame:
        """Read the full table. For Parquet, drop ``BUCKET_COLUMN`` and underscore-prefixed columns."""
        df = self._open(name, lambda value: True)
        if self._describe(name)["format"] == "csv":
            return df
        return df.drop(
            *(
                column
                for column in df.columns
                if column == BUCKET_COLUMN or column.startswith("_")
            )
        )

    def read_partitions(
        self,
        name: str,
        partition_values: Collection[str],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read all columns of the given partitions without listing files in any other partition.

        If the table does not exist and ``like`` is given, return an empty DataFrame with the schema of ``like``.
        """
        if like is not None and name not in self:
            return like.limit(0)
        return self._open(name, set(partition_values).__contains__)

    def earlier(self, names: Collection[str]) -> list["TableStore"]:
        """Return a store over the archived data of each run that fully overwrote all of the given tables."""

        def contains_all_tables(history_store: TableStore) -> bool:
            path = f"{history_store.root}/_journal.json"
            replaced_paths = (
                json.loads(files.read_text(self.spark, path))["paths"]
                if files.exists(self.spark, path)
                else {}
            )
            return all(
                name in replaced_paths and name in history_store for name in names
            )

        run_ids = files.list_names(self.spark, f"{self.root}/_history")
        return list(
            filter(
                contains_all_tables,
                (
                    TableStore(self.spark, f"{self.root}/_history/{run_id}")
                    for run_id in run_ids
                ),
            )
        )

    def setting(self, name: str, initial_value: str) -> str:
        """Return an immutable store setting, persisting ``initial_value`` on first access."""
        path = f"{self.root}/_{name}"
        if not files.exists(self.spark, path):
            files.create_text(self.spark, path, initial_value)
        return files.read_text(self.spark, path)

    def attach_names(self) -> None:
        """Register the store's SQL views in this session. Not needed with a persistent catalog."""
        with _commit_lock:
            for version in filter(None, map(self.version, self.names())):
                version.take_name(self.spark)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's writes unless it raises. DataFrames over the replaced directories become stale."""
        self.recover()
        txn = Transaction(self)
        yield txn
        if txn.replaced:
            journal = txn.finish()
            with _commit_lock:
                self.recover()
                files.create_text(
                    self.spark, self._journal, json.dumps(journal._asdict())
                )
                self.recover()

    def recover(self) -> None:
        """Apply the pending commit from the journal, if any. Each step is idempotent, so retries are safe."""
        with _commit_lock:
            journal = self._pending()
            if not journal.paths:
                return
            staging_dir, history_dir = (
                f"{self.root}/{subdir}/{journal.run}"
                for subdir in ("_staging", "_history")
            )
            for version_fields in journal.versions:
                TableVersion(**version_fields).take_name(self.spark)
            markers = [
                path
                for path in journal.markers
                if not files.exists(self.spark, f"{history_dir}/{path}")
            ]
            for path in markers:
                if not files.exists(self.spark, f"{self.root}/{path}/{_MARKER_FILE}"):
                    files.create_text(
                        self.spark, f"{self.root}/{path}/{_MARKER_FILE}", _MARKER_TEXT
                    )
            for path, has_replacement in {
                **journal.paths,
                **dict.fromkeys(markers, False),
            }.items():
                if has_replacement and not files.exists(
                    self.spark, f"{staging_dir}/{path}"
                ):
                    continue  # Already moved into place
                if files.exists(self.spark, f"{self.root}/{path}"):
                    files.rename(
                        self.spark, f"{self.root}/{path}", f"{history_dir}/{path}"
                    )
                if has_replacement:
                    files.rename(
                        self.spark, f"{staging_dir}/{path}", f"{self.root}/{path}"
                    )
            files.rename(self.spark, self._journal, f"{history_dir}/_journal.json")

    def _pending(self) -> _Journal:
        if not files.exists(self.spark, self._journal):
            return _Journal("", {})
        return _Journal(**json.loads(files.read_text(self.spark, self._journal)))

    def _folder_of(self, name: str, entry: str, journal: _Journal) -> str:
        """Return the table directory holding the committed ``entry``, which is in staging until it is moved."""
        staging_dir = f"{self.root}/_staging/{journal.run}/{name}"
        is_pending = journal.paths.get(name) or journal.paths.get(f"{name}/{entry}")
        return (
            staging_dir
            if is_pending and files.exists(self.spark, f"{staging_dir}/{entry}")
            else f"{self.root}/{name}"
        )

    def _read_json(self, name: str, entry: str) -> dict | None:
        with _commit_lock:
            path = f"{self._folder_of(name, entry, self._pending())}/{entry}"
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else None
            )

    def _describe(self, name: str) -> dict:
        if (metadata := self._read_json(name, _DESCRIPTION)) is None:
            raise KeyError(f"{self.root} holds no table {name}")
        return metadata

    def _snapshot(self, name: str) -> _Snapshot:
        with _commit_lock:
            metadata = self._describe(name)
            journal = self._pending()
            table_dir = (
                self._folder_of(name, _DESCRIPTION, journal)
                if name in journal.paths
                else f"{self.root}/{name}"
            )
            if not metadata.get("partition_by"):
                return _Snapshot(metadata, table_dir, {})
            candidate_paths = {
                f"{name}/{entry}": True
                for entry in files.list_names(self.spark, table_dir)
            } | journal.paths
            prefix = f"{name}/{metadata['partition_by']}="
            partitions = {
                path.removeprefix(prefix): self._folder_of(*path.split("/"), journal)
                for path, exists_after_commit in candidate_paths.items()
                if exists_after_commit
                and path.startswith(prefix)
                and path != prefix + INCOMPLETE
            }
            return _Snapshot(metadata, table_dir, partitions)

    def _open(self, name: str, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read a consistent snapshot. Spark lists files eagerly, so retry if another process moved any meanwhile."""
        while True:
            snapshot = self._snapshot(name)
            df = self._scan(snapshot, partition_filter)
            if self._snapshot(name) == snapshot:
                return df

    def _scan(
        self, snapshot: _Snapshot, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.description["schema"])
        partition_col = snapshot.description.get("partition_by")
        if snapshot.description["format"] == "csv":
            return read_csv(self.spark, files.escape_glob(snapshot.folder), schema)
        if not partition_col:
            return self.spark.read.schema(schema).parquet(
                files.escape_glob(snapshot.folder)
            )
        paths_by_table_dir: dict[str, list[str]] = {}
        for value, table_dir in snapshot.partitions.items():
            if partition_filter(value):
                paths_by_table_dir.setdefault(table_dir, []).append(
                    files.escape_glob(f"{table_dir}/{partition_col}={value}")
                )
        dfs = (
            self.spark.read.schema(schema)
            .option("basePath", table_dir)
            .parquet(*partition_paths)
            .select(*schema.names)
            for table_dir, partition_paths in (
                paths_by_table_dir or {snapshot.folder: []}
            ).items()
        )
        return reduce(DataFrame.union, dfs)


class Transaction:
    """Staged writes that commit together, at most one per table. ``store`` returns the old data until the commit."""

    def __init__(self, store: TableStore):
        self.store = store
        self.run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        self.staged = TableStore(store.spark, f"{store.root}/_staging/{self.run}")
        self.replaced: dict[str, bool] = (
            {}
        )  # Path relative to the root -> whether it has a staged replacement
        self._markers: list[str] = []
        self._versions: dict[str, TableVersion] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        *,
        partition_by: str | None = None,
        options: Mapping[str, object] | None = None,
        metrics: Sequence[Column] = (),
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, as Parquet or CSV, and return the staged data.

        ``partition_by`` and ``options`` are passed to the Parquet writer. ``metrics`` are named aggregates
        observed during the write. Their values are stored in the table metadata along with ``notes``.
        """
        observation = Observation()
        staging_dir = f"{self.staged.root}/{name}"
        observed_df = df.observe(observation, *metrics) if metrics else df
        if file_format == "csv":
            write_csv(observed_df, staging_dir)
        else:
            observed_df.write.options(**(options or {})).parquet(
                staging_dir, partitionBy=partition_by
            )
        notes = {**(notes or {}), **(observation.get if metrics else {})}
        self._describe(
            name, df, format=file_format, partition_by=partition_by, notes=notes
        )
        self.replaced[name] = True
        return self.staged.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_values: Collection[str],
        partition_col: str = BUCKET_COLUMN,
    ) -> DataFrame:
        """Overwrite only the given partitions with ``df`` and return the staged data."""
        self.write_partitions(name, df, partition_values, partition_col)
        return self.staged.read_partitions(name, partition_values)

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_values: Collection[str],
        partition_col: str = BUCKET_COLUMN,
        existing_df: DataFrame | None = None,
    ) -> None:
        """Overwrite partitions like ``replace_partitions``, without reading the data back.

        Rebalancing keeps the file count per partition low and splits skewed partitions.
        ``existing_df`` holds additional rows read from these partitions' files, which need no rebalancing.
        Partitions are rewritten often, so they use zstd for stronger compression than the default.
        """
        rebalanced_df = (
            df.hint("rebalance", partition_col)
            if len(partition_values) > 1
            else df.hint("rebalance")
        )
        if existing_df is not None:
            df = df.unionByName(existing_df)
            rebalanced_df = rebalanced_df.unionByName(existing_df)
        rebalanced_df.write.partitionBy(partition_col).parquet(
            f"{self.staged.root}/{name}", compression="zstd"
        )
        self._describe(name, df, format="parquet", partition_by=partition_col)
        staged_partitions = set(self.staged.partitions(name))
        if unexpected_partitions := staged_partitions - set(partition_values):
            raise ValueError(
                f"Rows for {name} lie outside the partitions to replace: {', '.join(sorted(unexpected_partitions))}"
            )
        replaced_partitions = set(self.store.partitions(name)).intersection(
            partition_values
        )
        if replaced_partitions or len(staged_partitions) > 1:
            self._markers.append(f"{name}/{partition_col}={INCOMPLETE}")
        self.replaced.update(
            {
                f"{name}/{partition_col}={value}": value in staged_partitions
                for value in sorted(staged_partitions | replaced_partitions)
            }
        )
        self.replaced[f"{name}/{_DESCRIPTION}"] = True

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append ``df`` as a new partition named after the run ID."""
        self.write_partitions(
            name, df.withColumn(BUCKET_COLUMN, lit(self.run)), [self.run]
        )

    def expose(
        self, name: str, database: str, owner_col: str | None = None, buckets: int = 1
    ) -> None:
        """Expose a table fully overwritten in this transaction as the SQL view ``database.name``.

        Later full overwrites keep the view up to date. If ``owner_col`` is set, the backing table is
        bucketed and sorted by that column.
        """
        df = self.staged.read(name)
        current_version = self.store.version(name)
        version = TableVersion(
            database=database,
            name=name,
            table=f"`{database}`.`{name}__{uuid4().hex}`",
            folder=f"{self.store.root}/_versions/{self.run}/{name}",
            columns=df.schema.toDDL(),
            owner=owner_col,
            buckets=buckets,
            earlier=(
                [current_version.table, *current_version.earlier[:1]]
                if current_version
                else []
            ),
        )
        version.write(df)
        files.create_text(
            self.store.spark,
            f"{self.staged.root}/{name}/{_VERSION}",
            json.dumps(asdict(version)),
        )
        self._versions[name] = version

    def finish(self) -> _Journal:
        """Write a new version of each fully overwritten table that has a SQL view, and return the commit journal."""
        overwritten_tables = (
            name
            for name in self.replaced.keys() - self._versions.keys()
            if "/" not in name
        )
        stale_versions = list(filter(None, map(self.store.version, overwritten_tables)))
        run_concurrently(
            self.store.spark,
            lambda old: self.expose(old.name, old.database, old.owner, old.buckets),
            stale_versions,
        )
        return _Journal(
            self.run,
            self.replaced,
            self._markers,
            list(map(asdict, self._versions.values())),
        )

    def _describe(self, name: str, df: DataFrame, **properties: object) -> None:
        metadata = {
            **properties,
            "schema": df.schema.jsonValue(),
            "refreshed_at": datetime.now(UTC).isoformat(),
        }
        files.create_text(
            self.store.spark,
            f"{self.staged.root}/{name}/{_DESCRIPTION}",
            json.dumps(metadata),
        )
