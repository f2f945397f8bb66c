"""A versioned table store with atomic multi-table commits.

Spark writes each table as ordinary files to a new folder. A version is a small JSON manifest of the
folders and files that make up each table, and it is written last. Commits are therefore atomic for
readers, an interrupted write leaves the previous version intact, and no file is ever overwritten or
deleted.

Incremental changes are merge-on-read, so their cost is proportional to the batch size: each adds a folder
of new rows and a folder of tombstones (deleted keys) without reading the table. Readers filter out
deleted rows with an anti join until `compact` removes them permanently.

    root/_versions/00000002.json
    root/shop_orders/00000002-<unique>/part-....parquet
    root/_removed/shop_orders/00000002-<unique>/part-....parquet
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit
from pyspark.sql.types import StructType

from ordermill.schema import TABLES, TABLES_BY_NAME, Table
from ordermill.session import configure, run_concurrently
from ordermill.shop import Change, Shop
from ordermill.sources.files import Folder
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.tables import create_empty_df, table_path

# Text formats need this pattern to preserve microseconds; Spark's default truncates to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": TIMESTAMP_FORMAT,
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}
MONTH_PARTITION_COLUMN = "year_month"
_FOLDER_PATTERN = "[0-9]" * 8 + "-" + "[0-9a-f]" * 32
COMMIT_RETRIES = 10

# A change tags its rows and tombstones with a layer number: the table's folder count before the change. A tombstone
# applies only to rows in lower layers, so a key can be deleted and reinserted. Untagged rows are in layer 0.
LAYER_COLUMN = "_layer"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits the next version first. Read the latest version and retry."""


@dataclass(frozen=True)
class Rewrite:
    """A full table overwrite with `rows`, preserving their partitioning and sort order.

    If `by_month` names a timestamp column, the table is partitioned by that column's UTC month.
    """

    rows: DataFrame
    by_month: str | None = None
    file_format: str = "parquet"


Changes = Mapping[str, Change | Rewrite]


@dataclass(frozen=True)
class TableManifest:
    """The metadata for one table in a version.

    Attributes:
        changed_in: the number of the version that last modified the table's rows.
        removals: tombstone folders, keyed by the comma-separated names of their key columns.
    """

    schema: dict
    paths: list[str] = field(default_factory=list)
    by_month: str | None = None
    file_format: str = "parquet"
    changed_in: int = field(default=0, compare=False)
    removals: dict[str, list[str]] = field(default_factory=dict)


class Store:
    """A versioned table store under `root`. A missing folder is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Folder(spark, root).uri
        self._versions = Folder(spark, f"{self.root}/_versions")

    def latest(self) -> Version:
        """Return the latest version."""
        latest_file = self._versions.last_name("[0-9]*.json")
        return self.version(
            int(latest_file.removesuffix(".json")) if latest_file else 0
        )

    def version(self, number: int) -> Version:
        """Load a version by number. Version 0 is the empty store."""
        if number == 0:
            return Version(self, 0, {}, {})
        metadata = json.loads(self._versions.read_text(_version_file_name(number)))
        tables = {
            name: TableManifest(**manifest)
            for name, manifest in metadata["tables"].items()
        }
        return Version(self, number, tables, metadata["progress"])

    def adopt(self, folder: str, tables: Iterable[Table] = TABLES) -> Version:
        """Register tables from an unversioned data folder in place, without copying or validating them."""
        source_uri = Folder(self.spark, folder).uri
        manifests = {
            t.name: TableManifest(t.schema.jsonValue(), [table_path(source_uri, t)])
            for t in tables
        }
        return self.latest().publish(manifests)

    def advance(self, transaction: Callable[[Version], Version]) -> Version:
        """Run `transaction` on the latest version, retrying on the new latest version after a write conflict.

        Any data that the transaction materializes is released afterwards.
        """
        with scratch_scope(self.spark):
            for _ in range(COMMIT_RETRIES):
                with suppress(ConcurrentWriteError):
                    return transaction(self.latest())
            return transaction(self.latest())

    def replace_outputs(self, outputs: Mapping[str, Rewrite]) -> Version:
        """Publish tables for external consumers that read table folders directly and ignore versions.

        Replaced folders are archived under `_superseded`, so earlier versions can no longer read them.
        """
        version = self.advance(lambda latest: latest.commit(outputs))
        for name in outputs:
            table_folder = Folder(self.spark, f"{self.root}/{name}")
            (current_folder,) = (
                path.rpartition("/")[2] for path in version.tables[name].paths
            )
            for folder in table_folder.names(_FOLDER_PATTERN):
                if folder != current_folder and int(folder[:8]) <= version.number:
                    table_folder.move(
                        folder, Folder(self.spark, f"{self.root}/_superseded/{name}")
                    )
        return version

    def create(self, version: Version) -> Version:
        """Write the version file, making it visible to readers. Raise ConcurrentWriteError if it already exists."""
        tables = {name: asdict(manifest) for name, manifest in version.tables.items()}
        metadata_json = json.dumps({"progress": version.progress, "tables": tables})
        try:
            self._versions.create_text(
                _version_file_name(version.number), metadata_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version.number} of {self.root} already exists"
            ) from error
        return version


@dataclass(frozen=True)
class Version:
    """An immutable snapshot of a store.

    `progress` lets a job commit a checkpoint atomically with its data, such as the number of
    micro-batches a stream has written, so that a rerun can skip completed work.
    """

    store: Store
    number: int
    tables: dict[str, TableManifest]
    progress: dict[str, int]

    @cached_property
    def shop(self) -> Shop:
        """The five shop tables. Tables that were never written are empty."""
        return Shop(lambda table: self.read_or_empty(table.name, table.schema))

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(
                f"Version {self.number} of {self.store.root} has {sorted(self.tables)} but no {name}"
            )
        return self._live_rows(self.tables[name]).drop(LAYER_COLUMN)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.read(name)
            if name in self.tables
            else create_empty_df(self.store.spark, schema)
        )

    def is_current(self, name: str, sources: Iterable[Table]) -> bool:
        """Return whether a derived table exists and none of its source tables has changed since it was written."""
        source_versions = [
            self.tables[source.name].changed_in
            for source in sources
            if source.name in self.tables
        ]
        return name in self.tables and self.tables[name].changed_in >= max(
            source_versions, default=0
        )

    def read_unshared(self, table: Table, other: Version) -> DataFrame:
        """Return the rows of `table` that `other` has deleted or that are in folders it does not reference."""
        manifest, other_manifest = (
            v.tables.get(table.name, TableManifest(table.schema.jsonValue()))
            for v in (self, other)
        )
        diff_dfs = [
            self._live_rows(
                replace(
                    manifest,
                    paths=[
                        path
                        for path in manifest.paths
                        if path not in other_manifest.paths
                    ],
                )
            )
        ]
        shared_df = self._live_rows(
            replace(
                manifest,
                paths=[path for path in manifest.paths if path in other_manifest.paths],
            )
        )
        other_only_removals = {
            key: sorted({*paths} - {*manifest.removals.get(key, ())})
            for key, paths in other_manifest.removals.items()
        }
        for tombstones_df, join_conditions in self._removed_keys(
            replace(manifest, removals=other_only_removals)
        ):
            diff_dfs.append(shared_df.join(tombstones_df, join_conditions, "left_semi"))
            shared_df = shared_df.join(tombstones_df, join_conditions, "left_anti")
        return reduce(DataFrame.union, diff_dfs).drop(LAYER_COLUMN)

    def commit(
        self,
        changes: Changes,
        progress: Mapping[str, int] | None = None,
        validate: Callable[[Shop], None] | None = None,
    ) -> Version:
        """Write `changes`, keyed by table name, and publish them as the next version.

        `validate` is called with the staged shop before it is published, and may raise to abort the commit.
        """
        staged_manifests = self.write(changes)
        if validate is not None:
            validate(replace(self, tables=self.tables | staged_manifests).shop)
        return self.publish(staged_manifests, progress)

    def write(self, changes: Changes) -> dict[str, TableManifest]:
        """Stage the data files of the changed tables without publishing them."""
        manifests = run_concurrently(
            self.store.spark, lambda name: self._write(name, changes[name]), changes
        )
        return dict(zip(changes, manifests, strict=True))

    def publish(
        self,
        tables: Mapping[str, TableManifest],
        progress: Mapping[str, int] | None = None,
        same_rows: bool = False,
    ) -> Version:
        """Publish staged tables as the next version. Set `same_rows` if their files changed but their rows did not."""
        number = self.number + 1
        changed_manifests = {
            name: replace(
                manifest,
                changed_in=self.tables[name].changed_in if same_rows else number,
            )
            for name, manifest in tables.items()
            if manifest != self.tables.get(name)
        }
        progress = {**self.progress, **(progress or {})}
        return self.store.create(
            Version(self.store, number, self.tables | changed_manifests, progress)
        )

    def _write(self, name: str, change: Change | Rewrite) -> TableManifest:
        if isinstance(change, Rewrite):
            empty_manifest = TableManifest(
                change.rows.schema.jsonValue(), [], change.by_month, change.file_format
            )
            return self._extend(name, empty_manifest, change.rows)
        manifest = self.tables.get(name) or _new_table_manifest(name, change)
        layer = lit(len(manifest.paths)).alias(LAYER_COLUMN)
        if change.removed is not None and manifest.paths:
            key = ",".join(change.removed.columns)
            folder = self._new_folder(f"_removed/{name}")
            change.removed.to(_get_schema(manifest, key)).select(
                "*", layer
            ).write.parquet(folder)
            manifest = replace(
                manifest,
                removals=manifest.removals
                | {key: [*manifest.removals.get(key, ()), folder]},
            )
        if change.added is None:
            return manifest
        added_df = create_empty_df(self.store.spark, _get_schema(manifest)).unionByName(
            change.added
        )
        if name in TABLES_BY_NAME:
            added_df = added_df.sortWithinPartitions(*TABLES_BY_NAME[name].layout)
        return self._extend(name, manifest, added_df.select("*", layer))

    def _extend(
        self, name: str, manifest: TableManifest, df: DataFrame
    ) -> TableManifest:
        folder = self._new_folder(name)
        if manifest.by_month is None:
            writer = df.write
        else:
            with_month_df = df.withColumn(
                MONTH_PARTITION_COLUMN, date_format(manifest.by_month, "yyyy-MM")
            )
            writer = with_month_df.hint(
                "rebalance", MONTH_PARTITION_COLUMN
            ).write.partitionBy(MONTH_PARTITION_COLUMN)
        writer.format(manifest.file_format).options(
            **FORMAT_OPTIONS[manifest.file_format]
        ).save(folder)
        return replace(manifest, paths=[*manifest.paths, folder])

    def _new_folder(self, name: str) -> str:
        return f"{self.store.root}/{name}/{self.number + 1:08d}-{uuid4().hex}"

    def _live_rows(self, manifest: TableManifest) -> DataFrame:
        """Read a table's rows with tombstones applied, including `LAYER_COLUMN`."""
        schema = _get_schema(manifest).add(LAYER_COLUMN, "integer")
        if not manifest.paths:
            return create_empty_df(self.store.spark, schema)
        options = {
            **FORMAT_OPTIONS[manifest.file_format],
            "recursiveFileLookup": "true",
        }
        df = self.store.spark.read.load(
            manifest.paths, manifest.file_format, schema, **options
        )
        for tombstones_df, join_conditions in self._removed_keys(manifest):
            df = df.join(tombstones_df, join_conditions, "left_anti")
        return df

    def _removed_keys(
        self, manifest: TableManifest
    ) -> Iterator[tuple[DataFrame, list[Column]]]:
        """Yield the tombstones for each set of key columns, with the join conditions that match deleted rows."""
        for key, folders in manifest.removals.items():
            if folders:
                tombstones_df = self.store.spark.read.schema(
                    _get_schema(manifest, key).add(LAYER_COLUMN, "integer")
                ).parquet(*folders)
                key_conditions = [
                    col(column) == col(f"_removed{column}") for column in key.split(",")
                ]
                is_older = coalesce(LAYER_COLUMN, lit(0)) < col(
                    f"_removed{LAYER_COLUMN}"
                )
                yield tombstones_df.toDF(
                    *[f"_removed{column}" for column in tombstones_df.columns]
                ), [*key_conditions, is_older]


def _get_schema(manifest: TableManifest, key: str | None = None) -> StructType:
    """Return the table's schema, limited to the columns of a comma-separated `removals` key if one is given."""
    schema = StructType.fromJson(manifest.schema)
    return (
        schema
        if key is None
        else StructType([schema[column] for column in key.split(",")])
    )


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _new_table_manifest(name: str, change: Change) -> TableManifest:
    schema = (
        TABLES_BY_NAME[name].schema if name in TABLES_BY_NAME else change.added.schema
    )
    return TableManifest(schema.jsonValue())
