"""Versioned Parquet tables updated by atomic, idempotent commits of named batches.

A batch writes new Parquet directories (parts), followed by a small versioned manifest that lists
the current parts of each table. Readers use the latest manifest, so they never see a partially
written batch. An append writes only the new rows and occasionally compacts the table's smallest
parts; a replace rewrites the whole table. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gramloom.sources import files
from gramloom.sources.tables import sort_for_write, create_literal_table

_BATCH_NAME = re.compile(r"[A-Za-z0-9._-]+")


@dataclass(frozen=True)
class Table:
    """Definition of a table in a `Store`.

    ``merge`` aggregates rows across batches, for example by summing counts; without it, rows are
    simply appended. The rows within each batch must already be merged. Compacted parts are sorted
    by the ``order`` column, so that filters on it can skip most of the data.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    order: str | None = None


class Store:
    """A directory of tables that are committed together, each with at most ``max_parts`` parts.

    If ``kept_batches`` is set, a part written by this instance is deleted after being unreferenced
    for that many further batches. Nothing else is ever overwritten or deleted;
    `superseded_folders` lists the directories that can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_parts: int = 32,
        kept_batches: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._max_parts = max_parts
        self._kept_batches = kept_batches
        self._version = 0
        self._last_use_of_own_part: dict[str, int] = {}

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return self._version_of(batch) is not None

    def last_batch(self) -> str | None:
        """Return the latest batch name, for reading several tables from a consistent snapshot."""
        return self._manifest(self._newest())["batch"]

    def facts(self) -> dict:
        """Return the metadata that committed batches recorded about how the tables are populated."""
        return self._manifest(self._newest())["facts"]

    def read(self, table: Table, as_of: str | None = None) -> DataFrame:
        """Read the latest version of the table, or the version committed by batch ``as_of``."""
        version = self._newest() if as_of is None else self._version_of(as_of)
        if version is None:
            raise KeyError(f"no batch named {as_of!r} in {self.root}")
        return self._merged(table, self._parts(table, version))

    def read_unmerged(self, table: Table) -> DataFrame:
        """Scan the table's parts without merging, so that callers can filter before the merge."""
        return self._scan(table, self._parts(table, self._newest()))

    def commit(
        self,
        batch: str,
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        facts: Mapping | None = None,
    ) -> bool:
        """Atomically append to or replace tables. Return False if the batch is already committed."""
        if self.has_batch(batch):
            return False
        base_version = self._newest()
        manifest = self._manifest(base_version)
        parts = manifest["parts"]
        for table, df in (replace or {}).items():
            parts[table.name] = [self._write_part(table, df)]
        for table, df in (add or {}).items():
            updated_parts = [*parts.get(table.name, []), self._write_part(table, df)]
            parts[table.name] = self._compacted(table, updated_parts)
        if self._newest() != base_version:
            raise RuntimeError(
                f"another writer changed {self.root}; apply {batch!r} again"
            )
        new_manifest = {
            "batch": batch,
            "parts": parts,
            "facts": {**manifest["facts"], **(facts or {})},
        }
        marker_name = f"{base_version + 1}-{uuid.uuid4().hex}"
        files.publish_note(self.spark, self._claims(batch), marker_name, "")
        files.publish_note(
            self.spark,
            *self._manifest_place(base_version + 1),
            json.dumps(new_manifest),
        )
        self._expire(
            {part for table_parts in parts.values() for part in table_parts},
            base_version + 1,
        )
        return True

    def superseded_folders(self, table: Table) -> list[str]:
        """List the table's directories missing from the latest manifest. Do not call mid-commit."""
        active_parts = self._parts(table, self._newest())
        names = files.list_matching_names(
            self.spark, files.join(self.root, table.name, "*")
        )
        parts = (files.join(table.name, name) for name in names)
        return [
            files.join(self.root, part) for part in parts if part not in active_parts
        ]

    def _newest(self) -> int:
        """Find the latest version by exponential search from the cached one, avoiding a listing."""
        step = 1
        while step:
            if files.exists(
                self.spark, files.join(*self._manifest_place(self._version + step))
            ):
                self._version += step
                step *= 2
            else:
                step //= 2
        legacy_manifest_glob = files.join(self.root, "manifests", "[0-9]*-*.json")
        if not self._version and files.list_matching_names(
            self.spark, legacy_manifest_glob
        ):
            raise ValueError(
                f"{self.root} was written by gramloom 0.1 and would read as empty"
            )
        return self._version

    def _version_of(self, batch: str) -> int | None:
        # A batch writes its version marker before committing, so verify it against the manifest.
        for marker_name in files.list_matching_names(
            self.spark, files.join(self._claims(batch), "[0-9]*")
        ):
            version = int(marker_name.partition("-")[0])
            if version <= self._newest() and self._manifest(version)["batch"] == batch:
                return version
        return None

    def _claims(self, batch: str) -> str:
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"a batch name must match {_BATCH_NAME.pattern}: {batch!r}"
            )
        return files.join(self.root, "batches", f"name={batch}")

    def _manifest_place(self, version: int) -> tuple[str, str]:
        return files.join(self.root, "manifests"), f"{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        if not version:
            return {"batch": None, "parts": {}, "facts": {}}
        return json.loads(
            files.read_small_file(
                self.spark, files.join(*self._manifest_place(version))
            )
        )

    def _parts(self, table: Table, version: int) -> list[str]:
        return self._manifest(version)["parts"].get(table.name, [])

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            return create_literal_table(self.spark, [], table.schema)
        paths = [files.join(self.root, part) for part in parts]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _merged(self, table: Table, parts: list[str]) -> DataFrame:
        df = self._scan(table, parts)
        return table.merge(df) if table.merge and len(parts) > 1 else df

    def _write_part(self, table: Table, df: DataFrame) -> str:
        part = files.join(table.name, uuid.uuid4().hex)
        df.to(StructType.fromDDL(table.schema)).write.parquet(
            files.join(self.root, part)
        )
        self._last_use_of_own_part[part] = self._version
        return part

    def _compacted(self, table: Table, parts: list[str]) -> list[str]:
        """Compact the two smallest parts, plus each next part no larger than the running total."""
        if len(parts) <= self._max_parts:
            return parts
        sizes = {
            part: files.get_size_bytes(self.spark, files.join(self.root, part))
            for part in parts
        }
        parts, num_to_merge = sorted(parts, key=sizes.get), 2
        while num_to_merge < len(parts) and sizes[parts[num_to_merge]] <= sum(
            map(sizes.get, parts[:num_to_merge])
        ):
            num_to_merge += 1
        df = self._merged(table, parts[:num_to_merge])
        compacted_part = self._write_part(
            table, sort_for_write(df, table.order) if table.order else df
        )
        return [*parts[num_to_merge:], compacted_part]

    def _expire(self, active_parts: set[str], version: int) -> None:
        for part, last_used_version in list(self._last_use_of_own_part.items()):
            if part in active_parts:
                self._last_use_of_own_part[part] = version
            elif (
                self._kept_batches is not None
                and version - last_used_version > self._kept_batches
            ):
                fs, hadoop_path = files.resolve_hadoop_path(
                    self.spark, files.join(self.root, part)
                )
                fs.delete(hadoop_path, True)
                del self._last_use_of_own_part[part]
