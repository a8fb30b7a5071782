"""A versioned Parquet table with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and readers can see a
partial append. Each change is therefore staged in a new folder and committed by a small manifest:

    <table>/data/<random name>/part-*.parquet
    <table>/versions/0000000007.json        lists the folders in this table version

Folders that no version references are invisible to readers, whether or not their job succeeded.
Committed folders are immutable. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import islice
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.files import Folder
from marketframe.operators.keys import among, last_per_key
from marketframe.schemas import TEXT, extend_schema
from marketframe.store.rules import ConstraintViolationError, TableConstraints

# Corrections are merged on every read, so they are compacted into one folder above this limit.
MAX_CORRECTION_FOLDERS = 8

# Retain the current version and the previous one, which a reader may still be using.
RETAINED_VERSIONS = 2
RETAINED_VERSIONS_SETTING = "spark.marketframe.store.keptVersions"

_MONTH_FOLDER = re.compile(r"(.*)/part=(\d{4}-\d{2})")
_DATA_FOLDER = re.compile(r".*/data/[0-9a-f]{32}")

Audit = Callable[[DataFrame], None]


def trade_month() -> Column:
    """Return the yyyy-MM partition expression that lets date-range reads prune other months."""
    return F.substring(F.col("trade_date").cast("string"), 1, 7)


@dataclass(frozen=True)
class Version:
    """A table snapshot. Rows in `corrections` override base rows with the same `key`."""

    number: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    folders: Sequence[str] = ()
    corrections: Sequence[str] = ()
    measures: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Written:
    """The result of a write. `measures` holds the metrics observed while writing."""

    table: "Table"
    folders: Sequence[str]
    measures: dict[str, Any]

    @property
    def count(self) -> int:
        return self.measures["rows"]

    def read(self) -> DataFrame:
        return self.table.scan(self.folders)

    def part(self, partition_value: str) -> list[str]:
        """Return a list containing the folder for `partition_value`, if one was written."""
        return [
            folder
            for folder in self.folders
            if folder.endswith(f"/part={partition_value}")
        ]


class Table:
    """A table stored at `path`. If no schema is declared, the first write defines it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        constraints: TableConstraints | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._rules = constraints
        self._declared_schema = schema
        self._versions = Folder(spark, f"{path}/versions")
        self.path = self._versions.path.removesuffix("/versions")
        self._data = Folder(spark, f"{self.path}/data")

    def unguarded(self) -> Self:
        """Return a handle that skips constraint checks, for rows that are valid by construction."""
        table = copy(self)
        table._rules = None
        return table

    def widened(self) -> Self:
        """Return a handle whose schema includes columns added by other writers, such as streams."""
        table = copy(self)
        table._declared_schema = self._with_stored_columns(self.version())
        return table

    @property
    def schema(self) -> StructType | None:
        if self._declared_schema is None and (stored_schema := self.version().schema):
            self._declared_schema = StructType.fromJson(stored_schema)
        return self._declared_schema

    def version(self) -> Version:
        """Return the current version, numbered 0 if the table doesn't exist."""
        manifest_json = self._versions.read_last("*.json")
        return Version(**json.loads(manifest_json)) if manifest_json else Version()

    def exists(self) -> bool:
        return self.version().number > 0

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._publish(Version(), [])

    def adopt(self, *paths: str) -> None:
        """Register existing Parquet data as the entire table, without copying or modifying it."""
        self._publish(self.version(), [Folder(self.spark, path).path for path in paths])

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes while its version is retained."""
        version = self.version()
        return self._corrected(self.scan(version.folders), version)

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read an inclusive range of trade dates without listing other months' partitions."""

        def may_overlap(folder: str) -> bool:
            match = _MONTH_FOLDER.fullmatch(folder)
            return not match or start.isoformat()[:7] <= match[2] <= end.isoformat()[:7]

        version = self.version()
        rows = self._corrected(
            self.scan(list(filter(may_overlap, version.folders))), version
        )
        return rows.filter(F.col("trade_date").between(start, end))

    def read_near(self, incoming_rows: DataFrame) -> DataFrame:
        """Read a small superset of the rows matching the symbols and dates in `incoming_rows`."""
        if "trade_date" not in self.schema.names:
            return self.read().filter(among(incoming_rows, "symbol"))
        start, end = incoming_rows.agg(F.min("trade_date"), F.max("trade_date")).first()
        if start is None:
            return self.scan([])
        return self.read_between(start, end).filter(among(incoming_rows, "symbol"))

    def read_for_any_filter(self) -> DataFrame:
        """Read the current snapshot so that downstream `trade_date` filters prune partitions.

        Monthly partitions are joined to a calendar with at most 31 rows per month. Date filters
        are pushed down to the calendar, and dynamic partition pruning skips the other months.
        """
        version = self.version()
        matches = [
            match for match in map(_MONTH_FOLDER.fullmatch, version.folders) if match
        ]
        matches = [match for match in matches if match[1] == matches[0][1]]
        month_folders = [match[0] for match in matches]
        rows = self.scan(
            [folder for folder in version.folders if folder not in month_folders]
        )
        if matches:
            month_start = F.explode(
                F.lit([f"{match[2]}-01" for match in matches]).cast("array<date>")
            )
            trade_date = F.explode(F.sequence("first", F.last_day("first"))).alias(
                "trade_date"
            )
            dates = (
                self.spark.range(1)
                .select(month_start.alias("first"))
                .select(trade_date)
            )
            calendar = F.broadcast(dates.withColumn("part", trade_month()))
            reader = self.spark.read.schema(extend_schema(self.schema, part=TEXT))
            partitioned_rows = reader.option("basePath", matches[0][1]).parquet(
                *month_folders
            )
            partitioned_rows = partitioned_rows.join(
                calendar, ["trade_date", "part"], "left_semi"
            )
            rows = rows.unionByName(partitioned_rows.drop("part"))
        return self._corrected(rows, version)

    def stored_folders(self) -> list[str]:
        """List all data folders on disk, whether or not a version references them."""
        return self._data.matching("*")

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by a retained version of any table in the store."""
        return sorted(set(self.stored_folders()) - self._used_in_store())

    def free_unused(self) -> None:
        """Delete the `unused_folders` this application wrote: superseded and uncommitted data.

        Folders written by earlier applications are left for the store's owner to delete.
        """
        if self._data.claimed() - self._used_by(self._versions):
            self._data.remove_claimed(but=self._used_in_store())

    def _used_in_store(self) -> set[str]:
        version_dirs = Folder(self.spark, self.path.rpartition("/")[0]).matching(
            "*/versions"
        )
        return set().union(
            *(self._used_by(Folder(self.spark, path)) for path in version_dirs)
        )

    def _used_by(self, version_dir: Folder) -> set[str]:
        num_retained = max(
            int(self.spark.conf.get(RETAINED_VERSIONS_SETTING, str(RETAINED_VERSIONS))),
            1,
        )
        versions = map(
            json.loads, islice(version_dir.read_backwards("*.json"), num_retained)
        )
        paths = (
            path
            for version in versions
            for path in version["folders"] + version["corrections"]
        )
        return {match[0] for match in map(_DATA_FOLDER.match, paths) if match}

    def _corrected(self, rows: DataFrame, version: Version) -> DataFrame:
        if not version.corrections:
            return rows
        corrections = self._latest(version.corrections, version.key)
        unchanged_rows = rows.join(corrections, list(version.key), "left_anti")
        return unchanged_rows.unionByName(corrections).select(*rows.columns)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders with the table schema. Missing columns are read as null."""
        if self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_cols = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def append(
        self, rows: DataFrame, audit: Audit | None = None, **measures: Column
    ) -> Written:
        """Append rows. `audit` receives the staged rows and can raise to abort the commit."""
        base = self.version()
        written = self._write(rows, audit=audit, **measures)
        self._enforce_rules(written, new=written.folders)
        if written.count or not base.number:
            self._publish(
                base, [*base.folders, *written.folders], base.corrections, written
            )
        return written

    def replace(
        self,
        rows: DataFrame,
        audit: Audit | None = None,
        split_by: Column | None = None,
        **measures: Column,
    ) -> Written:
        """Overwrite the table with `rows`, partitioned by `split_by` if given."""
        base = self.version()
        written = self._write(rows, split_by, audit, **measures)
        self._enforce_rules(written)
        self._publish(base, written.folders, written=written)
        return written

    def merge(
        self, rows: DataFrame, is_new: Column | bool = False, **measures: Column
    ) -> Written:
        """Upsert rows with distinct keys. Cost scales with the input size, not the table size.

        Rows where `is_new` is true must not match an existing key and are appended directly.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to merge on")
        base = self.version()
        change_type = F.when(F.lit(is_new), "new").otherwise("corrected")
        written = self._write(rows, change_type, **measures)
        self._enforce_rules(written, new=written.part("new"))
        corrections = [*base.corrections, *written.part("corrected")]
        if len(corrections) > MAX_CORRECTION_FOLDERS:
            corrections = self._write(self._latest(corrections, self.key)).folders
        if written.count or not base.number:
            self._publish(
                base, [*base.folders, *written.part("new")], corrections, written
            )
        return written

    def compact(self) -> Written:
        """Compact small folders from appends and merges into one folder of evenly sized files."""
        table = self.widened().unguarded()
        written = table.replace(table.read().hint("rebalance"))
        self.free_unused()
        return written

    def _enforce_rules(self, written: Written, new: Sequence[str] = ()) -> None:
        """Raise on constraint violations. Keys in the `new` folders must not already exist."""
        if not (self._rules and written.count):
            return
        existing_keys = None
        if new and self.exists():
            new_rows = self.scan(new)
            existing_keys = self.read_near(new_rows).join(
                new_rows, list(self._rules.key), "left_semi"
            )
        if any(violations := self._rules.breaches(written.read(), existing_keys)):
            raise ConstraintViolationError(self.path, violations)

    def _with_stored_columns(self, version: Version) -> StructType | None:
        if not version.schema:
            return self.schema
        extra_fields = (
            c
            for c in StructType.fromJson(version.schema)
            if c.name not in self.schema.names
        )
        return StructType([*self.schema, *extra_fields])

    def _latest(self, folders: Sequence[str], key: Sequence[str]) -> DataFrame:
        if len(folders) == 1:
            return self.scan(folders)
        layers = (
            self.scan([f]).withColumn("_layer", F.lit(i)) for i, f in enumerate(folders)
        )
        return last_per_key(reduce(DataFrame.unionByName, layers), key, "_layer").drop(
            "_layer"
        )

    def _write(
        self,
        rows: DataFrame,
        split_by: Column | None = None,
        audit: Audit | None = None,
        **measures: Column,
    ) -> Written:
        """Stage rows in a new folder that is invisible to readers until committed."""
        self._declared_schema = self.schema or rows.schema
        input_fields = {column.simpleString() for column in rows.schema}
        if missing_fields := [
            c.simpleString()
            for c in self.schema
            if c.simpleString() not in input_fields
        ]:
            raise TypeError(
                f"Rows for {self.path} must have the columns {', '.join(missing_fields)}"
            )

        folder = self._data.claim_child()
        observation = Observation()
        metric_cols = (measure.alias(name) for name, measure in measures.items())
        observed = rows.observe(
            observation, F.count(F.lit(1)).alias("rows"), *metric_cols
        )
        if split_by is None:
            observed.select(*self.schema.names).write.parquet(folder)
            folders = [folder] if observation.get["rows"] else []
        else:
            partitioned_rows = observed.select(
                *self.schema.names, split_by.alias("part")
            )
            partitioned_rows.write.partitionBy("part").parquet(folder)
            folders = Folder(self.spark, folder).matching("part=*")

        written = Written(self, folders, observation.get)
        if audit:
            audit(written.read())
        return written

    def _publish(
        self,
        base: Version,
        folders: Sequence[str],
        corrections: Sequence[str] = (),
        written: Written | None = None,
    ) -> None:
        """Commit the version after `base`. Fails if another writer has already committed it."""
        retained_folders = {*base.folders, *base.corrections} & {*folders, *corrections}
        version = Version(
            number=base.number + 1,
            schema=(
                self._with_stored_columns(base) if retained_folders else self.schema
            ).jsonValue(),
            key=self.key or base.key,
            folders=folders,
            corrections=corrections,
            measures=written.measures if written else {},
        )
        self._versions.write_new(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
