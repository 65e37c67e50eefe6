"""A versioned warehouse of plain Parquet folders, with atomic commits of tables and watermarks.

Every write goes to a new folder. A small manifest lists the folders that make up each table
and is written last; readers use the latest manifest. A failed run therefore leaves only
unreferenced folders, and a running query never loses its files.

    <root>/dim_cards/write=v000007-<id>/
    <root>/fact_transactions/write=v000007-<id>/trans_day=2021-03-02/
    <root>/manifests/0000000007.json

A single writer is assumed; a concurrent writer is rejected when it publishes.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.times import day_of, is_on_days, timestamp
from cardwarden.operators.frames import (
    distinct_days,
    empty_frame,
    single_row_frame,
    union_all,
)
from cardwarden.operators.joins import lookup_join
from cardwarden.schema import BANK_TABLES, FRAUD_REPORT, Table
from cardwarden.storage.files import Folder

# Watermark of a feed that has not been loaded yet.
INITIAL_WATERMARK = datetime(1800, 1, 1)
WATERMARKS_VIEW = "load_marks"

# Each day is salted into this many write buckets, which AQE coalesces or splits by size.
_WRITERS_PER_DAY = 8


class WarehouseError(RuntimeError):
    """The warehouse is missing, already exists, or was modified by another writer."""


@dataclass(frozen=True)
class Location:
    """A table's data files: managed folders, plus adopted external files minus replaced days.

    Since version ``rewritten_in``, rows have only been appended or corrected.
    """

    changed_in: int = 0
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    replaced_days: list[str] = field(default_factory=list)
    rewritten_in: int = 0


@dataclass
class Version:
    """A snapshot of the warehouse. It stays readable after later versions are published."""

    spark: SparkSession
    root: str
    number: int = 1
    locations: dict[str, Location] = field(default_factory=dict)
    marks: dict[str, datetime] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    # Additional job metadata, stored under the same key as the job's position.
    notes: dict[str, str] = field(default_factory=dict)

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table with corrections applied, optionally pruned to the ``days`` partitions."""
        df = self.read_uncorrected(table, days)
        corrections = corrections_table(table)
        if not self.location(corrections).folders:
            return df
        corrections_df = self.read_uncorrected(corrections)
        in_range_df = (
            corrections_df
            if days is None
            else corrections_df.where(is_on_days(table.dated_by, days))
        )
        return lookup_join(
            df, corrections_df.select(table.key), table.key, "left_anti"
        ).unionByName(in_range_df)

    def read_uncorrected(
        self, table: Table, days: Collection[date] | None = None
    ) -> DataFrame:
        """Like ``read``, but without applying pending corrections."""
        location = self.location(table)
        folders = location.folders
        if days is not None:
            folders = [folder for folder in folders if folder_day(folder) in days]
        dfs = [self._scan(table, folders)] if folders else []
        if self.needs_adopted(table, days):
            dfs.append(self._read_adopted(table, days))
        return union_all(dfs) if dfs else empty_frame(self.spark, table.fields)

    def needs_adopted(self, table: Table, days: Collection[date] | None) -> bool:
        """Return whether reading ``days`` (the whole table if None) must scan adopted files."""
        if not self.location(table).adopted:
            return False
        recorded_days_json = self.notes.get(_adopted_days_key(table))
        if days and recorded_days_json is not None:
            return not set(json.loads(recorded_days_json)).isdisjoint(map(str, days))
        return days is None or bool(days)

    def written_after(self, table: Table, version_number: int) -> DataFrame | None:
        """Return the rows appended or corrected after a version, or None if there are none."""
        dfs = [
            self._scan(source_table, folders)
            for source_table in (table, corrections_table(table))
            if (
                folders := [
                    f
                    for f in self.location(source_table).folders
                    if parse_folder_version(f) > version_number
                ]
            )
        ]
        return union_all(dfs) if dfs else None

    def written_until(self, table: Table, version_number: int) -> DataFrame:
        """Return the rows appended up to and including a version, without corrections."""
        folders = [
            f
            for f in self.location(table).folders
            if parse_folder_version(f) <= version_number
        ]
        return (
            self._scan(table, folders)
            if folders
            else empty_frame(self.spark, table.fields)
        )

    def days(self, table: Table) -> set[date]:
        """Return a partitioned table's days, including any emptied by pending corrections."""
        location = self.location(table)
        corrections = corrections_table(table)
        days = set(map(folder_day, location.folders))
        if location.adopted:
            days.update(distinct_days(self._read_adopted(table, None), table.dated_by))
        if self.location(corrections).folders:
            days.update(distinct_days(self.read(corrections), table.dated_by))
        return days

    def create_views(
        self, tables: Collection[Table] = (*BANK_TABLES, FRAUD_REPORT)
    ) -> None:
        """Register this version's tables, under their own names, and watermarks as temp views."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)
        self.read_marks().createOrReplaceTempView(WATERMARKS_VIEW)

    def read_marks(self) -> DataFrame:
        """Return each feed's watermark as a row of ``table_name`` and ``mark``."""
        timestamps = F.array(*map(timestamp, self.marks.values()))
        watermarks = F.explode(F.map_from_arrays(F.lit(list(self.marks)), timestamps))
        return single_row_frame(self.spark).select(
            watermarks.alias("table_name", "mark")
        )

    def mark(self, table: Table) -> datetime:
        """Return the watermark up to which the table's feed has been loaded."""
        return self.marks.get(table.name, INITIAL_WATERMARK)

    def location(self, table: Table) -> Location:
        return self.locations.get(table.name, Location())

    def changed_in(self, table: Table) -> int:
        """Return the number of the version that last modified a table."""
        return self.location(table).changed_in

    def position(self, job_name: str) -> int:
        """Return a resumable job's offset in job-specific units, or zero if it hasn't started."""
        return self.positions.get(job_name, 0)

    def draft(self) -> Draft:
        """Start a draft of the next version."""
        state = (
            dict(self.locations),
            dict(self.marks),
            dict(self.positions),
            dict(self.notes),
        )
        return Draft(self.spark, self.root, self.number + 1, *state)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        df = (
            self.spark.read.schema(table.ddl)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return df.select(table.columns)

    def _read_adopted(self, table: Table, days: Collection[date] | None) -> DataFrame:
        location = self.location(table)
        df = (
            self.spark.read.schema(table.ddl)
            .parquet(location.adopted)
            .select(table.columns)
        )
        if days:
            df = df.where(is_on_days(table.dated_by, days))
        if location.replaced_days:
            replaced_days = [date.fromisoformat(day) for day in location.replaced_days]
            df = df.where(~is_on_days(table.dated_by, replaced_days))
        return df


class Draft(Version):
    """An uncommitted version. It reads its own writes; others see them after ``publish``."""

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        folders = self._write(table, rows)
        self.clear(table)
        self.locations[table.name] = replace(self.location(table), folders=folders)
        return self.read(table)

    def clear(self, table: Table) -> None:
        self.locations[table.name] = Location(self.number, rewritten_in=self.number)
        if self.location(corrections := corrections_table(table)).folders:
            self.clear(corrections)

    def append(self, table: Table, rows: DataFrame) -> None:
        old_location = self.location(table)
        folders = old_location.folders + self._write(table, rows)
        self.locations[table.name] = replace(
            old_location, changed_in=self.number, folders=folders
        )

    def correct(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` by key without rewriting the table's data files.

        Corrections are stored in a small merge-on-read table until ``compact`` merges them in.
        """
        corrections = corrections_table(table)
        retained_df = self.read(corrections).join(rows, table.key, "left_anti")
        self.replace(corrections, retained_df.unionByName(rows.select(table.columns)))
        self.locations[table.name] = replace(
            self.location(table), changed_in=self.number
        )

    def replace_days(
        self, table: Table, rows: DataFrame, days: Collection[date]
    ) -> None:
        """Drop the ``days`` partitions, even those with no new rows, then append ``rows``."""
        if days:
            if self.location(corrections_table(table)).folders:
                raise WarehouseError(
                    f"compact {table.name} before replacing days of it"
                )
            previous = self.location(table)
            retained_folders = [
                folder for folder in previous.folders if folder_day(folder) not in days
            ]
            replaced_days = (
                sorted({*previous.replaced_days, *map(str, days)})
                if previous.adopted
                else []
            )
            self.locations[table.name] = Location(
                self.number,
                retained_folders,
                previous.adopted,
                replaced_days,
                self.number,
            )
        self.append(table, rows)

    def record_days(self, table: Table, days: Collection[str]) -> None:
        """Record all days present in a table, so reads of other days can skip adopted files."""
        if self.location(table).adopted:
            self.notes[_adopted_days_key(table)] = json.dumps(sorted(days))

    def reset_mark(self, table: Table) -> None:
        """Reset the table's watermark so that its feed is reloaded from the beginning."""
        self.marks[table.name] = INITIAL_WATERMARK

    def move_mark(self, table: Table, watermark: datetime) -> None:
        """Advance a feed's watermark. It never moves backwards."""
        self.marks[table.name] = max(watermark, self.mark(table))

    def record_position(self, job_name: str, position: int) -> None:
        self.positions[job_name] = position

    def publish(self) -> None:
        """Atomically commit this draft's writes, watermarks and job positions."""
        manifest = {
            "tables": {
                name: asdict(location) for name, location in self.locations.items()
            },
            "marks": {
                name: watermark.isoformat(" ") for name, watermark in self.marks.items()
            },
            "positions": self.positions,
            "notes": self.notes,
        }
        manifest_json = json.dumps(manifest, indent=1, sort_keys=True)
        try:
            _get_manifest_folder(self.spark, self.root).create(
                _manifest_name(self.number), manifest_json
            )
        except FileExistsError as exc:
            raise WarehouseError(
                f"{self.root} already has a version {self.number}"
            ) from exc

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        folder = f"write=v{self.number:06d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{folder}"
        rows = rows.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
        )
        if not table.partition:
            rows.write.parquet(path)
            return [folder]
        salt = F.pmod(F.hash(table.key), F.lit(_WRITERS_PER_DAY))
        salted_df = rows.withColumns(
            {table.partition: day_of(table.dated_by), "_writer": salt}
        )
        rebalanced_df = salted_df.hint("rebalance", table.partition, "_writer").drop(
            "_writer"
        )
        rebalanced_df.write.partitionBy(table.partition).parquet(path)
        partitions = Folder(self.spark, path).names(f"{table.partition}=*")
        return [f"{folder}/{partition}" for partition in partitions]


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the warehouse stored under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        adopt: Mapping[Table, str] | None = None,
        marks: Mapping[Table, datetime] | None = None,
    ) -> Warehouse:
        """Create the bank's tables, empty and with their initial watermarks.

        ``adopt`` maps tables to existing Parquet data to start from, and ``marks`` gives that
        data's watermarks. Adopted files are read in place and never copied or modified.
        """
        if _get_manifest_folder(spark, root).last_name("*.json"):
            raise WarehouseError(f"there already is a warehouse at {root}")
        draft = Draft(spark, root)
        draft.locations = {
            table.name: Location() for table in (*BANK_TABLES, FRAUD_REPORT)
        }
        draft.marks = {table.name: INITIAL_WATERMARK for table in BANK_TABLES}
        for table, path in (adopt or {}).items():
            draft.locations[table.name] = Location(draft.number, adopted=path)
        for table, watermark in (marks or {}).items():
            draft.move_mark(table, watermark)
        draft.publish()
        return cls(spark, root)

    def current(self) -> Version:
        """Return the latest published version."""
        name = _get_manifest_folder(self.spark, self.root).last_name("*.json")
        if name is None:
            raise WarehouseError(f"there is no warehouse at {self.root}")
        return self.version(int(name.removesuffix(".json")))

    def manifests(self) -> dict[int, str]:
        """Return manifest paths by version number, oldest first."""
        names = _get_manifest_folder(self.spark, self.root).names("*.json")
        return {
            int(name.removesuffix(".json")): f"{self.root}/manifests/{name}"
            for name in names
        }

    def version(self, version_number: int) -> Version:
        manifest = json.loads(
            _get_manifest_folder(self.spark, self.root).read(
                _manifest_name(version_number)
            )
        )
        return Version(
            self.spark,
            self.root,
            version_number,
            locations={
                name: Location(**entry) for name, entry in manifest["tables"].items()
            },
            marks={
                name: datetime.fromisoformat(ts)
                for name, ts in manifest["marks"].items()
            },
            positions=manifest["positions"],
            notes=manifest.get("notes", {}),
        )

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        return self.current().read(table, days)

    def draft(self) -> Draft:
        return self.current().draft()


def corrections_table(table: Table) -> Table:
    """Return the table where ``Draft.correct`` stores the latest version of each corrected row."""
    return Table(f"{table.name}_corrections", table.fields)


def folder_day(folder: str) -> date:
    """Parse the partition date from a folder path."""
    return date.fromisoformat(folder.rpartition("=")[2])


def parse_folder_version(folder: str) -> int:
    """Parse the version number from a write folder's path."""
    return int(folder.partition("write=v")[2].partition("-")[0])


def _adopted_days_key(table: Table) -> str:
    return f"{table.name} adopted days"


def _get_manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/manifests")


def _manifest_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
