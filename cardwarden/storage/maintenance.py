"""Warehouse maintenance: compact tables and find unreferenced files."""

from __future__ import annotations

from collections import Counter
from datetime import date

from cardwarden.operators.frames import distinct_days
from cardwarden.operators.joins import filter_by_batch_keys
from cardwarden.schema import Table
from cardwarden.storage.files import Folder
from cardwarden.storage.indexes import keeping_indexes
from cardwarden.storage.scratch import releasing_scratch
from cardwarden.storage.warehouse import (
    Version,
    Warehouse,
    corrections_table,
    folder_day,
    parse_folder_version,
)


def compact(warehouse: Warehouse, table: Table) -> int:
    """Compact a table, or each day partition, into one folder. Return the number written.

    Every append creates a folder, late rows add one to their own partition, and adopted files
    aren't partitioned at all. Pending corrections are merged in. If there are no adopted files,
    partitions with a single folder and no corrections are skipped.
    """
    draft = warehouse.draft()
    corrections = corrections_table(table)
    old_location = draft.location(table)
    has_corrections = bool(draft.location(corrections).folders)
    if table.partition and not old_location.adopted:
        folder_counts = Counter(map(folder_day, old_location.folders))
        days = {day for day, count in folder_counts.items() if count > 1}
        if days := days | (
            _get_corrected_days(draft, table) if has_corrections else set()
        ):
            with keeping_indexes(draft, table):
                df = draft.read(table, days)
                if has_corrections:
                    draft.clear(corrections)
                draft.replace_days(table, df, days)
    elif old_location.adopted or len(old_location.folders) > 1 or has_corrections:
        with keeping_indexes(draft, table):
            draft.replace(table, draft.read(table))
    new_location = draft.location(table)
    if new_location != old_location:
        draft.publish()
    return len(set(new_location.folders) - set(old_location.folders))


def find_unreferenced_paths(warehouse: Warehouse, keep_versions: int = 10) -> list[str]:
    """List paths no retained version references: old manifests, superseded or aborted writes.

    Nothing is deleted; that is left to the operator. In-progress writes belong to a later
    version and are never listed.
    """
    if keep_versions < 1:
        raise ValueError("at least the current version must be kept")
    manifests = warehouse.manifests()
    retained_versions = list(manifests)[-keep_versions:]
    referenced = {
        f"{table_name}/{folder}"
        for version_number in retained_versions
        for table_name, location in warehouse.version(version_number).locations.items()
        for folder in location.folders
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    def list_children(parent: str, pattern: str) -> list[str]:
        names = Folder(warehouse.spark, f"{warehouse.root}/{parent}").names(pattern)
        return [f"{parent}/{name}" for name in names]

    unreferenced = [
        path for number, path in manifests.items() if number not in retained_versions
    ]
    for table_name in Folder(warehouse.spark, warehouse.root).names("*"):
        for write_dir in list_children(table_name, "write=*"):
            if parse_folder_version(write_dir) <= max(retained_versions, default=0):
                paths = (
                    list_children(write_dir, "*=*")
                    if write_dir in referenced_parents
                    else [write_dir]
                )
                unreferenced += [
                    f"{warehouse.root}/{path}"
                    for path in paths
                    if path not in referenced
                ]
    return unreferenced


def _get_corrected_days(version: Version, table: Table) -> set[date]:
    """Return the day partitions that pending corrections remove rows from or add rows to."""
    corrections_df = version.read(corrections_table(table))
    with releasing_scratch(version.spark):
        superseded_df = filter_by_batch_keys(
            version.read_uncorrected(table), corrections_df, table.key
        )
        return set(
            distinct_days(superseded_df.unionByName(corrections_df), table.dated_by)
        )
