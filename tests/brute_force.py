"""Brute-force reference implementations of jobs that no single SQL statement can express."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from carbonframe.schemas import ALL_TABLES, AUDIT_COLUMNS, Field, Table

IdsByTable = dict[str, set[str]]


@dataclass
class PackageFile:
    folder: str
    table: Table
    header: list[str]
    records: dict[int, list[str]]


def parse_package_files(lines: Iterable[Mapping]) -> list[PackageFile]:
    """Parse ``package_lines`` rows into table files, in load order."""
    lines_by_file = defaultdict(dict)
    for line in sorted(lines, key=lambda line: line["line_id"]):
        lines_by_file[line["folder"], line["file_name"]][line["line_id"]] = line[
            "line_text"
        ]
    manifest_folders = (
        text.strip(" ") for text in lines_by_file["", "manifest.txt"].values()
    )
    package_files = []
    for folder in dict.fromkeys(filter(None, manifest_folders)):
        for table in ALL_TABLES:
            if lines_by_id := lines_by_file.get((folder, f"{table.name}.csv")):
                (_, header), *body = zip(lines_by_id, csv.reader(lines_by_id.values()))
                records = {line_id: fields for line_id, fields in body if fields}
                column_names = [
                    "parent_id" if name == "parend_id" else name for name in header
                ]
                package_files.append(
                    PackageFile(folder, table, column_names or [""], records)
                )
    return package_files


def validate_record(
    file: PackageFile, fields: list[str], ids: IdsByTable
) -> tuple[str | None, str]:
    """Return a record's id and the outcome of inserting it into a database containing ``ids``."""
    values = {
        name: text
        for name, text in zip(file.header, fields)
        if text not in ("", "null")
    }
    record_id = values.get("id")
    if len(fields) > len(file.header) or not set(file.header) <= set(
        file.table.columns
    ):
        return record_id, "layout"
    for field in file.table.fields:
        uses_default = field.name in AUDIT_COLUMNS and field.name not in file.header
        if not uses_default and not _is_valid(field, values.get(field.name)):
            return record_id, "value"
    if record_id in ids[file.table.name]:
        return record_id, "duplicate"
    for field in file.table.foreign_keys:
        value = values.get(field.name)
        is_self_reference = field.references == file.table.name and value == record_id
        if (
            value is not None
            and value not in ids[field.references]
            and not is_self_reference
        ):
            return record_id, "reference"
    return record_id, "stored"


def load_record_by_record(files: Iterable[PackageFile]) -> list[tuple]:
    ids: IdsByTable = defaultdict(set)
    outcomes = []
    for file in files:
        for line_id, fields in file.records.items():
            record_id, outcome = validate_record(file, fields, ids)
            if outcome == "stored":
                ids[file.table.name].add(record_id)
            outcomes.append((line_id, file.table.name, record_id, outcome))
    return outcomes


def load_file_by_file(
    files: Iterable[PackageFile], existing_ids: IdsByTable | None = None
) -> list[int]:
    """Return the invalid record count per file, rolling back any file with invalid records."""
    ids: IdsByTable = defaultdict(set, existing_ids or {})
    invalid_counts = []
    for file in files:
        previous_ids = set(ids[file.table.name])
        invalid_count = 0
        for fields in file.records.values():
            record_id, outcome = validate_record(file, fields, ids)
            invalid_count += outcome != "stored"
            ids[file.table.name].add(record_id)
        if invalid_count:
            ids[file.table.name] = previous_ids
        invalid_counts.append(invalid_count)
    return invalid_counts


def walk_ancestors(
    parents: Mapping[str, str | None], start: str
) -> tuple[list[str], bool]:
    """Return the nodes visited from ``start`` and whether the traversal ends in a cycle."""
    visited: dict[str, None] = {}
    node = start
    while node in parents and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited), node in visited


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def is_within_edit_distance(source: str, target: str, max_distance: int) -> bool:
    return (
        abs(len(source) - len(target)) <= max_distance
        and edit_distance(source, target) <= max_distance
    )


def normalize_name(name: str) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), name.strip(" "))


def components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def _is_valid(field: Field, text: str | None) -> bool:
    if text is None:
        return not field.required
    if field.type == "string":
        return (
            not field.listed or dict(field.respellings).get(text, text) in field.listed
        )
    trimmed = text.strip(" ")
    if field.type == "double":
        number_pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN"
        return bool(re.fullmatch(number_pattern, trimmed, re.ASCII))
    if field.type in ("int", "bigint"):
        limit = 2**31 if field.type == "int" else 2**63
        return (
            bool(re.fullmatch(r"[+-]?\d+", trimmed, re.ASCII))
            and -limit <= int(trimmed) < limit
        )
    try:
        timestamp = datetime.fromisoformat(trimmed)
    except ValueError:
        return False
    return len(trimmed) in (10, 19) and trimmed in (
        str(timestamp),
        str(timestamp.date()),
    )
