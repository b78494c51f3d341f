"""Helpers for writing a randomly corrupted copy of a data directory. The corrupted values are synthetic."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from closebook.schemas import INPUT_SCHEMAS, STORED_TABLES
from tests.build import write_data_dir

# Columns that identify or order rows, and so are never nulled or swapped.
PROTECTED_COLUMNS = {
    **{name: (*spec.key, *spec.required) for name, spec in STORED_TABLES.items()},
    "raw_payloads": (
        "payload_id",
        "source",
        "endpoint",
        "request_id",
        "page_no",
        "fetched_at",
        "body",
    ),
    "feed_bars": ("bar_id", "received_at"),
    "price_patches": ("patch_id", "issued_at"),
    "quotes": ("quote_id",),
    "cpi_points": ("point_id", "series_id"),
    "history_files": ("path", "modified_at", "content"),
    "listings": (),
    "corporate_actions": ("action_id", "announced_at"),
}
TABLES_ALLOWING_DUPLICATES = (
    "price_patches",
    "quotes",
    "listings",
    "corporate_actions",
)
EDGE_CASE_NUMBERS = [
    None,
    "n/a",
    "",
    "NaN",
    "12.5",
    -0.0000005,
    0,
    1e15,
    1e19,
    1e-25,
    123456789.12345678,
]
EDGE_CASE_TEXTS = [None, "", " ", "2024-02-30", "x" * 101, "Жел’", 'a":1']


def write_corrupted_copy(source_dir, target_dir, seed, rate=0.04):
    """Copy a dataset with nulled or swapped values, corrupted JSON and history lines, and duplicate responses."""
    rng, tables = random.Random(seed), {}
    for name in (*STORED_TABLES, *INPUT_SCHEMAS):
        rows = pq.read_table(Path(source_dir) / f"{name}.parquet").to_pylist()
        if PROTECTED_COLUMNS[name]:
            # Rows that share an id must stay identical, so deduplicate before corrupting and add duplicates after.
            rows = list(
                {
                    tuple(row[column] for column in PROTECTED_COLUMNS[name]): row
                    for row in rows
                }.values()
            )
        for row in rows:
            for column in (
                column
                for column in row
                if column not in PROTECTED_COLUMNS[name] and rng.random() < rate
            ):
                row[column] = rng.choice([None, rng.choice(rows)[column]])
        tables[name] = rows + rng.sample(
            rows, len(rows) // 10 if name in TABLES_ALLOWING_DUPLICATES else 0
        )
    responses = tables["raw_payloads"]
    duplicates = [
        {**row, "page_no": max(1, row["page_no"] + rng.randint(-1, 1))}
        for row in responses[::4]
    ]
    tables["raw_payloads"] = [
        {**row, "payload_id": payload_id, "body": _corrupt_body(row["body"], rng, rate)}
        for payload_id, row in enumerate(
            rng.sample(responses + duplicates, len(responses + duplicates))
        )
    ]
    for row in tables["history_files"]:
        fields = row["content"].split("\t")
        corrupted = [
            (
                rng.choice(["", "-7", "1e3", "9" * 19, "x\ty"])
                if rng.random() < rate
                else f
            )
            for f in fields
        ]
        row["content"] = "\t".join(corrupted)
    return write_data_dir(target_dir, **tables)


def _corrupt_body(body, rng, rate):
    def corrupt_value(value):
        if isinstance(value, dict):
            return {
                key: corrupt_value(child)
                for key, child in value.items()
                if rng.random() > rate / 2
            }
        if isinstance(value, list):
            return [
                corrupt_value(child) if rng.random() > rate else None for child in value
            ]
        if isinstance(value, (float, str)) and rng.random() < rate:
            return rng.choice(
                EDGE_CASE_NUMBERS if isinstance(value, float) else EDGE_CASE_TEXTS
            )
        return value

    try:
        return json.dumps(corrupt_value(json.loads(body)), indent=rng.choice([None, 1]))
    except (TypeError, ValueError):
        return body
