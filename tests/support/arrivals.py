"""Helpers for splitting test data into batches and writing it to a landing directory."""

from __future__ import annotations

import uuid
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def land_files(files: pa.Table, landing_dir: Path) -> None:
    """Write each row's ``csv_text`` as ``<feed>/<file_id>_<file_name>``."""
    for file in files.to_pylist():
        (landing_dir / file["feed"]).mkdir(parents=True, exist_ok=True)
        (
            landing_dir / file["feed"] / f"{file['file_id']}_{file['file_name']}"
        ).write_bytes((file["csv_text"] or "").encode())


def land_rows(rows: pa.Table, landing_dir: Path) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, landing_dir / f"{uuid.uuid4().hex}.parquet")


def split_into_thirds(rows: pa.Table) -> list[pa.Table]:
    """Split the rows into three consecutive batches."""
    return [
        rows[start:stop]
        for start, stop in pairwise(len(rows) * i // 3 for i in range(4))
    ]


def split_by_date(rows: pa.Table, *split_indices: int) -> list[pa.Table]:
    """Split the rows into batches at the given indices into the sorted distinct dates."""
    dates = sorted(set(rows["date"].to_pylist()))
    return [
        rows.filter(pc.field("date").isin(dates[start:stop]))
        for start, stop in pairwise([0, *split_indices, len(dates)])
    ]
