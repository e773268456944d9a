"""Brute-force reference implementations of the queries, in plain Python and sharing no code with the library.

Each function is named after its query, takes a small ``Tables`` and returns rows as tuples in the query's
column order.
"""

from functools import cache

import pyarrow.parquet as pq


class Tables:
    """Lazily load and cache a dataset's Parquet tables as lists of dicts."""

    def __init__(self, dataset_dir: str) -> None:
        self.folder = dataset_dir

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()


def group_by(items, key) -> dict:
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups
