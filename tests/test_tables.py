"""Row operators, merges, change feeds and the versioned table with history."""

from __future__ import annotations

import datetime as dt

import pytest
from pulpline.sources.copy_into import copy_into

UTC = dt.timezone.utc
COLS = "id string, name string, city string, country string"
# Made up for the tests: what happens to each row names it.
STORES = [("kept", "K", "North", "AUS"), ("blank", "B", "North", None),
          ("dropped", "D", "South", "NZL"), ("changed", "C", "South", "NZL")]
# What a merge can get wrong: values that become NULL, a key that differs only in case, a row that stays as it is.
UPDATES = [("changed", "C", None, None), ("KEPT", "K", "North", "AUS"), ("kept", "K", "North", "AUS")]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_copy_into_loads_each_file_once_whatever_its_name(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for name in ("plain.json", "a b.json", "ü%1.json"):
        (source / name).write_text('{"x": 1}\n')
    for _ in range(2):
        loaded = copy_into(spark, f"{tmp_path}/out", str(source))
    assert loaded.count() == 3
