"""Names of products kept current from delivery to delivery, against a replay line by line."""

import random
from collections import defaultdict
from datetime import date

import pytest

from starloom.plans.product_names import CHANGES, DELIVERIES, refresh_product_names
from starloom.sources.tables import NextVersion, read_table
from test_backfill import COLS


def _lines():
    """Made-up lines of six months, in which names win, lose and come back."""
    draw = random.Random(4)
    lines = []
    for order in range(400):
        month = 1 + order // 67
        name = draw.choice(["mug", "red mug", None, "MUG ", "tray"][month % 3 :])
        lines.append((order, f"retail_2022_{month:02}_shop00{order % 2}.csv", "1", draw.choice("ABCdefgh"[: month + 2]), name, "1",
                      "1/1/2022 9:00", "1", None, "UK"))
    return lines


def _replayed(lines):
    votes, names, changes, months = defaultdict(dict), {}, [], defaultdict(list)
    for order, file, _, code, description, *_ in lines:
        months[date(2022, int(file[12:14]), 1)].append((order, code, (description or "unknown").strip().upper()))
    for month, delivered in sorted(months.items()):
        for order, code, description in delivered:
            count, first = votes[code].get(description, (0, order))
            votes[code][description] = (count + 1, first)
        for code in {line[1] for line in delivered}:
            best = min(votes[code], key=lambda d: (d == "UNKNOWN", -votes[code][d][0], votes[code][d][1]))
            if names.get(code) != best:
                changes.append((month, code, names.get(code), best, votes[code][best][0]))
                names[code] = best
    return sorted(changes, key=str)


def test_one_by_one_equals_all_at_once(spark, tmp_path):
    lines = _lines()
    expected = _replayed(lines)
    assert any(old for _, _, old, _, _ in expected)
    at_once = refresh_product_names(spark, spark.createDataFrame(lines, COLS), str(tmp_path / "once"))
    assert sorted(map(tuple, at_once.collect()), key=str) == expected
    warehouse = str(tmp_path / "wh")
    for part in (lines[:67], lines[:201], lines[67:201], lines[201:]):  # some deliveries come twice
        found = refresh_product_names(spark, spark.createDataFrame(part, COLS), warehouse)
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_a_stop_misses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    warehouse, lines, write = str(tmp_path / "wh"), _lines(), NextVersion.write

    def stopping(self, df, table, *args):
        if table is DELIVERIES:
            raise KeyboardInterrupt
        write(self, df, table, *args)

    monkeypatch.setattr(NextVersion, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        refresh_product_names(spark, spark.createDataFrame(lines, COLS), warehouse)
    monkeypatch.undo()
    assert read_table(spark, warehouse, CHANGES, missing_ok=True).isEmpty()
    found = refresh_product_names(spark, spark.createDataFrame(lines, COLS), warehouse)
    assert sorted(map(tuple, found.collect()), key=str) == _replayed(lines)
