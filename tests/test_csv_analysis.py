"""From landed CSV files to results, on small files written here."""

from __future__ import annotations

import math
import os
import random

from ratelens.operators.inference import crosstab_wide
from ratelens.plans.reports import analyse_csv

NAMES = ["Disease", "County", "Year", "Sex", "Cases", "Population", "Rate"]


def land(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def extract(rows: list[list], columns: list[str]) -> str:
    lines = [columns] + [[row[NAMES.index(c)] for c in columns] for row in rows]
    return "".join(",".join(f'"{v}"' if "," in str(v) else str(v) for v in line) + "\n" for line in lines)


def test_results_do_not_depend_on_the_order_of_files_lines_and_columns(spark, scratch):
    rng = random.Random(3)
    rows = [[rng.choice(["flu", "Flu", "pox, small"]), rng.choice("ABC"), 2000 + i % 5, rng.choice(["Female", "Male"]), rng.choice([i % 9, "<5"]), 1000 + i, i * 0.5] for i in range(120)]
    first = land(f"{scratch}/first", {"a.csv": extract(rows[:50], NAMES) + "flu,A,20O7,Male,1,2,3\n", "b.csv": "﻿" + extract(rows[50:], NAMES)})
    columns, mixed = NAMES[::-1], rng.sample(rows, len(rows))
    second = land(f"{scratch}/second", {"z.csv": extract(mixed[:9], columns), "c.csv": extract(mixed[9:], NAMES) + "too,few\n"})
    one, two = ({r.result: r for r in analyse_csv(spark, folder, f"{folder}-out").collect()} for folder in (first, second))
    assert len(one) == 15 and one.keys() == two.keys()
    for name, row in one.items():
        assert row.n_rows == two[name].n_rows and (row.statistic is None) == (name not in ("chi_square_sex_disease", "anova_top_counties"))
        assert row.statistic is None or math.isclose(row.statistic, two[name].statistic) and math.isclose(row.p_value, two[name].p_value)
    assert [r.reason for r in spark.read.parquet(f"{first}-out/quarantine").collect()] == ["Year is not a valid bigint"]
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", True)
    wide = exact.read.parquet(f"{first}-out/crosstab")
    assert wide.columns == ["Sex", "Flu", "flu", "pox, small"]
    assert {tuple(r) for r in wide.collect()} == {(s, *(sum(r[0] == d and r[3] == s for r in rows) for d in wide.columns[1:])) for s in ("Female", "Male")}


def test_wide_crosstab_of_odd_rows(spark):
    frame = spark.createDataFrame([("a", "x.y"), ("a", "x.y"), ("b", "`"), (None, "x.y"), ("c", None)], "r string, c string")
    assert crosstab_wide(frame, "r", "c").collect() == [("a", 0, 2), ("b", 1, 0)]
    assert crosstab_wide(frame.where("false"), "r", "c").count() == 0
