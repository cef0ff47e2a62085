"""Release checks, the weekly bulletin and pairwise comparisons against plain Python on small tables made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import time

import numpy as np
import pytest

from ratelens.operators.group_tests import compared_groups
from ratelens.plans import release

DICTIONARY = "disease string, disease_group string, aliases array<string>, reportable_from bigint"
PEOPLE = "Jurisdiction string, County string, Year bigint, Sex string, Population bigint"
CELLS = "Jurisdiction string, Disease string, County string, Year bigint, Sex string, Cases bigint"


def test_gaps_are_runs_of_expected_years(spark):
    rng = random.Random(4)
    years = {c: sorted(rng.sample(range(2001, 2017), 12)) for c in "ABC"}
    since = {"flu": 1990, "pox": 2005}
    reported = {(c, d, y) for c in "AB" for d in since for y in range(2001, 2017) if rng.random() < 0.5}
    people = spark.createDataFrame([("J", c, y, s, 5) for c, ys in years.items() for y in ys for s in ("Male", "Total")], PEOPLE)
    rows = spark.createDataFrame([("J", d, c, y, "Male", None) for c, d, y in reported] * 2, CELLS)
    diseases = spark.createDataFrame([(d, "g", [d], y) for d, y in since.items()], DICTIONARY)
    want = set()
    for c, d in itertools.product(years, since):
        expected = [y for y in years[c] if y >= since[d]]
        there = [y for y in expected if (c, d, y) in reported]
        missing = [y for y in expected if y not in there]
        for first in missing:
            if first - 1 not in missing:
                last = next(y for y in range(first, 2018) if y + 1 not in missing)
                want.add(("J", c, d, first, last, last - first + 1, any(y < first for y in there), any(y > last for y in there)))
    found = [tuple(r) for r in release.gaps_in_reporting(rows, people, diseases).collect()]
    assert len(found) == len(want) and set(found) == want


def test_suppressed_counts_follow_by_subtraction(spark):
    rng = random.Random(8)
    counties = {y: ["Statewide", *"ABCD"[: y - 2000]] for y in range(2001, 2005)} | {2005: []}
    cells = {}
    for d, y, s in itertools.product(("flu", "pox", "flu b"), counties, release.SEXES):
        for c in [*counties[y], "unlisted"]:
            if rng.random() < 0.95:
                cells[d, c, y, s] = None if rng.random() < 0.4 else rng.randint(0, 9)
    people = spark.createDataFrame([("J", c, y, "Total", 5) for y, cs in counties.items() for c in cs], PEOPLE)
    current = spark.createDataFrame([("J", *key, n) for key, n in cells.items()], CELLS)

    sums = []
    for d, y in itertools.product(("flu", "pox", "flu b"), counties):
        sums += [[(d, c, y, s) for s in release.SEXES] for c in {*counties[y], "Statewide", "unlisted"}]
        sums += [[(d, c, y, s) for c in counties[y]] for s in release.SEXES if counties[y]]
    known, want = {k for k, n in cells.items() if n is not None}, {}
    for turn in itertools.count(1):
        new = {hidden[0] for hidden in ([k for k in one if k not in known] for one in sums) if len(hidden) == 1}
        if not new:
            break
        known |= new
        want |= {k: turn for k in new if k in cells}
    found = {tuple(r)[1:5]: r["round"] for r in release.recoverable_counts(current, people).collect()}
    assert found == want and max(want.values()) > 1


def test_places_without_rows_are_counted_not_listed(spark):
    counties = 300_000
    people = spark.range(counties).selectExpr("'J' Jurisdiction", "cast(id as string) County", "2001L Year", "'Total' Sex", "5L Population")
    cells = [("J", f"d{i}", "0", 2001, s, None if s == "Male" else 7) for i in range(400) for s in release.SEXES]
    started = time.monotonic()
    found = release.recoverable_counts(spark.createDataFrame(cells, CELLS), people).collect()
    assert {(r.Disease, r.County, r.Sex, r.round) for r in found} == {(f"d{i}", "0", "Male", 1) for i in range(400)}
    # All 360 million places without a row, one by one, take minutes.
    assert time.monotonic() - started < 60


def test_nothing_suppressed_gives_nothing_away(spark):
    current = spark.createDataFrame([("J", "flu", "A", 2001, "Total", 1)], CELLS)
    assert release.recoverable_counts(current, spark.createDataFrame([], PEOPLE)).collect() == []


def test_bulletin_counts_weeks_before_its_day(spark):
    rng, day = random.Random(6), dt.datetime(2016, 7, 4)
    rows = [(-1, 1, "J", "Flu", "confirmed", day), (-2, 1, "J", "flu", "confirmed", day - dt.timedelta(7)), (-3, 1, "J", "flu", "probable", day - dt.timedelta(7, 1))]
    for i in range(1500):
        first = day - dt.timedelta(days=rng.randint(0, 2200), seconds=rng.randint(1, 86_400))
        place, disease = rng.choice("JK"), rng.choice([" FLU ", "flu", "odd"])
        for revision in range(1, rng.randint(2, 4)):
            rows.append((i, revision, place, disease, rng.choice(["confirmed", "probable", "suspect", "deleted"]), first + dt.timedelta(days=9 * (revision - 1))))
    rows += rows[:50]
    want = {}
    for i, group in itertools.groupby(sorted(set(rows)), key=lambda r: r[0]):
        group = [r for r in group if r[5] < day]
        if group and group[-1][4] in ("confirmed", "probable"):
            at = min(r[5] for r in group)
            weeks = lambda k: day - dt.timedelta(weeks=k + 1) <= at < day - dt.timedelta(weeks=k)
            numbers = [weeks(0), sum(weeks(52 * y + d) for y in range(1, 6) for d in range(-2, 3)) / 25, at.year == 2016, dt.datetime(2015, 1, 1) <= at < dt.datetime(2015, 7, 4)]
            for place in (group[-1][2], None):
                want.setdefault((place, "odd" if group[-1][3] == "odd" else "Flu"), []).append(numbers)
    reports = spark.createDataFrame(rows, "report_id bigint, revision int, Jurisdiction string, Disease string, status string, reported_at timestamp_ntz")
    found = release.weekly_bulletin(reports, spark.createDataFrame([("Flu", "g", ["flu"], 1990)], DICTIONARY))
    assert found.columns == ["Jurisdiction", "Disease", "this_week", "usual_week", "year_to_date", "last_year_to_date"]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert set(found) == set(want)
    for key, numbers in want.items():
        assert found[key] == pytest.approx(np.sum(np.array(numbers, float), axis=0))


def test_pairs_of_groups_with_holms_correction(spark):
    values = {"a": [1.0, 2.0, 4.0, 4.0, 9.0], "b": [11.0, 12.0, 14.0, 15.0], "c": [5.0, 5.0, 5.0], "d": [5.0, 5.0], "e": [None, None]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "G string, v double")
    found = {(r.g_a, r.g_b): r for r in compared_groups(rows, "G", "v").collect()}
    assert list(found[("a", "b")].asDict()) == ["g_a", "g_b", "mean_diff", "t_statistic", "df", "p_value", "p_adjusted", "differs"]
    assert set(found) == set(itertools.combinations("abcde", 2))
    tested = sorted((r.p_value, k) for k, r in found.items() if r.p_value is not None)
    assert {k for _, k in tested} == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d")}
    highest = 0.0
    for i, (p, k) in enumerate(tested):
        x, y = (np.array(values[g]) for g in k)
        s, u = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
        df = (s + u) ** 2 / (s * s / (len(x) - 1) + u * u / (len(y) - 1))
        t = (x.mean() - y.mean()) / np.sqrt(s + u)
        # The density of Student's t, summed up from |t| on after a change of variable to a finite interval.
        angle = np.linspace(np.arctan(abs(t) / np.sqrt(df)), np.pi / 2, 200_001)
        tail = np.trapezoid(np.cos(angle) ** (df - 1), angle) / np.trapezoid(np.cos(whole := np.linspace(0, np.pi / 2, 200_001)) ** (df - 1), whole)
        highest = max(highest, (len(tested) - i) * p)
        assert tuple(found[k])[2:] == pytest.approx((x.mean() - y.mean(), t, df, tail, min(1, highest), highest < 0.05), rel=1e-6)
    assert found["c", "d"].mean_diff == 0 and found["c", "d"].t_statistic is None and found["a", "e"].mean_diff is None and not found["a", "e"].differs
