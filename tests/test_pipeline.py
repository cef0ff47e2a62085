"""Landed CSV parsing, cleaning, merging and validation on small tables built here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ratelens.operators.cleaning import latest_per_key
from ratelens.plans.rates_pipeline import CELL_KEY, PUBLICATION_ORDER, RATE_COLUMNS, clean_rates, rate_rule_flags

# Made-up landed extracts: a byte-order mark, CRLF endings, a quoted comma, a
# doubled quote, missing tokens, a suppressed count, a typo in a year, a blank
# line, too few and too many fields, and a file with its columns reordered.
FILE_A = (
    "﻿Disease,County,Year,Sex,Cases,Population,Rate\r\n"
    '"Pox, other",East,2002,M,8,1000,800.0\r\n'
    'Flu,"North ""Upper""",2003,F,<5,2000,NA\r\n'
    "\r\n"
    "Flu,North,20O7,F,1,10,10000\r\n"
    "Flu,North,2001\r\n"
    "Flu,North,2001,F,1,10,1,extra\r\n"
)
FILE_B = "Year,Disease,Sex,County,Rate,Cases,Population\n2010,mumps ,Total,West,-,3,300\n2011,Mumps,Male,West,1e2,1,1000\n"


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "rates", "x"))
    with open(os.path.join(root, "rates", "x", "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(FILE_A)
    with open(os.path.join(root, "rates", "b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(FILE_B)
    return root


RATES = "Jurisdiction string, Disease string, County string, Year bigint, Sex string, Cases bigint, Population bigint, Rate double, Lower double, Upper double, Published timestamp_ntz"


def _rates(spark, rows):
    return spark.createDataFrame(rows, RATES)


def test_clean_rates_is_invariant_to_case_padding_and_unicode_form(spark):
    import datetime as dt

    t = dt.datetime(2010, 1, 1)
    diseases = spark.createDataFrame([("Flu", "Respiratory", ["flu", "FLU-A"], 1990)], "disease string, disease_group string, aliases array<string>, reportable_from bigint")
    population = spark.createDataFrame([("HD1", "Sao Jose", 2009, "Total", 100), ("HD1", "São José", 2009, "Total", 100)], "Jurisdiction string, County string, Year bigint, Sex string, Population bigint")
    variants = [
        ("HD1", "  flu ", "são josé", 2009, " f", 1, 100, 1000.0, 0.0, 2000.0, t),
        ("HD1", "FLU-A", "São  José", 2009, "Female", 1, 100, 1000.0, 0.0, 2000.0, t),
        ("HD1", "Flu", "São José", 2009, "F", 1, 100, float("nan"), 0.0, 2000.0, t),
    ]
    out = clean_rates(_rates(spark, variants), diseases, population).collect()
    assert {(r.Disease, r.County, r.Sex) for r in out} == {("Flu", "São José", "Female")}
    assert len(out) == 2 and any(r.Rate is None for r in out)


def test_latest_per_key_ignores_order_and_repeats(spark):
    import datetime as dt

    rows = [
        ("HD1", "Flu", "A", 2001, "Total", c, 10, r, None, None, dt.datetime(2002, 1, d))
        for d, r, c in [(1, 5.0, 1), (3, None, 2), (3, 2.0, 1), (3, 2.0, 3), (2, 9.0, 9)]
    ]
    expect = latest_per_key(_rates(spark, rows), CELL_KEY, PUBLICATION_ORDER, RATE_COLUMNS).collect()
    assert [(r.Rate, r.Cases) for r in expect] == [(2.0, 3)]
    shuffled = rows[:]
    random.Random(4).shuffle(shuffled)
    again = latest_per_key(_rates(spark, shuffled + shuffled), CELL_KEY, PUBLICATION_ORDER, RATE_COLUMNS).collect()
    assert again == expect


def test_rate_rules(spark):
    import datetime as dt

    t = dt.datetime(2010, 6, 1)
    rows = [
        ("HD1", "Flu", "A", 2009, "Female", 1, 1000, 100.0, 50.0, 150.0, t),
        ("HD1", None, "A", 2011, "F", -1, 10, float("nan"), 5.0, 1.0, t),
        ("HD1", "Flu", "A", 2009, "Total", 20, 10, 3.0, 1.0, 2.0, t),
    ]
    got = [sorted(r.rules) for r in rate_rule_flags(_rates(spark, rows)).collect()]
    assert got[0] == []
    assert got[1] == sorted(["missing_key", "sex_domain", "year_range", "rate_nan", "negative"])
    assert got[2] == sorted(["bounds_order", "cases_over_population", "rate_mismatch"])
