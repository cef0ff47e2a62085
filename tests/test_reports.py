"""The exploration report writes each component's result, and its index counts match the components."""

from __future__ import annotations

from ratelens.plans import exploration, reports


def test_exploration_index_matches_component_queries(spark, sf0001):
    index = {r.result: r.n_rows for r in reports.exploration_report(spark, sf0001).collect()}
    assert len(index) == 13
    for name, n in index.items():
        assert getattr(exploration, name)(spark, sf0001).count() == n, name


def test_profile_covers_every_surveillance_column(spark, sf0001):
    rows = reports.profile_all_tables(spark, sf0001).collect()
    assert {r.table for r in rows} == {"disease_rates", "rate_files", "case_reports", "county_population", "diseases"}
    assert all(r.non_null <= r.n_rows and r.n_distinct <= r.non_null for r in rows)
