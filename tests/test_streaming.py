"""Streams stopped and restarted part way give the same tables as one batch run."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from ratelens.sources.tables import read_table
from ratelens.streaming import rates as rate_streams
from ratelens.streaming.csv_incremental import quarantined_lines, run_incremental_ingest


class Landing:
    """A table cut into ordered files that arrive in the watched folder one part at a time."""

    def __init__(self, folder: str, table: str, out: str, order: str, parts: int):
        data = pq.read_table(f"{folder}/{table}.parquet").to_pandas().sort_values(order, kind="stable")
        size = -(-len(data) // parts)
        self.chunks = [data.iloc[i * size : (i + 1) * size] for i in range(parts)]
        self.out = out
        os.makedirs(out)

    def land(self, start: int, stop: int | None = None) -> None:
        for i in range(start, stop if stop is not None else len(self.chunks)):
            self.chunks[i].to_parquet(os.path.join(self.out, f"part-{i:03d}.parquet"), index=False)


@pytest.fixture()
def report_files(sf0001, scratch):
    src = os.path.join(scratch, "reports")
    return src, Landing(sf0001, "case_reports", src, "reported_at", 4)


def test_rate_summary_and_crosstab_streams_equal_batch(spark, sf0001, scratch):
    src = os.path.join(scratch, "rates_in")
    landing = Landing(sf0001, "disease_rates", src, "Published", 3)
    landing.land(0, 1)
    out_s, out_c = os.path.join(scratch, "summary"), os.path.join(scratch, "crosstab")
    rate_streams.run_rate_summary(spark, src, out_s, 1)
    rate_streams.run_crosstab(spark, src, out_c, 1)
    landing.land(1)
    summary = {r.Disease: r for r in rate_streams.run_rate_summary(spark, src, out_s, 1).collect()}
    crosstab = {(r.Sex, r.Disease): r.observed for r in rate_streams.run_crosstab(spark, src, out_c, 1).collect()}
    rates = read_table(spark, sf0001, "disease_rates")
    batch = {r.Disease: r for r in rate_streams.rate_summary_query(rates).collect()}
    assert summary.keys() == batch.keys()
    for k, r in batch.items():
        assert (summary[k].n_rows, summary[k].n_rate, summary[k].min, summary[k].max) == (r.n_rows, r.n_rate, r["min"], r["max"])
    cross = {(r.Sex, r.Disease): r.observed for r in rate_streams.crosstab_query(rates).collect()}
    assert crosstab == cross


def test_small_files_that_wait_share_an_epoch(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    for part in (range(20), range(20, 40)):
        for i in part:
            with open(os.path.join(landing, f"{i:02d}.csv"), "w") as file:
                file.write(f"Disease,Year\nflu,{i}\nflu,odd\n")
        got = run_incremental_ingest(spark, landing, out)
    assert sorted(r.Year for r in got.collect()) == list(range(40)) and quarantined_lines(spark, out).count() == 40
    assert len([name for name in os.listdir(f"{out}/rates") if name.startswith("epoch=")]) == 2
