"""The weekly jobs: the close against the whole reconciliation, the planning cycle over several weeks."""

import json
import os
from datetime import date, datetime, timedelta, timezone
from glob import glob

import pytest

from wormwise.operators import invoices
from wormwise.plans import cycles, planning, shipping


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_close_has_the_rows_of_its_range(spark, root, tmp_path):
    start, end = datetime(2025, 12, 1, tzinfo=timezone.utc), datetime(2025, 12, 8, tzinfo=timezone.utc)
    every = [r for r in shipping.reconciliation(spark, root).collect() if r.ship_date and start <= r.ship_date.astimezone(timezone.utc) <= end]
    report = cycles.weekly_reconciliation_report(spark, root, "2025-12-01", "2025-12-08", str(tmp_path)).collect()
    pick = lambda rows: sorted((r.tracking_number, r.invoice_number or "", r.final_billed_total or 0, r.is_late) for r in rows)
    assert every and pick(report) == pick(every)
    assert [r.ship_date for r in report] == sorted((r.ship_date for r in report), reverse=True)
    read = lambda part: [json.loads(line) for f in sorted(glob(f"{tmp_path}/run-*/{part}/*.json")) for line in open(f)]
    assert [r["tracking_number"] for r in read("detail")] == [r.tracking_number for r in report]
    assert [(s["rows"], s["late"]) for s in read("summary")] == [(len(every), sum(r.is_late for r in every))]
    one = every[-1].invoice_number
    found = shipping.reconciliation_filter(spark, root, "2025-12-01", "2025-12-08", one).collect()
    assert pick(found) == pick(r for r in every if r.invoice_number == one)


def test_only_lines_of_the_given_shipments_are_typed(spark, root):
    lines = spark.read.parquet(f"{root}/invoice_csv_lines.parquet")
    every = invoices.invoice_lines(lines).collect()
    number = every[0].tracking_number
    some = spark.createDataFrame([(number,)], "tracking_number string")
    assert sorted(map(str, invoices.invoice_lines(lines, some).collect())) == sorted(str(r) for r in every if r.tracking_number == number)
    assert invoices.stored_line_count(lines).first().n == len(every)


def test_each_planning_run_scores_the_forecasts_before_it(spark, root, tmp_path):
    weeks = [cycles.demand_planning_run(spark, root, f"2026-06-{day} 12:00:00", str(tmp_path / day), str(tmp_path)).collect() for day in ("17", "24")]
    first, second = ({r.site_id: r for r in week} for week in weeks)
    assert first.keys() == second.keys() and all(r.previous_pct is None for r in weeks[0])
    scored = {(r.site_id, r.week_start): r for f in glob(f"{tmp_path}/24/run-*/forecast_accuracy") for r in spark.read.parquet(f).collect()}
    for site, r in second.items():
        monday = date(2026, 6, 15)
        assert r.week_start == monday + timedelta(7) and r.previous_week == monday
        assert r.previous_pct == scored[site, monday].overall_pct and scored[site, monday].forecasted_demand == first[site].forecasted_demand


def test_planning_keeps_the_site_without_an_id(spark, data_dir, tmp_path):
    """Every site of the pour plan, also the one with a null id."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    rows = cycles.demand_planning_run(spark, odd, out_dir=str(tmp_path)).collect()
    want = planning.pour_planner(spark, odd).collect()
    assert sorted(map(str, ((r.site_id, r.wednesday, r.pour_target) for r in rows))) == sorted(map(str, ((r.site_id, r.wednesday, r.pour_target) for r in want)))
