"""Stored tables and streams on made-up rows and on tables that land in parts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wormwise.operators import invoices, planning, sales
from wormwise.sources import invoice_csv
from wormwise.sources.tables import read_table
from wormwise.streaming.invoice_ingest import InvoiceIngest


def test_wide_invoice_files_load_whole(spark):
    header = [f"Extra {i}" for i in range(249)] + ["Tracking Number"]
    record = ['"a, ""b"""'] + [""] * 248 + [" 1Z999 "]
    rows = [("f", "f.csv", dt.datetime(2026, 1, 1), i, ",".join(cells)) for i, cells in enumerate((header, record))]
    lines = spark.createDataFrame(rows, "file_id string, file_name string, uploaded_at timestamp, line_no int, line string")
    assert [r.tracking_number for r in invoice_csv.records(lines).collect()] == ["1Z999"]


def test_weeks_without_a_site_keep_their_revenue(spark):
    line = "array<struct<name:string,title:string,sku:string,quantity:int,price:string,variant_id:long,product_id:long>>"
    when = dt.datetime(2026, 1, 7, 12)
    rows = [(1, None, when, "hornworm", [("n", "Cup of worms", "s", 2, "3.50", 1, 1), ("n", "Net", "s", 1, "1.00", 2, None)]),
            (2, None, when, None, []), (3, 5, when, None, None)]
    orders = spark.createDataFrame(rows, f"id long, location_id long, created_at timestamp, tags string, line_items {line}")
    tags = spark.createDataFrame([(1, ["x"])], "product_id long, tags array<string>")
    weeks = sales.weekly_store_demand(orders, tags)
    found = {r.site_id: (r.orders, float(r.revenue), r.hornworm_cups, r.silkworm_cups) for r in weeks.collect()}
    assert found == {None: (2, 8.0, 2, 0), 5: (1, 0.0, 0, 0)}
    assert sales.merge_store_weeks(weeks, weeks).count() == 2
    means = planning.site_means(spark.createDataFrame([], "seq long, site_id long, received_at timestamp, endpoint string, body string"), weeks)
    assert {r.site_id: r.store_mean_12 for r in means.collect()} == {None: 2.0, 5: 0.0}


def test_an_unreadable_date_spares_the_other_entries(spark):
    body = '{"pours": [{"date": "2026-01-05", "cups_24ct": "9"}, {"date": "soon", "cups_24ct": "7"}]}'
    posts = spark.createDataFrame([(1, 2, dt.datetime(2026, 1, 6), "pour-sync", body)], "seq long, site_id long, received_at timestamp, endpoint string, body string")
    assert [(str(r.pour_date), r.cups_24ct) for r in planning.pour_log(posts).collect()] == [("2026-01-05", 9)]
    from wormwise.sources.form_posts import rejected_posts
    assert [r.reason for r in rejected_posts(posts, "pour-sync").collect()] == ["unreadable date"]


def test_invoice_files_may_land_in_parts(spark, data_dir, tmp_path):
    """The lines of each file lie in several part files of one table, read one a batch."""
    root = os.path.join(data_dir, "sf0.001")
    lines, ships = read_table(spark, root, "invoice_csv_lines"), read_table(spark, root, "shipment_records")
    lines.repartition(2, "line_no").write.parquet(f"{tmp_path}/in/invoice_csv_lines.parquet")
    found = InvoiceIngest(spark, f"{tmp_path}/in", ships, f"{tmp_path}/work", files_per_batch=1).run()
    assert sorted(map(str, found.collect())) == sorted(map(str, invoices.ingest_result(lines, ships).collect()))
