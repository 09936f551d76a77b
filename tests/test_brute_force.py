"""Jobs checked against plain-Python versions built from the rule text.

Each test reads the landed tables into Python rows and recomputes the
result with loops and dicts, then compares with the Spark job.
"""

import datetime as dt
import math
import os
import re
from decimal import Decimal

import pytest

from wormwise.plans import planning, sales

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, SCALE)


def clean_tags(text):
    return [t.strip(" \t\n\r\f\v").lower() for t in (text or "").split(",") if t.strip(" \t\n\r\f\v")]


def dec(s):
    try:
        return Decimal(s).quantize(Decimal("0.01"))
    except Exception:
        return None


def catalog(spark, root):
    rows = {}
    for r in spark.read.parquet(f"{root}/catalog_variants.parquet").collect():
        rows[(r.variant_id, r.fetched_at)] = r
    latest_variant, latest_product = {}, {}
    for r in rows.values():
        if r.variant_id not in latest_variant or r.fetched_at > latest_variant[r.variant_id].fetched_at:
            latest_variant[r.variant_id] = r
        if r.product_id not in latest_product or r.fetched_at > latest_product[r.product_id].fetched_at:
            latest_product[r.product_id] = r
    tags = {p: clean_tags(r.product_tags) for p, r in latest_product.items()}
    cost = {v: (dec(r.unit_cost) if r.unit_cost is not None and r.inventory_item_id is not None else None)
            for v, r in latest_variant.items()}
    return latest_variant, tags, cost


def classify(tags):
    def first(cands, default):
        return next((c for c in cands if c in tags), default)

    cc = next((t for t in tags if t.startswith("cup-count-")), None)
    m = re.match(r"^\s*([+-]?[0-9]+)", cc[len("cup-count-"):]) if cc is not None else None
    return {
        "channel": first(["wholesale", "chewy", "amazon-main", "amazon-second", "ebay", "tradeshow"], "retail"),
        "tier": "tier-wholesale" if "tier-wholesale" in tags else "tier-retail",
        "product_type": first(["hornworm-cup", "silkworm-cup", "waxworm-cup", "superworm-cup", "mealworm-cup",
                               "bsfl-cup"], None),
        "cup_count": int(m.group(1)) if m else 0,
        "supply_type": first(["supply-food-cup", "supply-stamped-cup", "supply-diet", "supply-eggs",
                              "supply-egg-cup", "supply-heatpack", "supply-merch"], "supply-other"),
        "is_supply": "supply" in tags,
    }


def current_orders(spark, root):
    best = {}
    for r in spark.read.parquet(f"{root}/store_orders.parquet").collect():
        if r.http_status == 200 and (r.id not in best or r.fetched_at > best[r.id].fetched_at):
            best[r.id] = r
    return best


def instant(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_classification_and_sales_lines(spark, root):
    _, tags, _ = catalog(spark, root)
    got = {r.product_id: r.asDict() for r in sales.product_classification(spark, root).collect()}
    for p, t in tags.items():
        want = classify(t)
        assert {k: got[p][k] for k in want} == want, p
    orders = current_orders(spark, root)
    lo, hi = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 31, 23, 59, 59)
    expected = {}
    for o in orders.values():
        if not (lo <= instant(o.created_at) <= hi):
            continue
        for i, li in enumerate(o.line_items or []):
            c = classify(tags.get(li.product_id, []))
            qty = li.quantity if li.quantity else 1
            price = dec(li.price) if li.price is not None else Decimal("0.00")
            expected[(o.id, i)] = (c["channel"], c["product_type"], qty, (price or Decimal("0")) * qty,
                                   qty * c["cup_count"])
    got = {(r.id, r.position): (r.channel, r.product_type, r.qty, r.line_revenue, r.cups)
           for r in sales.sales_lines(spark, root).collect()}
    assert got == expected


def test_enrichment(spark, root):
    _, _, cost = catalog(spark, root)
    got = {r.id: r for r in sales.enrich_orders(spark, root).collect()}
    orders = current_orders(spark, root)
    assert set(got) == set(orders)
    for o in orders.values():
        rev = sum(((dec(li.price) or Decimal("0")) * (li.quantity or 0) for li in o.line_items or []), Decimal("0"))
        cogs = sum((cost[li.variant_id] * (li.quantity or 0) for li in o.line_items or []
                    if li.variant_id is not None and cost.get(li.variant_id) is not None), Decimal("0"))
        ship = sum(((dec(s.price) or Decimal("0")) for s in o.shipping_lines or []), Decimal("0"))
        cust = o.customer
        name = f"{(cust.first_name if cust else None) or ''} {(cust.last_name if cust else None) or ''}".strip()
        name = name or (o.shipping_address.name if o.shipping_address else None)
        email = cust.email if cust and cust.email else o.email
        g = got[o.id]
        assert (g.item_revenue, g.total_cogs, g.shipping_paid, g.customer_name, g.customer_email) == (
            rev, cogs if cogs != 0 else None, ship, name, email), o.id


def store_weeks(spark, root):
    _, tags, _ = catalog(spark, root)
    lo, hi = dt.datetime(2025, 6, 30), dt.datetime(2026, 7, 1, 12)
    weeks = {}
    for o in current_orders(spark, root).values():
        t = instant(o.created_at)
        if not (lo <= t <= hi):
            continue
        key = (o.location_id, (t.date() - dt.timedelta(days=t.weekday())))
        w = weeks.setdefault(key, [0, Decimal("0"), 0, 0])
        w[0] += 1
        otags = [x.strip(" \t\n\r\f\v") for x in (o.tags or "").lower().split(",")]
        for li in o.line_items or []:
            qty = li.quantity or 0
            w[1] += (dec(li.price) or Decimal("0")) * qty
            texts = tags.get(li.product_id, []) + otags
            title = (li.title or "").lower()

            def has(word):
                return any(word in x for x in texts) or word in title

            if has("cup"):
                if has("hornworm"):
                    w[2] += qty
                elif has("silkworm"):
                    w[3] += qty
    return weeks


def test_weekly_store_demand(spark, root):
    weeks = store_weeks(spark, root)
    got = {(r.site_id, r.week_start): [r.orders, r.revenue, r.hornworm_cups, r.silkworm_cups]
           for r in sales.weekly_store_demand(spark, root).collect()}
    assert got == weeks


def test_yield_projection(spark, root):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 5, 31)
    lo = dt.datetime(2026, 3, 1) - dt.timedelta(days=25)
    daily = {}
    rows = spark.read.parquet(f"{root}/harvest_entries.parquet").collect()
    for r in rows:
        if lo <= r.date <= dt.datetime(2026, 5, 31):
            k = (r.site_id, r.date.date())
            c, d = daily.get(k, (0, 0))
            daily[k] = (c + r["count"], d + (r.dead_count or 0))
    weights = [p / 100 for p in (0, 0, 2, 4, 7, 10, 13, 15, 14, 12, 9, 6, 4, 3, 1)]
    pred = {}
    for (site, day), (c, d) in sorted(daily.items(), key=lambda x: (x[0][1], x[0][0])):
        alive = c - d
        if alive <= 0:
            continue
        females = alive * (1 - 0.15) * 0.5
        for offset, share in ((4, 0.33), (5, 0.34), (6, 0.33)):
            e = females * share
            if e < 1:
                continue
            for night, w in enumerate(weights, start=1):
                when = day + dt.timedelta(days=offset + night)
                if start <= when <= end:
                    pred[(site, when)] = pred.get((site, when), 0) + e * 500 * 0.85 * w
    sites = {r.site_id for r in rows}
    expected = {}
    for s in sites:
        d = start
        while d <= end:
            expected[(s, d)] = math.floor(pred.get((s, d), 0) + 0.5)
            d += dt.timedelta(days=1)
    got = {(r.site_id, r.date): r.predicted for r in planning.yield_projection(spark, root).collect()}
    assert got == expected


def _posts(spark, root, endpoint):
    import json

    out = []
    for r in sorted(spark.read.parquet(f"{root}/form_posts.parquet").collect(), key=lambda r: r.seq):
        if r.endpoint != endpoint:
            continue
        try:
            out.append((r.seq, r.site_id, json.loads(r.body)))
        except ValueError:
            continue
    return out


def _int_text(v):
    if v is None:
        return None
    m = re.match(r"^\s*([+-]?[0-9]+)", str(v))
    return int(m.group(1)) if m else None


def test_form_post_tables(spark, root):
    cups = {"HW25COUNT": 1, "HW50COUNT": 2, "HW75COUNT": 3, "HW100COUNT": 4}
    vendor = {}
    for seq, site, body in _posts(spark, root, "vendor-forecast"):
        for f in (body.get("forecasts") or []) if isinstance(body, dict) else []:
            c = cups.get(f.get("sku"), 0)
            if not c:
                continue
            units = f.get("units")
            units = int(float(units)) if units is not None else None
            vendor[(site, dt.date.fromisoformat(f["month"][:10]), f["sku"])] = (
                units, c, None if units is None else units * c, f.get("source") or "api")
    got = {(r.site_id, r.forecast_month, r.sku): (r.sku_units, r.cups_per_sku, r.physical_cups, r.source)
           for r in planning.vendor_forecast_ingest(spark, root).collect()}
    assert got == vendor
    pours = {}
    for seq, site, body in _posts(spark, root, "pour-sync"):
        for p in (body.get("pours") or []) if isinstance(body, dict) else []:
            a, b = _int_text(p.get("cups_24ct")) or 0, _int_text(p.get("cups_12ct")) or 0
            pours[(site, dt.date.fromisoformat(p["date"][:10]))] = (a, b, max(a + b - 76, 0))
    got = {(r.site_id, r.pour_date): (r.cups_24ct, r.cups_12ct, r.sellable_cups)
           for r in planning.pour_log_sync(spark, root).collect()}
    assert got == pours
    staff = {r.id for r in spark.read.parquet(f"{root}/staff.parquet").collect()}
    weeks = {}
    for seq, site, body in _posts(spark, root, "payroll-week"):
        for e in (body.get("entries") or []) if isinstance(body, dict) else []:
            emp = _int_text(e.get("employee_id"))
            if emp not in staff:
                continue
            pay = Decimal(str(e["pay"]).replace(",", "")).quantize(Decimal("0.01")) if e.get("pay") is not None else None
            weeks[(dt.date.fromisoformat(body["week_start"][:10]), emp)] = (site, pay, e.get("notes") or None)
    got = {(r.week_start, r.employee_id): (r.site_id, r.pay, r.notes)
           for r in planning.payroll_week_save(spark, root).collect()}
    assert got == weeks


def R(x):
    return math.floor(x + 0.5)


def test_planners(spark, root):
    """Trailing means, weekly forecast, pour plan and summary for as_of 2026-07-01 12:00."""
    weeks = store_weeks(spark, root)
    months = {}
    for seq, site, body in _posts(spark, root, "marketplace-months"):
        for m in (body.get("months") or []) if isinstance(body, dict) else []:
            months[(site, dt.date.fromisoformat(m["month"][:10]))] = _int_text(m.get("units")) or 0
    vendor = {}
    for r in planning.vendor_forecast_ingest(spark, root).collect():
        vendor[(r.site_id, r.forecast_month)] = vendor.get((r.site_id, r.forecast_month), 0) + r.physical_cups
    sites = {s for s, _ in weeks} | {r.site_id for r in spark.read.parquet(f"{root}/form_posts.parquet").collect()}

    def mean(vals):
        return sum(vals) / len(vals) if vals else 0.0

    means = {}
    for s in sites:
        st = [v[2] for (site, w), v in sorted(weeks.items(), key=lambda x: x[0][1], reverse=True) if site == s and v[2] > 0]
        mk = [u for (site, m), u in sorted(months.items(), key=lambda x: x[0][1], reverse=True) if site == s and u > 0]
        means[s] = (mean(st[:12]), mean(mk[:6]), mean(mk))
    got = {r.site_id: (r.store_mean_12, r.market_mean_6, r.market_mean_all)
           for r in planning.trailing_positive_mean(spark, root).collect()}
    assert got.keys() == means.keys()
    for s in means:
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[s], means[s])), s
    july = dt.date(2026, 7, 1)
    weekly = {r.site_id: r for r in planning.weekly_forecast(spark, root).collect()}
    for s, (st12, mk6, mkall) in means.items():
        chewy = R(vendor.get((s, july), 0) / 4.33)
        total = chewy + R(mkall / 4.33) + R(st12)
        r = weekly[s]
        assert (r.chewy_demand, r.amazon_demand, r.shopify_demand, r.forecasted_demand, r.pour_recommended) == (
            chewy, R(mkall / 4.33), R(st12), total, R(total * (1 + 0.10)) + 76), s
    plan = {(r.site_id, r.wednesday): r for r in planning.pour_planner(spark, root).collect()}
    for s, (st12, mk6, mkall) in means.items():
        vendor_months = sorted(m for (site, m) in vendor if site == s and m >= july)[:4]
        for k in range(4):
            wed = dt.date(2026, 7, 8) + dt.timedelta(days=7 * k)
            month = wed.replace(day=1)
            chewy = R(vendor[(s, month)] / 4.33) if month in vendor_months else 0
            total = chewy + R(mkall / 4.33) + R(st12)
            r = plan[(s, wed)]
            assert (r.total_demand, r.pour_target, r.safety_buffer) == (total, R(total * 1.1) + 76, R(total * 0.1)), s
    summary = {r.site_id: r for r in planning.demand_summary(spark, root).collect()}
    recent = {r.site_id: r.total_sellable for r in planning.recent_pours(spark, root).collect()}
    for s, (st12, mk6, mkall) in means.items():
        chewy = vendor.get((s, july), 0)
        shop_w = R(st12)
        total = chewy + R(mk6) + R(shop_w * 4.33)
        weekly_d = R(total / 4.33)
        poured = recent.get(s, 0)
        inv = R(poured / weekly_d * 10) / 10 if weekly_d > 0 else 0.0
        r = summary[s]
        assert (r.total_monthly, r.weekly_demand, r.pour_recommendation, r.weeks_of_inventory) == (
            total, weekly_d, R(weekly_d * 1.1) + 76, inv), s


def test_payroll_reports(spark, root):
    from decimal import ROUND_HALF_UP

    saved = {(r.week_start, r.employee_id): r for r in planning.payroll_week_save(spark, root).collect()}
    staff = spark.read.parquet(f"{root}/staff.parquet").collect()
    week = dt.date(2026, 6, 29)
    sheet = {}
    for s in staff:
        if not s.active:
            continue
        e = saved.get((week, s.id))
        pay = e.pay if e else (s.weekly_fixed if s.pay_type == "fixed" else None)
        sheet[s.id] = (s.site_id, e is not None, pay)
    totals = {}
    for site, _, pay in sheet.values():
        totals[site] = totals.get(site, Decimal("0")) + (pay or Decimal("0"))
    got = {r.employee_id: r for r in planning.payroll_sheet(spark, root).collect()}
    assert {k: (g.site_id, g.saved, g.pay) for k, g in got.items()} == sheet
    assert all(g.week_total == totals[g.site_id].quantize(Decimal("0.01"), ROUND_HALF_UP) for g in got.values())
    per_week = {}
    for (w, _), r in saved.items():
        t = per_week.setdefault((r.site_id, w), [Decimal("0"), 0])
        t[0] += r.pay or 0
        t[1] += 1
    expected = {}
    for site in {s for s, _ in per_week}:
        latest = sorted((w for s, w in per_week if s == site), reverse=True)[:8]
        expected.update({(site, w): tuple(per_week[(site, w)]) for w in latest})
    got = {(r.site_id, r.week_start): (r.total_pay, r.employee_count)
           for r in planning.payroll_weekly_totals(spark, root).collect()}
    assert got == expected


def test_yield_timeline_spreading_and_accuracy(spark, root):
    from decimal import ROUND_HALF_UP

    start, end = dt.date(2026, 3, 1), dt.date(2026, 5, 31)
    pred = {(r.site_id, r.date): r.predicted for r in planning.yield_projection(spark, root).collect()}
    eggs = spark.read.parquet(f"{root}/egg_collections.parquet").collect()
    harv = spark.read.parquet(f"{root}/harvest_entries.parquet").collect()
    sites = {r.site_id for r in eggs} | {r.site_id for r in harv}
    actual = {}
    for r in eggs:
        if dt.datetime(2026, 3, 1) <= r.collection_date <= dt.datetime(2026, 5, 31):
            k = (r.site_id, r.collection_date.date())
            a, w = actual.get(k, (0, Decimal("0")))
            actual[k] = (a + (r.egg_count or 0), w + (r.weight_grams or 0))
    expected, acc = {}, {}
    for s in sites:
        days, d = [], start
        while d <= end:
            a, w = actual.get((s, d), (0, Decimal("0")))
            days.append({"date": d, "predicted": pred.get((s, d), 0), "actual": a, "is_real": a != 0,
                         "is_interpolated": False})
            d += dt.timedelta(days=1)
        skipped = None
        for i, day in enumerate(days):
            if day["is_real"] and day["actual"] > 0:
                if skipped is not None:
                    share = math.floor(day["actual"] / (i - skipped + 1) + 0.5)
                    for j in range(skipped, i):
                        days[j].update(actual=share, is_real=False, is_interpolated=True)
                    day["actual"] = share
                skipped = None
            elif skipped is None:
                skipped = i
        for day in days:
            expected[(s, day["date"])] = (day["predicted"], day["actual"], day["is_real"], day["is_interpolated"])
        tp, ta = sum(x["predicted"] for x in days), sum(x["actual"] for x in days)

        def pct(n):
            return (Decimal(100 * n) / Decimal(tp)).quantize(Decimal("0.1"), ROUND_HALF_UP) if tp > 0 else None

        acc[s] = (tp, ta, ta - tp, pct(ta), pct(ta - tp))
    got = {(r.site_id, r.date): (r.predicted, r.actual, r.is_real, r.is_interpolated)
           for r in planning.collection_spreading(spark, root).collect()}
    assert got == expected
    got = {r.site_id: (r.total_predicted, r.total_actual, r.variance, r.accuracy, r.variance_pct)
           for r in planning.yield_accuracy(spark, root).collect()}
    assert got == acc


def test_package_allocation(spark, root):
    from decimal import ROUND_HALF_UP

    from wormwise.plans import shipping as shipping_plans

    orders = {r.shopify_order_id: r for r in spark.read.parquet(f"{root}/order_records.parquet").collect()}
    ships = spark.read.parquet(f"{root}/shipment_records.parquet").collect()
    counts = {}
    for s in ships:
        if not s.is_voided and s.order_id is not None:
            counts[s.order_id] = counts.get(s.order_id, 0) + 1

    def share(v, n):
        return None if v is None else (v / n).quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = {}
    for s in ships:
        live = not s.is_voided and s.order_id is not None
        n = max(counts.get(s.order_id, 0), 1)
        o = orders.get(s.order_id)
        expected[s.tracking_number] = (
            n if s.order_id is not None else None,
            share(o.item_revenue, n) if live and o else None,
            share(o.total_cogs, n) if live and o else None,
            share(o.shipping_paid_by_customer, n) if live and o else None,
            live and n > 1,
        )
    got = {r.tracking_number: (r.package_count, r.split_revenue, r.split_cogs, r.split_shipping_paid,
                               r.is_multi_package) for r in shipping_plans.package_allocation(spark, root).collect()}
    assert got == expected


def test_sales_aggregates(spark, root):
    lines = sales.sales_lines(spark, root).collect()
    typed = [r for r in lines if r.product_type is not None and r.cup_count > 0]

    def agg(rows, key):
        out = {}
        for r in rows:
            out.setdefault(key(r), []).append(r)
        return out

    by_channel = {k: (len({r.id for r in v}), sum((r.line_revenue for r in v), Decimal("0")), sum(r.qty for r in v),
                      sum(r.cups for r in v if r.product_type is not None and r.cup_count > 0))
                  for k, v in agg(lines, lambda r: r.channel).items()}
    got = {r.channel: (r.orders, r.revenue, r.items, r.cups) for r in sales.sales_by_channel(spark, root).collect()}
    assert got == by_channel
    tiers = {}
    for t in ("tier-retail", "tier-wholesale"):
        money = [r for r in lines if (r.channel == "wholesale") == (t == "tier-wholesale")]
        tiers[t] = (len({r.id for r in lines if r.tier == t}), sum((r.line_revenue for r in money), Decimal("0")),
                    sum(r.cups for r in money if r.product_type is not None and r.cup_count > 0))
    got = {r.tier: (r.orders, r.revenue, r.cups) for r in sales.sales_by_tier(spark, root).collect()}
    assert got == tiers
    by_type = {k: (sum(r.cups for r in v), sum((r.line_revenue for r in v), Decimal("0")), len({r.id for r in v}))
               for k, v in agg(typed, lambda r: r.product_type).items()}
    got = {r.product_type: (r.cups, r.revenue, r.orders) for r in sales.sales_by_product_type(spark, root).collect()}
    assert got == by_type
    c = sales.cups_sold(spark, root).collect()[0]
    kinds = {"hornworm-cup": "hornworm", "silkworm-cup": "silkworm", "waxworm-cup": "waxworm"}
    want = {"hornworm": 0, "silkworm": 0, "waxworm": 0, "other": 0}
    for r in typed:
        want[kinds.get(r.product_type, "other")] += r.cups
    assert (c.hornworm, c.silkworm, c.waxworm, c.other, c.total) == (
        want["hornworm"], want["silkworm"], want["waxworm"], want["other"], sum(want.values()))
    supply = {k: (sum((r.line_revenue for r in v), Decimal("0")), sum(r.qty for r in v),
                  sum(r.cups for r in v if r.cup_count > 0))
              for k, v in agg([r for r in lines if r.is_supply], lambda r: r.supply_type).items()}
    got = {r.supply_type: (r.revenue, r.items, r.cups) for r in sales.supply_breakdown(spark, root).collect()}
    assert got == supply


def test_sales_daily_and_totals(spark, root):
    orders = sales.store_orders_in_range(spark, root).collect()
    lines = sales.sales_lines(spark, root).collect()
    cups = {}
    for r in lines:
        if r.cup_count > 0:
            c = cups.setdefault(r.id, [0, 0, 0])
            c[0] += r.cups
            c[1] += r.cups if r.product_type == "hornworm-cup" else 0
            c[2] += r.cups if r.product_type == "silkworm-cup" else 0
    days = {}
    for o in orders:
        d = days.setdefault(dt.date.fromisoformat(o.created_at_text[:10]), [0, Decimal("0"), 0, 0, 0])
        d[0] += 1
        d[1] += o.total_price or 0
        for i, v in enumerate(cups.get(o.id, [0, 0, 0])):
            d[2 + i] += v
    got = {r.day: [r.orders, r.revenue, r.cups, r.hornworm_cups, r.silkworm_cups]
           for r in sales.sales_daily(spark, root).collect()}
    assert got == days
    t = sales.sales_totals(spark, root).collect()[0]
    assert (t.total_orders, t.total_revenue) == (len(orders), sum((o.total_price or 0 for o in orders), Decimal("0")))


def test_poll_evaluation_and_application(spark, root):
    from wormwise.operators import tracking
    from wormwise.plans import ingest as ingest_plans

    as_of = dt.datetime(2026, 1, 5, 18)
    ships = {r.tracking_number: r for r in spark.read.parquet(f"{root}/shipment_records.parquet").collect()}
    cands = {tn: s for tn, s in ships.items() if not s.is_voided and s.carrier_code == "ups"
             and s.delivery_status not in ("delivered", "returned") and s.ship_date > as_of - dt.timedelta(days=30)}
    parsed = tracking.parse_responses(spark.read.parquet(f"{root}/tracking_responses.parquet")).collect()
    latest = {}
    for p in parsed:
        if as_of <= p.received_at <= as_of + dt.timedelta(hours=1):
            if p.tracking_number not in latest or p.seq > latest[p.tracking_number].seq:
                latest[p.tracking_number] = p
    updates = {}
    for tn, p in latest.items():
        if tn in cands and p.fetch_status not in ("error", "not_found"):
            promise = cands[tn].promised_delivery_date
            late = None if p.actual_delivery is None or promise is None else p.actual_delivery > promise
            updates[tn] = (p.delivery_status, p.actual_delivery, p.scheduled_delivery or promise, late)
    got = {r.tracking_number: (r.delivery_status, r.actual_delivery, r.new_promise, r.is_late)
           for r in ingest_plans.evaluate_tracking(spark, root).collect()}
    assert got == updates
    applied = {r.tracking_number: r for r in ingest_plans.apply_tracking(spark, root).collect()}
    for tn, s in ships.items():
        a = applied[tn]
        if tn in updates:
            st, act, prom, late = updates[tn]
            assert (a.delivery_status, a.actual_delivery_date, a.promised_delivery_date, a.is_late, a.updated) == (
                st or s.delivery_status, act or s.actual_delivery_date, prom or s.promised_delivery_date, late, True)
        else:
            assert (a.delivery_status, a.is_late, a.updated) == (s.delivery_status, s.is_late, False)
    summary = ingest_plans.poll_summary(spark, root).collect()[0]
    assert (summary.polled, summary.updated, summary.delivered, summary.errors) == (
        len(cands), len(updates), sum(1 for u in updates.values() if u[0] == "delivered"), 0)


def test_pour_reports_and_history(spark, root):
    as_of = dt.datetime(2026, 7, 1, 12)
    pours = planning.pour_log_sync(spark, root).collect()
    recent = {}
    for p in pours:
        r = recent.setdefault(p.site_id, [0, 0, None])
        if dt.datetime.combine(p.pour_date, dt.time()) >= as_of - dt.timedelta(days=28):
            r[0] += p.sellable_cups
            r[1] += 1
            r[2] = max(r[2], p.pour_date) if r[2] else p.pour_date
    got = {r.site_id: [r.total_sellable, r.pour_count, r.last_pour] for r in planning.recent_pours(spark, root).collect()}
    assert got == recent
    weekly = {}
    for p in pours:
        if dt.datetime.combine(p.pour_date, dt.time()) >= as_of - dt.timedelta(weeks=12):
            w = weekly.setdefault((p.site_id, p.pour_date - dt.timedelta(days=p.pour_date.weekday())), [0, 0])
            w[0] += p.sellable_cups
            w[1] += p.cups_24ct + p.cups_12ct
    got = {(r.site_id, r.week_start): [r.sellable_cups, r.total_poured] for r in planning.weekly_pours(spark, root).collect()}
    assert got == weekly
    latest = {}
    for p in sorted(pours, key=lambda p: p.pour_date, reverse=True):
        if len(latest.setdefault(p.site_id, [])) < 52:
            latest[p.site_id].append(p.pour_date)
    got = {}
    for r in planning.latest_pours(spark, root).collect():
        got.setdefault(r.site_id, []).append(r.pour_date)
    assert got == latest
    weeks = store_weeks(spark, root)
    hist = [(s, "store_week", w, v[2]) for (s, w), v in weeks.items()
            if dt.datetime.combine(w, dt.time()) >= dt.datetime(2025, 7, 1, 12)]
    hist += [(p.site_id, "pour", p.pour_date, p.sellable_cups) for p in pours]
    hist += [(r.site_id, "marketplace_month", r.sales_month, r.units_sold)
             for r in planning.marketplace_month_ingest(spark, root).collect()]
    got = [(r.site_id, r.series, r.period, r.units) for r in planning.demand_history(spark, root).collect()]
    assert got == sorted(hist, key=lambda x: (x[0], x[1], x[2]))


def test_store_orders_in_range_and_catalog(spark, root):
    orders = current_orders(spark, root)
    lo, hi = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 31, 23, 59, 59)
    want = {o.id: (o.name, o.created_at, instant(o.created_at), dec(o.total_price), len(o.line_items or []),
                   o.location_id, o.customer.id if o.customer else None)
            for o in orders.values() if lo <= instant(o.created_at) <= hi}
    got = {r.id: (r.name, r.created_at_text, r.created_at, r.total_price, r.line_count, r.location_id, r.customer_id)
           for r in sales.store_orders_in_range(spark, root).collect()}
    assert got == want
    latest, tags, cost = catalog(spark, root)
    got = {r.variant_id: (r.product_id, r.sku, r.tags, r.unit_cost) for r in sales.catalog_lookups(spark, root).collect()}
    assert got == {v: (r.product_id, r.sku, tags[r.product_id], cost[v]) for v, r in latest.items()}


def test_accuracy_stats_listing_and_totals(spark, root):
    from wormwise.operators import invoices
    from wormwise.plans import shipping as shipping_plans

    as_of = dt.datetime(2026, 7, 1, 12)
    snap = planning.weekly_forecast_snapshot(spark, root).collect()
    weeks = store_weeks(spark, root)
    pours = planning.pour_log_sync(spark, root).collect()
    cutoff = as_of - dt.timedelta(weeks=12)
    expected = {}
    for s in snap:
        start = dt.datetime.combine(s.week_start, dt.time())
        store = weeks.get((s.site_id, s.week_start), [0, 0, 0, 0])[2] if start >= cutoff else 0
        ps = [p for p in pours if p.site_id == s.site_id and dt.datetime.combine(p.pour_date, dt.time()) >= cutoff
              and p.pour_date - dt.timedelta(days=p.pour_date.weekday()) == s.week_start]
        poured = sum(p.cups_24ct + p.cups_12ct for p in ps)
        est = store + s.chewy_demand + s.amazon_demand
        pct = R((est - s.forecasted_demand) / s.forecasted_demand * 100) if s.forecasted_demand > 0 else 0
        expected[(s.site_id, s.week_start)] = (store, poured, sum(p.sellable_cups for p in ps), pct,
                                               store - s.shopify_demand, poured - s.pour_recommended)
    got = {(r.site_id, r.week_start): (r.actual_store_cups, r.actual_poured, r.actual_sellable, r.overall_pct,
                                       r.store_variance, r.pour_variance)
           for r in planning.forecast_accuracy(spark, root).collect()}
    assert got == expected
    ships = spark.read.parquet(f"{root}/shipment_records.parquet").collect()
    lines = invoices.invoice_lines(spark.read.parquet(f"{root}/invoice_csv_lines.parquet")).count()
    live = [s for s in ships if not s.is_voided]
    st = shipping_plans.platform_stats(spark, root).collect()[0]
    assert (st.orders, st.shipments, st.invoice_lines, st.pending_tracking) == (
        spark.read.parquet(f"{root}/order_records.parquet").count(), len(live), lines,
        sum(1 for s in live if s.carrier_code == "ups" and s.delivery_status not in ("delivered", "returned")))
    rows = [s for s in live if s.carrier_code == "ups" and s.ship_date is not None
            and dt.datetime(2025, 12, 1) <= s.ship_date <= dt.datetime(2025, 12, 31)]
    page = sorted(rows, key=lambda s: (-s.ship_date.timestamp(), s.tracking_number))[:100]
    got = shipping_plans.shipment_listing(spark, root).collect()
    assert [r.tracking_number for r in got] == [s.tracking_number for s in page]
    assert all(r.total == len(rows) for r in got)
    saved = planning.payroll_week_save(spark, root).collect()
    sites = {r.site_id for r in spark.read.parquet(f"{root}/staff.parquet").collect()}
    want = {s: sum((r.pay for r in saved if r.site_id == s and r.week_start == dt.date(2026, 6, 29)), Decimal("0"))
            for s in sites}
    got = {r.site_id: r.total_pay for r in planning.payroll_current_total(spark, root).collect()}
    assert got == want
