from decimal import Decimal

from pyspark.sql import functions as F

from wormwise.functions.columns import clean_tags, invoice_date, js_round, lenient_decimal, tenths_ratio
from wormwise.sources.invoice_csv import split_cells


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_numbers(spark):
    got = col_values(spark, ["1,234.50", "12.5 lb", "-.5", "0", "$12.50", "(3.00)", "", None, " 7"], lenient_decimal)
    assert got == [Decimal("1234.50"), Decimal("12.50"), Decimal("-0.50"), Decimal("0.00"), None, None, None, None,
                   Decimal("7.00")]


def test_invoice_dates(spark):
    got = col_values(spark, ["February 7, 2026", "2/7/2026", "2026-02-07", "13/02/2026", "Feb 7, 2026", "2/7/26",
                             "2/30/2026"], invoice_date)
    assert [str(d) if d else None for d in got] == ["2026-02-07"] * 3 + [None, "2026-02-07", "2026-02-07", None]


def test_js_round_halves_go_up(spark):
    got = col_values(spark, [2.5, -2.5, 0.49, 3.5], js_round, "double")
    assert got == [3, -2, 0, 4]


def test_tenths_ratio_exact(spark):
    df = spark.createDataFrame([(5, 150), (1, 8), (0, 0), (-1, 8)], "n long, d long")
    got = [r[0] for r in df.select(tenths_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("3.3"), Decimal("12.5"), None, Decimal("-12.5")]


def test_clean_tags_trims_tabs_and_drops_empties(spark):
    got = col_values(spark, ["\tHornworm-Cup , cup-count-3,, ,Cup-Count-3", None], clean_tags)
    assert got == [["hornworm-cup", "cup-count-3", "cup-count-3"], []]


def test_csv_cells_respect_quotes(spark):
    got = col_values(spark, ['a,"b, c", d ', '"x ""y""",,', "  p , q ", ",6.10,2.51"], split_cells)
    cells = [[c for c in row if c is not None] if i != 3 else row[:3] for i, row in enumerate(got)]
    assert cells == [["a", "b, c", "d"], ['x "y"'], ["p", "q"], [None, "6.10", "2.51"]]
