"""Carrier invoice CSV files landed one text line per row.

Each ``file_id`` is one uploaded file: line 0 is its header, later lines are
records (RFC 4180 quoting). Files name their columns in Title Case or in
snake_case, in any order, so cells are read by position and mapped to fields
through each file's own header. One scan cannot use a fixed column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.functions.columns import trim_ws

# A comma and the cell after it: quoted (RFC 4180: a doubled quote inside is a
# literal one) or plain. A comma put before the line gives every cell one.
_CELL = r''',\s*+("(?:[^"]++|"")*+"\s*+(?=,|\z)|[^,]*+)'''

# Invoice field -> its header names, Title Case first, then snake_case.
FIELD_HEADERS = {
    "tracking_number": ("Tracking Number", "tracking_number"),
    "invoice_number": ("Invoice Number", "invoice_number"),
    "invoice_date": ("Invoice Date", "invoice_date"),
    "invoice_total": ("Invoice Total", "invoice_total"),
    "pickup_date": ("Pickup Date", "pickup_date"),
    "service": ("Service", "service"),
    "zone": ("Zone", "zone"),
    "receiver_zip": ("Receiver ZIP", "ZIP Code", "receiver_zip"),
    "customer_weight": ("Customer Weight", "customer_weight"),
    "billed_weight": ("Billed Weight", "billed_weight"),
    "entered_dimensions": ("Entered Dimensions", "entered_dimensions"),
    "audited_dimensions": ("Audited Dimensions", "audited_dimensions"),
    "published_charge": ("Published Charge", "published_charge"),
    "incentive_credit": ("Incentive Credit", "incentive_credit"),
    "original_billed_total": ("Original Billed Total", "original_billed_total"),
    "fuel_surcharge": ("Fuel Surcharge", "fuel_surcharge"),
    "residential_surcharge": ("Residential Surcharge", "residential_surcharge"),
    "large_package_surcharge": ("Large Package Surcharge", "large_package_surcharge"),
    "das_extended": ("DAS Extended", "das_extended"),
    "additional_handling": ("Additional Handling", "additional_handling"),
    "adjustment_amount": ("Adjustment Amount", "adjustment_amount"),
    "final_billed_total": ("Final Billed Total", "final_billed_total"),
    "receiver_name": ("Receiver Name", "receiver_name"),
    "receiver_company": ("Receiver Company", "receiver_company"),
    "receiver_city": ("Receiver City", "receiver_city"),
    "receiver_state": ("Receiver State", "receiver_state"),
}


def split_cells(line: Column) -> Column:
    """One CSV line to all of its cells, padding trimmed; empty cells are NULL."""
    def value(cell: Column) -> Column:
        cell = trim_ws(cell)
        quoted = cell.rlike(r'(?s)^".*"$') & (F.length(cell) > 1)
        inner = F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(trim_ws(F.when(quoted, inner).otherwise(cell)), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1), value)


def _cell_sql(idx: str) -> str:
    """SQL text: the cell at 1-based position ``idx`` (0: absent)."""
    return f"CASE WHEN {idx} > 0 THEN try_element_at(cells, greatest({idx}, 1)) END"


def records(lines: DataFrame) -> DataFrame:
    """Data records of every file with each invoice field as raw text.

    Returns file_id, file_name, uploaded_at, line_no and one string column per
    invoice field. Blank lines and the header line are not records. Each
    file's header is reduced to one small row of field positions, which joins
    to the file's lines (one row per file, so AQE can broadcast it).
    """
    headers = lines.filter(F.col("line_no") == 0).select("file_id", split_cells(F.col("line")).alias("header"))
    positions = [f"CAST(array_position(header, '{name}') AS INT) AS _i_{field}_{j}"
                 for field, names in FIELD_HEADERS.items() for j, name in enumerate(names)]
    headers = headers.selectExpr("file_id", *positions)
    body = lines.filter((F.col("line_no") > 0) & (trim_ws(F.col("line")) != ""))
    body = body.select("file_id", "file_name", "uploaded_at", "line_no", split_cells(F.col("line")).alias("cells"))
    joined = body.join(headers, "file_id", "left")
    fields = [
        f"coalesce({', '.join(_cell_sql(f'_i_{field}_{j}') for j in range(len(names)))}) AS {field}"
        for field, names in FIELD_HEADERS.items()
    ]
    return joined.selectExpr("file_id", "file_name", "uploaded_at", "line_no", *fields)
