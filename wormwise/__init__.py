"""wormwise: Spark jobs for a live-feeder business.

Order, shipment, carrier-tracking and carrier-invoice data become billing
reconciliation, claim lists and shipping margins; store orders become sales
breakdowns and weekly demand; posted forecasts, pours and payroll become
production plans; harvest and egg logs become yield projections.

Every operator takes and returns DataFrames and stays lazy. The runners in
``wormwise.plans`` bind the operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"
