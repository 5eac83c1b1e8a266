"""replenix: retail demand planning and replenishment on Spark.

Every capability is a lazy ``DataFrame -> DataFrame`` function that handles all
SKUs in one job: cleaning and validating point-of-sale lines, calendar and
time-series features, demand forecasts, safety stock, reorder plans, stock
alerts, purchase orders and reports.

Layout:
  functions/  column expressions (parsing, calendar rules, business constants)
  sources/    table schemas, scans, snapshots and keyed table loads
  operators/  DataFrame operators (cleaning, series, quality, inventory, reports,
              forecast models)
  plans/      end-to-end jobs over a folder of tables, one per query name
  streaming/  Structured Streaming jobs for arriving sales and stock updates
"""

__version__ = "0.1.0"
