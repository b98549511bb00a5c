"""carebook: booking and shop analytics on Spark.

The package turns a clinic-booking database and an online shop's key/value
tables into line-level finance ledgers, monthly KPIs, follow-up queues and
data-quality reports.  Every public function takes and returns Spark
DataFrames; nothing is collected to the driver.

Layout
------
sources     reading source tables and writing reports
functions   column expressions (text, phone keys, JSON, dates, money)
operators   reusable DataFrame -> DataFrame operators
plans       the reporting jobs composed from operators
streaming   incremental versions of the feeds
jobs        one entry point per report, taking (spark, root)
"""

__all__ = ["config", "session"]
