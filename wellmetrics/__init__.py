"""wellmetrics: oilfield KPIs and exploratory statistics as composable Spark DataFrame functions.

Sub-packages:

* ``functions`` - Column expressions shared by the operators (null rules, date parsing,
  calendar buckets, rounding, the Student-t p-value).
* ``operators`` - ``DataFrame -> DataFrame`` operators: cleaning, filters, statistics,
  correlations, histograms, category counts, trends, KPIs, paging, profiling, formulas,
  header matching, current-row tables.
* ``sources`` - readers for CSV, JSON, Excel workbooks and JDBC tables, the ingest job and the
  JSON result sink.
* ``streaming`` - Structured Streaming jobs that keep current and monthly tables of readings.
* ``plans`` - named jobs that bind the operators to the oilfield tables of a data folder.
"""

__version__ = "0.1.0"
