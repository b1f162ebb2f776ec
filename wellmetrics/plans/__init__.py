"""Named jobs over the oilfield tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads whole Parquet tables from
``data_dir`` and applies the operators with the parameters of one business question. Where the
answer can be stated in plain SQL, a module-level ``*_SQL`` constant beside the job states it
for DuckDB over views named after the tables; the tests compare the two.
"""
