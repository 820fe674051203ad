"""Jobs: each reads the input tables from a folder and returns one DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs compose the operators in :mod:`spendlens.operators`;
shared intermediate tables (the enriched transactions and the monthly
history) are persisted, and Spark's cache manager hands the stored copy to
any later job that builds the same plan.
"""
