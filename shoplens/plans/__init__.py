"""End-to-end jobs over a folder of shop tables, one function per report.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns the report as a DataFrame.
"""
