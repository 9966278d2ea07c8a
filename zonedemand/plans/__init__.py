"""Named analyses over a folder of tables, and the end-to-end jobs.

Every analysis takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet file
per table (``trips.parquet``, ``trip_messages.parquet``, ``demand_requests.parquet``,
``request_log.parquet``, ``metric_samples.parquet``, ``demand_models.parquet``).
"""
