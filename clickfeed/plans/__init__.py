"""The jobs and reports.  Each public job is a function of (spark, data_dir) that
reads the input tables stored as ``<data_dir>/<table>.parquet`` and returns a
DataFrame; the transforms they are built from take and return DataFrames."""
