"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` (plus
optional parameters), reads the raw tables under ``data_dir`` and returns
the job's result as a DataFrame."""
