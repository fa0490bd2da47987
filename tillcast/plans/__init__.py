"""End-to-end jobs that compose operators and models.

Every job takes a SparkSession and an input folder and returns a DataFrame. Jobs that also write reports, logs, models
or files take an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.

Where a job can be expressed in plain SQL, `sql/<job>.sql` is its DuckDB reference query, and the tests compare the two.
"""
