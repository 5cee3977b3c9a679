"""End-to-end jobs: each reads the warehouse tables under ``root`` and returns a DataFrame.

Every job has the signature ``(spark, root) -> DataFrame``. Where a job's result can be
stated in SQL, a constant named ``<JOB>_SQL`` beside it gives that statement over views
named after the tables; the tests run it on DuckDB and compare.
"""
