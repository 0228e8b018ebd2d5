"""Jobs: each function takes ``(spark, root)``, reads the tables of folder
``root`` and returns the job's result as a DataFrame (lazy; nothing collected).

Reference SQL for DuckDB, where a job's result can be stated in SQL, sits in
the same module as a constant named for what it computes; ``tests/`` compare
the job with it.
"""
