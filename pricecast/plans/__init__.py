"""Named queries over a data directory. Each is a function of `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir`. To choose the
destination, call the underlying job directly. A module's `<module>_sql` counterpart holds the
equivalent DuckDB reference SQL, and the tests compare the results of the two.
"""
