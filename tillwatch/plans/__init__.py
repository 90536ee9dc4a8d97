"""Named queries over a directory of retail tables.

Every query is a function of ``(spark, data_dir)`` that returns a batch DataFrame. Queries that run a job
or a stream use a new scratch directory and return the output written there. Queries expressible in plain SQL
have an equivalent DuckDB statement in an adjacent ``*_SQL`` constant, and the tests compare the two results.
"""
