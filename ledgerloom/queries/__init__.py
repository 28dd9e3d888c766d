"""Built-in queries over a data directory, with one subpackage per subject area.

Every query is a function ``(spark, data_dir) -> DataFrame``; additional arguments are optional. Queries that write
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Queries expressible in SQL
have a reference ``.sql`` file of the same name in their package; see ``ledgerloom.queries.catalog``.
"""
