"""Predefined queries over a folder of Parquet tables.

Each public function in the topic modules takes ``(spark, data_dir)`` and returns a DataFrame. Options,
such as ``policy``, are keyword arguments. Queries that write files accept ``output_dir``, which defaults
to a new folder under ``spark.shelfspark.output.dir``, or under ``spark.checkpoint.dir`` if that is unset.

Each topic has a ``<topic>_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
