"""Jobs: each reads the input tables from a folder and returns the result DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` where ``base_dir``
holds the input tables as ``<name>.parquet``.
"""
