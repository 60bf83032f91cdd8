"""Jobs, one module per data domain.

Every job has the signature ``job(spark, root, **parameters) -> DataFrame``,
where ``root`` is a folder with one Parquet table per input name. Jobs are
lazy: they return a DataFrame whose plan Spark optimises at the action.
Jobs that publish (files, warehouse tables, streams) do so before returning
and return what they published, read back.
"""
