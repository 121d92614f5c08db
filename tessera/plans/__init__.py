"""Named jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""
