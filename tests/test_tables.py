"""Declared table schemas agree with what the stored Parquet files hold."""

import pytest

from tessera.sources.tables import SCHEMAS, read_table, table_path


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_declared_schemas_match_stored_files(spark, data_root, folder):
    for name, declared in SCHEMAS.items():
        stored = spark.read.parquet(table_path(f"{data_root}/{folder}", name)).schema
        assert [(f.name, f.dataType) for f in stored.fields] == [
            (f.name, f.dataType) for f in declared.fields
        ], name


def test_declared_read_keeps_every_row(spark, odd):
    for name in SCHEMAS:
        assert read_table(spark, odd, name).count() == spark.read.parquet(table_path(odd, name)).count()
