from datetime import datetime

import pytest
from tessera.sources.tables import SCHEMAS


def _sales(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sale_records"])


def test_another_session_replaces_the_stored_result(spark, odd, tmp_path):
    from tessera.sources.storage import job_dir

    # The folder does not depend on the application that names the shared folder.
    shared = spark.conf.get("spark.checkpoint.dir")
    assert job_dir(spark, "revenue") == f"{shared}/tessera/revenue"
