"""Make this package importable by the Python workers that run its UDFs.

Arrow-batched UDFs are pickled with references to this package's modules, so
every executor's Python worker must be able to import ``tessera``. When the
package is installed on the cluster's images that already holds. Otherwise
``ship_to_workers`` zips the package on the driver once per application and
registers it with ``addPyFile``. As with ``spark-submit --py-files``, Spark's
own file server hands the zip to every executor; no executor reads the
driver's disk.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _write_package_zip(folder: str) -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(root)
    target = os.path.join(folder, "tessera.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for parent, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(parent, name)
                    zf.write(path, os.path.relpath(path, base))
    return target


def ship_to_workers(spark: SparkSession) -> None:
    """Register this package with the application's Python workers (once per application)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    sc.addPyFile(_write_package_zip(tempfile.mkdtemp(prefix="tessera-pyfiles-")))
    _shipped.add(app)
