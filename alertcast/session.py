"""Session helpers: make this package importable by Python workers.

Grouped pandas functions that build objects from this package are pickled by
reference, so executors must be able to import it. When it is not installed
on the cluster, :func:`ship_package` zips the package once per SparkContext
and distributes it with ``addPyFile``. Set ``alertcast.ship.package=false``
in the session when the package is already installed on executors.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if spark.conf.get("alertcast.ship.package", "true").lower() == "false":
        return
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import alertcast

    pkg_dir = os.path.dirname(os.path.abspath(alertcast.__file__))
    parent = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="alertcast-pkg-"), "alertcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _SHIPPED.add(key)
