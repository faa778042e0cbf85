"""Making the package importable by Python workers.

Jobs that run Python inside tasks (the model fits, scoring and the class
rate stream) need this package on every executor. Clusters usually install
it; otherwise the first such job zips the package in memory, stores the zip
once in the shared checkpoint folder (named by its content hash) and adds it
with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in sorted(os.walk(pkg_dir)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, base), date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if getattr(sc, "_keelson_shipped", False):
        return
    from keelson.sources.store import _fs, checkpoint_root

    data = _package_zip()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/keelson-packages/keelson-{digest}.zip"
    fs, jpath = _fs(spark, target)
    if not fs.exists(jpath):
        # Write under a private name and publish by rename, so a reader never
        # sees a half-written zip.
        staging = f"{target}.{os.getpid()}-{digest}.partial"
        _, jstaging = _fs(spark, staging)
        out = fs.create(jstaging, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if not fs.rename(jstaging, jpath):
            fs.delete(jstaging, False)
    sc.addPyFile(target)
    sc._keelson_shipped = True
