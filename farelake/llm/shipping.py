"""Makes this library importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the package to the workers once per application, unless PYTHONPATH already names its folder.

    The archive is only read by the driver, which serves it to the executors.
    """
    app = spark.sparkContext.applicationId
    named = {str(Path(p).resolve()) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p}
    if app in _shipped or str(_PACKAGE.parent) in named:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="farelake-package-"), _PACKAGE.name)
    spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", _PACKAGE.parent, _PACKAGE.name))
    _shipped.add(app)
