"""Makes this package importable in the Python workers of a session's executors."""

from __future__ import annotations

import functools
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession


def send_code(spark: SparkSession) -> None:
    """Send the package to the executors, once for each application.

    Spark serves the archive from its driver, as it does files given to ``--py-files``, so
    the package need not be installed on every machine."""
    _send(spark.sparkContext.applicationId, spark.sparkContext)


@functools.lru_cache(maxsize=None)
def _send(application: str, context) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='code-')}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)
