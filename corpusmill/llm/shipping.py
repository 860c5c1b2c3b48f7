"""Gives the Python workers this library, so that a cluster needs no installation of it."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Once per application, send the library's source to the workers as a zip file."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        root = Path(__file__).resolve().parents[2]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='corpusmill-')}/corpusmill", "zip", root, "corpusmill")
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
