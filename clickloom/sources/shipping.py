"""Distribute this package to executors for tasks that run its Python code."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from clickloom.sources.folders import Folder
from clickloom.sources.scratch import get_checkpoint_folder

PACKAGE_ARCHIVE = "clickloom-tasks.zip"

_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package into the checkpoint folder and make it importable on executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    with _shipping_lock:
        if any(name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles):
            return
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        checkpoint_folder = Folder(spark, get_checkpoint_folder(spark))
        sc.addPyFile(checkpoint_folder.file(PACKAGE_ARCHIVE, buffer.getvalue()).path)
