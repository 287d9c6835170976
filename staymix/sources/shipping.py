"""Distribute this package to the executors for the few steps that run Python code there."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from staymix.sources.filesystem import FileSystem
from staymix.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on executors via `addPyFile`. No-op if it was already submitted as an archive."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        fs = FileSystem(spark, path)
        fs.write(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(path))
        _shipped_contexts.add(spark.sparkContext)
