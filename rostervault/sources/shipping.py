"""Make this library importable on the executors for jobs that run Python code there."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import rostervault
from rostervault.sources.filesystem import UniqueFolder
from rostervault.sources.scratch import get_shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors through the shared folder, once per application.

    The archive is not deleted, because executors that start later also need to fetch it.
    """
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = UniqueFolder(get_shared_folder(spark), "library")
            archive = folder / f"{folder.name}.zip"
            archive.create(_zip_library())
            spark.sparkContext.addPyFile(archive.qualified())
            _shipped_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package = Path(rostervault.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
