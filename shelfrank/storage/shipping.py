"""Distribute this package so that the Python workers on every executor can import it."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from shelfrank.storage.filesystem import get_fs_and_path
from shelfrank.storage.scratch import create_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package sources and ship them to the executors, once per application.

    Does nothing when running from an archive, since ``--py-files`` has already distributed the package.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        fs, zip_path = get_fs_and_path(
            spark,
            f"{create_application_folder(spark, 'code')}/{_PACKAGE_DIR.name}-sources.zip",
        )
        with closing(fs.create(zip_path, False)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(fs.makeQualified(zip_path).toString())
        _shipped_app_ids.add(sc.applicationId)
