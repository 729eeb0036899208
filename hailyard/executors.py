"""Package distribution and file system access for Python code running on executors."""

import io
import re
import threading
import zipfile
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from hailyard.session import scratch_folder
from hailyard.storage.files import absolute_path, write_bytes

_SHIPPED_CONTEXTS = WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was loaded from an already distributed archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = absolute_path(spark, f"{scratch_folder(spark, package_dir.name)}.zip")
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _SHIPPED_CONTEXTS.add(sc)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark path to an Arrow file system and the corresponding path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
