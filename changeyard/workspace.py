"""Where jobs keep checkpoints, run folders and stored tables, and how workers get this package.

Every folder is taken under the shared folder the session names in
``spark.checkpoint.dir``, so that streaming checkpoints and written tables
survive the loss of an executor. Each run gets a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). A session without one uses a folder of the warehouse, which
    the driver and all executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession | None = None) -> None:
    """Let the Python workers of ``spark`` (or of the active session) import this package.

    It is sent once for each application, as an archive. Workers that have an
    installed copy use the archive all the same.
    """
    context = (spark or SparkSession.active()).sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="changeyard-")) / "changeyard.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*")):
            if file.is_file() and "__pycache__" not in file.parts:
                out.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
