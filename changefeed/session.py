"""Session settings and the shared work folder.

The library reads ``spark.checkpoint.dir`` for any folder it must write
(stream checkpoints, staged batches, compacted copies, versioned state).  On a
cluster that setting must name shared storage.  Only a local session with no
setting gets a private scratch folder, so tests and single-machine runs work
out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
#: Spark removes the shuffle files of a query when the query ends, not when the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where the copies made by :func:`staged` lie.
_COPIES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hours, days and formatted times of the change feed are defined in UTC, and
    ``date_trunc`` / ``to_date`` / ``date_format`` follow the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the master is local, a private scratch
    folder is registered as the context's checkpoint directory; on any other
    master a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changefeed-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder under the checkpoint root for one run of ``job``.

    Spark creates the folder with the first write, on whatever storage the
    setting names.
    """
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files, so a job of many steps needs the disk of one."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    This cuts the lineage: an executor lost later costs a re-read, not a
    recomputation.  The copy serves this application only, so it is marked
    for deletion when the application ends; :func:`discard` deletes it earlier.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    folder, storage = _folder(spark, path)
    storage.deleteOnExit(folder)
    copy = spark.read.schema(df.schema).parquet(path)
    _COPIES[copy] = path
    return copy


def discard(*copies: DataFrame) -> None:
    """Delete copies that :func:`staged` returned and that nothing reads any more."""
    for copy in copies:
        folder, storage = _folder(copy.sparkSession, _COPIES.pop(copy))
        storage.delete(folder, True)


def _folder(spark: SparkSession, path: str):
    """A path as the storage's own object, and that storage."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
