"""Small metadata files (schemas, table pointers) written and read from the driver.

These records are a few hundred bytes each, so they go straight through Hadoop's file systems
instead of a Spark job: every path that Spark can read works here too.  A new record is written to
a temporary name and then moved into place, so readers never see half a record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a record; one that exists is written over, as a repeated batch does with equal text."""
    fs, target = _open(spark, path)
    fresh = not fs.exists(target)
    place = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".tmp-{uuid.uuid4().hex}") if fresh else target
    out = fs.create(place, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fresh and not fs.rename(place, target):
        raise OSError(f"could not move a record to {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _open(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly in ``folder`` (none when it does not exist), hidden ones left out."""
    fs, target = _open(spark, folder)
    if not fs.exists(target):
        return []
    # One call for all names: a table may have thousands of records.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(target))
    listed = spark._jvm.scala.runtime.ScalaRunTime.stringOf(paths).removeprefix("Array(").removesuffix(")")
    names = [p.rsplit("/", 1)[1] for p in listed.split(", ") if p]
    return [n for n in names if not n.startswith((".", "_SUCCESS"))]
