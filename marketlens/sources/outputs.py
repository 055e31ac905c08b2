"""Writing outputs that survive failures, and publishing them where readers look.

Every write of a table ``<folder>/<name>`` is a new version, ``<folder>/_versions/<name>/version=<number>-<suffix>``. Spark adds the file
``_SUCCESS`` once a version is complete, so a write that fails leaves the last result in place and can be repeated, and what
was read from an earlier version stays readable.

``publish`` then puts a complete version at ``<folder>/<name>`` itself, where it can be read without knowing any of this. The version published before
moves back to ``_versions``, which Spark skips when it reads the folder above. Nothing is deleted here: whoever owns the
folder removes old versions when no job reads them any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"
CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _path(spark: SparkSession, *parts: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    p, fs = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all files and folders in ``path``, sorted; none if it doesn't exist."""
    p, fs = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder; 0 if it doesn't exist."""
    p, fs = _path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def read_text(spark: SparkSession, path: str) -> str:
    """A small file as text."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _is_complete(spark: SparkSession, folder: str) -> bool:
    p, fs = _path(spark, folder, "_SUCCESS")
    return bool(fs.exists(p))


def versions_folder(path: str) -> str:
    """Where the versions of the table at ``path`` lie."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_versions/{name}"


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in _folders(spark, versions_folder(path)) if name.startswith(f"{VERSION}=")]


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of ``path``; two writers at once never get the same."""
    earlier = _versions(spark, path)
    number = int(earlier[-1].split("=")[1].split("-")[0]) + 1 if earlier else 1
    return f"{versions_folder(path)}/{VERSION}={number:09d}-{uuid.uuid4().hex[:8]}"


def latest(spark: SparkSession, path: str) -> str | None:
    """The published version of ``path``, else the newest complete one, or ``None`` before the first."""
    if _is_complete(spark, path):
        return path
    folder = versions_folder(path)
    return next((f"{folder}/{name}" for name in reversed(_versions(spark, path)) if _is_complete(spark, f"{folder}/{name}")), None)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", *, partition_by=(), options=None) -> str:
    """Write ``df`` as the next version of ``path`` and return that version's folder."""
    folder = new_version(df.sparkSession, path)
    df.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(folder)
    return folder


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fails if the target exists, where a plain rename would put the folder inside it."""
    jvm, (p, _), (to, fs) = spark.sparkContext._jvm, _path(spark, source), _path(spark, target)
    fs.mkdirs(to.getParent())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(p, to, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, complete at once; fails if it exists, so of two writers only one succeeds."""
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/_{uuid.uuid4().hex[:12]}-{name}"
    p, fs = _path(spark, draft)
    stream = fs.create(p)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    _move(spark, draft, path)


def publish(spark: SparkSession, version: str, path: str) -> str:
    """Move a complete version to ``path``, in place of the one published before, and return ``path``.

    The swap is two renames of folders, and the first is taken back if the second fails. Frames that read either folder before must be read again.
    """
    if not _is_complete(spark, version):
        raise ValueError(f"{version} is not complete")
    p, fs = _path(spark, path)
    replaced = f"{versions_folder(path)}/replaced-{uuid.uuid4().hex[:12]}" if fs.exists(p) else None
    if replaced:
        _move(spark, path, replaced)
    try:
        _move(spark, version, path)
    except Exception:
        if replaced:
            _move(spark, replaced, path)
        raise
    return path


def read_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """Each partition of a Parquet table from the newest complete version that holds it; ``None`` if there is none.

    A version needs to hold only the partitions that it changes.
    """
    newest, folder = {}, versions_folder(path)
    for name in _versions(spark, path):
        if _is_complete(spark, f"{folder}/{name}"):
            newest |= {part: f"{folder}/{name}/{part}" for part in _folders(spark, f"{folder}/{name}") if "=" in part}
    return spark.read.option("basePath", folder).parquet(*newest.values()).drop(VERSION) if newest else None


def write_csv_report(df: DataFrame, path: str) -> str:
    """Publish ``df`` at ``path`` as comma-separated text with one header row; NULL is an empty field, values are unrounded."""
    return publish(df.sparkSession, write_table(df, path, "csv", options=CSV_OPTIONS), path)
