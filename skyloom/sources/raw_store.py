"""The raw object store kept as a folder of files, one file per key.

Writing, listing and reading run inside executor tasks through ``pyarrow.fs``,
so the same code serves local, HDFS and object-store roots.  Only the first two
folder levels are listed on the driver (one entry per date folder).  Each folder
below is listed by one task; then the files are dealt over all tasks, which read
and pass on a few megabytes at a time.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise

WRITE_OUTCOME_DDL = "path STRING, stored BOOLEAN, error STRING"
LISTING_DDL = "path STRING, modified_at TIMESTAMP, size BIGINT"
OBJECT_DDL = "path STRING, body STRING, modified_at TIMESTAMP, size BIGINT"

#: Folder, directly below the root, that holds the files of a run until they are complete.
WRITING_PREFIX = "_writing-"
LISTED_AT_ONCE = 10_000
READ_AT_ONCE = 8 << 20


def _filesystem(root: str):
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        filesystem, base = pafs.FileSystem.from_uri(root)
    else:
        filesystem, base = pafs.LocalFileSystem(), os.path.abspath(root)
    return filesystem, base.rstrip("/")


def _is_local(filesystem) -> bool:
    from pyarrow import fs as pafs

    return isinstance(filesystem, pafs.LocalFileSystem)


def _exists(filesystem, path: str) -> bool:
    from pyarrow import fs as pafs

    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def _writer(root: str, writing: str, preserve_mtime: bool):
    def write(batches):
        filesystem, base = _filesystem(root)
        # Tasks that create files in one folder wait for each other, so each has its own.
        own, made, count = f"{base}/{writing}/{uuid.uuid4().hex}", set(), 0
        filesystem.create_dir(own, recursive=True)
        for pdf in batches:
            stored, errors = [], []
            for key, body, mtime in zip(pdf["path"], pdf["body"], pdf["seconds"]):
                if key is None or any(part in ("", ".", "..") for part in key.split("/")):
                    stored.append(False)
                    errors.append("the key doesn't name a file below the store's root")
                    continue
                target, temp, count = f"{base}/{key}", f"{own}/{count}", count + 1
                folder = target.rsplit("/", 1)[0]
                try:
                    if folder not in made:
                        filesystem.create_dir(folder, recursive=True)
                        made.add(folder)
                    with filesystem.open_output_stream(temp) as out:
                        out.write(body.encode("utf-8") if body is not None else b"")
                    filesystem.move(temp, target)
                    if preserve_mtime and _is_local(filesystem) and not pd.isna(mtime):
                        os.utime(target, (mtime, mtime))
                    stored.append(True)
                    errors.append(None)
                except OSError as exc:
                    stored.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "stored": stored, "error": errors})
    return write


def write_raw_objects(objects: DataFrame, root: str, preserve_mtime: bool = True, write_order=None) -> DataFrame:
    """Store each ``(path, body[, modified_at])`` as the file ``root/path``.

    When several rows share a key the greatest ``write_order`` wins (by
    default the latest ``modified_at``, null before all others), so the store ends as if the writes
    had happened in that order; one grouping by key picks the winners.
    Every file is written to a folder of this run and moved into place when it
    is complete.  That folder goes when the run ends, also when it fails.
    Returns one outcome row per key, computed once.
    """
    if "modified_at" not in objects.columns:
        objects = objects.withColumn("modified_at", F.lit(None).cast("timestamp"))
    order = F.col("modified_at") if write_order is None else write_order
    latest = (objects.groupBy("path")
              .agg(F.max_by(F.struct("body", "modified_at"), F.struct(order)).alias("_w"))
              .select("path", "_w.body", (F.unix_micros(F.col("_w.modified_at").cast("timestamp")) / 1e6).alias("seconds")))
    writing = f"{WRITING_PREFIX}{uuid.uuid4().hex}"
    try:
        return materialise(latest.mapInPandas(_writer(root, writing, preserve_mtime), WRITE_OUTCOME_DDL))
    finally:
        filesystem, base = _filesystem(root)
        if _exists(filesystem, f"{base}/{writing}"):
            filesystem.delete_dir(f"{base}/{writing}")


def _walker(root: str):
    def walk(batches):
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(root)
        for pdf in batches:
            for entry, is_dir in zip(pdf["entry"], pdf["is_dir"]):
                if is_dir:
                    infos = filesystem.get_file_info(pafs.FileSelector(f"{base}/{entry}", recursive=True))
                else:
                    infos = filesystem.get_file_info([f"{base}/{entry}"])
                files = [info for info in infos if info.type == pafs.FileType.File]
                for k in range(0, len(files), LISTED_AT_ONCE):
                    part = files[k:k + LISTED_AT_ONCE]
                    yield pd.DataFrame({"path": [info.path[len(base) + 1:] for info in part],
                                        "modified_at": pd.to_datetime([info.mtime for info in part], utc=True),
                                        "size": [info.size for info in part]})
    return walk


def list_raw_files(spark: SparkSession, root: str, folders=None) -> DataFrame:
    """Every file below ``root``: ``path, modified_at, size``.

    Hidden names and empty files are listed like any other key.  A missing
    root lists nothing.  ``folders`` restricts the walk to those
    ``historical/dt=`` folder names.
    """
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(root)
    entries = []
    top = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    for info in top:
        rel = info.path[len(base) + 1:]
        if info.type == pafs.FileType.Directory and rel == "historical":
            for sub in filesystem.get_file_info(pafs.FileSelector(info.path)):
                name = sub.path[len(base) + 1:]
                if folders is not None and not any(name == f"historical/dt={f}" for f in folders):
                    continue
                entries.append((name, sub.type == pafs.FileType.Directory))
        elif folders is None and not rel.startswith(WRITING_PREFIX):
            entries.append((rel, info.type == pafs.FileType.Directory))
    listing = spark.createDataFrame(entries, "entry STRING, is_dir BOOLEAN")
    parts = max(1, min(len(entries), spark.sparkContext.defaultParallelism * 4))
    return listing.repartition(parts).mapInPandas(_walker(root), LISTING_DDL)


def _reader(root: str):
    def read(batches):
        filesystem, base = _filesystem(root)
        for pdf in batches:
            first, bodies, held = 0, [], 0
            for k, path in enumerate(pdf["path"], 1):
                try:
                    with filesystem.open_input_stream(f"{base}/{path}") as src:
                        bodies.append(src.read().decode("utf-8", errors="replace"))
                    held += len(bodies[-1])
                except FileNotFoundError:
                    bodies.append(None)
                if held >= READ_AT_ONCE or k == len(pdf):
                    part = pdf.iloc[first:k].assign(body=pd.Series(bodies, dtype=object, index=pdf.index[first:k]))
                    yield part[part["body"].notna()][["path", "body", "modified_at", "size"]]
                    first, bodies, held = k, [], 0
    return read


def read_bodies(listing: DataFrame, root: str) -> DataFrame:
    """Add the ``body`` of each listed file; files that are gone by now give no row.

    ``listing`` may be a stream.  Its files are dealt by a hash of their path,
    so a large folder is read by many tasks.
    """
    spark = listing.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 4 * spark.sparkContext.defaultParallelism)
    return listing.select("path", "modified_at", "size").repartition(tasks, "path").mapInPandas(_reader(root), OBJECT_DDL)


def read_raw_files(spark: SparkSession, root: str, with_body: bool = True, folders=None) -> DataFrame:
    """List, and read if ``with_body``, every file below ``root``: see ``list_raw_files`` and ``read_bodies``."""
    listing = list_raw_files(spark, root, folders)
    return read_bodies(listing, root) if with_body else listing


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
