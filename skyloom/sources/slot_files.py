"""Parquet tables with a folder for every slot, where one file often holds one row.

Such a table has as many files as slots, so what one file costs decides how long
it takes.  Here tasks create the files through ``pyarrow`` and move them into
place once all are written.  Reading takes the partition values from the file
paths: Spark's partition discovery compares all folders on the driver, for a time
that grows with the square of their number.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialise
from .raw_store import WRITING_PREFIX, _exists, _filesystem

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Characters that Hive and Spark write as ``%XX`` in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder(cols, values) -> str:
    named = (DEFAULT_PARTITION if v in (None, "") else ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", v) for v in values)
    return "/".join(f"{c}={v}" for c, v in zip(cols, named))


def _writer(root: str, writing: str, cols: list, most_rows: int, name: str):
    def write(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        filesystem, base = _filesystem(root)
        own = f"{base}/{writing}/{uuid.uuid4().hex}"
        filesystem.create_dir(own, recursive=True)
        current, out, held, part, made = None, None, 0, 0, []
        for batch in batches:
            data = batch.select([n for n in batch.schema.names if n not in cols])
            folders = [_folder(cols, v) for v in zip(*[batch.column(c).to_pylist() for c in cols])]
            start = 0
            while start < len(folders):
                if folders[start] != current or held >= most_rows:
                    if out:
                        out.close()
                    part = part + 1 if folders[start] == current else 0
                    current, held = folders[start], 0
                    made.append((f"{own}/{len(made)}", f"{base}/{current}/part-{name}-{part:05d}.snappy.parquet"))
                    # A dictionary for a single row only adds a page to every column.
                    several = folders[start] in folders[start + 1:start + 2]
                    out = pq.ParquetWriter(made[-1][0], data.schema, filesystem=filesystem, compression="snappy", store_schema=False,
                                           use_dictionary=several)
                end = start + 1
                while end < len(folders) and folders[end] == current and held + end - start < most_rows:
                    end += 1
                out.write_batch(data.slice(start, end - start))
                held, start = held + end - start, end
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"written": pa.array([m[0] for m in made], pa.string()),
                                          "target": pa.array([m[1] for m in made], pa.string())})
    return write


def _mover(root: str):
    def move(batches):
        filesystem, _ = _filesystem(root)
        for batch in batches:
            for written, target in zip(*[c.to_pylist() for c in batch.columns]):
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                try:
                    filesystem.move(written, target)
                except FileNotFoundError:
                    # An earlier attempt of this task may have moved it.
                    if not _exists(filesystem, target):
                        raise
            yield batch
    return move


def append_slot_files(rows: DataFrame, root: str, cols: list, tasks: int, most_rows: int, name: str | None = None) -> None:
    """Add ``rows`` to the Parquet table under ``root``, with one folder level per column of ``cols``.

    Rows of one folder are written together.  Nothing shows before all files are written.
    Files are named after ``name``: writing the same rows under the same name again
    replaces them.
    """
    run = uuid.uuid4().hex
    writing, name = f"{WRITING_PREFIX}{run}", name or run
    # Null and empty values share a folder, so they must meet in one task.
    dealt = (rows.withColumns({c: F.nullif(F.col(c).cast("string"), F.lit("")) for c in cols}).repartition(tasks, *cols)
             .sortWithinPartitions(*cols))
    try:
        files = materialise(dealt.mapInArrow(_writer(root, writing, cols, most_rows, name), "written STRING, target STRING"))
        files.mapInArrow(_mover(root), files.schema).write.format("noop").mode("overwrite").save()
    finally:
        filesystem, base = _filesystem(root)
        if _exists(filesystem, f"{base}/{writing}"):
            filesystem.delete_dir(f"{base}/{writing}")


def reachable(root: str) -> bool:
    """Whether tasks can open ``root`` without Spark's readers."""
    try:
        return bool(_filesystem(root))
    except (ValueError, NotImplementedError, OSError):
        return False


def has_sink_log(root: str) -> bool:
    """Whether Spark's streaming file sink wrote ``root``; its log then decides which files count."""
    filesystem, base = _filesystem(root)
    return _exists(filesystem, f"{base}/_spark_metadata")


def folder_levels(root: str) -> tuple[list, int]:
    """The partition columns of the table under ``root``, outermost first, and how many of them all files have.

    A table whose older rows are kept by its outermost column alone, while newer
    ones have a folder for every slot, gives all the columns and 1.
    """
    from pyarrow import fs as pafs

    if not reachable(root):
        return [], 0
    filesystem, base = _filesystem(root)

    def inside(folder):
        found = [i for i in filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True)) if i.base_name[0] not in "._"]
        return [i for i in found if i.type == pafs.FileType.Directory and "=" in i.base_name], found

    levels, shallow = [], False
    for outer in inside(base)[0]:
        folders, found = inside(outer.path)
        shallow = shallow or len(folders) < len(found)
        if len(levels) < 2:
            levels = [outer.base_name.split("=", 1)[0]]
            while folders:
                levels.append(folders[0].base_name.split("=", 1)[0])
                folders = inside(folders[0].path)[0]
        if shallow and len(levels) > 1:
            break
    return levels, 1 if shallow else len(levels)


def read_slot_files(spark: SparkSession, root: str, schema: StructType, cols: list, common: int) -> DataFrame:
    """The table under ``root``, whose folder levels are ``cols``; some files may lie below the first ``common`` levels only.

    The values of those first levels depend on nothing but a file's path, so Spark
    applies filters on them to the list of files and opens only those that match.
    Files without the other levels hold these columns themselves.
    """
    files = (spark.read.schema(StructType([f for f in schema.fields if f.name not in cols[:common]]))
             .option("recursiveFileLookup", "true").parquet(root))
    decoded = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    # These run for every row.  Cutting the path at fixed texts takes a fraction of the time of a pattern.
    after = lambda text, c: F.substring_index(text, f"/{c}=", -1)
    below = after("_metadata.file_path", cols[0])
    found = {}
    for k, c in enumerate(cols):
        folder = F.substring_index(after(below, c) if k else below, "/", 1)
        # The path is a URL of a folder name that has escapes of its own.
        value = decoded(decoded(F.nullif(folder, F.lit(DEFAULT_PARTITION)))).cast(schema[c].dataType)
        found[c] = value if k < common else F.when(F.contains(below, F.lit(f"/{c}=")), value).otherwise(F.col(c))
    return files.select([found[f.name].alias(f.name) if f.name in found else F.col(f.name) for f in schema.fields])
