"""Making one file of many without passing it through one process.

On a mounted file system many tasks copy at once, each one file to its place in the whole.  HDFS joins
files itself, without copying them.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _store(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, and whether it is a mounted one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return path, store, store.getUri().getScheme() == "file"


def can_join_files(spark: SparkSession, path: str) -> bool:
    """Whether ``join_files`` works in the store of ``path``."""
    path, store, mounted = _store(spark, path)
    return mounted or store.hasPathCapability(path, "fs.capability.paths.concat")


def _places(files: DataFrame) -> list[tuple[str, int, int]]:
    """Path, begin and end of each file that is not empty, in the order of their names."""
    places, end = [], 0
    for path, length in files.where("length > 0").select("path", "length").orderBy("path").collect():  # names, no contents
        places.append((path, end, end + length))
        end += length
    return places


def join_files(spark: SparkSession, folder: str, out_dir: str, name: str) -> None:
    """Join the files that Spark wrote to ``folder``, in the order of their names, to ``out_dir/name``.

    ``out_dir`` must not exist yet.  The file gets its name once it is whole.
    """
    out, store, mounted = _store(spark, out_dir)
    if store.exists(out):
        raise FileExistsError(out_dir)
    store.mkdirs(out)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    joining, places = hadoop_path(out, f"_{name}"), _places(spark.read.format("binaryFile").load(folder))
    if mounted:
        local = lambda path: hadoop_path(path).toUri().getPath()
        target = local(joining.toString())

        def copy(place: tuple[str, int]) -> None:
            source, begin = place
            with open(source, "rb") as read, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as write:
                write.seek(begin)
                shutil.copyfileobj(read, write, 1 << 20)

        spark.sparkContext.parallelize([(local(path), begin) for path, begin, _ in places], len(places)).foreach(copy)
    else:
        store.create(joining).close()
        sources = spark.sparkContext._gateway.new_array(hadoop_path, len(places))
        for k, (path, _, _) in enumerate(places):
            sources[k] = hadoop_path(path)
        store.concat(joining, sources)
    length = store.getFileStatus(joining).getLen()
    if length != places[-1][2]:
        raise RuntimeError(f"the joined file has {length} bytes, expected {places[-1][2]}")
    if not store.rename(joining, hadoop_path(out, name)):
        raise RuntimeError(f"{name} could not be put in place in {out_dir}")
