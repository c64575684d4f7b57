"""Versioned folders: a dataset whose every rewrite is a new ``version=N`` folder.

Replacing a dataset never deletes the old files: the new content goes to the next
version folder, and readers take the newest complete one (it has Spark's
``_SUCCESS`` marker).  Old versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished Spark write (a ``_SUCCESS`` marker)."""
    return exists(spark, f"{path}/_SUCCESS")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name; fails if the name is taken."""
    fs, p, jvm = _fs(spark, source)
    goal = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(goal) or not fs.rename(p, goal):
        raise FileExistsError(f"cannot move {source} to {target}")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, oldest first."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit() \
                and complete(spark, f"{root}/{name}"):
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(root: str, number: int) -> str:
    return f"{root}/{_PREFIX}{number:08d}"


def current(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None when there is none."""
    found = versions(spark, root)
    return version_path(root, found[-1]) if found else None


def next_path(spark: SparkSession, root: str) -> str:
    """Folder for a new version, after every existing version folder (complete or not)."""
    fs, p, _ = _fs(spark, root)
    numbers = [0]
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                numbers.append(int(name[len(_PREFIX):]))
    return version_path(root, max(numbers) + 1)
