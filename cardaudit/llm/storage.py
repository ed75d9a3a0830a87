"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardaudit.session import fresh_dir


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_files(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``stored`` has written inside, so that it does not fill the disk meanwhile.

    What is read later has to be written inside ``lasting_files``.
    """
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def lasting_files() -> Iterator[None]:
    """Keep what ``stored`` writes inside, also within ``passing_files``."""
    outer = _passing.set(None)
    try:
        yield
    finally:
        _passing.reset(outer)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later stages start from the files, so a lost executor costs only its own tasks and
    nondeterministic inputs are fixed once. The files stay until the folder is cleaned, or until
    ``passing_files`` ends. What Spark shuffled for them leaves the disk as soon as they are written.
    """
    path = fresh_dir(df.sparkSession, "corpus", name)
    if (made := _passing.get()) is not None:
        made.append(path)
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_disk(df: DataFrame) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It does so once the driver's objects for them are collected, which is otherwise left to chance or to a
    clean-up every 30 minutes. Worth a call between steps that shuffle much.
    """
    df.sparkSession.sparkContext._jvm.System.gc()


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, followed by as many underscores as no column in ``taken`` has."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name
