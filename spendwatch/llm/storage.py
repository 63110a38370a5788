"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.session import new_work_dir


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and continue from the files.

    Later steps that read it more than once do not recompute it, and a lost
    executor costs only the tasks that were reading.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_position() -> Column:
    """Where a row stands in the Parquet files it is read from: ``part``, ``file``, ``row``.

    Spark reads files by size, not in the order in which they were written;
    sorting by this column restores that order.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int")
    return F.struct(part.alias("part"), name.alias("file"), F.col("_metadata.row_index").alias("row"))


def keeps_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators whose own columns begin with an underscore: columns of the input that do so too are renamed
    while the operator works, and come back under their names."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        aside = {c: f"column {i} set aside" for i, c in enumerate(docs.columns) if c.startswith("_")}
        if not aside:
            return operator(docs, *args, **options)
        named = [aside.get(a, a) if isinstance(a, str) else a for a in args]
        out = operator(docs.withColumnsRenamed(aside), *named, **{k: aside.get(v, v) if isinstance(v, str) else v for k, v in options.items()})
        return out.withColumnsRenamed({new: old for old, new in aside.items()})

    return run
