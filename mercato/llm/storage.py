"""Intermediate results in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercato.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread of the files, not a second
    run of everything before them.  It also gives the planner the real size, so that a
    later join broadcasts the table only when it is small.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
