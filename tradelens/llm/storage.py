"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelens.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage: what follows neither repeats the work before it nor
    depends on the executors that did it. Later joins also see two plain
    inputs, whose skewed partitions adaptive execution can split.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
