"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracklink.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and every later use sees the very same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(documents: DataFrame, rows: int = 1000) -> DataFrame:
    """Have the session send at most ``rows`` rows at once to Python, and return ``documents`` as they are.

    The usual 10,000 rows suit numbers.  With whole texts a batch of them takes
    up to a hundred megabytes, several times over, in every task.  A smaller
    setting is left alone.
    """
    conf, name = documents.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))
    return documents
