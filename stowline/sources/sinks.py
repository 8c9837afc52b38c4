"""Write results as Parquet tables."""

from pyspark.sql import DataFrame

from stowline.sources.folders import join_path


def write_table(
    df: DataFrame, folder: str, name: str, rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` as Parquet to ``<folder>/<name>`` and return the written table.

    Any existing table at that path, complete or partial, is overwritten, so jobs are safe to
    rerun. Nothing else in ``folder`` is modified. Sort order is preserved across files in name
    order. The ``_SUCCESS`` marker is always written because restarts rely on it.
    """
    path = join_path(folder, name)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
