"""Reports published as folders that any tool can open: CSV with a header row, or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.outputs import CSV_OPTIONS, publish, write_table

#: Spark's writer and its options for each format of a report.
FORMATS = {"csv": CSV_OPTIONS, "parquet": {}}


def export_reports(reports: dict[str, DataFrame], target: str, formats: tuple[str, ...] = ("csv",)) -> DataFrame:
    """Publish each report at ``target/<name>``, and in further formats at ``target/<name>_<format>``.

    All reports are written before the first is published, so a run that fails leaves every earlier report as it was. Returns
    (report_name, row_count) per report, counted in what was written.
    """
    spark = SparkSession.active()
    written, counts = [], []
    for name, df in reports.items():
        for k, fmt in enumerate(formats):
            path = f"{target}/{name}" if not k else f"{target}/{name}_{fmt}"
            version = write_table(df, path, fmt, options=FORMATS[fmt])
            written.append((version, path))
            if not k:
                counts.append((name, spark.read.format(fmt).options(**FORMATS[fmt]).load(version).count()))
    for version, path in written:
        publish(spark, version, path)
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def export_packs(df: DataFrame, target: str, key: str) -> str:
    """Publish the rows of each value of ``key`` as a CSV report of their own, ``target/<key>=<value>``.

    All packs are replaced at once, so those of values that ``df`` no longer has disappear.
    """
    version = write_table(df.repartition(key), target, "csv", partition_by=[key], options=CSV_OPTIONS)
    return publish(df.sparkSession, version, target)
