"""Archival of raw JSON files into a table of numbered lines for audits and streaming jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, translate

from gridrisk.operators.ordering import with_row_number
from gridrisk.schemas import RAW_LINES
from gridrisk.session import create_literal_df
from gridrisk.sources.batches import BatchStore
from gridrisk.sources.files import FileStore
from gridrisk.sources.lake import Lake, Source

# Line IDs reserved per date, so IDs follow arrival order even if dates are archived out of order.
IDS_PER_DATE = 10**12


def archive_date(lake: Lake, source: Source, file_date: date, target_path: str) -> None:
    """Append a date's unarchived files to the table at ``target_path``. The day need not be over."""
    batch_store = BatchStore(
        lake.spark, f"{target_path}/file_date={file_date}", RAW_LINES
    )
    archived_df = batch_store.read()
    lines_df = lake.lines_of(
        source, _find_unarchived_files(lake.raw_files(source, file_date), archived_df)
    )
    if lines_df.isEmpty():
        return
    line_id = col("place") + archived_df.count() + file_date.toordinal() * IDS_PER_DATE
    batch_store.write(
        with_row_number(lines_df, [], ["line_id"], "place").withColumn(
            "line_id", line_id
        )
    )


def archive_new_files(lake: Lake, source: Source, target_path: str) -> None:
    """Append all unarchived files, including late arrivals in old date folders."""
    unarchived_df = _find_unarchived_files(
        lake.raw_files(source), read_archive(lake.spark, target_path)
    )
    date_path = regexp_extract("file_key", r"^[^/]+/(\d{4}/\d\d/\d\d)/", 1)
    dates_df = (
        unarchived_df.select(translate(date_path, "/", "-").try_cast("date"))
        .dropna()
        .distinct()
    )
    for (file_date,) in sorted(dates_df.collect()):
        archive_date(lake, source, file_date, target_path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all archived files."""
    batch_paths = FileStore(spark).complete_folders(f"{path}/file_date=*/batch=*")
    if not batch_paths:
        return create_literal_df(spark, [], RAW_LINES)
    return spark.read.schema(RAW_LINES).parquet(*batch_paths)


def _find_unarchived_files(files_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    return files_df.join(
        archived_df.select("file_key").distinct(), "file_key", "left_anti"
    )
