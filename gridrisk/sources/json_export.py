"""Export cleaned rows as JSON Lines in 'source/YYYY/MM/DD' directories for bulk loaders."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, StructType

from gridrisk.functions.numbers import finite_or_null
from gridrisk.functions.times import format_iso_time, parse_iso_time, utc_date
from gridrisk.operators.json_lines import parse_json_lines
from gridrisk.schemas import DOUBLE, TEXT, TIME
from gridrisk.session import use_concurrent_writers
from gridrisk.sources.files import FileStore
from gridrisk.sources.lake import Source, get_date_dir, extract_date_dir

# In JSON written by Spark, a quote after a word character always closes a string, and a colon
# after that quote makes the string a field name. So these patterns cannot match inside a value.
_NULL_FIELD_PATTERN = r'":null(?<=\w":null)'
_CLEANED_AT_PATTERN = r'"(?:valid_from|processed_at)":"([^"]*)"'

_EXPORT_FILE_GLOB = "*.{json,json.gz}"

# Gzip files are not splittable, so this limits the input size of each read task.
_LINES_PER_FILE = 1_000_000


def export_runs(
    runs_df: DataFrame, source: Source, root: str, compressed: bool = True
) -> None:
    """Write cleaned runs partitioned by the UTC date of ``run_at``, overwriting only those dates.

    All dates are staged in a single pass and published only after it succeeds. Every line repeats
    all field names, so the files are gzipped unless ``compressed`` is false.
    """
    iso_columns = {
        name: format_iso_time(name, name == "ingested_at")
        for name in _get_columns_by_type(source, TIME)
    }
    df = runs_df.withColumn("run_date", utc_date("run_at")).withColumns(iso_columns)
    staging_root = f"{root}/_drafts/{uuid.uuid4().hex}"
    writer = df.selectExpr(*source.cleaned_schema.names, "run_date").write.partitionBy(
        "run_date"
    )
    writer = writer.option("maxRecordsPerFile", _LINES_PER_FILE)
    with use_concurrent_writers(runs_df.sparkSession):
        writer.json(
            staging_root,
            compression="gzip" if compressed else "none",
            ignoreNullFields=False,
        )

    file_store = FileStore(runs_df.sparkSession)
    for staging_dir in file_store.glob(f"{staging_root}/run_date=*"):
        day = date.fromisoformat(staging_dir.rpartition("=")[2])
        file_store.publish(staging_dir, f"{root}/{get_date_dir(source, day)}")


def read_export(spark: SparkSession, source: Source, root: str, day: date) -> DataFrame:
    """Read one date partition as typed rows. Fields are matched by name; missing ones are null.

    A line that is not a JSON object fails the read, as it would fail a bulk load.
    """
    json_schema = StructType()
    for field in source.cleaned_schema:
        json_schema.add(field.name, TEXT if field.dataType == TIME else field.dataType)
    paths = FileStore(spark).glob(f"{root}/{get_date_dir(source, day)}")
    lines_df = spark.read.text(paths, pathGlobFilter=_EXPORT_FILE_GLOB)
    parsed_df = parse_json_lines(
        lines_df.toDF("raw_text").filter("trim(raw_text) != ''"), json_schema
    )
    parse_error = raise_error(concat(lit("Not a JSON object: "), "raw_text"))
    df = parsed_df.filter(when(isnull("reason"), True).otherwise(parse_error)).select(
        "record.*"
    )
    return df.withColumns(
        {name: parse_iso_time(col(name)) for name in _get_columns_by_type(source, TIME)}
        | {
            name: finite_or_null(col(name))
            for name in _get_columns_by_type(source, DOUBLE)
        }
    )


def summarize_export(spark: SparkSession, root: str) -> DataFrame:
    """Return the line count, null field count and latest cleaning time per export directory."""
    lines_df = spark.read.text(
        root, recursiveFileLookup=True, pathGlobFilter=_EXPORT_FILE_GLOB
    )
    file_stats_df = lines_df.groupBy(col("_metadata.file_path").alias("path")).agg(
        count("*").alias("lines"),
        F.sum(regexp_count("value", lit(_NULL_FIELD_PATTERN))).alias("nulls"),
        F.max(
            regexp_extract("value", _CLEANED_AT_PATTERN, 1).try_cast("timestamp")
        ).alias("cleaned_at"),
    )
    return (
        file_stats_df.groupBy(extract_date_dir("path").alias("folder"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("nulls").alias("null_members"),
            F.max("cleaned_at").alias("latest_cleaned"),
        )
        .withColumn("latest_cleaned", format_iso_time("latest_cleaned"))
    )


def _get_columns_by_type(source: Source, data_type: DataType) -> list[str]:
    return [
        field.name for field in source.cleaned_schema if field.dataType == data_type
    ]
