"""List, read and stream a directory tree of raw JSON Lines files."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from gridrisk.session import create_literal_df
from gridrisk.sources.files import FileStore

# The first field of a landed station record: its position in the source feed.
POSITION_FIELD = "_feed_pos"

# Sort key for a line's arrival order: its file or run, then its position within that.
ARRIVAL_ID_TYPE = "struct<delivery: string, position: bigint, row: bigint>"

_LISTING_SCHEMA = "file_key string, uri string, size bigint"
_RAW_TEXT_SCHEMA = (
    "file_key string, block_start bigint, written_at timestamp, raw_text string"
)
_BYTE_ORDER_MARK_SIZE = 3


class RawFolder:
    """The files under ``root``/``prefix``. A file's key is its path relative to ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", pattern: str = "*.json"
    ):
        self.spark, self._files = spark, FileStore(spark)
        self._folder = f"{root}/{prefix}"
        self._options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        self._depth = re.sub(
            r"^[^:]+:(//[^/]*)?|/$", "", self._files.absolute(root)
        ).count("/")

    def listing(self) -> DataFrame:
        """Return the current (file_key, uri, size) of each file, without opening any."""
        if not self._files.exists(self._folder):
            return create_literal_df(self.spark, [], _LISTING_SCHEMA)
        files_df = self.spark.read.load(self._folder, "binaryFile", **self._options)
        listing_df = files_df.select(self._key(), "_metadata.file_path", "length")
        return listing_df.toDF("file_key", "uri", "size")

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read the raw lines of all files, or only of those listed in ``files_df``."""
        paths = [self._folder] if files_df is None else get_reader_paths(files_df)
        if not paths or not self._files.exists(self._folder):
            return assign_arrival_ids(
                create_literal_df(self.spark, [], _RAW_TEXT_SCHEMA)
            )
        return assign_arrival_ids(
            self._located(self.spark.read.text(paths, **self._options))
        )

    def follow(self, bytes_per_batch: int) -> DataFrame:
        """Stream each file once, regardless of age or subdirectory, for ``assign_arrival_ids``."""
        self._files.make_folder(self._folder)
        # By default, Spark would skip a late-arriving file written more than a week ago.
        limits = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.options(**self._options, **limits)
        return self._located(reader.text(self._folder))

    def unreadable(self, files_df: DataFrame) -> list[str]:
        """Scan the listed files and return the keys of those that cannot be read in full."""
        if not (paths := get_reader_paths(files_df)):
            return []
        reader = self.spark.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        line_lengths_df = reader.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS uri", "octet_length(value) + 1 AS got"
        )
        file_stats_df = (
            line_lengths_df.unionByName(files_df, allowMissingColumns=True)
            .groupBy("uri")
            .agg(F.sum("got").alias("got"), F.max("size").alias("size"))
        )
        is_incomplete_read = (
            f"size > 0 AND (got + {_BYTE_ORDER_MARK_SIZE} >= size) IS NOT TRUE"
        )
        unreadable_df = file_stats_df.filter(is_incomplete_read).select(
            self._key("uri")
        )
        return sorted(key for (key,) in unreadable_df.collect())

    def _located(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            self._key().alias("file_key"),
            col("_metadata.file_block_start").alias("block_start"),
            col("_metadata.file_modification_time").alias("written_at"),
            col("value").alias("raw_text"),
        )

    def _key(self, uri_column: str = "_metadata.file_path") -> Column:
        relative_path_pattern = rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{self._depth}}}/(.*)"
        encoded_path = regexp_extract(uri_column, relative_path_pattern, 1)
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def materialize_listing(files_df: DataFrame) -> DataFrame:
    """Collect a file listing for reuse. The driver needs all the paths to read them anyway."""
    return create_literal_df(files_df.sparkSession, files_df.collect(), files_df.schema)


def get_reader_paths(files_df: DataFrame) -> Sequence[str]:
    """Return the listed paths with glob characters escaped, since Spark readers expand globs."""
    uris = files_df.select("uri").collect()
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for (uri,) in uris]


def assign_arrival_ids(text_df: DataFrame) -> DataFrame:
    """Convert text rows, which must still be in read order, to raw lines with arrival IDs."""
    key, row = col("file_key"), col("row")
    feed_pos = regexp_extract("raw_text", rf'^\{{"{POSITION_FIELD}":(-?\d+)', 1)
    feed_pos = when(key.contains("/part-"), feed_pos.try_cast("bigint"))
    arrival_id = when(
        feed_pos.isNull(), make_arrival_id(key, col("block_start"), row)
    ).otherwise(make_arrival_id(substring_index(key, "/part-", 1), feed_pos, row))
    return text_df.withColumn("row", monotonically_increasing_id()).select(
        arrival_id.alias("line_id"),
        key,
        _landing_time(key).alias("landed_at"),
        "raw_text",
    )


def make_arrival_id(delivery: Column, position: Column, row: Column) -> Column:
    """Build an arrival ID struct of type ``ARRIVAL_ID_TYPE``."""
    return struct(delivery, position, row).cast(ARRIVAL_ID_TYPE)


def _landing_time(file_key: Column) -> Column:
    """Return the run time, or an external file's mtime clamped to its partition date."""

    def parse_path_time(suffix_pattern: str, iso_time: str) -> Column:
        pattern = rf"^[^/]+/(\d{{4}})/(\d\d)/(\d\d)/{suffix_pattern}$"
        return regexp_replace(file_key, pattern, f"$1-$2-$3T{iso_time}Z").try_cast(
            "timestamp"
        )

    modified_at = greatest("written_at", parse_path_time(".*", "00:00:00"))
    return coalesce(
        parse_path_time(r"run-(\d\d)(\d\d)(\d\d)/.*", "$4:$5:$6"),
        least(modified_at, parse_path_time(".*", "23:59:59")),
    )
