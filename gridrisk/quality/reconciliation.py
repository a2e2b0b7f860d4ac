"""Reconcile the stored stations against the registry's full listing.

Incremental ingestion only requests changed records, so it misses deleted connections and changes
that the registry failed to timestamp. This read-only check detects both.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json

from gridrisk.functions.labels import matching_labels
from gridrisk.plans import cleaning
from gridrisk.plans.ingestion import DEFAULT_COUNTRY, is_due
from gridrisk.schemas import CONNECTION_KEY, STATION_ROW_COLUMNS


def find_mismatches(
    stored_df: DataFrame,
    feed: DataFrame,
    watermark: datetime | None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return mismatched connections, labeled 'not_stored', 'not_listed' or 'differs'.

    ``stored_df`` holds one row per connection. A mismatch is ``pending`` if the next ingestion will
    land its source record. Rows with a null station ID are excluded from both sides.
    """
    lines = feed.select(
        struct("feed_pos", is_due(country, watermark).alias("is_due")).alias("line_id"),
        lit("listing.json").alias("file_key"),
        col("modified_at").alias("landed_at"),
        to_json("station").alias("raw_text"),
    )
    registry_df = cleaning.get_latest_station_rows(cleaning.parse_station_rows(lines))
    target_df = stored_df.filter("station_id IS NOT NULL").alias("ours")
    source_df = registry_df.filter("station_id IS NOT NULL").alias("theirs")
    join_condition = " AND ".join(
        f"ours.{key} <=> theirs.{key}" for key in CONNECTION_KEY
    )
    change_conditions = {
        name: expr(f"finding = 'differs' AND NOT ours.{name} <=> theirs.{name}")
        for name in sorted(STATION_ROW_COLUMNS)
    }
    finding_sql = """CASE WHEN ours.station_id IS NULL THEN 'not_stored'
                      WHEN theirs.station_id IS NULL THEN 'not_listed'
                      ELSE 'differs' END"""
    return (
        target_df.join(source_df, expr(join_condition), "full")
        .withColumn("finding", expr(finding_sql))
        .select(
            *(
                coalesce(f"ours.{key}", f"theirs.{key}").alias(key)
                for key in CONNECTION_KEY
            ),
            "finding",
            matching_labels(change_conditions).alias("changed_columns"),
            col("ours.date_last_status_update").alias("stored_update"),
            col("theirs.date_last_status_update").alias("listed_update"),
            expr("theirs.line_id.is_due IS TRUE AS pending"),
        )
        .filter("finding != 'differs' OR size(changed_columns) > 0")
    )
