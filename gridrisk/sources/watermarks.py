"""Persisted watermarks that track the progress of incremental jobs."""

import json
import logging
from datetime import datetime

from pyspark.sql import SparkSession

from gridrisk.functions.times import as_utc
from gridrisk.sources.files import FileStore

log = logging.getLogger(__name__)

_WATERMARK_FIELD = "last_ingestion_utc"


class Watermark:
    """A timestamp persisted to a file as ``{"last_ingestion_utc": "<ISO time>"}``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileStore(spark)

    def read(self) -> datetime | None:
        """Return the stored watermark, or None if it is missing or malformed."""
        return parse_watermark(self._files.read_text(self.path))

    def save(self, timestamp: datetime) -> None:
        """Overwrite the watermark with ``timestamp``."""
        self._files.write_text(
            self.path, json.dumps({_WATERMARK_FIELD: timestamp.isoformat()})
        )

    def advance(self, timestamp: datetime | None) -> None:
        """Save ``timestamp``, if given, when the current watermark is unset or earlier."""
        current = self.read()
        if timestamp is not None and (current is None or timestamp > current):
            self.save(timestamp)


def parse_watermark(text: str | None) -> datetime | None:
    """Parse the contents of a watermark file, treating a timestamp without an offset as UTC."""
    if text is None:
        return None
    try:
        return as_utc(datetime.fromisoformat(json.loads(text)[_WATERMARK_FIELD]))
    except (ValueError, LookupError, TypeError):
        log.warning("Ignoring an unreadable watermark: %.200r", text)
        return None
