"""Expressions for labelling rows by the conditions they satisfy."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of labels whose condition is true, in input order; null counts as false."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
