"""Sample a bounded number of labelled rows for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from gridrisk.session import materialize

_THRESHOLD_GROWTH_FACTOR = 16


def bounded_sample(
    df: DataFrame, is_eligible: Column, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Materialize up to ``max_rows`` eligible rows, sampled by a hash of ``keys``.

    The sample is independent of partitioning. Only rows that hash below a threshold, initially
    about twice as many as needed, are checked for eligibility and passed to the final sort. The
    threshold is raised until enough eligible rows are found or all rows are covered.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
    threshold = (2 * max_rows + 100) / max(df.count(), 1)
    while True:
        candidates = df.filter((normalized_hash < threshold) & is_eligible)
        sample = materialize(
            candidates.orderBy(normalized_hash).limit(max_rows), "sample"
        )
        if threshold >= 1 or sample.count() == max_rows:
            return sample
        threshold *= _THRESHOLD_GROWTH_FACTOR
