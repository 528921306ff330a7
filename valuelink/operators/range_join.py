"""Range join for events that occur within a bounded number of days of each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_days(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    day_range: tuple[int, int],
) -> DataFrame:
    """Join on ``key`` where ``later[end_col]`` minus ``earlier[start_col]`` is within ``day_range`` (inclusive).

    Dates are split into bins as wide as the range, and the bin is added to the join key. Each row is therefore
    compared with at most two bins instead of its key's full history. A single task processes each key and bin, so
    deduplicate or aggregate both sides by key and day first; the bin size then bounds the work, even for hot keys.
    """
    min_days, max_days = day_range
    bin_size = max_days - min_days + 1
    first_bin, last_bin = (
        F.floor((F.unix_date(start_col) + offset) / bin_size) for offset in day_range
    )
    return (
        earlier.withColumn("_period", F.explode(F.sequence(first_bin, last_bin)))
        .join(
            later.withColumn("_period", F.floor(F.unix_date(end_col) / bin_size)),
            [key, "_period"],
        )
        .filter(F.datediff(end_col, start_col).between(min_days, max_days))
        .drop("_period")
    )
