"""Calendar bucketing for timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week. Casting to date first keeps truncation time zone independent."""
    return F.trunc(F.to_date(timestamp), "week")
