"""Calendar columns shared by training and scoring. All values are computed in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names indexed by day_of_week, Sunday = 0 through Saturday = 6.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """Sunday = 0 through Saturday = 6 (Spark's ``dayofweek`` counts Sunday as 1)."""
    return (F.dayofweek(ts) - 1).cast("int")


def is_weekend(ts: Column) -> Column:
    return F.dayofweek(ts).isin(1, 7)


def day_name(dow: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow + 1)


def day_type(dow: Column) -> Column:
    return F.when(dow.isin(0, 6), F.lit("weekend")).otherwise(F.lit("weekday"))


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
