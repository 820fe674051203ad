"""Calendar features of a DATE column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _name(names: tuple[str, ...], position: Column) -> Column:
    """The name at ``position``, from 0.  Formatting each date takes far longer."""
    return F.get(F.array(*[F.lit(name) for name in names]), position)


def date_feature_columns(date_col: str = "date") -> dict[str, Column]:
    """year, month, English month name, day, weekday (Monday 0 .. Sunday 6),
    English day name and the weekend flag (Saturday or Sunday)."""
    d = F.col(date_col)
    dow = F.weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": _name(MONTHS, F.month(d) - 1),
        "day": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": _name(WEEKDAYS, dow),
        "is_weekend": dow >= 5,
    }
