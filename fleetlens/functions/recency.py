"""Calendar ages and A/B/C recency buckets.

Ages count calendar boundaries, not elapsed time: from 31 January 23:59 to
1 February 00:01 is one day and one month. A missing event has age 999 so
that it sorts as the stalest value; a future event has a negative age.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_AGE = 999


def day_age(event: Column, as_of: Column) -> Column:
    """Calendar days from the event's date to ``as_of``'s date; 999 when NULL."""
    return F.coalesce(F.datediff(F.to_date(as_of), F.to_date(event)), F.lit(MISSING_AGE))


def month_age(event: Column, as_of: Column) -> Column:
    """Calendar months (year*12 + month difference); 999 when NULL."""
    months = (F.year(as_of) * 12 + F.month(as_of)) - (F.year(event) * 12 + F.month(event))
    return F.coalesce(months, F.lit(MISSING_AGE))


def bucket(months: Column) -> Column:
    """'A' for this month, 'B' for last month, 'C' for anything else."""
    return F.when(months == 0, "A").when(months == 1, "B").otherwise("C")
