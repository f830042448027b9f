"""Column expressions for leave periods.

A period covers every calendar day from its start to its end, both included;
weekends and holidays count. A period whose end precedes its start covers no
day, but its day count is still reported (0 or negative) so that filters can
see it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leavewise.schemas import HOURS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inclusive_days(start="vacation_start", end="vacation_end") -> Column:
    """Calendar days from start to end counting both ends; null if either is null."""
    return F.datediff(_col(end), _col(start)) + F.lit(1)


def net_hours(days="vacation_days", absences="absences", hours_per_day: int = HOURS_PER_DAY) -> Column:
    """Leave days less absence days, at ``hours_per_day`` hours each, as a double."""
    return ((_col(days) - _col(absences)) * F.lit(hours_per_day)).cast("double")


def covered_days_between(start, end, lo, hi) -> Column:
    """Days of the period [start, end] that fall inside [lo, hi]; 0 when none."""
    a = F.greatest(_col(start), _col(lo))
    b = F.least(_col(end), _col(hi))
    return F.greatest(F.datediff(b, a) + 1, F.lit(0))


def _weekend_prefix(n: Column) -> Column:
    """Count of x in [0, n) with x mod 7 in {5, 6}, i.e. Saturdays and Sundays
    when x counts days from a Monday."""
    return F.floor(n / 7) * 2 + F.greatest(n % 7 - 5, F.lit(0))


def weekend_days_between(a, b) -> Column:
    """Saturdays and Sundays in the closed date range [a, b]; 0 when b < a."""
    a, b = _col(a), _col(b)
    n = F.greatest(F.datediff(b, a) + 1, F.lit(0))
    # Monday = 0 ... Sunday = 6 (dayofweek gives Sunday = 1 ... Saturday = 7).
    dow = (F.dayofweek(a) + 5) % 7
    return (_weekend_prefix(dow + n) - _weekend_prefix(dow)).cast("long")
