"""leavewise: Spark-native analytics for employee leave (vacation) records.

The library turns raw leave records into cleaned, dated snapshots (bronze and
silver), publishes per-employee hour totals (gold), and runs audits, calendar
analytics, registry history, org-tree rollups, approximate summaries, models
and streaming monitors over them. Every job is a lazy Spark DataFrame plan built
from built-in expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
