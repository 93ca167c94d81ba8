"""Default parameters of the runnable jobs.

The landed tables cover the eight weeks from Monday 2025-01-06 to
2025-03-03; the defaults sit at the end of that span.
"""

import datetime as dt

# Check time for "now"-relative jobs: the end of the covered span.
AS_OF = dt.datetime(2025, 3, 3, 0, 0, 0)
# Midday check time inside the span, for jobs that look back minutes or hours.
MIDSPAN = dt.datetime(2025, 2, 14, 12, 0, 0)
# Factory used by single-factory reports (the largest site in the tables).
REPORT_FACTORY = "FAC-40213"
# Anomaly models train on the first six weeks and are checked on the rest.
TRAIN_END = dt.datetime(2025, 2, 17, 0, 0, 0)


def ts_sql(value: dt.datetime) -> str:
    """A timestamp literal usable in Spark SQL and DuckDB."""
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"
