"""plantwatch: sensor compliance analytics on Apache Spark.

Readings from factory sensor nodes, device serial packets, model risk
scores, worker text reports, incident logs and public air-quality station
files are cleaned, scored, rolled up and turned into rewards, alerts and
dashboard tables. Every job is a DataFrame-to-DataFrame function, so
Catalyst plans each pipeline end to end.

Subpackages
-----------
sources    table readers, file loaders and sinks
functions  Column expressions (units, scores, health indices, packet maths)
operators  DataFrame operators grouped by domain
plans      runnable jobs: (spark, data_dir) -> DataFrame with default parameters
streaming  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so grouped pandas folds run on
    executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
