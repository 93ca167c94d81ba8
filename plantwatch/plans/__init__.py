"""Runnable jobs: each takes (spark, data_dir), reads the landed tables it
needs from ``data_dir`` and returns the job's result DataFrame. Parameters
(check times, factories, periods) have defaults here and are arguments of
the operators underneath."""
