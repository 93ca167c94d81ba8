"""Structured Streaming forms of the incremental jobs.

Each stream reads landed files with a fixed schema, keeps its progress in a
checkpoint folder (restart neither repeats nor skips input) and writes with
idempotent sinks. ``Trigger.AvailableNow`` runs them as bounded catch-up jobs.
"""
