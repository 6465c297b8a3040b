"""Streaming jobs: crash-safe click sinks (``clickjobs``), log endpoint counts
(``logjobs``), Spark-state sliding windows (``stateful``) and the folders of
tables that their sinks write to (``parts``)."""
