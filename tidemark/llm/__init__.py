"""Operators that prepare text corpora for training language models.

Each module holds one operator: language identification, personal data, web
archive derivatives, quality rules, near duplicates, repeated passages, source
mixing, licence notices, quality scores and benchmark contamination.  Each has
a general function over DataFrames and a ``*_job(spark, folder)`` form that
reads ``<folder>/<table>.parquet``.
"""
