"""tidemark: batch and streaming analytics on Spark DataFrames.

Four job families share one package:

* ratings  -- audience, popularity and rating statistics over a movie catalogue,
  its raters and their star ratings (``tidemark.plans.ratings``);
* weblogs  -- parsing and reporting over web-server access logs
  (``tidemark.plans.weblogs``);
* sensors  -- newest-version scans and pivots of wide-column sensor cells, with
  temperature statistics (``tidemark.plans.sensors``);
* clicks   -- decoding of click messages, windowed totals, offset ledgers and
  crash-safe streaming sinks (``tidemark.plans.clicks``, ``tidemark.plans.offsets``
  and ``tidemark.streaming``).

Every query is a function from DataFrames to a DataFrame, so the same code
serves batch reads and micro-batches of a stream.  Sources and sinks live in
``tidemark.sources`` and ``tidemark.streaming``; reusable column expressions in
``tidemark.functions``; reusable relational building blocks in
``tidemark.operators``.
"""

__all__ = ["session"]
