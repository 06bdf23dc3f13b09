"""Market and news analytics as Spark DataFrame jobs.

The package turns exchange feeds, broker topics, RSS fetches, article pages and
monitoring scrapes into the tables and reports a crypto market dashboard needs:
candles, price moves, alerts, windowed sentiment, moving-average forecasts,
history queries, live channel routing and metric alert rules.

Layout:

* ``functions`` - column expressions (pair spelling, time ranges, text cleanup,
  keyword tags, lexicon sentiment).
* ``sources`` - readers, decoders and sinks (stored tables, topic messages,
  exchange frames, RSS feeds, web pages, JSON encoding, partitioned writes).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
* ``plans`` - the named queries: each reads the stored tables under a base
  folder and composes operators.
"""

from marketlens.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
