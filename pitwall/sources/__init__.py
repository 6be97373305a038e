"""Feed declarations and readers.

A *delivery* is one dated drop of the racing feed. Two physical layouts are supported:

* :class:`LandingFolder` -- the upstream layout, ``<root>/<file_date>/<file>``, with CSV and JSON
  files exactly as the provider sends them.
* :class:`ParquetFeedStore` -- one Parquet dataset per feed holding every delivery, told apart by
  a ``file_date`` column (the layout of an archive of landed files).

Both return the feed's fields under their own (camelCase) names plus ``file_date``, with the
declared types, so every job downstream is independent of the layout.
"""

from pitwall.sources.feeds import (
    DIMENSION_FEEDS,
    FACT_FEEDS,
    FEEDS,
    Feed,
    feed,
)
from pitwall.sources.readers import DeliveriesThrough, FeedStore, FrameStore, LandingFolder, ParquetFeedStore

__all__ = [
    "DIMENSION_FEEDS",
    "DeliveriesThrough",
    "FACT_FEEDS",
    "FEEDS",
    "Feed",
    "FeedStore",
    "FrameStore",
    "LandingFolder",
    "ParquetFeedStore",
    "feed",
]
