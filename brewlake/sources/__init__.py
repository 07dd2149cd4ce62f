"""Feed readers, the committed table store and external attachments."""

from brewlake.sources.catalog import attach_jdbc, attach_store
from brewlake.sources.feeds import feed_batches, read_feed, read_feeds, stage_csv
from brewlake.sources.store import TableStore

__all__ = ["TableStore", "attach_jdbc", "attach_store", "feed_batches", "read_feed", "read_feeds", "stage_csv"]
