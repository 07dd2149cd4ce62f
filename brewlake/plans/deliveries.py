"""Loading weekly deliveries that arrive as CSV files, one folder per feed and week."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from brewlake.plans.operational import TABLE_ORDER, load_operational, operational_store
from brewlake.schemas import FEEDS, OPERATIONAL
from brewlake.sources.feeds import NAME_LISTS, read_csv_deliveries
from brewlake.sources.store import TableStore


def load_operational_csv(spark: SparkSession, folder: str, root: str, on_error: str = "quarantine") -> DataFrame:
    """Load all CSV deliveries below ``folder`` that the operational store at ``root`` does not hold yet.

    The rules are those of ``load_operational``.  Every feed must have a folder, and every row the declared number of
    fields; otherwise nothing is loaded.  Returns load_batch, table_name, inserted_rows, rejected_rows and
    text_characters, the length of all text that the week's stored rows hold.
    """
    store = operational_store(spark, root)
    with ExitStack() as staged:
        read = lambda feed: read_csv_deliveries(spark, folder, feed, staged.enter_context(store.scratch(f"csv-{feed}")))
        feeds = {feed: read(feed) for feed in FEEDS if feed != "reference_names"}
        # Line numbers of the three lists must not meet in one feed.
        lists = [read(name).select((F.col("line_no") + (i << 36)).alias("line_no"), "load_batch", F.lit(name).alias("feed"), "name")
                 for i, name in enumerate(NAME_LISTS)]
        feeds["reference_names"] = reduce(DataFrame.unionAll, lists)
        report = load_operational(spark, feeds, root, on_error)
    return report.join(text_characters(operational_store(spark, root)), ["load_batch", "table_name"], "left").fillna(0, ["text_characters"])


def text_characters(store: TableStore) -> DataFrame:
    """Characters in the text columns of each operational table, by the week whose load stored the row."""

    def of(table: str) -> DataFrame:
        text = [f.name for f in OPERATIONAL[table].fields if isinstance(f.dataType, StringType)]
        length = sum((F.coalesce(F.length(c), F.lit(0)).cast("long") for c in text), F.lit(0).cast("long"))
        return (store.read(table).groupBy("load_batch").agg(F.sum(length).alias("text_characters"))
                .select("load_batch", F.lit(table).alias("table_name"), "text_characters"))

    return reduce(DataFrame.unionAll, map(of, TABLE_ORDER))
