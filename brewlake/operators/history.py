"""Type 2 history: a new version when a tracked column changes, in place otherwise.

Changes to one key apply in a given order.  A change not later than the live
version's start is skipped.  If a tracked column differs (NULL-safe) the live
version ends at the change's time and a new version starts there with the
change's values; otherwise the live version takes the change's in-place columns.

The changes of a key are folded over its live version in one pass, however many
of them share a time.  A key with very many changes takes several passes, each
over a bounded number of them, so no task holds them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions import OPEN_END
from brewlake.session import cut_lineage

#: Changes of one key that a task holds at once.
FOLD_AT_ONCE = 10_000


def _folded(live: DataFrame, changes: DataFrame, key: str, tracked: list[str], in_place: list[str], order: list[str]) -> DataFrame:
    """``live`` after the changes, with an array ``closed`` of the versions that they ended."""
    values = [*tracked, *in_place]
    sequence = changes.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*order, "_time", "_mark", *values))).alias("_changes"))

    def step(state: Column, change: Column) -> Column:
        now = state["live"]
        tuple_of = lambda row: F.struct(*[row[c].alias(c) for c in tracked])
        updated = F.struct(now["start_date"].alias("start_date"), now["opened_by"].alias("opened_by"),
                           *[now[c].alias(c) for c in tracked], *[change[c].alias(c) for c in in_place])
        opened = F.struct(change["_time"].alias("start_date"), change["_mark"].alias("opened_by"), *[change[c].alias(c) for c in values])
        ended = F.struct(now.alias("version"), change["_time"].alias("end_date"), change["_mark"].alias("closed_by"))
        return (F.when(change["_time"] <= now["start_date"], state)
                .when(tuple_of(now).eqNullSafe(tuple_of(change)), F.struct(updated.alias("live"), state["closed"].alias("closed")))
                .otherwise(F.struct(opened.alias("live"), F.concat(state["closed"], F.array(ended)).alias("closed"))))

    now = F.struct("start_date", "opened_by", *values)
    ended = F.struct(now.alias("version"), F.col("start_date").alias("end_date"), F.col("opened_by").alias("closed_by"))
    start = F.struct(now.alias("live"), F.slice(F.array(ended), 1, 0).alias("closed"))
    after = F.when(F.col("_changes").isNull(), start).otherwise(F.aggregate("_changes", start, step))
    return live.join(sequence, key, "left").select(key, after.alias("_s")).select(key, "_s.live.*", "_s.closed")


def apply_changes(live: DataFrame, changes: DataFrame, key: str, tracked: list[str], in_place: list[str], ts: str,
                  order: list[str], mark: str) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` to the live versions; returns the versions live afterwards and those that ended.

    ``live`` has one row per key: the key, start_date, opened_by, ``tracked`` and ``in_place`` columns.  ``changes`` has
    the key, the same columns, the change time ``ts`` (one of ``in_place``), ``order`` columns, by which changes of a key
    apply, and ``mark``, which names the source of a change.  Ended versions have end_date and closed_by besides.  Only
    changes of keys in ``live`` apply.
    """
    columns = [key, "start_date", "opened_by", *tracked, *in_place]
    changes = changes.select(key, *order, F.col(ts).alias("_time"), F.col(mark).alias("_mark"), *tracked, *in_place)
    most = changes.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    passes = -(-most // FOLD_AT_ONCE) or 1
    if passes > 1:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        changes = cut_lineage(changes.withColumn("_pass", F.floor((place - 1) / FOLD_AT_ONCE)))
    closed = []
    for i in range(passes):
        now = changes.filter(F.col("_pass") == i) if passes > 1 else changes
        folded = cut_lineage(_folded(live.select(*columns), now, key, tracked, in_place, order))
        live = folded.drop("closed")
        closed.append(folded.select(key, F.explode("closed").alias("_c")).select(key, "_c.version.*", "_c.end_date", "_c.closed_by"))
    return live, reduce(DataFrame.unionByName, closed)


def scd2_history(initial: DataFrame, changes: DataFrame, key: str, tracked: list[str], in_place: list[str], ts: str,
                 order: list[str], start: str) -> DataFrame:
    """All versions per key: ``key``, start_date, end_date, is_current, tracked and in-place columns.

    ``initial`` has one row per key, whose first version starts at ``start``.  Changes apply by ``ts``, then ``order``.
    """
    first = initial.withColumns({"start_date": F.lit(start).cast("timestamp_ntz"), "opened_by": F.lit(0)})
    by_time = changes.withColumns({"_at": F.col(ts), "_source": F.lit(0)})
    live, closed = apply_changes(first, by_time, key, tracked, in_place, ts, ["_at", *order], "_source")
    live = live.withColumns({"end_date": F.lit(OPEN_END).cast("timestamp_ntz"), "is_current": F.lit(True)})
    columns = [key, "start_date", "end_date", "is_current", *tracked, *in_place]
    return live.select(*columns).unionAll(closed.withColumn("is_current", F.lit(False)).select(*columns))
