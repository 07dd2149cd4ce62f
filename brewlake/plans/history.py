"""Type 2 history of users from re-sent user records.

The user feed re-sends known e-mails in later batches, sometimes with a new
username or password.  The history starts every stored user with one open
version at ``history_start`` and applies every later valid record of that
e-mail: a changed username, e-mail or password closes the live version and
opens a new one at the record's ``updated_at``; other records update the live
version's times in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions import all_present, parse_timestamp, text_too_long, valid_email
from brewlake.functions import OPEN_END
from brewlake.operators.history import apply_changes, scd2_history
from brewlake.schemas import USER_VERSIONS
from brewlake.sources.store import TableStore

DEFAULT_HISTORY_START = "2024-01-01 00:00:00"
TRACKED = ["username", "email", "password"]


def user_changes(op: TableStore, shop_users: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Valid user records of e-mails stored by an earlier batch, keyed by user id.

    Users in ``known`` count as stored before all of these records, also before those of a batch that came late.
    """
    f = shop_users.filter(all_present("username", "email", "password", "created_at", "updated_at")
                          & valid_email("email"))
    f = f.withColumns({"created_ts": parse_timestamp("created_at"), "updated_ts": parse_timestamp("updated_at")})
    f = f.filter(F.col("created_ts").isNotNull() & F.col("updated_ts").isNotNull()
                 & ~text_too_long("username", 255) & ~text_too_long("email", 255) & ~text_too_long("password", 255))
    users = op.read("users").select("user_id", "email", F.col("load_batch").alias("_stored_batch"))
    if known is not None:
        users = (users.join(known.select("user_id", F.lit(0).alias("_known")), "user_id", "left")
                 .withColumn("_stored_batch", F.coalesce("_known", "_stored_batch")).drop("_known"))
    f = f.join(users, "email").filter(F.col("load_batch") > F.col("_stored_batch"))
    return f.select("user_id", "username", "email", "password", F.col("created_ts").alias("created_at"),
                    F.col("updated_ts").alias("updated_at"), "load_batch", "line_no")


def user_history(op: TableStore, shop_users: DataFrame, history_start: str = DEFAULT_HISTORY_START) -> DataFrame:
    """Every version of every stored user (one current each, no gaps or overlaps)."""
    initial = op.read("users").select("user_id", *TRACKED, "created_at", "updated_at")
    versions = scd2_history(initial, user_changes(op, shop_users), "user_id", TRACKED,
                            ["created_at", "updated_at"], "updated_at", ["load_batch", "line_no"], history_start)
    return versions.select("user_id", "email", "start_date", "end_date", "is_current", "username", "password",
                           "created_at", "updated_at")


def apply_user_changes(op: TableStore, shop_users: DataFrame, root: str, history_start: str = DEFAULT_HISTORY_START,
                       through_batch: int | None = None) -> DataFrame:
    """Apply the weekly batches not applied yet to the user history stored at ``root``, and return all its versions.

    Unlike ``user_history``, which sorts all records ever sent by time, each batch changes the history as earlier ones
    left it.  New users get a live version from ``history_start`` on.  Versions that have ended are never written again:
    a run appends those that it ends and writes the live ones anew, in one commit, so a stopped run leaves nothing behind
    and a repeated one changes nothing.  Several pending batches are applied in one pass with the same result.
    """
    store = TableStore(op.spark, root, USER_VERSIONS)
    pending = sorted(b for b in op.committed_batches("users") - store.committed_batches("closed_versions")
                     if through_batch is None or b <= through_batch)
    if pending:
        stored = store.read_latest("live_versions")
        values = ["username", "password", "created_at", "updated_at"]
        new = op.read("users").filter(F.col("load_batch").isin(pending)).select(
            "user_id", "email", F.lit(history_start).cast("timestamp_ntz").alias("start_date"), *values,
            F.col("load_batch").alias("opened_batch"))
        new = new.join(stored.select("user_id"), "user_id", "left_anti")
        changes = user_changes(op, shop_users.filter(F.col("load_batch").isin(pending)), stored).withColumn("_at", F.col("updated_at"))
        live, closed = apply_changes(
            stored.unionByName(new).withColumnRenamed("opened_batch", "opened_by"), changes, "user_id",
            ["username", "email", "password"], ["created_at", "updated_at"], "updated_at", ["load_batch", "_at", "line_no"], "load_batch")
        named = {"opened_by": "opened_batch", "closed_by": "closed_batch"}
        run = len({c.path for c in store.ledger() if c.table_name == "live_versions"}) + 1
        store.commit_many([
            ("closed_versions", store.write("closed_versions", closed.withColumnsRenamed(named)), {b: (0, 0) for b in pending}),
            ("live_versions", store.write("live_versions", live.withColumnsRenamed(named)), {run: (0, 0)})])
    return user_versions(store)


def user_versions(store: TableStore) -> DataFrame:
    """All versions of a stored user history."""
    live = store.read_latest("live_versions").withColumns({
        "end_date": F.lit(OPEN_END).cast("timestamp_ntz"), "closed_batch": F.lit(None).cast("int"), "is_current": F.lit(True)})
    ended = store.read("closed_versions").withColumn("is_current", F.lit(False))
    return live.unionByName(ended).select("email", "start_date", "end_date", "is_current", "username", "password",
                                          "created_at", "updated_at", "opened_batch", "closed_batch")


def current_users(history: DataFrame) -> DataFrame:
    """Each user's live version."""
    return history.filter("is_current").select("email", "username", "password", "created_at", "updated_at",
                                               "start_date")


def user_version_at_order(op: TableStore, history: DataFrame) -> DataFrame:
    """Each order with the buyer's version live when it was placed.

    The join is on the user, then a range test on the version's interval;
    a user has few versions, so the per-user fan-out is small.
    """
    orders = op.read("orders").select("user_id", "order_date")
    v = history.select("user_id", "email", "username", "password", F.col("start_date").alias("version_start"),
                       "end_date")
    return (orders.join(v, "user_id")
            .filter((F.col("version_start") <= F.col("order_date")) & (F.col("order_date") < F.col("end_date")))
            .select("email", "order_date", "username", "password", "version_start"))
