"""The app action log: deduplication, daily activity, sessions, funnels, search and identities.

One account can hold a large share of all rows, so nothing here puts all of a
user's rows into one task: daily measures are partial aggregates, sessions are
built from 30-minute chunks, funnels join per-day minima, and cart checks
work inside one-minute chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import cut_lineage, discard, spread, stage

SESSION_GAP_SECONDS = 30 * 60
FUNNEL_PARTS = 8
WEEK_PARTS = 32
FUNNEL_PAGES = ("home", "good_detail", "cart", "trade", "payment")


def dedup(log: DataFrame) -> DataFrame:
    """Exact repeated rows removed (a late copy differing in ``dt`` is kept)."""
    return spread(log, log.count(), *log.columns).distinct()


def logged_in(log: DataFrame) -> DataFrame:
    return log.where(F.col("user_id").isNotNull())


def with_event_day(log: DataFrame) -> DataFrame:
    return log.withColumn("event_day", F.to_date("ts"))


def user_activity_daily(log: DataFrame) -> DataFrame:
    """Per user and event day: page views, actions, devices and time on page."""
    rows = with_event_day(logged_in(dedup(log)))
    return rows.groupBy("user_id", "event_day").agg(
        F.count("*").alias("page_views"),
        F.count("action_id").alias("actions"),
        F.count_distinct("mid").alias("devices"),
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("during_ms"),
    )


def user_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions split by more than ``gap_seconds`` of inactivity.

    All rows inside one aligned chunk of ``gap_seconds`` belong to one session, so
    chunks are first reduced by a partial aggregate; only the chunk summaries (at
    most one per chunk per user) are ordered per user to join them into sessions.
    """
    rows = logged_in(dedup(log)).select("user_id", "ts", "page_id")
    secs = F.unix_timestamp("ts")
    chunks = rows.groupBy("user_id", F.floor(secs / gap_seconds).alias("_chunk")).agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.count("*").alias("_events"), F.collect_set("page_id").alias("_pages"))
    order = Window.partitionBy("user_id").orderBy("_start")
    before = F.lag("_end").over(order)
    resumed = F.col("_start") > before + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    starts = chunks.withColumn("_new", F.when(before.isNull() | resumed, 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_events").cast("bigint").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_pages")))).cast("bigint").alias("pages"),
    ).drop("_session")


def page_funnel(log: DataFrame, pages: tuple[str, ...] = FUNNEL_PAGES) -> DataFrame:
    """Users per event day reaching each funnel step in order.

    Step k's time is the user's earliest visit of page k at or after step k-1's
    time that day.  Each step is a join of that page's visits with the previous
    step's one row per (user, day), followed by a partial ``min``.
    """
    # Repeated rows change neither earliest times nor which users reach a step.  One account may hold a
    # large share of a day's visits, so every (user, day) is split into parts.
    rows = with_event_day(logged_in(log)).select("user_id", "event_day", "page_id", "ts")
    days = cut_lineage(rows.select("event_day").distinct(), "funnel-days")
    # The visits of funnel pages, stored once and read by every step.
    rows = rows.where(F.col("page_id").isin(*pages)).withColumn("_part", F.pmod(F.xxhash64("ts"), F.lit(FUNNEL_PARTS)))
    rows = cut_lineage(rows, "funnel-visits")
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(FUNNEL_PARTS - 1).cast("bigint")))
    reached = rows.where(F.col("page_id") == pages[0]).groupBy("user_id", "event_day") \
        .agg(F.min("ts").alias("_t"))
    counts = [reached.groupBy("event_day").agg(F.count("*").alias("users")).withColumn("step", F.lit(1))]
    for step, page in enumerate(pages[1:], start=2):
        visits = rows.where(F.col("page_id") == page)
        reached = (
            visits.join(reached.withColumnRenamed("_t", "_prev").withColumn("_part", every_part),
                        ["user_id", "event_day", "_part"])
            .where(F.col("ts") >= F.col("_prev"))
            .groupBy("user_id", "event_day", "_part").agg(F.min("ts").alias("ts"))
            .groupBy("user_id", "event_day").agg(F.min("ts").alias("_t"))
        )
        reached = cut_lineage(reached)
        counts.append(reached.groupBy("event_day").agg(F.count("*").alias("users")).withColumn("step", F.lit(step)))
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    grid = days.select("event_day", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(p).alias("page_id")) for i, p in enumerate(pages)
    ])).alias("s")).select("event_day", "s.step", "s.page_id")
    return grid.join(found, ["event_day", "step"], "left").select(
        "event_day", F.col("step").cast("int").alias("step"), "page_id",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def normalized_keyword(col):
    """Lower-cased keyword with white space runs made one space and the ends trimmed."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def top_search_keywords(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched keywords per event day, by searches then keyword.

    ``row_number() <= k`` lets Spark insert a partial per-partition group limit
    before the shuffle, so each day's ranking sees only candidates.
    """
    rows = with_event_day(dedup(log)).where(
        (F.col("page_id") == "search") & (F.col("item_type") == "keyword") & F.col("item").isNotNull())
    words = rows.select("event_day", "mid", normalized_keyword(F.col("item")).alias("keyword")) \
        .where(F.col("keyword") != "")
    per_word = words.groupBy("event_day", "keyword").agg(
        F.count("*").alias("searches"), F.count_distinct("mid").alias("devices"))
    order = Window.partitionBy("event_day").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    return per_word.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("event_day", F.col("rank").cast("int").alias("rank"), "keyword", "searches", "devices")


def cart_abandonment(log: DataFrame, window_hours: int = 24, chunk_seconds: int = 60) -> DataFrame:
    """Per user: cart additions and those with no order submission within ``window_hours`` after.

    The log is cut into (user, ``chunk_seconds``) chunks.  Inside a chunk a window
    finds the next submission after each addition; across chunks, the first
    submission of each later chunk is carried back by a window over the user's
    chunk summaries (at most one row per chunk, so bounded by time, not by how
    active the user is).
    """
    rows = logged_in(dedup(log)).where(F.col("action_id").isin("cart_add", "order_submit")) \
        .select("user_id", "ts", "action_id", F.floor(F.unix_timestamp("ts") / chunk_seconds).alias("_chunk"))
    rows = cut_lineage(rows, "cart-actions")
    is_submit = F.col("action_id") == "order_submit"
    submit_ts = F.when(is_submit, F.col("ts"))
    # Submissions sort before additions at the same instant, so they never count as after.
    after = Window.partitionBy("user_id", "_chunk").orderBy("ts", F.col("action_id").desc()) \
        .rowsBetween(1, Window.unboundedFollowing)
    marked = rows.withColumn("_next", F.min(submit_ts).over(after))
    chunks = rows.groupBy("user_id", "_chunk").agg(F.min(submit_ts).alias("_first"))
    later = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    carried = chunks.select("user_id", "_chunk", F.min("_first").over(later).alias("_later"))
    carts = marked.where(F.col("action_id") == "cart_add").join(carried, ["user_id", "_chunk"])
    nxt = F.coalesce(F.col("_next"), F.col("_later"))
    followed = nxt.isNotNull() & (nxt <= F.col("ts") + F.expr(f"INTERVAL {int(window_hours)} HOURS"))
    return carts.groupBy("user_id").agg(
        F.count("*").alias("cart_adds"), F.sum((~followed).cast("int")).cast("bigint").alias("abandoned"))


def late_rows(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows loaded after the day they happened, per table, event day and delay."""
    a = log.select(F.lit("action_log").alias("table_name"), F.to_date("ts").alias("event_day"), "dt")
    o = orders.where(F.col("operate_time").isNull() | (F.to_date("operate_time") == F.to_date("create_time"))) \
        .select(F.lit("order_info").alias("table_name"), F.to_date("create_time").alias("event_day"), "dt")
    both = a.unionByName(o).withColumn("delay_days", F.datediff(F.to_date("dt"), F.col("event_day")))
    return both.where(F.col("delay_days") > 0).groupBy("table_name", "event_day", "delay_days") \
        .agg(F.count("*").alias("rows")).select(
            "table_name", "event_day", F.col("delay_days").cast("int").alias("delay_days"), "rows")


def identity_components(log: DataFrame) -> DataFrame:
    """Devices and user ids linked by the log, grouped into identities (connected components).

    Labels start as each user's own id.  Every round a user takes the smallest
    label over its devices' users, then jumps to the label of its label (which
    is in the same component), so long chains shrink by halves; rounds repeat
    until no label changes, so any path length converges.  The identity is the
    smallest user id of the component, NULL for devices never used logged in.
    """
    edges = cut_lineage(log.where(F.col("user_id").isNotNull()).select("mid", "user_id").distinct(), "edges")
    users = edges.select("user_id").distinct().withColumn("label", F.col("user_id"))
    users_path = None
    while True:
        mids = edges.join(users, "user_id").groupBy("mid").agg(F.min("label").alias("label"))
        spread = edges.join(mids, "mid").groupBy("user_id").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("user_id").alias("_via"), F.col("label").alias("_next"))
        jumped = spread.join(hop, spread["label"] == hop["_via"], "left").select(
            "user_id", F.least("label", F.coalesce("_next", "label")).alias("label"))
        jumped, jumped_path = stage(jumped, "labels")
        stable = jumped.join(users.withColumnRenamed("label", "_old"), "user_id") \
            .where(F.col("label") != F.col("_old")).isEmpty()
        if users_path is not None:
            discard(log.sparkSession, users_path)  # the previous round's labels are no longer read
        users, users_path = jumped, jumped_path
        if stable:
            break
    mids = edges.join(users, "user_id").groupBy("mid").agg(F.min("label").alias("label"))
    all_mids = log.select("mid").where(F.col("mid").isNotNull()).distinct()
    mid_nodes = all_mids.join(mids, "mid", "left").select(
        F.lit("mid").alias("node_type"), F.col("mid").alias("node"), F.col("label").alias("identity_id"))
    user_nodes = users.select(F.lit("user").alias("node_type"), F.col("user_id").cast("string").alias("node"),
                              F.col("label").alias("identity_id"))
    return mid_nodes.unionByName(user_nodes)


def log_owners(log: DataFrame) -> DataFrame:
    """Every row with ``owner_id``: its own user, or else the one who last logged in on the device up to then.

    Rows before a device's first login belong to that login's user; the smallest user counts among
    logins at the same time.  Rows without a device or a time have no owner but their own user.  A device's rows
    are only put in order within an hour each.  What carries over is one row per hour.
    """
    hour = F.date_trunc("hour", "ts")
    known = F.col("user_id").isNotNull() & F.col("mid").isNotNull() & F.col("ts").isNotNull()
    # The complement turns the order of users round, so that the greatest pair holds the smallest user.
    latest = F.when(known, F.struct(F.col("ts").alias("ts"), F.bitwise_not("user_id").alias("user")))
    earliest = F.when(known, F.struct(F.col("ts").alias("ts"), F.col("user_id").alias("user")))
    device = Window.partitionBy("mid")
    hours = log.where("mid IS NOT NULL AND ts IS NOT NULL").groupBy("mid", hour.alias("_hour")) \
        .agg(F.max(latest).alias("_last"), F.min(earliest).alias("_first"))
    carried = hours.select(
        F.col("mid").alias("_mid"), F.col("_hour").alias("_at"), F.min("_first").over(device).alias("_first"),
        F.max("_last").over(device.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    up_to_now = Window.partitionBy("mid", "_hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = log.withColumn("_hour", hour).withColumn("_now", F.max(latest).over(up_to_now))
    owner = F.coalesce("user_id", F.bitwise_not(F.coalesce("_now.user", "_before.user")), "_first.user")
    return rows.join(carried, (rows["mid"] == carried["_mid"]) & (rows["_hour"] == carried["_at"]), "left") \
        .select(*[rows[c] for c in log.columns], owner.alias("owner_id"))


def user_retention(log: DataFrame) -> DataFrame:
    """Of the users first active on a day (``cohort_users``), how many are active again so many days later."""
    days = logged_in(log).where("ts IS NOT NULL").select("user_id", F.to_date("ts").alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = seen.groupBy("first_day", F.datediff("day", "first_day").alias("days_after")) \
        .agg(F.count("*").alias("active_users"))
    cohort = F.sum(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_after", cohort.alias("cohort_users"), "active_users")


def last_week_tags(log: DataFrame, days: int = 7) -> DataFrame:
    """For every day of the log, what each user did in the ``days`` days that end with it.

    Returns ``user_id``, ``day``, ``active_days``, ``devices``, ``categories`` and ``items``, each a number of different values.  A
    value counts from each day it was seen on until it would leave the window or is seen again, so every
    day is covered once and nothing has to be told apart twice, however active a user is.
    """
    rows = logged_in(log).where("ts IS NOT NULL").withColumn("seen", F.to_date("ts"))
    size, last = rows.agg(F.count("*"), F.max("seen")).first()
    values = rows.select("user_id", "seen", F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("day", F.col("seen").cast("string")), ("device", F.col("mid")), ("category", F.col("category")),
        ("item", F.when(F.col("item_type") == "sku_id", F.col("item"))))))).alias("v")) \
        .select("user_id", "seen", "v.*").where("value IS NOT NULL") \
        .withColumn("part", F.pmod(F.xxhash64("kind", "value"), F.lit(WEEK_PARTS)))
    # A row has up to four values.  A part of a user's values stays in one task until it is counted.
    values = spread(values, 4 * size, "user_id", "part")
    again = F.lead("seen").over(Window.partitionBy("user_id", "part", "kind", "value").orderBy("seen"))
    until = F.least(F.date_add("seen", days - 1), F.date_sub(again, 1), F.lit(last))
    # Of a day's repeats only the last lasts until that day or longer.
    covered = values.withColumn("until", until).where("until >= seen") \
        .select("user_id", "part", "kind", F.explode(F.sequence("seen", "until")).alias("day"))
    names = (("day", "active_days"), ("device", "devices"), ("category", "categories"), ("item", "items"))
    parts = covered.groupBy("user_id", "part", "day").agg(*(F.count_if(F.col("kind") == kind).alias(name) for kind, name in names))
    return spread(parts, size, "user_id", "day").groupBy("user_id", "day").agg(*(F.sum(name).alias(name) for _, name in names))
