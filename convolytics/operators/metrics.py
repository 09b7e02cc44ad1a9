"""Dashboard metrics over validated events and the conversation table.

Scope: every metric counts production conversations that are not deleted and were
actually used (``store.in_scope``), unless stated otherwise.  Per-event inputs are
first reduced to one row per conversation key where the metric allows it, so the
join with the scope moves one row per key rather than every event of a hot key.
Ratios are percentages and are null on an empty denominator.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.times import iso_weekday, seconds_between, utc_date, utc_hour, utc_midnight, week_start
from .ingest import KEY, TOKEN_ACTION, accepted, actions, buttons, messages
from .ordered import previous_row, running_total
from .store import in_scope
from .tokens import broadcast_if_small

ESCALATION_ACTIONS = ["fallback_to_human", "open_ticket", "ticket", "contact_human"]
SENTIMENTS = ["positive", "neutral", "negative"]
MESSAGE_ORDER = ["ts", "seq", "event_id", "part"]


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def in_dates(df: DataFrame, start: date | None = None, end: date | None = None, column: str = "ts") -> DataFrame:
    """Rows whose time lies within the UTC dates from ``start`` to ``end``, both inclusive.

    Limits any metric to a date range: pass it events cut by ``ts``, or conversations cut by
    ``started_at``.  The limits are plain comparisons, so they reach the scan of stored tables.
    """
    if start is not None:
        df = df.filter(F.col(column) >= utc_midnight(start))
    if end is not None:
        df = df.filter(F.col(column) < utc_midnight(end + timedelta(days=1)))
    return df


def display_name(names: dict[str, str] | None) -> Column:
    """The name shown for ``action_name``, null when there is none."""
    pairs = [F.lit(text) for pair in (names or {}).items() for text in pair]
    return F.create_map(*pairs)[F.col("action_name")] if pairs else F.lit(None).cast("string")


def scope_keys(store: DataFrame) -> DataFrame:
    return in_scope(store).select(*KEY)


def message_weight() -> Column:
    """Messages an accepted event stands for: 1 for a question or answer, 2 for a full exchange."""
    t = F.col("type")
    return F.when(t.isin("question", "answer"), 1).when(t == "full", 2).otherwise(0)


def scoped_messages(validated: DataFrame, store: DataFrame) -> DataFrame:
    """Messages (a full exchange as two rows) whose conversation is in scope."""
    return messages(validated).join(scope_keys(store), KEY, "left_semi")


def total_messages(validated: DataFrame, store: DataFrame) -> DataFrame:
    per_key = accepted(validated).groupBy(*KEY).agg(F.sum(message_weight()).alias("n"))
    return per_key.join(scope_keys(store), KEY, "left_semi").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("messages")
    )


def total_conversations(store: DataFrame) -> DataFrame:
    return scope_keys(store).agg(F.count(F.lit(1)).alias("conversations"))


def response_pairs(msgs: DataFrame) -> DataFrame:
    """Agent messages whose previous message in the conversation is from the end user, with the gap."""
    m = msgs.filter(F.col("sender").isin("end_user", "agent")).select(*KEY, *MESSAGE_ORDER, "sender")
    m = previous_row(m, KEY, MESSAGE_ORDER, ["sender", "ts"])
    return m.filter((F.col("sender") == "agent") & (F.col("prev_sender") == "end_user")).select(
        *KEY, "ts", seconds_between(F.col("ts"), F.col("prev_ts")).alias("gap_seconds")
    )


def response_time(validated: DataFrame, store: DataFrame) -> DataFrame:
    pairs = response_pairs(scoped_messages(validated, store))
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), F.avg("gap_seconds").alias("mean_seconds"))


def daily_response_time(validated: DataFrame, store: DataFrame) -> DataFrame:
    pairs = response_pairs(scoped_messages(validated, store))
    return pairs.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("gap_seconds").alias("mean_seconds")
    )


def peak_hours(validated: DataFrame, store: DataFrame) -> DataFrame:
    cells = scoped_messages(validated, store).groupBy(
        iso_weekday(F.col("ts")).alias("weekday"), utc_hour(F.col("ts")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("messages"))
    # At most 168 cells, so ranking them in one window is bounded.
    return cells.withColumn("rank", F.rank().over(Window.orderBy(F.col("messages").desc())).cast("int"))


def daily_overview(validated: DataFrame, store: DataFrame) -> DataFrame:
    per_key_day = (
        accepted(validated)
        .groupBy(*KEY, utc_date(F.col("ts")).alias("day"))
        .agg(F.sum(message_weight()).alias("n"))
        .filter(F.col("n") > 0)
        .join(scope_keys(store), KEY, "left_semi")
    )
    return per_key_day.groupBy("day").agg(
        F.sum("n").cast("long").alias("messages"), F.count(F.lit(1)).alias("conversations")
    )


def call_failed() -> Column:
    """Whether the tool call of an event ended with an error."""
    return F.coalesce(F.char_length(F.coalesce("error_msg", "error_message")) > 0, F.lit(False))


def daily_by_agent(validated: DataFrame, scope: DataFrame) -> DataFrame:
    """Per UTC day and agent: messages, conversations with a message, tool calls, failed ones, and clicks.

    ``scope`` holds the keys of the conversations that count.  Days without any of these have no row.
    """
    t = F.col("type")
    call = (t == "action") & (F.col("action_name") != TOKEN_ACTION)
    per_key = accepted(validated).groupBy(*KEY, utc_date(F.col("ts")).alias("day")).agg(
        F.sum(message_weight()).alias("m"), F.count_if(call).alias("c"), F.count_if(call & call_failed()).alias("e"), F.count_if(t == "button").alias("b")
    )
    per_key = per_key.filter("m + c + b > 0").join(scope, KEY, "left_semi")
    return per_key.groupBy("day", "agent_id").agg(
        F.sum("m").cast("long").alias("messages"), F.count_if(F.col("m") > 0).alias("conversations"), F.sum("c").cast("long").alias("tool_calls"),
        F.sum("e").cast("long").alias("tool_errors"), F.sum("b").cast("long").alias("clicks"),
    )


def conversation_duration(store: DataFrame) -> DataFrame:
    s = in_scope(store).filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return s.agg(
        F.count(F.lit(1)).alias("conversations"),
        F.avg(seconds_between(F.col("ended_at"), F.col("started_at"))).alias("mean_seconds"),
    )


def tool_calls(validated: DataFrame, store: DataFrame) -> DataFrame:
    """Accepted tool calls in scope, token bookkeeping actions excluded."""
    return actions(validated).filter(F.col("action_name") != TOKEN_ACTION).join(scope_keys(store), KEY, "left_semi")


def tool_usage(validated: DataFrame, store: DataFrame) -> DataFrame:
    return tool_calls(validated, store).groupBy("action_name").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("effective_ms").alias("mean_duration_ms")
    )


def tool_error_rate(validated: DataFrame, store: DataFrame) -> DataFrame:
    failed = F.coalesce(F.char_length(F.col("error_message")) > 0, F.lit(False))
    return (
        tool_calls(validated, store)
        .groupBy("action_name")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(failed).alias("errors"))
        .withColumn("error_pct", pct(F.col("errors"), F.col("calls")))
    )


def response_time_by_tool(validated: DataFrame, store: DataFrame) -> DataFrame:
    """Per tool: answers given after a call of it since the user's message, and their mean response time.

    The row with a null ``action_name`` covers answers without any call, and ``extra_seconds``
    is the difference to it.  An answer after several tools counts for each of them.
    """
    said = scoped_messages(validated, store).select(*KEY, *MESSAGE_ORDER, "sender", F.lit(1).alias("said"))
    said = previous_row(said, KEY, MESSAGE_ORDER, ["sender", "ts"])
    answers = (F.col("sender") == "agent") & (F.col("prev_sender") == "end_user")
    said = said.withColumn("gap", F.when(answers, seconds_between(F.col("ts"), F.col("prev_ts"))))
    calls = tool_calls(validated, store).select(*KEY, "ts", "seq", "event_id", F.lit(0).alias("part"), F.lit(0).alias("said"), "action_name")
    steps = running_total(said.unionByName(calls, allowMissingColumns=True), KEY, MESSAGE_ORDER, F.col("said"), "turn")
    # A turn is a message with the calls right before it.
    turns = steps.groupBy(*KEY, (F.col("turn") - F.col("said")).alias("turn")).agg(F.max("gap").alias("gap"), F.collect_set("action_name").alias("tools"))
    tools = turns.filter(F.col("gap").isNotNull()).select("gap", F.explode_outer("tools").alias("action_name")).groupBy("action_name").agg(
        F.count(F.lit(1)).alias("answers"), F.avg("gap").alias("mean_response_seconds")
    )
    mean, untooled = F.col("mean_response_seconds"), F.col("action_name").isNull()
    # One row per tool is left, so a single window holds them.
    plain = F.max(F.when(untooled, mean)).over(Window.partitionBy())
    return tools.withColumn("extra_seconds", F.when(~untooled, mean - plain))


def action_catalog(validated: DataFrame, store: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Distinct action names with first use, calls and conversations; ``names`` gives display names."""
    per_key = tool_calls(validated, store).groupBy("action_name", *KEY).agg(
        F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("calls")
    )
    return per_key.groupBy("action_name").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("calls").cast("long").alias("calls"),
        F.count(F.lit(1)).alias("conversations"),
    ).withColumn("display_name", display_name(names))


def _share_by(store: DataFrame, attr: str) -> DataFrame:
    """Conversations in scope per value of ``attr`` with each value's share.

    The attribute is free text, so the number of distinct values is not bounded; the
    scope total is one scalar aggregate rather than a window over all groups.
    """
    scope = in_scope(store)
    total = scope.count()
    counts = scope.groupBy(attr).agg(F.count(F.lit(1)).alias("conversations"))
    return counts.withColumn("share_pct", pct(F.col("conversations"), F.lit(total)))


def device_usage(store: DataFrame) -> DataFrame:
    return _share_by(store, "device")


def source_breakdown(store: DataFrame) -> DataFrame:
    return _share_by(store, "source")


def language_breakdown(store: DataFrame) -> DataFrame:
    return _share_by(store, "language")


def unique_users(store: DataFrame) -> DataFrame:
    return in_scope(store).agg(F.count_distinct("customer_id").alias("users"))


def unique_users_approx(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users; deterministic for the same input."""
    return in_scope(store).agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_users"))


def escalated_keys(validated: DataFrame) -> DataFrame:
    """Keys with at least one accepted escalation action (failed calls included)."""
    return (
        accepted(validated)
        .filter((F.col("type") == "action") & F.col("action_name").isin(*ESCALATION_ACTIONS))
        .groupBy(*KEY)
        .agg(F.lit(True).alias("escalated"))
    )


def escalation_rate(validated: DataFrame, store: DataFrame) -> DataFrame:
    s = scope_keys(store).join(escalated_keys(validated), KEY, "left")
    return s.agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(F.coalesce(F.col("escalated"), F.lit(False))).alias("escalated"),
    ).withColumn("rate_pct", pct(F.col("escalated"), F.col("conversations")))


def feedback_summary(feedback_ok: DataFrame, store: DataFrame, spark) -> DataFrame:
    """Customer feedback in scope by sentiment; all three sentiments always appear."""
    fb = feedback_ok.filter(F.col("source") == "customer").join(scope_keys(store), KEY, "left_semi")
    counts = fb.groupBy("sentiment").agg(F.count(F.lit(1)).alias("feedback"))
    base = spark.createDataFrame([(s,) for s in SENTIMENTS], "sentiment string")
    out = base.join(counts, "sentiment", "left").withColumn("feedback", F.coalesce(F.col("feedback"), F.lit(0)).cast("long"))
    total = F.sum("feedback").over(Window.partitionBy())
    return out.withColumn("share_pct", pct(F.col("feedback"), total))


def interaction_rate(store: DataFrame) -> DataFrame:
    page = jsonx.text_field(F.when(jsonx.is_object(jsonx.parse(F.col("metadata"))), jsonx.parse(F.col("metadata"))), "page")
    return _interactions(store, page.alias("page"))


def interaction_rate_by_segment(store: DataFrame, key: str) -> DataFrame:
    """Initialised conversations that turned into interactions, by the value at a metadata key."""
    return _interactions(store, jsonx.scalar_at(F.col("metadata"), key).alias("segment"))


def _interactions(store: DataFrame, group: Column) -> DataFrame:
    s = store.filter((F.col("environment") == "production") & ~F.col("is_deleted"))
    init = F.col("was_initialized")
    return (
        s.groupBy(group)
        .agg(F.count_if(init).alias("initialised"), F.count_if(init & F.col("is_used")).alias("interactions"))
        .withColumn("abandoned", F.col("initialised") - F.col("interactions"))
        .withColumn("rate_pct", pct(F.col("interactions"), F.col("initialised")))
    )


def scoped_clicks(validated: DataFrame, store: DataFrame) -> DataFrame:
    return buttons(validated).join(scope_keys(store), KEY, "left_semi")


def button_engagement(validated: DataFrame, store: DataFrame) -> DataFrame:
    per_key = scoped_clicks(validated, store).groupBy("button_event", "label", "value", *KEY).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    agg = per_key.groupBy("button_event", "label", "value").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.count(F.lit(1)).alias("conversations")
    )
    # Labels and values are free text: per-event totals are an aggregate joined back,
    # not a window holding every label of an event in one group.
    totals = agg.groupBy("button_event").agg(F.sum("clicks").alias("_event_clicks"))
    return agg.join(totals, "button_event").withColumn("share_pct", pct(F.col("clicks"), F.col("_event_clicks"))).select(
        "button_event", "label", "value", "clicks", "share_pct", "conversations"
    )


def button_paths(validated: DataFrame, store: DataFrame, top: int = 10) -> DataFrame:
    clicks = scoped_clicks(validated, store).select(*KEY, "ts", "seq", "event_id", "button_event", "value")
    pairs = previous_row(clicks, KEY, ["ts", "seq", "event_id"], ["button_event", "value", "event_id"])
    counted = (
        pairs.filter(F.col("prev_event_id").isNotNull())
        .groupBy(
            F.col("prev_button_event").alias("from_event"), F.col("prev_value").alias("from_value"),
            F.col("button_event").alias("to_event"), F.col("value").alias("to_value"),
        )
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    order = [F.col("pairs").desc(), "from_event", "from_value", "to_event", "to_value"]
    topk = counted.orderBy(*order).limit(top)
    return topk.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "from_event", "from_value", "to_event", "to_value", "pairs"
    )


def agent_scorecard(validated: DataFrame, store: DataFrame, feedback_ok: DataFrame) -> DataFrame:
    scope = scope_keys(store)
    convs = scope.groupBy("agent_id").agg(F.count(F.lit(1)).alias("conversations"))
    msgs = (
        accepted(validated).groupBy(*KEY).agg(F.sum(message_weight()).alias("n"))
        .join(scope, KEY, "left_semi").groupBy("agent_id").agg(F.sum("n").cast("long").alias("messages"))
    )
    resp = response_pairs(scoped_messages(validated, store)).groupBy("agent_id").agg(
        F.avg("gap_seconds").alias("mean_response_seconds")
    )
    esc = scope.join(escalated_keys(validated), KEY, "left").groupBy("agent_id").agg(
        pct(F.count_if(F.coalesce(F.col("escalated"), F.lit(False))), F.count(F.lit(1))).alias("escalation_pct")
    )
    fb = (
        feedback_ok.filter(F.col("source") == "customer").join(scope, KEY, "left_semi").groupBy("agent_id")
        .agg(pct(F.count_if(F.col("sentiment") == "negative"), F.count(F.lit(1))).alias("negative_feedback_pct"))
    )
    return (
        convs.join(msgs, "agent_id", "left").join(resp, "agent_id", "left").join(esc, "agent_id", "left")
        .join(fb, "agent_id", "left")
        .select(
            "agent_id", "conversations", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
            "mean_response_seconds", "escalation_pct", "negative_feedback_pct",
        )
    )


_IPV4_RE = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\z"
_BLOCK_BITS = 16


def ipv4_value(ip: Column) -> Column:
    """Integer value of dotted IPv4 text (four numbers 0-255, no spaces), else null."""
    parts = [F.regexp_extract(ip, _IPV4_RE, i).cast("long") for i in range(1, 5)]
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(F.coalesce(ip.rlike(_IPV4_RE), F.lit(False)), value)


def ip_range_join(df: DataFrame, ip_value: str, ranges: DataFrame) -> DataFrame:
    """Left range join: each row with every range holding its IP value.

    Ranges are cut into the /16 blocks they cover and equi-joined on the block, then
    checked with ``between``; this scales as a normal hash join instead of a nested
    loop.  A range spans at most 65,536 blocks.
    """
    blocks = ranges.withColumn(
        "_block", F.explode(F.sequence(F.shiftright("start_ip", _BLOCK_BITS), F.shiftright("end_ip", _BLOCK_BITS)))
    )
    # Many conversations can share one /16 block, so a small block table is broadcast
    # (its size checked first); a large one falls back to a shuffle join, where
    # adaptive execution splits hot blocks.
    blocks = broadcast_if_small(blocks)
    left = df.withColumn("_block", F.shiftright(F.col(ip_value), _BLOCK_BITS))
    cond = (left["_block"] == blocks["_block"]) & left[ip_value].between(blocks["start_ip"], blocks["end_ip"])
    return left.join(blocks, cond, "left").drop("_block")


def geo_distribution(store: DataFrame, ranges: DataFrame) -> DataFrame:
    """Production conversations and distinct users by the location of their IP.

    Conversations without a valid or matching IP form one row with null location.
    """
    convs = in_scope(store).select(*KEY, "customer_id", ipv4_value(F.col("customer_ip_address")).alias("_ip"))
    r = ranges.select("start_ip", "end_ip", "country", "city", "timezone_name")
    matched = ip_range_join(convs, "_ip", r)
    return matched.groupBy("country", "city", "timezone_name").agg(
        F.count(F.lit(1)).alias("conversations"), F.count_distinct("customer_id").alias("users")
    )


def tool_latency_percentiles(validated: DataFrame, store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tool: calls and the 50th, 90th and 99th percentile of effective duration.

    Uses mergeable approximate-percentile sketches (bounded memory per group), so a
    tool called billions of times is summarised without collecting its durations.
    """
    pct_expr = F.percentile_approx("effective_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        tool_calls(validated, store)
        .groupBy("action_name")
        .agg(F.count(F.lit(1)).alias("calls"), F.count("effective_ms").alias("timed_calls"), pct_expr.alias("_p"))
        .select("action_name", "calls", "timed_calls", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p90_ms"),
                F.col("_p")[2].alias("p99_ms"))
    )


def resolution_rate(validated: DataFrame, store: DataFrame, feedback_ok: DataFrame) -> DataFrame:
    """Per agent: production conversations, how many were escalated, how many got negative
    customer feedback, and the share resolved (neither)."""
    scope = scope_keys(store)
    negative = (
        feedback_ok.filter((F.col("source") == "customer") & (F.col("sentiment") == "negative"))
        .groupBy(*KEY).agg(F.lit(True).alias("negative"))
    )
    per_key = scope.join(escalated_keys(validated), KEY, "left").join(negative, KEY, "left").select(
        "agent_id", F.coalesce(F.col("escalated"), F.lit(False)).alias("e"), F.coalesce(F.col("negative"), F.lit(False)).alias("n")
    )
    return per_key.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("conversations"), F.count_if(F.col("e")).alias("escalated"),
        F.count_if(F.col("n")).alias("negative_feedback"), F.count_if(~F.col("e") & ~F.col("n")).alias("resolved"),
    ).withColumn("resolution_pct", pct(F.col("resolved"), F.col("conversations")))


def customer_retention(validated: DataFrame, store: DataFrame) -> DataFrame:
    """Customers active in each week after their first, by first week.

    A customer is active in a week when a conversation of theirs starts or they write a message.
    """
    owned = in_scope(store).filter(F.col("customer_id").isNotNull()).select(*KEY, "customer_id", "started_at")
    asked = accepted(validated).filter(F.col("type").isin("question", "full")).select(*KEY, week_start(F.col("ts")).alias("week"))
    weeks = (
        owned.select("customer_id", week_start(F.col("started_at")).alias("week"))
        .union(asked.distinct().join(owned, KEY).select("customer_id", "week"))
        .filter(F.col("week").isNotNull()).distinct()
        # A customer has one row per week here, so the window is bounded by the time span.
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    )
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retained_pct", pct(F.col("customers"), size))


def period_comparison(validated: DataFrame, store: DataFrame, start: date, end: date, key: str, out: str) -> DataFrame:
    """Headline metrics from ``start`` to ``end`` (UTC dates, inclusive) and for as many days before.

    One row per agent, value at metadata ``key`` (column ``out``) and period with a message.
    A response counts where the agent's message lies, even if the question is older.
    """
    before = start - (end - start) - timedelta(days=1)
    period = F.when(F.col("ts") >= utc_midnight(start), "current").otherwise("previous").alias("period")
    escalation = (F.col("type") == "action") & F.col("action_name").isin(*ESCALATION_ACTIONS)
    per_key = (
        in_dates(accepted(validated), before, end).groupBy(*KEY, period)
        .agg(F.sum(message_weight()).alias("n"), F.bool_or(F.coalesce(escalation, F.lit(False))).alias("escalated"))
        .filter(F.col("n") > 0)
    )
    pairs = in_dates(response_pairs(messages(in_dates(validated, end=end))), before).groupBy(*KEY, period).agg(
        F.sum("gap_seconds").alias("gaps"), F.count(F.lit(1)).alias("pairs")
    )
    scope = in_scope(store).select(*KEY, "customer_id", jsonx.scalar_at(F.col("metadata"), key).alias(out))
    return scope.join(per_key, KEY).join(pairs, [*KEY, "period"], "left").groupBy("agent_id", out, "period").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("conversations"),
        F.count_distinct("customer_id").alias("users"),
        F.try_divide(F.sum("gaps"), F.sum("pairs")).alias("mean_response_seconds"),
        F.count_if("escalated").alias("escalated"),
    )


def tools_before_escalation(validated: DataFrame, store: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """The tool call that came last before a conversation was first handed to a human.

    Conversations without an earlier call form the row with a null ``action_name``.
    """
    order = ["ts", "seq", "event_id"]
    failed = F.coalesce(F.char_length("error_message") > 0, F.lit(False)).alias("failed")
    calls = actions(validated).filter(F.col("action_name") != TOKEN_ACTION).select(*KEY, *order, "action_name", failed)
    before = F.struct(F.col("prev_action_name").alias("action_name"), F.col("prev_failed").alias("failed"))
    # The call before the first escalation cannot be an escalation itself.
    last = (
        previous_row(calls, KEY, order, ["action_name", "failed"])
        .filter(F.col("action_name").isin(*ESCALATION_ACTIONS))
        .groupBy(*KEY).agg(F.min_by(before, F.struct(*order)).alias("last"))
        .join(scope_keys(store), KEY, "left_semi")
    )
    total = escalated_keys(validated).join(scope_keys(store), KEY, "left_semi").count()
    return last.groupBy(F.col("last.action_name").alias("action_name")).agg(
        F.count(F.lit(1)).alias("escalated"), F.count_if(F.coalesce("last.failed", F.lit(False))).alias("failed")
    ).select(
        "action_name", F.coalesce(display_name(names), "action_name").alias("display_name"), "escalated", "failed",
        pct(F.col("escalated"), F.lit(total)).alias("share_pct"),
    )
