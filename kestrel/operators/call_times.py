"""Operators over the times of calls: calls back, bursts, and distinct numbers of any period.

Times are compared as stored, so results don't depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import high_end, low_end, seconds_between

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
SKETCH_BITS = 14  # a relative error of about 1% in 12 kB at most


def call_backs(calls: DataFrame) -> DataFrame:
    """Each call with ``called_back_at``, the start of the next later call from its callee to its caller,
    and ``delay_seconds`` until then, rounded down; both NULL if there is none.

    Self-calls are left out. Calls are brought together by pair of numbers, so a busy number's are
    spread over its partners, and sorted by time once.
    """
    pairs = calls.where("calling_nbr != called_nbr").select(
        "*", low_end("calling_nbr", "called_nbr").alias("low"), high_end("calling_nbr", "called_nbr").alias("high"))
    # From the latest call on, so that the frame of all later calls only grows.
    later = ("OVER (PARTITION BY low, high ORDER BY start_date DESC "
             "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    next_from = lambda number: F.expr(f"min(CASE WHEN calling_nbr = {number} THEN start_date END) {later}")
    found = pairs.select("*", next_from("low").alias("from_low"), next_from("high").alias("from_high"))
    back = F.when(F.col("calling_nbr") == F.col("low"), F.col("from_high")).otherwise(F.col("from_low"))
    return found.withColumn("called_back_at", back).select(
        "serv_id", "calling_nbr", "called_nbr", "called_back_at",
        F.floor(seconds_between("start_date", "called_back_at")).cast("long").alias("delay_seconds"))


def calling_sessions(calls: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(calling_nbr, session_start, session_end, calls): each caller's bursts of calls that start at most
    ``gap_seconds`` after the one before.

    Calls in one slot of that length always belong together. They are counted first, which leaves
    a busy caller with at most a row for each slot to put in order.
    """
    slot = F.floor(seconds_between(F.expr(EPOCH), "start_date") / gap_seconds)
    slots = calls.groupBy("calling_nbr", slot.alias("slot")).agg(
        F.min("start_date").alias("first"), F.max("start_date").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("calling_nbr").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    opens = F.coalesce(pause > F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True))
    sessions = slots.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
    return sessions.groupBy("calling_nbr", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("calls")).drop("session")


def number_sketches(calls: DataFrame) -> DataFrame:
    """(day, callers, callees): for each day of ``start_date`` a mergeable sketch of its distinct numbers."""
    return calls.groupBy(F.to_date("start_date").alias("day")).agg(
        F.hll_sketch_agg("calling_nbr", SKETCH_BITS).alias("callers"), F.hll_sketch_agg("called_nbr", SKETCH_BITS).alias("callees"))


def distinct_numbers(sketches: DataFrame, periods: list[int]) -> DataFrame:
    """(period_end, days, callers_est, callees_est): distinct numbers in the ``days`` days up to each day
    that has a sketch, for every length in ``periods``; from the daily sketches alone."""
    reach = sketches.withColumn("days", F.explode(F.array(*[F.lit(n) for n in periods])))
    reach = reach.withColumn("later", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    reach = reach.withColumn("period_end", F.date_add("day", F.col("later")))
    ends = sketches.select(F.col("day").alias("period_end"))
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(f"{c}_est")
    return reach.join(ends, "period_end", "left_semi").groupBy("period_end", "days").agg(estimate("callers"), estimate("callees"))


def peak_in_progress(calls: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """(msc, day, peak, peak_at): the most calls in progress at one moment of the day, and the first such moment.

    ``calls`` has ``msc``, ``start_date`` and positive ``seconds``; a call that has ended when another
    starts doesn't overlap it. Starts and ends are added up within short slots, which must divide a day, and
    only the slots' totals are carried on. So a busy centre's calls are never put in order in one task.
    """
    end = F.col("start_date") + F.make_dt_interval(secs=F.col("seconds"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    changes = calls.select("msc", F.explode(F.array(change(F.col("start_date"), 1), change(end, -1))).alias("c"))
    slot = F.floor(seconds_between(F.expr(EPOCH), "at") / slot_seconds).alias("slot")
    moments = changes.groupBy("msc", "c.at").agg(F.sum("c.change").alias("change")).select("*", slot)
    within = moments.withColumn("more", F.sum("change").over(Window.partitionBy("msc", "slot").orderBy("at")))
    slots = within.groupBy("msc", "slot").agg(F.sum("change").alias("change"), F.min("at").alias("first"),
                                              F.min(F.struct((-F.col("more")).alias("less"), "at")).alias("top"))
    in_order = Window.partitionBy("msc").orderBy("slot")
    carried = slots.withColumn("after", F.sum("change").over(in_order)).withColumn("before", F.col("after") - F.col("change"))
    day, midnight = F.to_date("first"), lambda d: d.cast("timestamp_ntz")
    peak = lambda n, at: F.struct((-n).alias("less"), at.alias("at"))
    # Calls that are in progress at midnight count there, unless something changes at that very moment.
    opening = F.when(F.col("first") > midnight(day), peak(F.col("before"), midnight(day)))
    days = carried.groupBy("msc", day.alias("day")).agg(
        F.min(peak(F.col("before") - F.col("top.less"), F.col("top.at"))).alias("top"),
        F.min_by(opening, "slot").alias("opening"), F.max_by("after", "slot").alias("after"))
    by_day = Window.partitionBy("msc").orderBy("day")
    quiet = days.withColumn("next", F.lead("day").over(by_day)).where("after > 0 AND date_diff(next, day) > 1").select(
        "msc", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), "after")
    found = days.select("msc", "day", F.least("top", "opening").alias("top")).unionByName(
        quiet.select("msc", "day", peak(F.col("after"), midnight(F.col("day"))).alias("top")))
    return found.where("top.less < 0").select("msc", "day", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at"))
