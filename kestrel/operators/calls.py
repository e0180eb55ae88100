"""Call-record operators: degrees, the degree tail, callee links and the caller score.

Inputs are de-duplicated call records (see ``kestrel.sources.calls.distinct_calls``) with
string numbers ``calling_nbr`` and ``called_nbr``. Every count is a grouped aggregate with a
map-side partial step, so the campaign number that makes a tenth of all calls costs one
row per map task, not one task holding a tenth of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import seconds_between
from kestrel.operators.graph import degree_oriented, oriented_triangles
from kestrel.operators.relational import hot_keys, join_hot_keys, top_k_per_group
from kestrel.session import cut_lineage


def calls_made(calls: DataFrame) -> DataFrame:
    """(id, n): records per caller."""
    return calls.groupBy(F.col("calling_nbr").alias("id")).agg(F.count("*").alias("n"))


def calls_received(calls: DataFrame) -> DataFrame:
    """(id, n): records per callee."""
    return calls.groupBy(F.col("called_nbr").alias("id")).agg(F.count("*").alias("n"))


def call_totals(calls: DataFrame) -> DataFrame:
    """(calls, callers, callees) in one row."""
    return calls.agg(F.count("*").alias("calls"),
                     F.count_distinct("calling_nbr").alias("callers"),
                     F.count_distinct("called_nbr").alias("callees"))


def max_calls_made(calls: DataFrame) -> DataFrame:
    """(max_n): the largest per-caller record count, as SQL over the per-caller counts.

    The counts are passed to ``spark.sql`` as a DataFrame argument, so no session-wide view
    name is registered and concurrent jobs cannot collide."""
    return calls.sparkSession.sql("SELECT max(n) AS max_n FROM {made}", made=calls_made(calls))


def degree_tail(counts: DataFrame, step: int = 10, stop: int = 3442) -> DataFrame:
    """(t, callers): for t = 0, step, ... below ``stop``, the callers with more than t records.

    Each caller falls in bucket (n - 1) div step, capped at the last threshold, so one
    grouped count replaces a query per threshold; a running sum from the top then counts the
    callers at or above each bucket. Thresholds with no callers stay, as zeros.
    """
    last = (stop - 1) // step
    buckets = (counts.select(F.least(F.floor((F.col("n") - 1) / step), F.lit(last)).cast("bigint").alias("k"))
               .groupBy("k").agg(F.count("*").alias("c")))
    spark = counts.sparkSession
    grid = spark.range(0, last + 1).withColumnRenamed("id", "k")
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(buckets, "k", "left")
            .select((F.col("k") * step).cast("bigint").alias("t"),
                    F.sum(F.coalesce("c", F.lit(0))).over(w).cast("bigint").alias("callers")))


def weighted_edges(calls: DataFrame) -> DataFrame:
    """(src, dst, n): one directed edge per caller-callee pair with its record count."""
    return (calls.groupBy(F.col("calling_nbr").alias("src"), F.col("called_nbr").alias("dst"))
            .agg(F.count("*").alias("n")))


def call_numbers(calls: DataFrame) -> DataFrame:
    """(id): every number that calls or is called."""
    return (calls.select(F.explode(F.array("calling_nbr", "called_nbr")).alias("id")).distinct())


def distinct_callees(calls: DataFrame) -> DataFrame:
    """(id, neighbor): distinct caller-callee pairs."""
    return calls.select(F.col("calling_nbr").alias("id"), F.col("called_nbr").alias("neighbor")).distinct()


def _triangle_links(w: DataFrame) -> DataFrame:
    """links(a) from triples of distinct numbers a, b, c with a->b, a->c and b->c.

    The pattern lives on an undirected triangle {a, b, c}, so the triangles of the
    undirected call graph are listed once each (orientation by degree keeps a busy number
    from producing in-degree x out-degree wedges), carrying both directed weights of every
    side; each of the six role assignments then contributes n(b->c) to a.
    """
    und = (w.where(F.col("src") != F.col("dst"))
           .groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
           .agg(F.sum(F.when(F.col("src") < F.col("dst"), F.col("n"))).alias("fw"),
                F.sum(F.when(F.col("src") > F.col("dst"), F.col("n"))).alias("bw")))
    tri = oriented_triangles(degree_oriented(und, swap=[("fw", "bw")]), payload=["fw", "bw"])

    def n(x: str, y: str):
        # Directed weight x -> y inside the triangle (v, u, w), from the lo-to-hi payloads; NULL without an edge.
        side = {("v", "u"): ("vu", "fw"), ("u", "v"): ("vu", "bw"),
                ("v", "w"): ("vw", "fw"), ("w", "v"): ("vw", "bw"),
                ("u", "w"): ("uw", "fw"), ("w", "u"): ("uw", "bw")}[(x, y)]
        return F.col(f"{side[1]}_{side[0]}")

    roles = [("v", "u", "w"), ("v", "w", "u"), ("u", "v", "w"), ("u", "w", "v"), ("w", "v", "u"), ("w", "u", "v")]
    parts = [F.struct(F.col(a).alias("id"),
                      F.when(n(a, b).isNotNull() & n(a, c).isNotNull(), n(b, c)).cast("bigint").alias("links"))
             for a, b, c in roles]
    return (tri.select(F.explode(F.array(*parts)).alias("p")).select("p.id", "p.links")
            .where(F.col("links") > 0))


def callee_links(calls: DataFrame) -> DataFrame:
    """(id, links): per caller a, the records whose two numbers are both among a's distinct
    callees B(a) (a itself when a called itself). Repeats count, directions count separately
    and a callee's self-call is a link. Callers with no links get 0.
    """
    return weighted_callee_links(cut_lineage(weighted_edges(calls)))


def weighted_callee_links(w: DataFrame) -> DataFrame:
    """``callee_links`` from materialised weighted edges (src, dst, n)."""
    loops = w.where(F.col("src") == F.col("dst")).select(F.col("src").alias("b"), F.col("n").alias("loop_n"))
    out_edges = w.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    # b = c: self-calls of a callee (including a's own when a called itself).
    loop_links = out_edges.join(loops, "b").select(F.col("a").alias("id"), F.col("loop_n").alias("links"))
    # a called itself, so a is in B(a): its calls to others, and calls back to a from its callees.
    self_callers = loops.select(F.col("b").alias("a"))
    others = w.where(F.col("src") != F.col("dst"))
    from_self_callers = others.join(self_callers, others.src == self_callers.a, "left_semi")
    outward = from_self_callers.select(F.col("src").alias("id"), F.col("n").alias("links"))
    fwd = from_self_callers.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = others.select(F.col("src").alias("b"), F.col("dst").alias("a"), F.col("n").alias("links"))
    inward = fwd.join(back, ["a", "b"]).select(F.col("a").alias("id"), "links")
    parts = (loop_links.unionByName(outward).unionByName(inward).unionByName(_triangle_links(w)))
    per_caller = parts.groupBy("id").agg(F.sum("links").alias("links"))
    callers = w.select(F.col("src").alias("id")).distinct()
    return (callers.join(per_caller, "id", "left")
            .select("id", F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))


def caller_score(calls: DataFrame) -> DataFrame:
    """(id, calls, links, score, no_links): calls made / callee links; NULL score when no links."""
    w = cut_lineage(weighted_edges(calls))  # both counts come from these, so the records are read once
    made = w.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("calls"))
    links = weighted_callee_links(w)
    return (made.join(links, "id", "left")
            .select("id", "calls", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
            .select("id", "calls", "links",
                    F.when(F.col("links") > 0, F.col("calls").cast("double") / F.col("links")).alias("score"),
                    (F.col("links") == 0).alias("no_links")))


def duration_weighted_score(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """(id, talk_seconds, link_seconds, score): ``caller_score`` with every record weighed by its seconds.

    ``durations`` (serv_id, seconds) may repeat rows; a record without a positive duration weighs
    nothing, but its callee still counts as one. The score is NULL where ``link_seconds`` is 0.
    """
    seconds = durations.where("seconds > 0").select("serv_id", "seconds").dropDuplicates(["serv_id"])
    timed = calls.select("serv_id", "calling_nbr", "called_nbr").join(seconds, "serv_id", "left")
    w = cut_lineage(timed.groupBy(F.col("calling_nbr").alias("src"), F.col("called_nbr").alias("dst")).agg(
        F.sum(F.coalesce("seconds", F.lit(0))).alias("n")))
    talk = w.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("talk_seconds"))
    links = weighted_callee_links(w).withColumnRenamed("links", "link_seconds")
    return talk.join(links, "id").withColumn("score", F.try_divide("talk_seconds", "link_seconds"))


def low_score_callers(scores: DataFrame, threshold: float = 10.0) -> DataFrame:
    """(id, score): finite scores strictly below ``threshold``."""
    return scores.where(F.col("score").isNotNull() & (F.col("score") < F.lit(threshold))).select("id", "score")


def score_summary(scores: DataFrame) -> DataFrame:
    """(min_score, max_score, mean_score) over finite scores."""
    s = scores.where(F.col("score").isNotNull())
    return s.agg(F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.avg("score").alias("mean_score"))


def score_frequencies(scores: DataFrame) -> DataFrame:
    """(score, n): callers per exact finite score."""
    return scores.where(F.col("score").isNotNull()).groupBy("score").agg(F.count("*").alias("n"))


def low_score_links(calls: DataFrame, low: DataFrame) -> DataFrame:
    """(src, dst): records between two distinct low-score callers, as given."""
    ids = low.select(F.col("id").alias("__id"))
    return (calls.where(F.col("calling_nbr") != F.col("called_nbr"))
            .join(ids, F.col("calling_nbr") == F.col("__id"), "left_semi")
            .join(ids, F.col("called_nbr") == F.col("__id"), "left_semi")
            .select(F.col("calling_nbr").alias("src"), F.col("called_nbr").alias("dst")))


def with_caller_totals(calls: DataFrame) -> DataFrame:
    """Every record with ``caller_calls``, its caller's record count.

    Same rows as a plain join of records to per-caller counts. Callers whose count is large
    (a bounded set, see ``hot_keys``) join through a broadcast, so the campaign number's
    records never pile into one join task.
    """
    counts = cut_lineage(calls_made(calls).select(F.col("id").alias("calling_nbr"), F.col("n").alias("caller_calls")))
    hot = hot_keys(counts, "calling_nbr", "caller_calls")
    return join_hot_keys(calls, counts, "calling_nbr", hot)


def calls_per_cell(calls: DataFrame) -> DataFrame:
    """(msc, lac, cell_id, calls, callers); a NULL cell forms its own group."""
    return calls.groupBy("msc", "lac", "cell_id").agg(F.count("*").alias("calls"),
                                                     F.count_distinct("calling_nbr").alias("callers"))


def late_records(records: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Records that reached the collector more than ``lateness_seconds`` after the call started.

    Both times are taken as stored, whatever the session time zone.
    """
    delay = F.col("received_at") - F.col("start_date")
    return (records.where(delay > F.make_dt_interval(secs=F.lit(lateness_seconds)))
            .select("serv_id", "calling_nbr", "start_date", "received_at",
                    F.floor(seconds_between("start_date", "received_at")).cast("bigint").alias("delay_seconds")))


def approx_distinct_per_day(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(call_day, callers_est, callees_est) by HyperLogLog++ with relative error ``rsd``."""
    return (calls.where(F.col("start_date").isNotNull())
            .groupBy(F.to_date("start_date").alias("call_day"))
            .agg(F.approx_count_distinct("calling_nbr", rsd).cast("double").alias("callers_est"),
                 F.approx_count_distinct("called_nbr", rsd).cast("double").alias("callees_est")))


def reciprocal_pairs(weighted: DataFrame) -> DataFrame:
    """(a, b, calls_ab, calls_ba) for numbers a < b that have called each other."""
    fw = weighted.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"),
                                                           F.col("n").alias("calls_ab"))
    bw = weighted.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"),
                                                           F.col("n").alias("calls_ba"))
    return fw.join(bw, ["a", "b"])


def calls_by_hour_of_day(calls: DataFrame) -> DataFrame:
    """(hour, calls, callers): records and distinct callers per clock hour of call start, 0 to 23."""
    return (calls.where(F.col("start_date").isNotNull())
            .groupBy(F.hour("start_date").alias("hour"))
            .agg(F.count("*").alias("calls"), F.count_distinct("calling_nbr").alias("callers")))


def top_callees(weighted: DataFrame, k: int = 3) -> DataFrame:
    """(id, rank, callee, calls): each caller's ``k`` most-called numbers, ties to the smaller
    number. The partial group limit keeps a busy caller's candidates to ``k`` per task."""
    top = top_k_per_group(weighted, ["src"], [F.col("n").desc(), F.col("dst").asc()], k)
    return top.select(F.col("src").alias("id"), F.col("rank").cast("int"), F.col("dst").alias("callee"),
                      F.col("n").alias("calls"))


def calls_by_cell_and_hour(calls: DataFrame) -> DataFrame:
    """(msc, lac, cell_id, hour, calls): 24 rows for each cell; a NULL cell forms its own."""
    cell = ["msc", "lac", "cell_id"]
    by_hour = F.array(*[F.count_if(F.hour("start_date") == h) for h in range(24)])
    return calls.groupBy(*cell).agg(by_hour.alias("n")).select(*cell, F.posexplode("n").alias("hour", "calls"))


def retention(calls: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, callers, share) by the week, from Monday, of each caller's first record."""
    week = F.trunc(F.to_date("start_date"), "week")
    weeks = calls.groupBy("calling_nbr").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = (weeks.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", later)
              .agg(F.count("*").alias("callers")))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("callers"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "callers", (F.col("callers") / cohort).alias("share"))
