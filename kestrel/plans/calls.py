"""Call-record jobs. Each takes (spark, source_dir) with ``call_records.parquet`` inside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import unit_hash
from kestrel.operators import call_times as times
from kestrel.operators import calls as ops
from kestrel.operators.components import connected_components
from kestrel.operators.forest import strongest_links
from kestrel.operators.pagerank import pagerank
from kestrel.operators.relational import approx_quantiles
from kestrel.operators.similar import similar_sets
from kestrel.operators.traversal import mutual_reach
from kestrel.session import cut_lineage, run_dir, table_path, write_table
from kestrel.sources.calls import CALL_COLUMNS, distinct_calls, read_call_durations, read_call_files, read_call_records, split_call_records

SAMPLE_SEED = 1234
SAMPLE_FRACTION = 0.01
LOW_SCORE_THRESHOLD = 10.0
SIMILAR_FROM, LEAST_CALLEES = 0.3, 3
PERIODS = [7, 30]  # days


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_call_records(spark, table_path(source_dir, "call_records"))


def _calls(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return distinct_calls(_raw(spark, source_dir), columns)


def load_call_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw records, write the clean call table and the quarantine; return the clean table."""
    return _load(_raw(spark, source_dir), run_dir(spark, "load_call_records"))


def load_call_record_files(spark: SparkSession, path: str) -> DataFrame:
    """The same from comma-separated files, whose headers say which column is which."""
    return _load(read_call_files(spark, path), run_dir(spark, "load_call_record_files")).drop("received_at")


def _load(raw: DataFrame, out: str) -> DataFrame:
    """Write both tables to the new folder ``out``, then the table ``complete`` with their row counts.

    A folder without ``complete`` is what a stopped run left; running again gives the same
    tables in a folder of its own.
    """
    clean, quarantine = split_call_records(raw)
    rejected = write_table(quarantine, f"{out}/quarantine")
    calls = write_table(clean, f"{out}/calls")
    write_table(calls.sparkSession.createDataFrame([(calls.count(), rejected.count())], "calls long, rejected long"), f"{out}/complete")
    return calls


def call_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, distinct callers and distinct callees."""
    return ops.call_totals(_calls(spark, source_dir))


def calls_made(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per caller."""
    return ops.calls_made(_calls(spark, source_dir))


def calls_received(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per callee."""
    return ops.calls_received(_calls(spark, source_dir))


def max_calls_made(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest caller's record count."""
    return ops.max_calls_made(_calls(spark, source_dir))


def call_degree_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Callers with more than t records, for t = 0, 10, ..., 3440."""
    return ops.degree_tail(ops.calls_made(_calls(spark, source_dir)))


def call_degree_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole degree job: write per-caller and per-callee counts and a totals row; return the tail."""
    calls = cut_lineage(_calls(spark, source_dir))
    out = run_dir(spark, "call_degree_report")
    made = write_table(ops.calls_made(calls), f"{out}/calls_made")
    write_table(ops.calls_received(calls), f"{out}/calls_received")
    busiest = made.agg(F.max("n")).first()[0]
    totals = ops.call_totals(calls).withColumn("max_calls_made", F.lit(busiest).cast("bigint"))
    write_table(totals.withColumnRenamed("calls", "records"), f"{out}/totals")
    return write_table(ops.degree_tail(made), f"{out}/degree_tail")


def weighted_call_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weighted directed edge per caller-callee pair."""
    return ops.weighted_edges(_calls(spark, source_dir))


def call_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vertex set of the call graph."""
    raw = _raw(spark, source_dir).where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull())
    return ops.call_numbers(raw)


def distinct_callees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each caller's distinct callees."""
    raw = _raw(spark, source_dir).where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull())
    return ops.distinct_callees(raw)


def callee_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records between numbers each caller has called."""
    return ops.callee_links(_calls(spark, source_dir))


def caller_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Caller scores without writing them (the shared first step of the score jobs)."""
    return ops.caller_score(_calls(spark, source_dir))


def caller_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship job: score every caller and write the score table; returns the written table."""
    return write_table(caller_scores(spark, source_dir), f"{run_dir(spark, 'caller_score')}/scores")


def low_score_callers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Callers with a finite score below 10."""
    return ops.low_score_callers(caller_scores(spark, source_dir), LOW_SCORE_THRESHOLD)


def score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min, max and mean finite score."""
    return ops.score_summary(caller_scores(spark, source_dir))


def score_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Callers per exact score."""
    return ops.score_frequencies(caller_scores(spark, source_dir))


def caller_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components among low-score callers, linked by calls between them."""
    calls = cut_lineage(_calls(spark, source_dir))
    low = cut_lineage(ops.low_score_callers(ops.caller_score(calls), LOW_SCORE_THRESHOLD))
    return connected_components(low.select("id"), ops.low_score_links(calls, low))


def call_records_with_caller_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record with its caller's record count, skew-safe for the busiest callers."""
    calls = _calls(spark, source_dir, ["calling_nbr", "called_nbr", "start_date"])
    return ops.with_caller_totals(cut_lineage(calls)).select(
        "serv_id", "calling_nbr", "called_nbr", "start_date", "caller_calls")


def calls_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls and distinct callers per switching centre, location area and cell."""
    return ops.calls_per_cell(_calls(spark, source_dir, ["calling_nbr", "called_nbr", "msc", "lac", "cell_id"]))


def call_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rounds of PageRank over distinct call pairs."""
    raw = _raw(spark, source_dir).where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull())
    pairs = cut_lineage(raw.select(F.col("calling_nbr").alias("src"), F.col("called_nbr").alias("dst")).distinct())
    vertices = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return pagerank(vertices, pairs, 0.2, 5)


def call_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weakly connected components of the whole call graph."""
    raw = _raw(spark, source_dir).where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull())
    pairs = cut_lineage(raw.select(F.col("calling_nbr").alias("src"), F.col("called_nbr").alias("dst")).distinct())
    vertices = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(vertices, pairs)


def late_call_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that arrived more than an hour after the call started."""
    raw = _raw(spark, source_dir).select("serv_id", "calling_nbr", "start_date", "received_at")
    # Copies are equal, so the few late rows can be picked before copies are looked for.
    return ops.late_records(raw).dropDuplicates(["serv_id"])


def approx_distinct_numbers_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct callers and callees per call day."""
    raw = _raw(spark, source_dir).select("calling_nbr", "called_nbr", "start_date")
    return ops.approx_distinct_per_day(raw.where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull()))


def approx_calls_made_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of calls made per caller."""
    made = ops.calls_made(_calls(spark, source_dir))
    q = approx_quantiles(made, "n", [0.5, 0.9, 0.99, 0.999], out_col="calls_made")
    return q.select("q", F.col("calls_made").cast("bigint"))


def sample_call_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 1% sample by record id; the hash filter runs before de-duplication."""
    raw = _raw(spark, source_dir)
    kept = raw.where(unit_hash("serv_id", SAMPLE_SEED) < F.lit(SAMPLE_FRACTION))
    return kept.dropDuplicates(["serv_id"]).select(*CALL_COLUMNS)


def reciprocal_call_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of numbers that called each other, with the calls each way."""
    return ops.reciprocal_pairs(ops.weighted_edges(_calls(spark, source_dir)))


def calls_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call load per hour of the day, the table behind a daily load profile."""
    return ops.calls_by_hour_of_day(_calls(spark, source_dir, ["calling_nbr", "called_nbr", "start_date"]))


def top_callees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each caller's three most-called numbers."""
    return ops.top_callees(ops.weighted_edges(_calls(spark, source_dir)), 3)


def call_hourly_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls of every cell in each hour of the day, quiet hours included."""
    calls = _calls(spark, source_dir, ["msc", "lac", "cell_id", "start_date"])
    return ops.calls_by_cell_and_hour(calls.where(F.col("start_date").isNotNull()))


def caller_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the callers who first called in a week, how many call again in each later week."""
    calls = _raw(spark, source_dir).select("calling_nbr", "called_nbr", "start_date").dropna()
    return ops.retention(calls)


def similar_callers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of callers who call largely the same numbers, such as two lines of one subscriber."""
    return similar_sets(distinct_callees(spark, source_dir).withColumnRenamed("neighbor", "item"), SIMILAR_FROM, LEAST_CALLEES)


def mutual_reach_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of numbers that all reach each other by calls from caller to callee."""
    pairs = distinct_callees(spark, source_dir).select(F.col("id").alias("src"), F.col("neighbor").alias("dst"))
    return mutual_reach(call_numbers(spark, source_dir), pairs)


def strongest_call_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most used links that keep all connected numbers connected, without rings."""
    calls = _calls(spark, source_dir).where("calling_nbr != called_nbr")
    links = calls.groupBy(F.least("calling_nbr", "called_nbr").alias("a"), F.greatest("calling_nbr", "called_nbr").alias("b")).agg(
        F.count("*").alias("n"))
    return strongest_links(links).withColumnRenamed("n", "calls")


def _timed_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return _calls(spark, source_dir, ["calling_nbr", "called_nbr", "start_date"]).where(F.col("start_date").isNotNull())


def call_back_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the called number next called back, for every call."""
    return times.call_backs(_timed_calls(spark, source_dir))


def calling_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each caller's bursts of calls with pauses of up to half an hour."""
    return times.calling_sessions(_timed_calls(spark, source_dir))


def distinct_numbers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated callers and callees of the last 7 and 30 days of every day, from stored daily sketches."""
    calls = _raw(spark, source_dir).select("calling_nbr", "called_nbr", "start_date").dropna()
    sketches = write_table(times.number_sketches(calls), f"{run_dir(spark, 'distinct_numbers_any_period')}/days")
    return times.distinct_numbers(sketches, PERIODS)


def _durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_call_durations(spark, table_path(source_dir, "call_durations"))


def duration_weighted_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every caller's time on calls against the time its callees spend talking to each other."""
    return ops.duration_weighted_score(_calls(spark, source_dir), _durations(spark, source_dir))


def peak_calls_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most calls each switching centre carried at one moment of every day."""
    calls = _raw(spark, source_dir).where(F.col("start_date").isNotNull()).select("serv_id", "msc", "start_date").dropDuplicates(["serv_id"])
    seconds = _durations(spark, source_dir).where("seconds > 0").dropDuplicates(["serv_id"])
    return times.peak_in_progress(calls.join(seconds, "serv_id"))
