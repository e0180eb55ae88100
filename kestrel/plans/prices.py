"""Daily price jobs over ``prices.parquet`` (and ``model_params.parquet`` for scoring)."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import yyyy_mm
from kestrel.operators import timeseries as ts
from kestrel.operators.correlation import correlations
from kestrel.operators.relational import approx_quantiles, observe_metrics
from kestrel.session import run_dir, table_path, write_table
from kestrel.sources.prices import daily_prices, read_prices, split_prices
from kestrel.sources.sinks import KeyedParquetStore, hand_to_writer, receipt_summary, write_delimited

LOOKUP_DAY = "2016-03-15"
EARLIEST_DAYS = 5
COMMON_DAYS = 30
RETURN_QUANTILES = [0.05, 0.5, 0.95]


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_prices(spark, table_path(source_dir, "prices"))


def _daily(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    return daily_prices(_raw(spark, source_dir), columns)


def model_params(spark: SparkSession, source_dir: str) -> tuple[float, float]:
    """(mu, sigma) from the fixed two-row parameter table."""
    rows = dict(spark.read.parquet(table_path(source_dir, "model_params"))
                .where(F.col("param").isin("volume_mu", "volume_sigma")).select("param", "value").collect())
    return float(rows["volume_mu"]), float(rows["volume_sigma"])


def load_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed price table plus a quarantine of rows whose date does not parse."""
    typed, quarantine = split_prices(_raw(spark, source_dir))
    out = run_dir(spark, "load_prices")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(typed, f"{out}/prices")


def price_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last day and number of days per instrument."""
    return ts.date_range(_daily(spark, source_dir, []))


def total_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total volume per instrument."""
    return ts.total_volume(_daily(spark, source_dir, ["volume"]))


def monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume per instrument and month."""
    return ts.monthly_volume(_daily(spark, source_dir, ["volume"]))


def peak_volume_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each instrument's busiest month."""
    return ts.peak_month(ts.monthly_volume(_daily(spark, source_dir, ["volume"])))


def monthly_volume_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly volume as 'symbol,yyyy-MM,volume' lines in exactly two files; returns the rows."""
    monthly = ts.monthly_volume(_daily(spark, source_dir, ["volume"]))
    out = run_dir(spark, "monthly_volume_export")
    rows = write_table(monthly.select("symbol", yyyy_mm("month").alias("month"), "volume"), f"{out}/table")
    write_delimited(rows, f"{out}/text", files=2)
    return rows


def daily_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return against the previous calendar day's close."""
    return ts.daily_return(_daily(spark, source_dir, ["close"]))


def best_return_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole returns job: write the daily return table, return each instrument's best day."""
    returns = write_table(ts.daily_return(_daily(spark, source_dir, ["close"])),
                          f"{run_dir(spark, 'best_return_day')}/daily_return")
    return ts.best_return(returns)


def close_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every instrument's close on 2016-03-15."""
    return ts.close_on(_daily(spark, source_dir, ["close"]), LOOKUP_DAY)


def close_prev_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's close with the previous calendar day's close or NULL."""
    return ts.close_pairs(_daily(spark, source_dir, ["close"]), "left")


def close_prev_right(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each previous-day close keyed by the next calendar day, with that day's close or NULL."""
    return ts.close_pairs(_daily(spark, source_dir, ["close"]), "right")


def close_prev_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer pairing of closes with previous calendar day closes."""
    return ts.close_pairs(_daily(spark, source_dir, ["close"]), "full")


def volume_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Squared standardised volume distance with the stored parameters."""
    mu, sigma = model_params(spark, source_dir)
    return ts.volume_score(_daily(spark, source_dir, ["volume"]), mu, sigma)


def top_volume_outlier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single highest-scoring trading day."""
    mu, sigma = model_params(spark, source_dir)
    return ts.top_score(ts.volume_score(_daily(spark, source_dir, ["volume"]), mu, sigma))


def default_volume_score(volume: pd.Series, mu: float, sigma: float) -> pd.Series:
    """0.5 * ((volume - mu) / sigma)^2, NULL for NULL volume."""
    z = (volume.astype("float64") - mu) / sigma
    return 0.5 * z * z


def score_volumes(prices: DataFrame, fn: Callable[[pd.Series, float, float], pd.Series],
                  mu: float, sigma: float) -> DataFrame:
    """Apply a user's vectorised scoring function to ``volume`` through Arrow batches."""

    @F.pandas_udf("double")
    def score(volume: pd.Series) -> pd.Series:
        return fn(volume, mu, sigma)

    return prices.select("symbol", "date", "volume", score("volume").alias("score"))


def volume_outlier_scoring(spark: SparkSession, source_dir: str,
                           fn: Callable[[pd.Series, float, float], pd.Series] = default_volume_score,
                           make_writer: Callable[[], object] | None = None) -> DataFrame:
    """Whole scoring job: score every day with ``fn``, hand each row to an external writer
    (by default a key-idempotent Parquet store in the run folder), and write the side
    metrics: rows scored and the longest single write."""
    mu, sigma = model_params(spark, source_dir)
    out = run_dir(spark, "volume_outlier_scoring")
    scored, seen = observe_metrics(score_volumes(_daily(spark, source_dir, ["volume"]), fn, mu, sigma),
                                   "scored", rows_scored=F.count(F.lit(1)))
    rows = write_table(scored, f"{out}/scores")
    store_root = f"{out}/store"
    writer = make_writer or (lambda: KeyedParquetStore(store_root, ["symbol", "date"]))
    receipts = receipt_summary(hand_to_writer(rows, writer, ["symbol", "date"]))
    metrics = receipts.select(F.lit(seen.get["rows_scored"]).cast("bigint").alias("rows_scored"),
                              "rows_written", "max_write_seconds")
    write_table(metrics, f"{out}/metrics")
    return rows


def earliest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each instrument's five earliest days."""
    return ts.earliest_days(_daily(spark, source_dir, ["close", "volume"]), EARLIEST_DAYS)


def approx_return_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of returns per instrument."""
    returns = ts.daily_return(_daily(spark, source_dir, ["close"])).where(F.col("return_pct").isNotNull())
    return approx_quantiles(returns, "return_pct", RETURN_QUANTILES, keys=["symbol"])


def return_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each instrument's daily returns."""
    return ts.return_volatility(ts.daily_return(_daily(spark, source_dir, ["close"])))


def monthly_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, high, low, close and volume of every instrument and month."""
    return ts.monthly_bars(_daily(spark, source_dir, ["open", "high", "low", "close", "volume"]))


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every instrument's deepest fall from an earlier peak."""
    return ts.max_drawdown(_daily(spark, source_dir, ["adj_close"]))


def return_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How closely every two instruments move together, by their daily returns."""
    returns = ts.daily_return(_daily(spark, source_dir, ["close"])).where("abs(return_pct) < double('infinity')")
    return correlations(returns.select(F.col("symbol").alias("name"), F.col("date").alias("day"), F.col("return_pct").alias("value")), COMMON_DAYS)
