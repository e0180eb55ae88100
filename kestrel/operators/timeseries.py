"""Daily price series operators. Every operator is keyed by ``symbol`` and a DateType
``date`` with one row per symbol-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import month_start, next_day
from kestrel.operators.relational import top_k, top_k_per_group


def date_range(prices: DataFrame) -> DataFrame:
    """(symbol, first_date, last_date, days)."""
    return prices.groupBy("symbol").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                        F.count("*").alias("days"))


def total_volume(prices: DataFrame) -> DataFrame:
    """(symbol, total_volume); NULL volumes ignored."""
    return prices.groupBy("symbol").agg(F.sum("volume").alias("total_volume"))


def monthly_volume(prices: DataFrame) -> DataFrame:
    """(symbol, month, volume) with month the first day of the calendar month."""
    return prices.groupBy("symbol", month_start("date").alias("month")).agg(F.sum("volume").alias("volume"))


def peak_month(monthly: DataFrame) -> DataFrame:
    """(symbol, month, volume): the month with the most volume, ties to the earliest.

    A grouped ``max_by`` keeps only one candidate per symbol after the map-side step.
    """
    key = F.struct(F.col("volume"), (-F.unix_date("month")).alias("m"))
    best = (monthly.where(F.col("volume").isNotNull()).groupBy("symbol")
            .agg(F.max_by(F.struct("month", "volume"), key).alias("best")))
    return best.select("symbol", "best.month", "best.volume")


def close_pairs(prices: DataFrame, how: str = "inner") -> DataFrame:
    """(symbol, date, close, prev_close): each day's close against the close one calendar day
    earlier, joined ``how`` (inner, left, right or full). Both sides are keyed by
    (symbol, date), so the join spreads evenly however long a series is."""
    cur = prices.select("symbol", "date", "close")
    prev = prices.select("symbol", next_day("date").alias("date"), F.col("close").alias("prev_close"))
    return cur.join(prev, ["symbol", "date"], how).select("symbol", "date", "close", "prev_close")


def daily_return(prices: DataFrame) -> DataFrame:
    """(symbol, date, close, prev_close, return_pct) for days whose previous calendar day has
    a row; NULL return when the previous close is 0."""
    pairs = close_pairs(prices, "inner")
    pct = F.when(F.col("prev_close") != 0, (F.col("close") / F.col("prev_close") - 1) * 100)
    return pairs.withColumn("return_pct", pct)


def best_return(returns: DataFrame) -> DataFrame:
    """(symbol, date, return_pct): each symbol's largest return, ties to the earliest date."""
    key = F.struct(F.col("return_pct"), (-F.unix_date("date")).alias("d"))
    best = (returns.where(F.col("return_pct").isNotNull()).groupBy("symbol")
            .agg(F.max_by(F.struct("date", "return_pct"), key).alias("best")))
    return best.select("symbol", "best.date", "best.return_pct")


def close_on(prices: DataFrame, day: str) -> DataFrame:
    """(symbol, close) on one calendar day."""
    return prices.where(F.col("date") == F.to_date(F.lit(day))).select("symbol", "close")


def volume_score(prices: DataFrame, mu: float, sigma: float) -> DataFrame:
    """(symbol, date, volume, score) with score = 0.5 * ((volume - mu) / sigma)^2."""
    z = (F.col("volume").cast("double") - F.lit(float(mu))) / F.lit(float(sigma))
    return prices.select("symbol", "date", "volume", (F.lit(0.5) * z * z).alias("score"))


def top_score(scores: DataFrame) -> DataFrame:
    """The single highest score; ties to the earliest date, then the smallest symbol."""
    return top_k(scores.where(F.col("score").isNotNull()),
                 [F.col("score").desc(), F.col("date").asc(), F.col("symbol").asc()], 1)


def earliest_days(prices: DataFrame, n: int = 5) -> DataFrame:
    """(symbol, date, rank, close, volume): each symbol's ``n`` earliest days."""
    top = top_k_per_group(prices, ["symbol"], [F.col("date").asc()], n)
    return top.select("symbol", "date", F.col("rank").cast("int"), "close", "volume")


def return_volatility(returns: DataFrame) -> DataFrame:
    """(symbol, days, mean_return, volatility): count, mean and sample standard deviation of
    each symbol's non-NULL daily returns (volatility NULL with fewer than two)."""
    r = returns.where(F.col("return_pct").isNotNull())
    return r.groupBy("symbol").agg(F.count("*").alias("days"), F.avg("return_pct").alias("mean_return"),
                                   F.stddev_samp("return_pct").alias("volatility"))


def monthly_bars(daily: DataFrame) -> DataFrame:
    """(symbol, month, open, high, low, close, volume, days) from one row per symbol and day."""
    return daily.groupBy("symbol", month_start("date").alias("month")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("days"))


def max_drawdown(daily: DataFrame) -> DataFrame:
    """(symbol, peak_date, trough_date, drawdown_pct): the deepest fall below an earlier peak.

    Prices of 0 or less are left out. Ties go to the earliest low and its latest peak day.
    """
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    price, peak = F.col("adj_close"), F.col("peak")
    falls = (daily.where(price > 0).withColumn("peak", F.max(price).over(so_far))
             .withColumn("peak_date", F.last(F.when(price == peak, F.col("date")), ignorenulls=True).over(so_far))
             .withColumn("fall", (price / peak - 1) * 100))
    lowest = falls.groupBy("symbol").agg(F.min(F.struct("fall", "date", "peak_date")).alias("x"))
    return lowest.select("symbol", "x.peak_date", F.col("x.date").alias("trough_date"), F.col("x.fall").alias("drawdown_pct"))
