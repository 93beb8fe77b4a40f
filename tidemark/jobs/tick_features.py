"""Jobs that read the tick table and return one feature row per tick.

Every job builds the per-instrument tick series (one row per tick_id, valid fields,
``(ts, tick_id)`` order, dense ``idx``) and applies one operator.  The SQL constants
state the same results for DuckDB over a ``ticks`` view; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features, indicators, oscillators
from tidemark.operators.strategy import event_returns
from tidemark.sources import tables
from tidemark.sources.series import CLOSE_ONLY, HLC, OHLCV, tick_series


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with ts and a positive close, one per tick_id, numbered per symbol."""
    return tick_series(tables.ticks(spark, data_dir), CLOSE_ONLY, positive_close=True)


def ohlcv_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with ts and all five candle fields present, one per tick_id, numbered per symbol."""
    return tick_series(tables.ticks(spark, data_dir), OHLCV)


def returns_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.log_returns(close_series(spark, data_dir))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return of each tick's close against the previous tick of its instrument."""
    return returns_series(spark, data_dir).select("tick_id", "symbol", "log_return")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous one, two and three closes and log returns per instrument."""
    s = features.lag_features(returns_series(spark, data_dir), ["close", "log_return"])
    return s.select(
        "tick_id",
        "symbol",
        *[f"close_lag_{n}" for n in (1, 2, 3)],
        *[f"log_return_lag_{n}" for n in (1, 2, 3)],
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sample standard deviation of log returns over 12 and 48 ticks."""
    return features.rolling_volatility(returns_series(spark, data_dir)).select("tick_id", "symbol", "vol_12", "vol_48")


def volatility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum of the 12- and 48-tick rolling volatility per instrument."""
    v = features.rolling_volatility(returns_series(spark, data_dir))
    return v.groupBy("symbol").agg(
        F.avg("vol_12").alias("mean_vol_12"),
        F.max("vol_12").alias("max_vol_12"),
        F.avg("vol_48").alias("mean_vol_48"),
        F.max("vol_48").alias("max_vol_48"),
    )


def ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected exponentially weighted volatility of log returns, span 30."""
    return features.ewm_volatility(returns_series(spark, data_dir)).select("tick_id", "symbol", "ewm_vol")


def breakout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where 12-tick volatility first rises above 48-tick volatility."""
    s = features.breakout_flags(close_series(spark, data_dir))
    return s.filter("is_event").select("tick_id", "symbol", "ts")


def frac_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width fractionally differenced close, d = 0.4, weights cut at 1e-4."""
    return features.frac_diff(close_series(spark, data_dir)).select("tick_id", "symbol", "close_ffd")


def wavelet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-level db4 approximation and detail coefficients of close, placed per row."""
    s = tick_series(tables.ticks(spark, data_dir), CLOSE_ONLY)
    return features.wavelet_features(s).select("tick_id", "symbol", "close_cA", "close_cD")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised 48-tick OHLCV windows ending before each tick, as model samples."""
    return features.sequence_windows(ohlcv_series(spark, data_dir)).select("tick_id", "symbol", "window")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/5/25/50/75/95/99% quantiles of tick log returns per instrument."""
    r = event_returns(close_series(spark, data_dir), ["symbol"]).filter(F.col("r").isNotNull())
    return features.approx_quantiles(r, "r", [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def wilder_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and 14-tick Wilder ATR with a zero warm-up."""
    s = tick_series(tables.ticks(spark, data_dir), HLC)
    return indicators.wilder_atr(s, 14).select("tick_id", "symbol", "tr", "atr")


def _ind(fn, cols, reads=OHLCV):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        series = ohlcv_series(spark, data_dir).select("tick_id", "symbol", "idx", *reads)
        return fn(series).select("tick_id", "symbol", *cols)

    return job


def trend_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of close, vortex, mass index, detrended price and awesome oscillator."""
    names = ["sma_fast", "sma_slow", "ema_fast", "ema_slow", "vortex_ind_pos", "vortex_ind_neg", "vortex_ind_diff", "mass_index", "dpo", "ao"]
    return _ind(oscillators.trend_averages, names, HLC)(spark, data_dir)


def volume_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force index, ease of movement, volume-price trend and negative volume index."""
    return _ind(oscillators.volume_pressure, ["fi", "em", "sma_em", "vpt", "nvi"])(spark, data_dir)


def cycle_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Know-sure-thing, Schaff trend cycle, stochastic RSI and percentage oscillators."""
    names = ["kst", "kst_sig", "kst_diff", "stc", "stoch_rsi", "stoch_rsi_k", "stoch_rsi_d"]
    names += [f"{x}{part}" for x in ("ppo", "pvo") for part in ("", "_signal", "_hist")]
    return _ind(oscillators.cycle_oscillators, names, ["close", "volume"])(spark, data_dir)


def range_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average true range over 10 ticks, ulcer index and returns in percent."""
    return _ind(oscillators.range_and_returns, ["atr", "ui", "dr", "dlr", "cr"])(spark, data_dir)


def accumulation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulation/distribution index per tick."""
    return _ind(indicators.adi, ["adi"])(spark, data_dir)


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume per tick."""
    return _ind(indicators.obv, ["obv"])(spark, data_dir)


def chaikin_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tick Chaikin money flow."""
    return _ind(indicators.cmf, ["cmf"])(spark, data_dir)


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-tick volume-weighted average typical price."""
    return _ind(indicators.vwap, ["vwap"])(spark, data_dir)


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-tick money flow index."""
    return _ind(indicators.mfi, ["mfi"])(spark, data_dir)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tick Bollinger bands with width, position and breakout flags."""
    return _ind(indicators.bollinger, ["bbm", "bbh", "bbl", "bbw", "bbp", "bbhi", "bbli"])(spark, data_dir)


def keltner_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-tick Keltner channel with width, position and breakout flags."""
    return _ind(indicators.keltner, ["kcc", "kch", "kcl", "kcw", "kcp", "kchi", "kcli"])(spark, data_dir)


def donchian_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tick Donchian channel."""
    return _ind(indicators.donchian, ["dcl", "dch", "dcm", "dcw", "dcp"])(spark, data_dir)


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-tick stochastic oscillator and its 3-tick signal."""
    return _ind(indicators.stochastic, ["stoch", "stoch_signal"])(spark, data_dir)


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-tick Williams %R."""
    return _ind(indicators.williams_r, ["wr"])(spark, data_dir)


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-tick rate of change of close."""
    return _ind(indicators.rate_of_change, ["roc"])(spark, data_dir)


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tick commodity channel index."""
    return _ind(indicators.cci, ["cci"])(spark, data_dir)


def aroon(spark: SparkSession, data_dir: str) -> DataFrame:
    """25-tick Aroon up, down and indicator."""
    return _ind(indicators.aroon, ["aroon_up", "aroon_down", "aroon_ind"])(spark, data_dir)


def ichimoku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ichimoku lines and their 26-tick displaced spans."""
    return _ind(indicators.ichimoku, ["conv", "base", "span_a", "span_b", "visual_a", "visual_b"])(spark, data_dir)


def ultimate_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate oscillator over 7, 14 and 28 ticks."""
    return _ind(indicators.ultimate, ["uo"])(spark, data_dir)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-tick Wilder RSI."""
    return _ind(oscillators.rsi, ["rsi"])(spark, data_dir)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD 12/26/9."""
    return _ind(indicators.macd, ["macd", "macd_signal", "macd_diff"])(spark, data_dir)


def average_directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-tick ADX with +DI and -DI."""
    return _ind(oscillators.adx, ["adx", "adx_pos", "adx_neg"], HLC)(spark, data_dir)


def trix(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-tick TRIX."""
    return _ind(indicators.trix, ["trix"])(spark, data_dir)


def true_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """True strength index, spans 25 and 13."""
    return _ind(oscillators.tsi, ["tsi"])(spark, data_dir)


def kama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaufman adaptive moving average 10/2/30."""
    return _ind(indicators.kama, ["kama"])(spark, data_dir)


# DuckDB statements of the same results over a ``ticks`` view.  ``_series`` builds the
# shared tick series; each query appends its own projection.

SERIES_SQL = """
WITH t AS (SELECT DISTINCT tick_id, symbol, ts, close FROM ticks
           WHERE ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i FROM t),
r AS (SELECT *, ln(close) - ln(lag(close) OVER (PARTITION BY symbol ORDER BY i)) AS log_return FROM s)
"""

OHLCV_SERIES_SQL = """
WITH t AS (SELECT DISTINCT tick_id, symbol, ts, open, high, low, close, volume FROM ticks
           WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
             AND close IS NOT NULL AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high)
             AND NOT isnan(low) AND NOT isnan(close) AND NOT isnan(volume)),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i FROM t)
"""

LOG_RETURNS_SQL = SERIES_SQL + "SELECT tick_id, symbol, log_return FROM r"

LAG_FEATURES_SQL = SERIES_SQL + """
SELECT tick_id, symbol,
  lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2, lag(close, 3) OVER w AS close_lag_3,
  lag(log_return, 1) OVER w AS log_return_lag_1, lag(log_return, 2) OVER w AS log_return_lag_2,
  lag(log_return, 3) OVER w AS log_return_lag_3
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY i)
"""

_VOL_SQL = SERIES_SQL + """,
v AS (SELECT *,
  CASE WHEN count(log_return) OVER w12 = 12 THEN stddev_samp(log_return) OVER w12 END AS vol_12,
  CASE WHEN count(log_return) OVER w48 = 48 THEN stddev_samp(log_return) OVER w48 END AS vol_48
  FROM r WINDOW w12 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
                w48 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 47 PRECEDING AND CURRENT ROW))
"""

ROLLING_VOLATILITY_SQL = _VOL_SQL + "SELECT tick_id, symbol, vol_12, vol_48 FROM v"

VOLATILITY_SUMMARY_SQL = _VOL_SQL + """
SELECT symbol, avg(vol_12) AS mean_vol_12, max(vol_12) AS max_vol_12,
       avg(vol_48) AS mean_vol_48, max(vol_48) AS max_vol_48
FROM v GROUP BY symbol
"""

BREAKOUT_EVENTS_SQL = _VOL_SQL + """,
u AS (SELECT *, coalesce(vol_12 > vol_48, false) AS up FROM v),
e AS (SELECT *, coalesce(lag(up) OVER (PARTITION BY symbol ORDER BY i), false) AS prev_up FROM u)
SELECT tick_id, symbol, ts FROM e WHERE up AND NOT prev_up
"""

ACCUMULATION_DISTRIBUTION_SQL = OHLCV_SERIES_SQL + """
SELECT tick_id, symbol,
  sum(CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) END * volume)
    OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adi
FROM s
"""

ON_BALANCE_VOLUME_SQL = OHLCV_SERIES_SQL + """,
c AS (SELECT *, CASE WHEN close < lag(close) OVER (PARTITION BY symbol ORDER BY i) THEN -volume ELSE volume END AS x FROM s)
SELECT tick_id, symbol,
  sum(x) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
FROM c
"""

ROLLING_VWAP_SQL = OHLCV_SERIES_SQL + """,
v AS (SELECT *, sum((high + low + close) / 3 * volume) OVER w AS pv, sum(volume) OVER w AS vv FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN vv <> 0 THEN pv / vv END AS raw FROM v)
SELECT tick_id, symbol,
  coalesce(last_value(raw IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS vwap
FROM d
"""

WILLIAMS_R_SQL = OHLCV_SERIES_SQL + """,
v AS (SELECT *, max(high) OVER w AS hh, min(low) OVER w AS ll FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN hh <> ll THEN -100 * (hh - close) / (hh - ll) END AS raw FROM v)
SELECT tick_id, symbol,
  coalesce(last_value(raw IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -50.0) AS wr
FROM d
"""

RATE_OF_CHANGE_SQL = OHLCV_SERIES_SQL + """
SELECT tick_id, symbol,
  CASE WHEN i >= 12 THEN 100 * (close / lag(close, 12) OVER (PARTITION BY symbol ORDER BY i) - 1) ELSE 0.0 END AS roc
FROM s
"""

DONCHIAN_CHANNEL_SQL = OHLCV_SERIES_SQL + """,
v AS (SELECT *, min(low) OVER w AS dcl, max(high) OVER w AS dch, avg(close) OVER w AS mc FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN dch <> dcl THEN (close - dcl) / (dch - dcl) END AS raw FROM v)
SELECT tick_id, symbol, dcl, dch, (dch + dcl) / 2 AS dcm, 100 * (dch - dcl) / mc AS dcw,
  coalesce(last_value(raw IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS dcp
FROM d
"""

ICHIMOKU_SQL = OHLCV_SERIES_SQL + """,
v AS (SELECT *,
  (max(high) OVER w9 + min(low) OVER w9) / 2 AS conv,
  (max(high) OVER w26 + min(low) OVER w26) / 2 AS base,
  (max(high) OVER w52 + min(low) OVER w52) / 2 AS span_b
  FROM s WINDOW w9 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
                w26 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
                w52 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)),
a AS (SELECT *, (conv + base) / 2 AS span_a FROM v)
SELECT tick_id, symbol, conv, base, span_a, span_b,
  coalesce(lag(span_a, 26) OVER (PARTITION BY symbol ORDER BY i), 0.0) AS visual_a,
  coalesce(lag(span_b, 26) OVER (PARTITION BY symbol ORDER BY i), 0.0) AS visual_b
FROM a
"""



def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parabolic stop-and-reverse (step 0.02, cap 0.2) per tick: up and down stops and
    the ticks where an up or down trend starts."""
    s = indicators.parabolic_sar(ohlcv_series(spark, data_dir))
    return s.select(
        "tick_id",
        "symbol",
        "psar_up",
        "psar_down",
        (F.col("psar_up_start") == 1.0).alias("up_trend_start"),
        (F.col("psar_down_start") == 1.0).alias("down_trend_start"),
    )

_FILL = "OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

BOLLINGER_BANDS_SQL = OHLCV_SERIES_SQL + """,
b AS (SELECT *, avg(close) OVER w AS bbm, stddev_pop(close) OVER w AS sd FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
c AS (SELECT *, bbm + 2 * sd AS bbh, bbm - 2 * sd AS bbl FROM b),
d AS (SELECT *, CASE WHEN bbh <> bbl THEN (close - bbl) / (bbh - bbl) END AS raw FROM c)
SELECT tick_id, symbol, bbm, bbh, bbl, CASE WHEN bbm <> 0 THEN 100 * (bbh - bbl) / bbm END AS bbw,
  coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 0.0) AS bbp,
  CASE WHEN close > bbh THEN 1.0 ELSE 0.0 END AS bbhi, CASE WHEN close < bbl THEN 1.0 ELSE 0.0 END AS bbli
FROM d
"""

KELTNER_CHANNEL_SQL = OHLCV_SERIES_SQL + """,
k AS (SELECT *, avg((high + low + close) / 3) OVER w AS kcc, avg((4 * high - 2 * low + close) / 3) OVER w AS kch,
        avg((-2 * high + 4 * low + close) / 3) OVER w AS kcl FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN kch <> kcl THEN (close - kcl) / (kch - kcl) END AS raw FROM k)
SELECT tick_id, symbol, kcc, kch, kcl, CASE WHEN kcc <> 0 THEN 100 * (kch - kcl) / kcc END AS kcw,
  coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 0.0) AS kcp,
  CASE WHEN close > kch THEN 1.0 ELSE 0.0 END AS kchi, CASE WHEN close < kcl THEN 1.0 ELSE 0.0 END AS kcli
FROM d
"""

CHAIKIN_MONEY_FLOW_SQL = OHLCV_SERIES_SQL + """,
c AS (SELECT *, sum(CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) END * volume) OVER w AS mv,
        sum(volume) OVER w AS v FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN v <> 0 THEN mv / v END AS raw FROM c)
SELECT tick_id, symbol, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 0.0) AS cmf FROM d
"""

MONEY_FLOW_INDEX_SQL = OHLCV_SERIES_SQL + """,
tpx AS (SELECT *, (high + low + close) / 3 AS tp, lag((high + low + close) / 3) OVER (PARTITION BY symbol ORDER BY i) AS ptp FROM s),
f AS (SELECT *, sum(CASE WHEN tp > ptp THEN tp * volume ELSE 0.0 END) OVER w AS p,
        sum(CASE WHEN tp < ptp THEN tp * volume ELSE 0.0 END) OVER w AS n FROM tpx
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN n = 0 AND p > 0 THEN 100.0 WHEN n <> 0 AND 1 + p / n <> 0 THEN 100 - 100 / (1 + p / n) END AS raw FROM f)
SELECT tick_id, symbol, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 50.0) AS mfi FROM d
"""

STOCHASTIC_OSCILLATOR_SQL = OHLCV_SERIES_SQL + """,
h AS (SELECT *, max(high) OVER w AS hh, min(low) OVER w AS ll FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, CASE WHEN hh <> ll THEN 100 * (close - ll) / (hh - ll) END AS raw FROM h),
f AS (SELECT *, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 50.0) AS stoch FROM d)
SELECT tick_id, symbol, stoch,
  avg(stoch) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS stoch_signal
FROM f
"""

ULTIMATE_OSCILLATOR_SQL = OHLCV_SERIES_SQL + """,
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY i) AS pc FROM s),
b AS (SELECT *, close - least(low, coalesce(pc, low)) AS bp,
        greatest(high, coalesce(pc, high)) - least(low, coalesce(pc, low)) AS tr FROM p),
r AS (SELECT *,
  sum(bp) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS b7,
  sum(tr) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS t7,
  sum(bp) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS b14,
  sum(tr) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS t14,
  sum(bp) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS b28,
  sum(tr) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS t28 FROM b),
d AS (SELECT *, CASE WHEN t7 <> 0 AND t14 <> 0 AND t28 <> 0
        THEN 100 * (4 * b7 / t7 + 2 * b14 / t14 + b28 / t28) / 7 END AS raw FROM r)
SELECT tick_id, symbol, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 50.0) AS uo FROM d
"""

# Weights of the fractional difference, oldest first, from the same rule as the job.
_FFD_WEIGHTS = "[" + ", ".join(repr(w) for w in reversed(features.frac_diff_weights())) + "]"

FRAC_DIFF_SQL = """
WITH t AS (SELECT DISTINCT tick_id, symbol, ts, close FROM ticks
           WHERE ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i FROM t),
h AS (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 281 PRECEDING AND CURRENT ROW) AS xs FROM s)
SELECT tick_id, symbol,
  CASE WHEN i >= 281 THEN list_sum(list_transform(list_zip(xs, """ + _FFD_WEIGHTS + """::DOUBLE[]), lambda z: z[1] * z[2]))
       ELSE 0.0 END AS close_ffd
FROM h
"""

AROON_SQL = OHLCV_SERIES_SQL + """,
h AS (SELECT *, list(high) OVER w AS hs, list(low) OVER w AS ls FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)),
a AS (SELECT *, 4.0 * (25 - (len(hs) - list_position(hs, list_max(hs)))) AS aroon_up,
        4.0 * (25 - (len(ls) - list_position(ls, list_min(ls)))) AS aroon_down FROM h)
SELECT tick_id, symbol, aroon_up, aroon_down, aroon_up - aroon_down AS aroon_ind FROM a
"""

COMMODITY_CHANNEL_INDEX_SQL = OHLCV_SERIES_SQL + """,
p AS (SELECT *, (high + low + close) / 3 AS tp FROM s),
h AS (SELECT *, list(tp) OVER w AS tps, avg(tp) OVER w AS m FROM p
      WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, list_avg(list_transform(tps, lambda x: abs(x - m))) AS mad FROM h),
r AS (SELECT *, CASE WHEN mad <> 0 THEN (tp - m) / (0.015 * mad) END AS raw FROM d)
SELECT tick_id, symbol, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 0.0) AS cci FROM r
"""

WILDER_ATR_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT tick_id, symbol, ts, high, low, close FROM ticks
           WHERE ts IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
             AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i,
        coalesce(greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
                 + 0 * lag(close) OVER w, 0.0) AS tr
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)),
r(symbol, i, atr) AS (
  SELECT symbol, 13, sum(tr) / 14 FROM s WHERE i <= 13 GROUP BY symbol HAVING count(*) = 14
  UNION ALL
  SELECT s.symbol, s.i, (r.atr * 13 + s.tr) / 14 FROM r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1)
SELECT s.tick_id, s.symbol, s.tr, CASE WHEN s.i < 13 THEN 0.0 ELSE r.atr END AS atr
FROM s LEFT JOIN r ON r.symbol = s.symbol AND r.i = s.i
"""

RSI_SQL = "WITH RECURSIVE " + OHLCV_SERIES_SQL.strip()[len("WITH "):] + """,
g AS (SELECT *, greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY i)),
r(symbol, i, ag, al) AS (
  SELECT symbol, i, gain, loss FROM g WHERE i = 1
  UNION ALL
  SELECT g.symbol, g.i, g.gain / 14 + (1 - 1 / 14) * r.ag, g.loss / 14 + (1 - 1 / 14) * r.al
  FROM r JOIN g ON g.symbol = r.symbol AND g.i = r.i + 1),
v AS (SELECT g.tick_id, g.symbol, g.i,
        CASE WHEN r.al = 0 AND r.ag > 0 THEN 100.0 WHEN r.al > 0 THEN 100 - 100 / (1 + r.ag / r.al) END AS raw
      FROM g LEFT JOIN r ON r.symbol = g.symbol AND r.i = g.i)
SELECT tick_id, symbol, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 50.0) AS rsi FROM v
"""

MACD_SQL = "WITH RECURSIVE " + OHLCV_SERIES_SQL.strip()[len("WITH "):] + """,
r(symbol, i, e12, e26, sig) AS (
  SELECT symbol, i, close::DOUBLE, close::DOUBLE, 0.0::DOUBLE FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, 2.0 / 13 * s.close + (1 - 2.0 / 13) * r.e12, 2.0 / 27 * s.close + (1 - 2.0 / 27) * r.e26,
         2.0 / 10 * ((2.0 / 13 * s.close + (1 - 2.0 / 13) * r.e12) - (2.0 / 27 * s.close + (1 - 2.0 / 27) * r.e26))
           + (1 - 2.0 / 10) * r.sig
  FROM r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1)
SELECT s.tick_id, s.symbol, r.e12 - r.e26 AS macd, r.sig AS macd_signal, (r.e12 - r.e26) - r.sig AS macd_diff
FROM s JOIN r ON r.symbol = s.symbol AND r.i = s.i
"""

KAMA_SQL = "WITH RECURSIVE " + OHLCV_SERIES_SQL.strip()[len("WITH "):] + """,
d AS (SELECT *, abs(close - lag(close) OVER (PARTITION BY symbol ORDER BY i)) AS dc,
        lag(close, 10) OVER (PARTITION BY symbol ORDER BY i) AS c10 FROM s),
e AS (SELECT *, sum(dc) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS vol FROM d),
f AS (SELECT *, pow(CASE WHEN vol <> 0 THEN abs(close - c10) / vol ELSE 0.0 END * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2)
        AS sc FROM e),
r(symbol, i, k) AS (
  SELECT symbol, i, close::DOUBLE FROM f WHERE i = 9
  UNION ALL
  SELECT f.symbol, f.i, r.k + f.sc * (f.close - r.k) FROM r JOIN f ON f.symbol = r.symbol AND f.i = r.i + 1)
SELECT f.tick_id, f.symbol, CASE WHEN f.i < 10 THEN f.close ELSE r.k END AS kama
FROM f LEFT JOIN r ON r.symbol = f.symbol AND r.i = f.i
"""

TRIX_SQL = "WITH RECURSIVE " + OHLCV_SERIES_SQL.strip()[len("WITH "):] + """,
r(symbol, i, e1, e2, e3) AS (
  SELECT symbol, i, close::DOUBLE, close::DOUBLE, close::DOUBLE FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, a.e1, 2.0 / 16 * a.e1 + (1 - 2.0 / 16) * r.e2,
         2.0 / 16 * (2.0 / 16 * a.e1 + (1 - 2.0 / 16) * r.e2) + (1 - 2.0 / 16) * r.e3
  FROM r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1,
  LATERAL (SELECT 2.0 / 16 * s.close + (1 - 2.0 / 16) * r.e1 AS e1) a)
SELECT s.tick_id, s.symbol,
  CASE WHEN s.i = 0 THEN 0.0 ELSE 100 * (r.e3 / lag(r.e3) OVER (PARTITION BY s.symbol ORDER BY s.i) - 1) END AS trix
FROM s JOIN r ON r.symbol = s.symbol AND r.i = s.i
"""

TRUE_STRENGTH_INDEX_SQL = "WITH RECURSIVE " + OHLCV_SERIES_SQL.strip()[len("WITH "):] + """,
m AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY i) AS mo FROM s),
r(symbol, i, e1, e2, a1, a2) AS (
  SELECT symbol, i, mo::DOUBLE, mo::DOUBLE, abs(mo)::DOUBLE, abs(mo)::DOUBLE FROM m WHERE i = 1
  UNION ALL
  SELECT m.symbol, m.i, x.e1, 2.0 / 14 * x.e1 + (1 - 2.0 / 14) * r.e2, x.a1, 2.0 / 14 * x.a1 + (1 - 2.0 / 14) * r.a2
  FROM r JOIN m ON m.symbol = r.symbol AND m.i = r.i + 1,
  LATERAL (SELECT 2.0 / 26 * m.mo + (1 - 2.0 / 26) * r.e1 AS e1, 2.0 / 26 * abs(m.mo) + (1 - 2.0 / 26) * r.a1 AS a1) x),
v AS (SELECT m.tick_id, m.symbol, m.i, CASE WHEN r.a2 <> 0 THEN 100 * r.e2 / r.a2 END AS raw
      FROM m LEFT JOIN r ON r.symbol = m.symbol AND r.i = m.i)
SELECT tick_id, symbol, coalesce(last_value(raw IGNORE NULLS) """ + _FILL + """, 0.0) AS tsi FROM v
"""

# Exponentially weighted volatility as exact sums over all earlier rows of the symbol.
_EWM_SQL = SERIES_SQL + """,
q AS (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY i)) AS rr FROM r),
p AS (SELECT a.tick_id, a.symbol, a.i,
        sum(pow(29.0 / 31, a.i - b.i)) AS su, sum(pow(29.0 / 31, 2 * (a.i - b.i))) AS suu,
        sum(pow(29.0 / 31, a.i - b.i) * b.{col}) AS sx, sum(pow(29.0 / 31, a.i - b.i) * b.{col} * b.{col}) AS sxx,
        count(b.{col}) AS cnt
      FROM q a LEFT JOIN q b ON b.symbol = a.symbol AND b.i <= a.i AND b.{col} IS NOT NULL
      GROUP BY a.tick_id, a.symbol, a.i),
ew AS (SELECT *, CASE WHEN cnt >= 2 THEN sqrt(greatest((sxx / su - (sx / su) * (sx / su)) * su * su / (su * su - suu), 0))
         END AS ewm_vol FROM p)
"""

EWM_VOLATILITY_SQL = _EWM_SQL.replace("{col}", "log_return") + "SELECT tick_id, symbol, ewm_vol FROM ew"

TRIPLE_BARRIER_LABELS_SQL = _EWM_SQL.replace("{col}", "rr") + """,
v AS (SELECT q.*, ew.ewm_vol AS vol,
        CASE WHEN count(log_return) OVER w12 = 12 THEN stddev_samp(log_return) OVER w12 END AS v12,
        CASE WHEN count(log_return) OVER w48 = 48 THEN stddev_samp(log_return) OVER w48 END AS v48,
        list(close) OVER fw AS pc, list(ts) OVER fw AS pt, list(tick_id) OVER fw AS pid
      FROM q JOIN ew USING (tick_id, symbol)
      WINDOW w12 AS (PARTITION BY q.symbol ORDER BY q.i ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
             w48 AS (PARTITION BY q.symbol ORDER BY q.i ROWS BETWEEN 47 PRECEDING AND CURRENT ROW),
             fw AS (PARTITION BY q.symbol ORDER BY q.i ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)),
u AS (SELECT *, coalesce(v12 > v48, false) AS up FROM v),
e AS (SELECT *, up AND NOT coalesce(lag(up) OVER (PARTITION BY symbol ORDER BY i), false) AS is_event FROM u),
h AS (SELECT *, close * (1 + 2 * vol) AS hi, close * (1 - 2 * vol) AS lo FROM e
      WHERE is_event AND vol IS NOT NULL AND vol <> 0),
k AS (SELECT *, list_position(list_transform(pc, lambda x: x >= hi OR x <= lo), true) AS hit FROM h)
SELECT tick_id, symbol, ts AS t0,
  CASE WHEN hit > 0 THEN pt[hit] WHEN len(pt) > 0 THEN pt[len(pt)] ELSE ts END AS t1,
  CASE WHEN hit > 0 THEN pid[hit] WHEN len(pid) > 0 THEN pid[len(pid)] ELSE tick_id END AS end_tick_id,
  vol AS target_vol,
  CAST(CASE WHEN hit > 0 AND pc[hit] >= hi THEN 1 WHEN hit > 0 THEN -1 ELSE 0 END AS INTEGER) AS label
FROM k
"""

ATR_TRIPLE_BARRIER_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT tick_id, symbol, ts, high, low, close FROM ticks
           WHERE ts IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
             AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i,
        coalesce(greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
                 + 0 * lag(close) OVER w, 0.0) AS tr
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)),
r(symbol, i, atr) AS (
  SELECT symbol, 23, sum(tr) / 24 FROM s WHERE i <= 23 GROUP BY symbol HAVING count(*) = 24
  UNION ALL
  SELECT s.symbol, s.i, (r.atr * 23 + s.tr) / 24 FROM r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1),
a AS (SELECT s.*, CASE WHEN s.i < 23 THEN 0.0 ELSE r.atr END AS atr FROM s LEFT JOIN r ON r.symbol = s.symbol AND r.i = s.i),
p AS (SELECT *, close + 2.5 * atr AS pt_level, close - 1.5 * atr AS sl_level,
        list(close) OVER fw AS pc, list(ts) OVER fw AS pt
      FROM a WINDOW fw AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)),
k AS (SELECT *, list_position(list_transform(pc, lambda x: x >= pt_level OR x <= sl_level), true) AS hit FROM p)
SELECT tick_id, symbol, pt_level, sl_level,
  CAST(CASE WHEN hit > 0 AND pc[hit] >= pt_level THEN 1 WHEN hit > 0 THEN -1 ELSE 0 END AS INTEGER) AS label,
  CASE WHEN hit > 0 THEN pt[hit] WHEN len(pt) > 0 THEN pt[len(pt)] ELSE ts END AS vb_ts
FROM k
"""

_TICK_SET = """WITH t AS (SELECT DISTINCT tick_id, symbol, ts, close FROM ticks
           WHERE ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0),"""
_KEPT_SET = """WITH arrivals AS (SELECT *, max(ts) OVER (ORDER BY recv_ts, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS prior FROM ticks WHERE ts IS NOT NULL),
t AS (SELECT DISTINCT tick_id, symbol, ts, close FROM arrivals
      WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND (prior IS NULL OR ts >= prior - INTERVAL 10 MINUTE)),"""

# Streamed labels: the labels over the kept ticks of the feed, for events whose outcome
# is known by its end (a barrier touched, or 12 later rows).
STREAM_BARRIER_LABELS_SQL = (
    TRIPLE_BARRIER_LABELS_SQL.replace(_TICK_SET, _KEPT_SET, 1).rstrip() + "\nWHERE hit > 0 OR len(pc) >= 12\n"
)
assert _TICK_SET in TRIPLE_BARRIER_LABELS_SQL

SEQUENCE_WINDOWS_SQL = OHLCV_SERIES_SQL + """,
w AS (SELECT *, list([open, high, low, close, volume]) OVER
        (PARTITION BY symbol ORDER BY i ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) AS rows48 FROM s)
SELECT tick_id, symbol,
  list_transform(rows48, lambda r: list_transform(list_zip(r, rows48[1]),
    lambda z: CAST(CASE WHEN isfinite(z[1] / (z[2] + 1e-8) - 1) THEN z[1] / (z[2] + 1e-8) - 1 ELSE 0 END AS FLOAT)))
    AS window
FROM w WHERE i >= 48
"""

# The db4 taps as a table (j, low-pass, high-pass), from the same coefficients as the job.
_TAPS = ", ".join(f"({j}, {lo!r}, {hi!r})" for j, (lo, hi) in enumerate(zip(features.DB4_LO, features.DB4_HI)))

WAVELET_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT tick_id, symbol, ts, close FROM ticks
           WHERE ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i,
        count(*) OVER (PARTITION BY symbol) AS n FROM t),
ks AS (SELECT DISTINCT symbol, n, unnest(range(0, (n + 7) // 2)) AS k FROM s WHERE n >= 8),
taps(j, lo, hi) AS (VALUES {_TAPS}),
pos AS (SELECT ks.symbol, ks.k, taps.lo, taps.hi,
          CASE WHEN 2 * k + 1 - j < 0 THEN -(2 * k + 1 - j) - 1
               WHEN 2 * k + 1 - j >= n THEN 2 * n - 1 - (2 * k + 1 - j) ELSE 2 * k + 1 - j END AS m
        FROM ks CROSS JOIN taps),
c AS (SELECT pos.symbol, pos.k, sum(pos.lo * s.close) AS ca, sum(pos.hi * s.close) AS cd
      FROM pos JOIN s ON s.symbol = pos.symbol AND s.i = pos.m GROUP BY pos.symbol, pos.k)
SELECT s.tick_id, s.symbol, c.ca AS close_cA, c.cd AS close_cD
FROM s LEFT JOIN c ON c.symbol = s.symbol AND c.k = least(s.i, (s.n + 7) // 2 - 1) AND s.n >= 8
"""
