"""Jobs that build dollar bars and barrier labels from the tick table, and the grids
that trade those labels or model probabilities.

Bars and clean ticks are written to the session's output folder
(``tidemark.output.dir``, else next to the checkpoints), partitioned by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as B
from tidemark.operators import indicators
from tidemark.operators import labels as LB
from tidemark.operators import trades as TR
from tidemark.operators.strategy import class_distribution, event_returns
from tidemark.operators.validation import distinct_scores
from tidemark.plans.series import ffill, index_series
from tidemark.session import output_dir, spread_by
from tidemark.sources import tables
from tidemark.sources.series import CLOSE_ONLY, HLC, tick_series
from tidemark.sources.versions import publish

BAR_COLUMNS = [
    "symbol", "bar_idx", "ts", "end_ts", "open", "high", "low", "close", "volume", "dollar_volume", "is_partial",
]


def bar_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's dollar-bar threshold and the rule that set it."""
    v = B.valid_ticks(tables.ticks(spark, data_dir))
    return B.bar_threshold(v, tables.instruments(spark, data_dir))


def dollar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    v = B.valid_ticks(tables.ticks(spark, data_dir))
    thr = B.bar_threshold(v, tables.instruments(spark, data_dir))
    return B.dollar_bars(v, thr).select(*BAR_COLUMNS)


def build_dollar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar bars per instrument with its threshold, written partitioned by symbol and
    read back."""
    path = output_dir(spark, "dollar_bars", data_dir)
    bars = spread_by(dollar_bars(spark, data_dir), "symbol", "bar_idx")
    bars.write.mode("overwrite").partitionBy("symbol").parquet(path)
    back = spark.read.schema(bars.schema).parquet(path)
    return back.select(*BAR_COLUMNS)


# Ticks that arrive later than this after their time are missing in the live bars.
LATENESS = "60 seconds"


def restate_dollar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bars late ticks withdraw from the live bar table, and which replace them.  The live
    table is built from the ticks that were in time, and is then replaced by the bars of all."""
    ticks = B.valid_ticks(tables.ticks(spark, data_dir)).checkpoint()
    thresholds = B.bar_threshold(ticks, tables.instruments(spark, data_dir)).checkpoint()
    in_time = ticks.where(F.col("recv_ts") <= F.col("ts") + F.expr(f"interval {LATENESS}"))
    path = output_dir(spark, "live_dollar_bars", data_dir)
    versions = []
    for known in (in_time, ticks):
        bars, _ = B.build_bars(known, thresholds, with_ticks=True)
        bars = bars.where(~F.col("is_partial") | (F.col("dollar_volume") > 0))
        versions.append(publish(spread_by(bars, "symbol", "bar_idx"), path, "symbol"))
    return B.restated(*versions).select("symbol", "change", *BAR_COLUMNS[1:])


def time_candles(ticks: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Candles of valid ticks per instrument and interval; intervals without ticks have none."""
    order = F.struct("ts", "tick_id")
    candles = ticks.groupBy("symbol", F.window("ts", length).alias("span")).agg(
        F.min_by("close", order).alias("open"),
        F.max("close").alias("high"),
        F.min("close").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
    )
    candles = index_series(candles.withColumn("ts", F.col("span.start")), "symbol", ["ts"], idx="bar_idx")
    return candles.select("symbol", "bar_idx", "ts", "open", "high", "low", "close", "volume")


def build_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute candles of every instrument's ticks, written partitioned by symbol and read
    back."""
    candles = time_candles(B.valid_ticks(tables.ticks(spark, data_dir)))
    return publish(spread_by(candles, "symbol", "bar_idx"), output_dir(spark, "time_candles", data_dir), "symbol")


def bar_series(bars: DataFrame) -> DataFrame:
    """Bars as an ordered series: ``idx`` is bar_idx."""
    return bars.withColumn("idx", F.col("bar_idx"))


def breakout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a volatility breakout on dollar bars, how often each instrument reaches its
    profit barrier before its stop or time-out (pt = sl = 2, 12 bars)."""
    bars = bar_series(dollar_bars(spark, data_dir))
    labels = LB.triple_barrier(bars, "bar_idx")
    return class_distribution(labels, ["symbol"]).select("symbol", "label", "n", "pct")


def triple_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple-barrier label of each volatility-breakout tick (pt = sl = 2, 12 ticks)."""
    s = tick_series(tables.ticks(spark, data_dir), CLOSE_ONLY, positive_close=True)
    return LB.triple_barrier(s, "tick_id")


def atr_triple_barrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATR barrier label of every tick: factors 2.5 and 1.5, ATR period 24, 12 ticks."""
    s = tick_series(tables.ticks(spark, data_dir), HLC)
    return LB.atr_barriers(s).select("tick_id", "symbol", "pt_level", "sl_level", "label", "vb_ts")


# Profit factors 1.5 .. 4 and stop factors 1 .. 4, twenty each.
BARRIER_GRID = LB.grid((1.5, 4.0), (1.0, 4.0))
# Buy and sell probability thresholds 0.1 .. 0.9, twenty each.
THRESHOLD_GRID = LB.grid((0.1, 0.9), (0.1, 0.9))


def barrier_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return of trading ATR barrier labels as signals for every cell of a 20 x 20
    grid of profit and stop factors, with each instrument's best and worst cell.  The
    labels use later prices, so this measures hindsight, not a tradable strategy."""
    return barrier_returns(tick_series(tables.ticks(spark, data_dir), HLC))


def barrier_returns(series: DataFrame) -> DataFrame:
    """``barrier_grid`` of any ordered series with ts, high, low and close."""
    s = indicators.wilder_atr(series, 24)
    s = event_returns(s.select("symbol", "idx", "close", "atr"), ["symbol"])
    s = LB.with_next_closes(s, 12).withColumnsRenamed({"close": "_close", "atr": "_atr"})
    pts = sorted({p for p, _ in BARRIER_GRID})
    sls = sorted({q for _, q in BARRIER_GRID})
    return LB.grid_total_returns(s, BARRIER_GRID, "pt", "sl", LB.barrier_signals(pts, sls, 12))


def scored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-log rows with class probabilities, each priced by the close of its
    instrument's latest tick at or before the scored bar (an as-of join done as a union
    and a forward fill per instrument), ordered per instrument by (bar_ts, score_id)."""
    scores = distinct_scores(tables.scored_bars(spark, data_dir)).filter(F.col("prob").isNotNull())
    ticks = tick_series(tables.ticks(spark, data_dir), CLOSE_ONLY, positive_close=True).drop("idx")
    u = ticks.select(
        "symbol", F.col("ts").alias("_t"), F.lit(0).alias("_kind"), F.col("tick_id").alias("_id"), "close",
        F.lit(None).cast("array<double>").alias("prob"), F.lit(None).cast("long").alias("score_id"),
        F.lit(None).cast("timestamp_ntz").alias("bar_ts"),
    ).unionByName(
        scores.select(
            "symbol", F.col("bar_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("score_id").alias("_id"),
            F.lit(None).cast("double").alias("close"), "prob", "score_id", "bar_ts",
        )
    )
    u = index_series(u, "symbol", ["_t", "_kind", "_id"])
    u = ffill(u, "symbol", {"close": None})
    rows = u.filter((F.col("_kind") == 1) & F.col("close").isNotNull()).drop("idx", "_t", "_kind", "_id")
    return index_series(rows, "symbol", ["bar_ts", "score_id"])


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total strategy return of probability-threshold signals for every cell of a 20 x 20
    grid of buy and sell thresholds, with each instrument's best and worst cell."""
    rows = scored_prices(spark, data_dir).select(
        "symbol", "idx", "close", F.get("prob", 1).alias("_pb"), F.get("prob", 2).alias("_ps")
    )
    rows = event_returns(rows, ["symbol"])
    buys = sorted({b for b, _ in THRESHOLD_GRID})
    sells = sorted({s for _, s in THRESHOLD_GRID})
    return LB.grid_total_returns(rows, THRESHOLD_GRID, "buy", "sell", signal_fn=LB.threshold_signals(buys, sells))


RESUME_AT = "2025-03-17 00:00:00"
CLOSED_BAR_COLUMNS = ["symbol", "bar_idx", "ts", "open", "high", "low", "close", "volume", "dollar_volume"]


def explicit_thresholds(instruments: DataFrame) -> DataFrame:
    """Instruments with an explicit dollar threshold; only these build bars incrementally,
    since a data-derived threshold needs the whole series."""
    return instruments.filter(F.col("dollar_threshold").isNotNull()).select(
        "symbol", F.col("dollar_threshold").alias("threshold")
    )


def resume_dollar_bars(spark: SparkSession, data_dir: str, resume_at: str = RESUME_AT) -> DataFrame:
    """Build dollar bars in two runs split by arrival time.

    Run 1 takes ticks that arrived before ``resume_at``, appends its closed bars to the bar
    table and persists each symbol's open bar and last tick.  Run 2 restarts from that
    state, sets aside ticks at or before a symbol's last run-1 tick (they arrived too late
    to be placed), and appends the bars it closes.  Returns the bar table.
    """
    root = output_dir(spark, "resume_dollar_bars")
    thr = explicit_thresholds(tables.instruments(spark, data_dir))
    valid = B.valid_ticks(tables.ticks(spark, data_dir)).join(thr.select("symbol"), "symbol", "left_semi")
    cut = F.to_timestamp_ntz(F.lit(resume_at))
    bar_path = f"{root}/bars"

    # Run 1.
    bars1, state1 = B.build_bars(valid.filter(F.col("recv_ts") < cut), thr)
    bars1.filter(~F.col("is_partial")).select(*CLOSED_BAR_COLUMNS).write.mode("overwrite").parquet(bar_path)
    state1.write.mode("overwrite").parquet(f"{root}/state_run1")

    # Run 2, restarted from the persisted state only.
    state = spark.read.schema(B.STATE).parquet(f"{root}/state_run1")
    rest = valid.filter(F.col("recv_ts") >= cut).join(
        state.select("symbol", "last_ts", "last_tick_id"), "symbol", "left"
    )
    late = F.col("last_ts").isNotNull() & (
        (F.col("ts") < F.col("last_ts")) | ((F.col("ts") == F.col("last_ts")) & (F.col("tick_id") <= F.col("last_tick_id")))
    )
    rest = rest.withColumn("_late", late).checkpoint(eager=True)
    rest.filter("_late").drop("_late", "last_ts", "last_tick_id").write.mode("overwrite").parquet(f"{root}/late_run2")
    kept = rest.filter(~F.col("_late")).drop("_late", "last_ts", "last_tick_id")
    bars2, state2 = B.build_bars(kept, thr, state)
    bars2.filter(~F.col("is_partial")).select(*CLOSED_BAR_COLUMNS).write.mode("append").parquet(bar_path)
    state2.write.mode("overwrite").parquet(f"{root}/state_run2")
    return spark.read.parquet(bar_path).select(*CLOSED_BAR_COLUMNS)


def barrier_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with their ATR barrier labels (2.5 / 1.5 ATR, 24-tick ATR, 12 ticks) as signals, and
    after how many ticks each one's barrier is touched or its time is out.  The labels use later
    prices (hindsight), as in the barrier grid."""
    s = tick_series(tables.ticks(spark, data_dir), HLC)
    s = indicators.wilder_atr(s, 24)
    s = LB.with_forward_path(s, 12)
    s = LB.label_atr_path(s, F.lit(2.5), F.lit(1.5))
    touched = F.transform(
        F.col("_path"), lambda p: (p["close"] >= F.col("pt_level")) | (p["close"] <= F.col("sl_level"))
    )
    off = F.array_position(touched, True)
    s = s.withColumn("exit_off", F.when(off > 0, off).otherwise(F.size("_path")).cast("long"))
    return s.select("tick_id", "symbol", "idx", "ts", "close", F.col("label").alias("signal"), "exit_off")


def exclusive_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping trades of the barrier signals: each one exits at its barrier touch or
    time-out, and the next entry is taken only after the exit.  One row per instrument: trades,
    win rate, profit factor and compounded return."""
    return TR.trade_summary(TR.exclusive_trades(barrier_signals(spark, data_dir)))


def exclusive_trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the trades of ``exclusive_trades`` earn tick by tick: the side held, the return since
    the tick before, and on exits that of the whole trade."""
    s = barrier_signals(spark, data_dir)
    return TR.held_returns(s, TR.exclusive_trades(s)).select("tick_id", "symbol", "ts", "side", "bar_return", "trade_return")


# DuckDB statement of the thresholds over ``ticks`` and ``instruments`` views.
BAR_THRESHOLD_SQL = """
WITH v AS (SELECT DISTINCT ON (tick_id) tick_id, symbol, close * volume AS dv FROM ticks
           WHERE ts IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND NOT isnan(close)
             AND NOT isnan(volume) AND close > 0 AND volume >= 0),
a AS (SELECT symbol, count(*) AS n_ticks, sum(dv) AS total_dv, sum(dv) / count(*) AS mean_dv FROM v GROUP BY symbol)
SELECT a.*, CASE WHEN i.dollar_threshold IS NOT NULL THEN i.dollar_threshold
                 WHEN i.desired_num_bars IS NOT NULL THEN total_dv / i.desired_num_bars ELSE 1.5 * mean_dv END AS threshold,
       CASE WHEN i.dollar_threshold IS NOT NULL THEN 'explicit' WHEN i.desired_num_bars IS NOT NULL THEN 'bar_count'
            ELSE 'mean' END AS source
FROM a LEFT JOIN instruments i USING (symbol)
"""

DOLLAR_BARS_SQL = "WITH RECURSIVE thr AS (" + BAR_THRESHOLD_SQL + """),
v AS (SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, close, volume, close * volume AS dv FROM ticks
      WHERE ts IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND NOT isnan(close)
        AND NOT isnan(volume) AND close > 0 AND volume >= 0),
s AS (SELECT v.*, thr.threshold, row_number() OVER (PARTITION BY v.symbol ORDER BY ts, tick_id) - 1 AS i
      FROM v JOIN thr USING (symbol)),
r(symbol, i, bar, acc, closed) AS (
  SELECT symbol, i, 0::BIGINT, 0.0::DOUBLE, false FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, r.bar + CASE WHEN r.closed THEN 1 ELSE 0 END,
         CASE WHEN r.closed THEN 0.0 ELSE r.acc END + s.dv,
         CASE WHEN r.closed THEN 0.0 ELSE r.acc END + s.dv >= s.threshold
  FROM r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1),
x AS (SELECT s.*, r.bar, r.acc, r.closed FROM s JOIN r ON r.symbol = s.symbol AND r.i = s.i),
adds AS (SELECT symbol, bar, max(close) AS hi, min(close) AS lo, sum(volume) AS volume, arg_max(acc, i) AS dollar_volume,
           arg_max(ts, i) AS end_ts, bool_or(closed) AS closed, arg_max(close, i) AS last_close
         FROM x WHERE i > 0 GROUP BY symbol, bar),
opens AS (SELECT symbol, CASE WHEN i = 0 THEN bar ELSE bar + 1 END AS bar, ts, close AS open FROM x WHERE i = 0 OR closed)
SELECT o.symbol, o.bar AS bar_idx, o.ts, a.end_ts, o.open,
  CASE WHEN o.bar > 0 THEN greatest(a.hi, o.open) ELSE a.hi END AS high,
  CASE WHEN o.bar > 0 THEN least(a.lo, o.open) ELSE a.lo END AS low,
  CASE WHEN a.closed THEN a.last_close WHEN o.bar > 0 THEN o.open ELSE 0.0 END AS close,
  a.volume, a.dollar_volume, NOT a.closed AS is_partial
FROM opens o JOIN adds a ON a.symbol = o.symbol AND a.bar = o.bar
WHERE a.closed OR a.dollar_volume > 0
"""


def _closed_bars_sql(kept: str) -> str:
    """Closed dollar bars over the ticks of a ``kept`` statement (tick_id, symbol, ts,
    close, volume, threshold) in DuckDB, by the same tick-by-tick recursion."""
    return "WITH RECURSIVE k AS (" + kept + """),
s AS (SELECT *, close * volume AS dv, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS i FROM k),
r(symbol, i, bar, acc, closed) AS (
  SELECT symbol, i, 0::BIGINT, 0.0::DOUBLE, false FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, r.bar + CASE WHEN r.closed THEN 1 ELSE 0 END,
         CASE WHEN r.closed THEN 0.0 ELSE r.acc END + s.dv,
         CASE WHEN r.closed THEN 0.0 ELSE r.acc END + s.dv >= s.threshold
  FROM r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1),
x AS (SELECT s.*, r.bar, r.acc, r.closed FROM s JOIN r ON r.symbol = s.symbol AND r.i = s.i),
adds AS (SELECT symbol, bar, max(close) AS hi, min(close) AS lo, sum(volume) AS volume, arg_max(acc, i) AS dollar_volume,
           bool_or(closed) AS closed, arg_max(close, i) AS last_close
         FROM x WHERE i > 0 GROUP BY symbol, bar),
opens AS (SELECT symbol, CASE WHEN i = 0 THEN bar ELSE bar + 1 END AS bar, ts, close AS open FROM x WHERE i = 0 OR closed)
SELECT o.symbol, o.bar AS bar_idx, o.ts, o.open,
  CASE WHEN o.bar > 0 THEN greatest(a.hi, o.open) ELSE a.hi END AS high,
  CASE WHEN o.bar > 0 THEN least(a.lo, o.open) ELSE a.lo END AS low,
  a.last_close AS close, a.volume, a.dollar_volume
FROM opens o JOIN adds a ON a.symbol = o.symbol AND a.bar = o.bar
WHERE a.closed
"""


_EXPLICIT_VALID = """
SELECT DISTINCT ON (t.tick_id) t.tick_id, t.symbol, t.ts, t.recv_ts, t.close, t.volume, i.dollar_threshold AS threshold
FROM ticks t JOIN instruments i ON i.symbol = t.symbol AND i.dollar_threshold IS NOT NULL
WHERE t.ts IS NOT NULL AND t.close IS NOT NULL AND t.volume IS NOT NULL AND NOT isnan(t.close)
  AND NOT isnan(t.volume) AND t.close > 0 AND t.volume >= 0
"""

# Resume law: run 1 takes arrivals before the resume time; run 2 keeps later arrivals
# that sort after the symbol's last run-1 tick.
RESUME_DOLLAR_BARS_SQL = _closed_bars_sql(
    "WITH v AS (" + _EXPLICIT_VALID + """),
one AS (SELECT * FROM v WHERE recv_ts < TIMESTAMP '""" + RESUME_AT + """'),
last AS (SELECT symbol, arg_max(ts, (ts, tick_id)) AS lts, arg_max(tick_id, (ts, tick_id)) AS lid FROM one GROUP BY symbol),
two AS (SELECT v.* FROM v LEFT JOIN last USING (symbol) WHERE v.recv_ts >= TIMESTAMP '""" + RESUME_AT + """'
          AND (last.lts IS NULL OR v.ts > last.lts OR (v.ts = last.lts AND v.tick_id > last.lid)))
SELECT tick_id, symbol, ts, close, volume, threshold FROM one
UNION ALL SELECT tick_id, symbol, ts, close, volume, threshold FROM two"""
)

# Streaming: valid participating prints in arrival order, dropped when more than ten
# minutes older than the largest earlier event time, then repeated tick_ids.
STREAM_DOLLAR_BARS_SQL = _closed_bars_sql(
    """WITH v AS (SELECT t.*, i.dollar_threshold AS threshold FROM ticks t
           JOIN instruments i ON i.symbol = t.symbol AND i.dollar_threshold IS NOT NULL
           WHERE t.ts IS NOT NULL AND t.close IS NOT NULL AND t.volume IS NOT NULL AND NOT isnan(t.close)
             AND NOT isnan(t.volume) AND t.close > 0 AND t.volume >= 0),
o AS (SELECT *, max(ts) OVER (ORDER BY recv_ts, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM v)
SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, close, volume, threshold FROM o
WHERE prior IS NULL OR ts >= prior - INTERVAL 10 MINUTE"""
)


def _breakout_hit_rate_sql() -> str:
    from tidemark.jobs.tick_features import _TICK_SET, TRIPLE_BARRIER_LABELS_SQL

    on_bars = TRIPLE_BARRIER_LABELS_SQL.replace(
        _TICK_SET,
        "WITH bars AS (" + DOLLAR_BARS_SQL + "),\nt AS (SELECT bar_idx AS tick_id, symbol, ts, close FROM bars),",
        1,
    )
    return (
        "WITH lab AS (" + on_bars + ")\n"
        "SELECT symbol, label, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS pct\n"
        "FROM lab GROUP BY symbol, label\n"
    )


# Breakout hit rate: the triple-barrier statement run on the recursive dollar bars.
BREAKOUT_HIT_RATE_SQL = _breakout_hit_rate_sql()

TIME_CANDLES_SQL = """
WITH v AS (SELECT DISTINCT tick_id, symbol, ts, close, volume FROM ticks
  WHERE ts IS NOT NULL AND close > 0 AND NOT isnan(close) AND volume >= 0 AND NOT isnan(volume)),
c AS (SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '2000-01-01') AS ts,
  first(close ORDER BY ts, tick_id) AS open, max(close) AS high, min(close) AS low,
  last(close ORDER BY ts, tick_id) AS close, sum(volume) AS volume FROM v GROUP BY ALL)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_idx, ts, open, high, low, close, volume FROM c
"""
