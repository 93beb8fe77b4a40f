"""Jobs over labelled events: label statistics, overlap weights, signal backtests and
their daily account curves.

Run parameters (barrier multipliers, cost, capital, risk fraction, long-only) come from
the ``run_configs`` table, default set ``config_id`` 1; ``config_sweep_backtest`` runs
every stored set in one plan, keyed by ``(config_id, symbol)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import strategy as S
from tidemark.session import output_dir, spread_by
from tidemark.sources import tables

KEYS = ["symbol"]
SWEEP_KEYS = ["config_id", "symbol"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labeled_events(spark, data_dir)


def _ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.order_events(_events(spark, data_dir), KEYS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label per instrument, named Sell, Hold and Buy."""
    return S.class_distribution(_events(spark, data_dir), KEYS)


def label_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of labels open at each label start or end time per instrument."""
    return S.concurrency_points(_events(spark, data_dir), KEYS).select("symbol", "point", "concurrency")


def uniqueness_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average uniqueness of each label over its interval, used as its sample weight."""
    return S.uniqueness_weights(_events(spark, data_dir), KEYS).select("event_id", "symbol", "weight")


def forward_return_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-event log return statistics per label and a directional verdict."""
    return S.forward_return_by_label(_ordered(spark, data_dir), KEYS)


def active_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive event returns after a non-zero signal per instrument."""
    return S.active_win_rate(_ordered(spark, data_dir), KEYS)


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of changes between consecutive event signals."""
    return S.signal_transitions(_ordered(spark, data_dir), KEYS)


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held position, strategy and asset log returns and cumulative curves per event."""
    p = S.position_returns(_ordered(spark, data_dir), KEYS)
    return p.select("event_id", "symbol", "t0", "position", "r", "strat", "cum_asset", "cum_strategy")


def return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, Sharpe, Sortino, drawdown and Calmar of per-event strategy returns."""
    return S.return_ratios(S.position_returns(_ordered(spark, data_dir), KEYS), KEYS)


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of trades formed by runs of equal held position."""
    ev = _events(spark, data_dir)
    p = S.position_returns(S.order_events(ev, KEYS), KEYS)
    return S.trade_stats(p, KEYS, all_keys=ev)


def _with_params(spark: SparkSession, data_dir: str, config_ids=(1,)) -> DataFrame:
    return S.with_params(_events(spark, data_dir), tables.run_configs(spark, data_dir), config_ids)


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trade per non-zero event signal, paid by its barrier outcome."""
    t = S.trade_returns(_with_params(spark, data_dir), KEYS)
    return t.select("event_id", "symbol", "t0", "t1", "side", "gross", "net", "win")


class Backtest:
    """The event backtest's tables for one or many parameter sets."""

    def __init__(self, events: DataFrame, keys: list[str]):
        self.keys = keys
        self.events = events
        self.trades = S.trade_returns(events, keys)
        self.equity = S.compound_equity(self.trades, keys)
        self.daily = S.daily_equity(events, self.equity, keys)

    def positions(self) -> DataFrame:
        return S.daily_positions(self.events, self.equity, self.keys)

    def drawdown(self) -> DataFrame:
        return S.drawdown(self.daily, self.keys)

    def benchmark(self) -> DataFrame:
        return S.buy_and_hold(S.order_events(self.events, self.keys), self.daily, self.keys)

    def kpis(self) -> DataFrame:
        capital = self.events.select(*self.keys, "capital").dropDuplicates(self.keys)
        return S.equity_kpis(self.daily, self.equity, capital, self.keys)


def _backtest(spark: SparkSession, data_dir: str) -> Backtest:
    return Backtest(_with_params(spark, data_dir), KEYS)


def compound_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account equity after each trade in entry order, stopping at ruin."""
    return _backtest(spark, data_dir).equity.select("event_id", "symbol", "trade_no", "equity", "ruined")


def daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day account equity per instrument, forward filled."""
    return _backtest(spark, data_dir).daily


def daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day position per instrument, forward filled."""
    return _backtest(spark, data_dir).positions()


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All instruments' accounts as one portfolio: daily equity, return and drawdown, and how
    many accounts are trading."""
    capital = tables.run_configs(spark, data_dir).where("config_id = 1").first()["capital"]
    return S.portfolio(daily_equity(spark, data_dir), capital)


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drawdown from the running equity peak and its maximum."""
    return _backtest(spark, data_dir).drawdown().select("symbol", "day", "equity", "drawdown", "max_drawdown")


def buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold benchmark equity at each midnight of the strategy's days."""
    return _backtest(spark, data_dir).benchmark()


def equity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest KPIs per instrument."""
    return _backtest(spark, data_dir).kpis()


def config_sweep_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event backtest under every stored parameter set, KPIs per set and instrument."""
    return Backtest(_with_params(spark, data_dir, None), SWEEP_KEYS).kpis()


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per instrument: KPIs, benchmark return, trade count by side and the
    worst daily drawdown, from one backtest of the default parameter set."""
    bt = _backtest(spark, data_dir)
    k = bt.kpis()
    b = bt.benchmark().groupBy("symbol").agg(F.first("bnh_return").alias("bnh_return"))
    sides = bt.equity.groupBy("symbol").agg(
        F.count_if(F.col("side") == 1).alias("long_trades"), F.count_if(F.col("side") == -1).alias("short_trades")
    )
    return k.join(b, "symbol", "left").join(sides, "symbol", "left")


def write_event_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled events partitioned by symbol, replacing the folder, and read back."""
    path = output_dir(spark, "labeled_events", data_dir)
    ev = _events(spark, data_dir)
    spread_by(ev, "symbol", "event_id").write.mode("overwrite").partitionBy("symbol").parquet(path)
    back = spark.read.schema(tables.LABELED_EVENTS).parquet(path)
    return back.select(*[f.name for f in tables.LABELED_EVENTS.fields])


# DuckDB statements over ``labeled_events`` and ``run_configs`` views.

CLASS_DISTRIBUTION_SQL = """
SELECT symbol, label, CASE label WHEN -1 THEN 'Sell' WHEN 0 THEN 'Hold' WHEN 1 THEN 'Buy' END AS name,
  count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS pct
FROM labeled_events GROUP BY symbol, label
"""

LABEL_CONCURRENCY_SQL = """
WITH d AS (SELECT symbol, t0 AS point, 1 AS d FROM labeled_events
           UNION ALL SELECT symbol, t1, -1 FROM labeled_events),
p AS (SELECT symbol, point, sum(d) AS d FROM d GROUP BY ALL)
SELECT symbol, point, CAST(sum(d) OVER (PARTITION BY symbol ORDER BY point) AS BIGINT) AS concurrency FROM p
"""

UNIQUENESS_WEIGHTS_SQL = """
WITH c AS (""" + LABEL_CONCURRENCY_SQL + """),
w AS (SELECT e.event_id, e.symbol, avg(1.0 / c.concurrency) AS w FROM labeled_events e
      LEFT JOIN c ON c.symbol = e.symbol AND c.point BETWEEN e.t0 AND e.t1 AND c.concurrency > 0
      GROUP BY ALL)
SELECT event_id, symbol, coalesce(w, avg(w) OVER (PARTITION BY symbol)) AS weight FROM w
"""

_EVENT_R = """
r AS (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY t0)) AS r,
             row_number() OVER (PARTITION BY symbol ORDER BY t0) AS rn FROM labeled_events)
"""

FORWARD_RETURN_BY_LABEL_SQL = "WITH " + _EVENT_R + """,
f AS (SELECT *, lead(r) OVER (PARTITION BY symbol ORDER BY t0) AS fwd FROM r),
a AS (SELECT symbol, label, round_even(avg(fwd), 4) AS mean_fwd, count(*) AS n,
        round_even(100.0 * avg(CASE WHEN fwd > 0 THEN 1.0 ELSE 0.0 END), 4) AS win_pct
      FROM f WHERE fwd IS NOT NULL GROUP BY ALL),
v AS (SELECT symbol, coalesce(max(mean_fwd) FILTER (WHERE label = -1), 0.0) AS s,
        coalesce(max(mean_fwd) FILTER (WHERE label = 1), 0.0) AS b FROM a GROUP BY symbol)
SELECT a.*, CASE WHEN s < 0 AND b > 0 THEN 'correct' WHEN s < b THEN 'moderate' ELSE 'incorrect' END AS verdict
FROM a JOIN v USING (symbol)
"""

ACTIVE_WIN_RATE_SQL = "WITH " + _EVENT_R + """,
a AS (SELECT *, rn = 1 OR lag(signal) OVER (PARTITION BY symbol ORDER BY t0) IS NULL
               OR lag(signal) OVER (PARTITION BY symbol ORDER BY t0) <> 0 AS active FROM r)
SELECT symbol, count(*) FILTER (WHERE active) AS n_active,
  100.0 * count(*) FILTER (WHERE active AND r > 0) / count(*) FILTER (WHERE active) AS win_pct
FROM a GROUP BY symbol
"""

SIGNAL_TRANSITIONS_SQL = """
WITH t AS (SELECT symbol, signal - lag(signal) OVER (PARTITION BY symbol ORDER BY t0) AS transition FROM labeled_events)
SELECT symbol, CAST(transition AS INTEGER) AS transition, count(*) AS n FROM t WHERE transition IS NOT NULL GROUP BY ALL
"""

POSITION_RETURNS_SQL = "WITH " + _EVENT_R + """,
p AS (SELECT *, last_value(CASE WHEN signal <> 0 THEN signal END IGNORE NULLS) OVER
        (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position FROM r),
s AS (SELECT *, position * r AS strat FROM p),
c AS (SELECT *, exp(coalesce(sum(r) OVER w, 0)) AS cum_asset, exp(coalesce(sum(strat) OVER w, 0)) AS cum_strategy
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT event_id, symbol, t0, CAST(position AS INTEGER) AS position, r, strat, cum_asset, cum_strategy
FROM c WHERE r IS NOT NULL AND position IS NOT NULL
"""

_TRADES = """
cfg AS (SELECT * FROM run_configs WHERE config_id = 1),
tr AS (SELECT e.event_id, e.symbol, e.t0, e.t1, e.signal AS side,
         CASE WHEN e.label = 1 THEN e.signal * cfg.pt * e.target_vol
              WHEN e.label = -1 THEN -e.signal * cfg.sl * e.target_vol
              WHEN x.close IS NULL OR e.close = 0 OR x.close = 0 THEN 0.0
              WHEN e.signal = 1 THEN x.close / e.close - 1 ELSE e.close / x.close - 1 END AS gross, cfg.cost
       FROM labeled_events e CROSS JOIN cfg
       LEFT JOIN labeled_events x ON x.symbol = e.symbol AND x.t0 = e.t1
       WHERE e.signal IN (1, -1) AND e.target_vol IS NOT NULL AND NOT (cfg.long_only AND e.signal = -1))
"""

TRADE_RETURNS_SQL = "WITH " + _TRADES + """
SELECT event_id, symbol, t0, t1, side, gross, gross - 2 * cost AS net, gross > 0 AS win FROM tr
"""

# The default-parameter event backtest in DuckDB: trades, compounded account, daily
# points and calendar.
_BACKTEST = "WITH " + _TRADES + """,
o AS (SELECT tr.*, cfg.capital, cfg.risk_fraction, gross > 0 AS win, gross - 2 * tr.cost AS net,
        row_number() OVER (PARTITION BY symbol ORDER BY t0, event_id) AS trade_no,
        1 + cfg.risk_fraction * (gross - 2 * tr.cost) AS f
      FROM tr CROSS JOIN cfg),
r AS (SELECT *, sum(CASE WHEN f <= 0 THEN 1 ELSE 0 END) OVER w AS nbad, product(f) OVER w AS prod
      FROM o WINDOW w AS (PARTITION BY symbol ORDER BY trade_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ce AS (SELECT event_id, symbol, trade_no, t0, t1, side, win, capital,
         CASE WHEN f <= 0 THEN 0.0 ELSE capital * prod END AS equity, f <= 0 AS ruined
       FROM r WHERE nbad - CASE WHEN f <= 0 THEN 1 ELSE 0 END = 0),
seed AS (SELECT symbol, min(t0) AS t FROM labeled_events GROUP BY symbol),
pts AS (SELECT seed.symbol, seed.t, 0 AS o, cfg.capital AS equity FROM seed CROSS JOIN cfg
        UNION ALL SELECT symbol, t1, trade_no, equity FROM ce),
pd AS (SELECT *, CAST(t AS DATE) AS day,
         row_number() OVER (PARTITION BY symbol, CAST(t AS DATE) ORDER BY t DESC, o DESC) AS rn FROM pts),
cal AS (SELECT symbol, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM pd GROUP BY symbol),
de AS (SELECT cal.symbol, cal.day, last_value(pd.equity IGNORE NULLS) OVER
         (PARTITION BY cal.symbol ORDER BY cal.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
       FROM cal LEFT JOIN pd ON pd.symbol = cal.symbol AND pd.day = cal.day AND pd.rn = 1),
dd AS (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
       FROM de),
ddd AS (SELECT symbol, day, equity, CASE WHEN peak <> 0 THEN (equity - peak) / peak END AS drawdown FROM dd)
"""

COMPOUND_EQUITY_SQL = _BACKTEST + "SELECT event_id, symbol, CAST(trade_no AS BIGINT) AS trade_no, equity, ruined FROM ce"

DAILY_EQUITY_SQL = _BACKTEST + "SELECT symbol, day, equity FROM de"

PORTFOLIO_BACKTEST_SQL = _BACKTEST + """,
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM de),
ends AS (SELECT symbol, min(day) AS first, max(day) AS last, arg_max(equity, day) AS final FROM de GROUP BY symbol),
worth AS (SELECT days.day, CASE WHEN days.day < first THEN (SELECT capital FROM cfg) WHEN days.day > last THEN final ELSE de.equity END AS worth,
            de.equity IS NOT NULL AS active
          FROM days CROSS JOIN ends LEFT JOIN de ON de.symbol = ends.symbol AND de.day = days.day),
p AS (SELECT day, sum(worth) AS equity, count(*) FILTER (WHERE active) AS active FROM worth GROUP BY day)
SELECT day, equity,
  CASE WHEN lag(equity) OVER (ORDER BY day) IS NULL THEN 0.0 ELSE equity / nullif(lag(equity) OVER (ORDER BY day), 0) - 1 END AS ret,
  equity / max(equity) OVER (ORDER BY day) - 1 AS drawdown, active
FROM p
"""

DRAWDOWN_SQL = _BACKTEST + """
SELECT symbol, day, equity, drawdown, min(drawdown) OVER (PARTITION BY symbol) AS max_drawdown FROM ddd
"""

DAILY_POSITIONS_SQL = _BACKTEST + """,
pp AS (SELECT seed.symbol, seed.t, 0 AS n, 0 AS k, 0 AS position FROM seed
       UNION ALL SELECT symbol, t0, trade_no, 0, side FROM ce
       UNION ALL SELECT symbol, t1, trade_no, 1, 0 FROM ce),
ppd AS (SELECT *, CAST(t AS DATE) AS day,
          row_number() OVER (PARTITION BY symbol, CAST(t AS DATE) ORDER BY t DESC, n DESC, k DESC) AS rn FROM pp),
pcal AS (SELECT symbol, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM ppd GROUP BY symbol)
SELECT pcal.symbol, pcal.day, CAST(last_value(ppd.position IGNORE NULLS) OVER
  (PARTITION BY pcal.symbol ORDER BY pcal.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS position
FROM pcal LEFT JOIN ppd ON ppd.symbol = pcal.symbol AND ppd.day = pcal.day AND ppd.rn = 1
"""

EQUITY_KPIS_SQL = _BACKTEST + """,
lr AS (SELECT *, coalesce(ln(equity / lag(equity) OVER (PARTITION BY symbol ORDER BY day)),
                          CASE WHEN lag(equity) OVER (PARTITION BY symbol ORDER BY day) IS NULL THEN 0.0 END) AS d
       FROM ddd),
a AS (SELECT symbol, count(*) AS days, stddev_samp(d) AS s, avg(d) AS m, arg_max(equity, day) AS final_equity,
        min(drawdown) AS max_drawdown FROM lr GROUP BY symbol),
t AS (SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE win) AS wins, bool_or(ruined) AS ruined FROM ce GROUP BY symbol)
SELECT a.symbol, final_equity, final_equity / cfg.capital - 1 AS total_return,
  CASE WHEN coalesce(t.ruined, false) THEN NULL WHEN s = 0 THEN 0.0 ELSE exp(252 * m) - 1 END AS ann_return,
  CASE WHEN coalesce(t.ruined, false) THEN NULL WHEN s = 0 THEN 0.0 ELSE s * sqrt(252) END AS ann_vol,
  CASE WHEN coalesce(t.ruined, false) THEN NULL WHEN s = 0 THEN 0.0 ELSE (exp(252 * m) - 1) / (s * sqrt(252)) END AS sharpe,
  max_drawdown, CAST(coalesce(t.trades, 0) AS BIGINT) AS trades,
  CASE WHEN coalesce(t.trades, 0) > 0 THEN 100.0 * t.wins / t.trades ELSE 0.0 END AS win_pct
FROM a CROSS JOIN cfg LEFT JOIN t USING (symbol) WHERE days >= 2
"""

BUY_AND_HOLD_SQL = _BACKTEST + """,
ev AS (SELECT symbol, t0, cfg.capital * exp(sum(coalesce(ln(close / lag_close), 0.0)) OVER
         (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS value
       FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY t0) AS lag_close FROM labeled_events) x CROSS JOIN cfg),
b AS (SELECT de.symbol, de.day, coalesce((SELECT arg_max(ev.value, ev.t0) FROM ev WHERE ev.symbol = de.symbol
        AND ev.t0 <= CAST(de.day AS TIMESTAMP)), cfg.capital) AS bnh, cfg.capital FROM de CROSS JOIN cfg)
SELECT symbol, day, bnh, arg_max(bnh, day) OVER (PARTITION BY symbol) / capital - 1 AS bnh_return FROM b
"""

RETURN_RATIOS_SQL = "WITH " + _EVENT_R + """,
p AS (SELECT *, last_value(CASE WHEN signal <> 0 THEN signal END IGNORE NULLS) OVER
        (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position FROM r),
k AS (SELECT *, exp(position * r) - 1 AS x FROM p WHERE r IS NOT NULL AND position IS NOT NULL),
c AS (SELECT *, product(1 + x) OVER w AS curve FROM k
      WINDOW w AS (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT *, max(curve) OVER (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM c),
a AS (SELECT symbol, count(*) AS n, arg_max(curve, t0) - 1 AS total, avg(x) AS mean, stddev_samp(x) AS sd,
        stddev_samp(x) FILTER (WHERE x < 0) AS down, min((curve - peak) / peak) AS max_drawdown FROM m GROUP BY symbol),
b AS (SELECT *, pow(1 + total, 252.0 / n) - 1 AS annual FROM a)
SELECT symbol, total, annual,
  CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE mean / sd * sqrt(252) END AS sharpe,
  CASE WHEN down IS NULL OR down = 0 THEN 0.0 ELSE mean / down * sqrt(252) END AS sortino,
  max_drawdown, CASE WHEN max_drawdown = 0 THEN 0.0 ELSE annual / abs(max_drawdown) END AS calmar
FROM b
"""

TRADE_STATS_SQL = "WITH " + _EVENT_R + """,
p AS (SELECT *, last_value(CASE WHEN signal <> 0 THEN signal END IGNORE NULLS) OVER
        (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position FROM r),
k AS (SELECT *, position * r AS strat FROM p WHERE r IS NOT NULL AND position IS NOT NULL),
l AS (SELECT *, lag(position) OVER (PARTITION BY symbol ORDER BY t0) AS prev FROM k),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> position THEN 1 ELSE 0 END)
        OVER (PARTITION BY symbol ORDER BY t0 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM l),
tr AS (SELECT symbol, run, exp(sum(strat)) - 1 AS ret FROM g WHERE position <> 0 GROUP BY ALL),
a AS (SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE ret > 0) AS wins,
        sum(ret) FILTER (WHERE ret > 0) AS sp, sum(ret) FILTER (WHERE ret < 0) AS sn,
        avg(ret) FILTER (WHERE ret > 0) AS aw, avg(ret) FILTER (WHERE ret < 0) AS al FROM tr GROUP BY symbol),
s AS (SELECT DISTINCT symbol FROM labeled_events)
SELECT s.symbol, CAST(coalesce(trades, 0) AS BIGINT) AS trades, wins / trades AS win_rate,
  CASE WHEN trades IS NULL THEN NULL WHEN sn IS NULL OR sn = 0 THEN 'infinity'::DOUBLE ELSE coalesce(sp, 0) / abs(sn) END AS profit_factor,
  CASE WHEN trades IS NULL THEN NULL ELSE coalesce(aw, 0.0) END AS avg_win,
  CASE WHEN trades IS NULL THEN NULL ELSE coalesce(al, 0.0) END AS avg_loss,
  CASE WHEN trades IS NULL THEN NULL WHEN coalesce(al, 0.0) = 0 THEN 'infinity'::DOUBLE ELSE abs(coalesce(aw, 0.0) / al) END AS payoff
FROM s LEFT JOIN a USING (symbol)
"""

_SIDES_SQL = _BACKTEST + """
SELECT symbol, count(*) FILTER (WHERE side = 1) AS long_trades, count(*) FILTER (WHERE side = -1) AS short_trades
FROM ce GROUP BY symbol
"""

BACKTEST_SUMMARY_SQL = (
    "WITH kp AS (" + EQUITY_KPIS_SQL + "),\nbh AS (SELECT symbol, any_value(bnh_return) AS bnh_return FROM ("
    + BUY_AND_HOLD_SQL + ") GROUP BY symbol),\nsd AS (" + _SIDES_SQL + ")\n"
    "SELECT kp.*, bh.bnh_return, sd.long_trades, sd.short_trades FROM kp LEFT JOIN bh USING (symbol) "
    "LEFT JOIN sd USING (symbol)\n"
)
