"""Strategy analytics over labelled events: trades, accounts, daily curves and ratios.

Event tables carry ``event_id``, ``t0`` (event start, unique per series), ``t1`` (label
end), ``close``, ``target_vol``, ``label`` and ``signal``.  Every operator takes the list
of series keys (``["symbol"]``, or ``["config_id", "symbol"]`` when several parameter
sets run side by side) and reads run parameters from columns (``pt``, ``sl``, ``cost``,
``long_only``, ``capital``, ``risk_fraction``), so one plan backtests any number of
parameter sets.

Ordered work (previous event, running sums and products, forward fills) runs on the
chunked series layout of ``tidemark.plans.series``; daily curves are per calendar day,
whose count is bounded by the span of the data, not by its volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import div
from tidemark.plans.series import IDX, chunked_windows, ffill, index_series, running

PARAMS = ("pt", "sl", "cost", "long_only", "capital", "risk_fraction")
PERIODS_PER_YEAR = 252


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_params(events: DataFrame, configs: DataFrame, config_ids: Sequence[int] | None = (1,)) -> DataFrame:
    """Attach run parameters: one copy of every event per selected parameter set.

    The parameter table is read only for the selected ids and checked to be small before
    it is broadcast; a larger one is joined without the hint.
    """
    c = configs
    if config_ids is not None:
        c = c.filter(F.col("config_id").isin(list(config_ids)))
    c = c.select("config_id", *PARAMS)
    small = c.limit(10001).count() <= 10000
    return events.crossJoin(F.broadcast(c) if small else c)


def order_events(events: DataFrame, keys, order: Sequence[str] = ("t0", "event_id")) -> DataFrame:
    """Dense per-series index ``idx`` in ``order``."""
    return index_series(events, _keys(keys), list(order))


# Event returns and positions ------------------------------------------------------------


def event_returns(ordered: DataFrame, keys, price: str = "close", first_zero: bool = False) -> DataFrame:
    """``r = ln(price / previous price)``; NULL (or 0 with ``first_zero``) on the first row."""
    keys = _keys(keys)

    def build(h, w):
        r = F.log(div(F.col(price), F.lag(price).over(w)))
        if first_zero:
            r = F.when(F.col(IDX) == 0, F.lit(0.0)).otherwise(r)
        return h.withColumn("r", r)

    return chunked_windows(ordered, keys, build, before=1)


def position_returns(ordered: DataFrame, keys, price: str = "close", signal: str = "signal") -> DataFrame:
    """Hold the last non-zero signal of an earlier row; strategy return is position * r.

    Adds ``position``, ``r``, ``strat``, ``cum_asset`` and ``cum_strategy`` (exp of running
    sums, NULL terms adding nothing) and then drops rows where r or position is NULL.
    """
    keys = _keys(keys)

    def build(h, w):
        nz = F.when(F.col(signal) != 0, F.col(signal))
        return h.select(
            "*",
            F.log(div(F.col(price), F.lag(price).over(w))).alias("r"),
            F.lag(nz).over(w).alias("position"),
        )

    s = chunked_windows(ordered, keys, build, before=1)
    s = ffill(s, keys, {"position": None})
    s = s.withColumn("position", F.col("position").cast("int")).withColumn("strat", F.col("position") * F.col("r"))
    s = running(s, keys, {"_sr": ("sum", "r"), "_ss": ("sum", "strat")})
    s = s.withColumn("cum_asset", F.exp("_sr")).withColumn("cum_strategy", F.exp("_ss")).drop("_sr", "_ss")
    return s.filter(F.col("r").isNotNull() & F.col("position").isNotNull())


def return_ratios(positions: DataFrame, keys, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Total and annualised return, Sharpe, Sortino, max drawdown and Calmar of the
    simple returns exp(strat) - 1 in series order; a zero or undefined denominator gives 0."""
    keys = _keys(keys)
    # Running aggregates only need idx to be increasing, so the gaps left by dropped
    # rows are harmless.
    p = positions.withColumn("x", F.expm1("strat"))
    p = running(p, keys, {"curve": ("product", F.lit(1.0) + F.col("x"))})
    p = running(p, keys, {"_peak": ("max", "curve")})
    p = p.withColumn("_dd", div(F.col("curve") - F.col("_peak"), F.col("_peak")))
    a = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("curve", IDX).alias("_last"),
        F.avg("x").alias("_mean"),
        F.stddev_samp("x").alias("_std"),
        F.stddev_samp(F.when(F.col("x") < 0, F.col("x"))).alias("_down"),
        F.min("_dd").alias("max_drawdown"),
    )
    total = F.col("_last") - 1.0
    a = a.withColumn("total", total).withColumn(
        "annual", F.pow(F.lit(1.0) + F.col("total"), F.lit(float(periods)) / F.col("_n")) - 1.0
    )
    root = math.sqrt(periods)

    def ratio(num, den):
        return F.coalesce(F.when(den != 0, div(num, den)), F.lit(0.0))

    return a.select(
        *keys,
        "total",
        "annual",
        (ratio(F.col("_mean"), F.col("_std")) * root).alias("sharpe"),
        (ratio(F.col("_mean"), F.col("_down")) * root).alias("sortino"),
        "max_drawdown",
        ratio(F.col("annual"), F.abs(F.col("max_drawdown"))).alias("calmar"),
    )


def trade_stats(
    positions: DataFrame, keys, all_keys: DataFrame | None = None, order: Sequence[str] = ("t0", "event_id")
) -> DataFrame:
    """Runs of equal non-zero position are trades returning exp(sum strat) - 1."""
    keys = _keys(keys)
    p = index_series(positions.drop(IDX), keys, list(order))

    def build(h, w):
        prev = F.lag("position").over(w)
        return h.withColumn("_new", F.when(prev.isNull() | (prev != F.col("position")), 1).otherwise(0))

    p = chunked_windows(p, keys, build, before=1)
    p = running(p, keys, {"_run": ("sum", "_new")})
    runs = (
        p.filter(F.col("position") != 0)
        .groupBy(*keys, "_run")
        .agg(F.expm1(F.sum("strat")).alias("ret"))
    )
    pos, neg = F.when(F.col("ret") > 0, F.col("ret")), F.when(F.col("ret") < 0, F.col("ret"))
    a = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("ret") > 0).alias("_wins"),
        F.sum(pos).alias("_sp"),
        F.sum(neg).alias("_sn"),
        F.avg(pos).alias("_aw"),
        F.avg(neg).alias("_al"),
    )
    inf = F.lit(float("inf"))
    a = a.select(
        *keys,
        F.col("trades").cast("long").alias("trades"),
        (F.col("_wins") / F.col("trades")).alias("win_rate"),
        F.when(F.col("_sn").isNull() | (F.col("_sn") == 0), inf)
        .otherwise(F.coalesce(F.col("_sp"), F.lit(0.0)) / F.abs(F.col("_sn")))
        .alias("profit_factor"),
        F.coalesce(F.col("_aw"), F.lit(0.0)).alias("avg_win"),
        F.coalesce(F.col("_al"), F.lit(0.0)).alias("avg_loss"),
    )
    a = a.withColumn(
        "payoff", F.when(F.col("avg_loss") == 0, inf).otherwise(F.abs(F.col("avg_win") / F.col("avg_loss")))
    )
    if all_keys is None:
        return a
    out = all_keys.select(*keys).distinct().join(a, keys, "left")
    return out.withColumn("trades", F.coalesce(F.col("trades"), F.lit(0)).cast("long"))


# Trades and accounts --------------------------------------------------------------------


def trade_returns(events: DataFrame, keys) -> DataFrame:
    """One trade per signal 1/-1 with a target volatility, paid by the barrier outcome.

    A touched barrier pays its distance (pt or sl times target_vol); a time-out pays the
    price change to the same series' event starting at this event's t1, 0 without one.
    """
    keys = _keys(keys)
    side = F.col("signal")
    t = events.filter(side.isin(1, -1) & F.col("target_vol").isNotNull())
    t = t.filter(~(F.col("long_only") & (side == -1)))
    exits = events.select(*keys, F.col("t0").alias("t1"), F.col("close").alias("_exit"))
    t = t.join(exits, keys + ["t1"], "left")
    entry, exit_ = F.col("close"), F.col("_exit")
    timeout = F.when(
        exit_.isNull() | (entry == 0) | (exit_ == 0), F.lit(0.0)
    ).when(side == 1, exit_ / entry - 1.0).otherwise(entry / exit_ - 1.0)
    gross = (
        F.when(F.col("label") == 1, side * F.col("pt") * F.col("target_vol"))
        .when(F.col("label") == -1, -side * F.col("sl") * F.col("target_vol"))
        .otherwise(timeout)
    )
    extra = [c for c in t.columns if c in PARAMS or c == "config_id"]
    return t.select(
        "event_id",
        *[k for k in keys if k != "config_id"],
        *(["config_id"] if "config_id" in keys else []),
        "t0",
        "t1",
        side.cast("int").alias("side"),
        gross.alias("gross"),
        (gross - 2 * F.col("cost")).alias("net"),
        (gross > 0).alias("win"),
        *[c for c in extra if c != "config_id"],
    )


def compound_equity(trades: DataFrame, keys) -> DataFrame:
    """Compound each series' trades in (t0, event_id) order: equity *= 1 + risk_fraction*net.

    The first trade leaving equity <= 0 sets it to 0 and ``ruined``; later trades vanish.
    """
    keys = _keys(keys)
    t = index_series(trades, keys, ["t0", "event_id"])
    factor = F.lit(1.0) + F.col("risk_fraction") * F.col("net")
    t = t.withColumn("_f", factor).withColumn("_bad", (F.col("_f") <= 0).cast("int"))
    t = running(t, keys, {"_prod": ("product", "_f"), "_nbad": ("sum", "_bad")})
    t = t.filter((F.col("_nbad") - F.col("_bad")) == 0)
    ruined = F.col("_bad") == 1
    return t.select(
        *[c for c in trades.columns],
        (F.col(IDX) + 1).alias("trade_no"),
        F.when(ruined, F.lit(0.0)).otherwise(F.col("capital") * F.col("_prod")).alias("equity"),
        ruined.alias("ruined"),
    )


def _calendar(points: DataFrame, keys: list[str], value: str, default_first: bool = False) -> DataFrame:
    """Last point per calendar day (by ``_t``, ``_o``), every day from the first point's
    day to the last, days without points forward filled."""
    daily = points.groupBy(*keys, F.to_date("_t").alias("day")).agg(
        F.max_by(value, F.struct("_t", "_o")).alias(value)
    )
    span = daily.groupBy(*keys).agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    cal = span.select(*keys, F.explode(F.sequence("_d0", "_d1")).alias("day"))
    out = cal.join(daily, keys + ["day"], "left")
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(*keys, "day", F.last(value, ignorenulls=True).over(w).alias(value))


def first_event_time(events: DataFrame, keys) -> DataFrame:
    return events.groupBy(*_keys(keys)).agg(F.min("t0").alias("_t"))


def daily_equity(events: DataFrame, equity: DataFrame, keys) -> DataFrame:
    """End-of-day equity per series from a seed at the first event (capital) and each
    kept trade's equity at its exit time."""
    keys = _keys(keys)
    seed = first_event_time(events, keys).join(
        events.select(*keys, "capital").dropDuplicates(keys), keys
    ).select(*keys, "_t", F.lit(0).cast("long").alias("_o"), F.col("capital").alias("equity"))
    pts = equity.select(*keys, F.col("t1").alias("_t"), F.col("trade_no").alias("_o"), "equity")
    return _calendar(seed.unionByName(pts), keys, "equity")


def portfolio(daily: DataFrame, capital: float, key: str = "symbol") -> DataFrame:
    """``day, equity, ret, drawdown, active`` of all accounts of ``daily`` together.  An account is
    worth ``capital`` before its first day and its last value after its last.

    Only days on which an account changes matter: the changes are summed over the accounts by
    day, and then over the days, of which there are few."""
    own = Window.partitionBy(key).orderBy("day")
    change = F.col("equity") - F.coalesce(F.lag("equity").over(own), F.lit(float(capital)))
    days = daily.withColumn("_change", change).groupBy("day").agg(F.sum("_change").alias("_change"), F.count("*").alias("active"))
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b"), F.countDistinct(key).alias("_accounts"))
    span = span.where("a is not null").select("_accounts", F.explode(F.sequence("a", "b")).alias("day"))
    order = Window.partitionBy(F.lit(0)).orderBy("day")
    total = F.col("_accounts") * float(capital) + F.sum(F.coalesce("_change", F.lit(0.0))).over(order)
    out = span.join(days, "day", "left").withColumn("equity", total)
    before = F.lag("equity").over(order)
    return out.select(
        "day",
        "equity",
        F.when(before.isNull(), F.lit(0.0)).otherwise(div(F.col("equity"), before) - 1).alias("ret"),
        (div(F.col("equity"), F.max("equity").over(order)) - 1).alias("drawdown"),
        F.coalesce("active", F.lit(0)).alias("active"),
    )


def daily_positions(events: DataFrame, equity: DataFrame, keys) -> DataFrame:
    """End-of-day position: 0 from the first event, a trade's side from its entry, 0 after
    its exit; overlapping trades do not add up."""
    keys = _keys(keys)
    seed = first_event_time(events, keys).select(
        *keys, "_t", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("k")).alias("_o"), F.lit(0).alias("position")
    )
    entries = equity.select(
        *keys, F.col("t0").alias("_t"), F.struct(F.col("trade_no").alias("n"), F.lit(0).alias("k")).alias("_o"), F.col("side").alias("position")
    )
    exits = equity.select(
        *keys, F.col("t1").alias("_t"), F.struct(F.col("trade_no").alias("n"), F.lit(1).alias("k")).alias("_o"), F.lit(0).alias("position")
    )
    out = _calendar(seed.unionByName(entries).unionByName(exits), keys, "position")
    return out.withColumn("position", F.col("position").cast("int"))


def drawdown(daily: DataFrame, keys) -> DataFrame:
    """Drawdown of daily equity from its running peak, and the series' maximum drawdown."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = daily.withColumn("_peak", F.max("equity").over(w))
    d = d.withColumn("drawdown", F.when(F.col("_peak") != 0, div(F.col("equity") - F.col("_peak"), F.col("_peak"))))
    return d.withColumn("max_drawdown", F.min("drawdown").over(Window.partitionBy(*keys))).drop("_peak")


def _first_midnight(ts: Column) -> Column:
    """The first calendar day whose midnight is at or after ``ts``."""
    d = ts.cast("date")
    return F.when(d.cast("timestamp_ntz") == ts, d).otherwise(F.date_add(d, 1))


def buy_and_hold(ordered: DataFrame, daily: DataFrame, keys) -> DataFrame:
    """Buy-and-hold value capital*exp(running sum of event log returns), read at each
    strategy day's midnight (the last event at or before it), capital before any event."""
    keys = _keys(keys)
    r = event_returns(ordered, keys, first_zero=True)
    r = running(r, keys, {"_cum": ("sum", "r")})
    r = r.withColumn("_value", F.col("capital") * F.exp("_cum"))
    first_day = daily.groupBy(*keys).agg(F.min("day").alias("_d0"))
    # An event read before the first strategy day is carried into it.
    reads = r.join(first_day, keys).withColumn("day", F.greatest(_first_midnight(F.col("t0")), F.col("_d0")))
    last = reads.groupBy(*keys, "day").agg(F.max_by("_value", "t0").alias("_v"))
    out = daily.select(*keys, "day").join(last, keys + ["day"], "left")
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cap = ordered.select(*keys, "capital").dropDuplicates(keys)
    out = out.withColumn("_v", F.last("_v", ignorenulls=True).over(w)).join(cap, keys)
    out = out.withColumn("bnh", F.coalesce(F.col("_v"), F.col("capital")))
    return out.select(
        *keys,
        "day",
        "bnh",
        (F.max_by("bnh", "day").over(Window.partitionBy(*keys)) / F.col("capital") - 1.0).alias("bnh_return"),
    )


def equity_kpis(daily: DataFrame, equity: DataFrame, capital: DataFrame, keys, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """KPIs per series from daily equity (log returns annualised with ``periods`` per
    year), its drawdown and the kept trades; series with fewer than two days give none.
    Return, volatility and Sharpe are NULL for a ruined account."""
    keys = _keys(keys)
    dd = drawdown(daily, keys)
    w = Window.partitionBy(*keys).orderBy("day")
    prev = F.lag("equity").over(w)
    d = dd.withColumn("_d", F.when(prev.isNull(), F.lit(0.0)).otherwise(F.log(div(F.col("equity"), prev))))
    a = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_days"),
        F.stddev_samp("_d").alias("_s"),
        F.avg("_d").alias("_m"),
        F.max_by("equity", "day").alias("final_equity"),
        F.min("drawdown").alias("max_drawdown"),
    )
    t = equity.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_trades"),
        F.count_if("win").alias("_wins"),
        F.max(F.col("ruined").cast("int")).alias("_ruined"),
    )
    a = a.filter(F.col("_days") >= 2).join(t, keys, "left").join(capital.select(*keys, "capital"), keys, "left")
    ruined = F.coalesce(F.col("_ruined"), F.lit(0)) == 1
    zero = F.col("_s") == 0
    root = math.sqrt(periods)
    ann_vol = F.when(ruined, F.lit(None)).when(zero, F.lit(0.0)).otherwise(F.col("_s") * root)
    ann_ret = F.when(ruined, F.lit(None)).when(zero, F.lit(0.0)).otherwise(F.expm1(F.col("_m") * periods))
    sharpe = F.when(ruined, F.lit(None)).when(zero, F.lit(0.0)).otherwise(div(ann_ret, ann_vol))
    trades = F.coalesce(F.col("_trades"), F.lit(0)).cast("long")
    return a.select(
        *keys,
        "final_equity",
        (F.col("final_equity") / F.col("capital") - 1.0).alias("total_return"),
        ann_ret.cast("double").alias("ann_return"),
        ann_vol.cast("double").alias("ann_vol"),
        sharpe.cast("double").alias("sharpe"),
        "max_drawdown",
        trades.alias("trades"),
        F.when(trades > 0, 100.0 * F.col("_wins") / trades).otherwise(F.lit(0.0)).alias("win_pct"),
    )


# Event statistics -----------------------------------------------------------------------


def active_win_rate(ordered: DataFrame, keys) -> DataFrame:
    """Percent of positive returns among rows after a non-zero (or missing) signal."""
    keys = _keys(keys)

    def build(h, w):
        prev = F.lag("signal").over(w)
        active = (F.col(IDX) == 0) | prev.isNull() | (prev != 0)
        r = F.log(div(F.col("close"), F.lag("close").over(w)))
        return h.select("*", active.alias("_active"), r.alias("r"))

    s = chunked_windows(ordered, keys, build, before=1)
    a = s.groupBy(*keys).agg(
        F.count_if("_active").alias("n_active"),
        F.count_if(F.col("_active") & (F.col("r") > 0)).alias("_wins"),
    )
    return a.select(*keys, F.col("n_active").cast("long"), (100.0 * div(F.col("_wins"), F.col("n_active"))).alias("win_pct"))


def signal_transitions(ordered: DataFrame, keys) -> DataFrame:
    keys = _keys(keys)

    def build(h, w):
        return h.withColumn("transition", (F.col("signal") - F.lag("signal").over(w)).cast("int"))

    s = chunked_windows(ordered, keys, build, before=1).filter(F.col("transition").isNotNull())
    return s.groupBy(*keys, "transition").agg(F.count(F.lit(1)).alias("n"))


def forward_return_by_label(ordered: DataFrame, keys) -> DataFrame:
    """Mean, count and share positive of the next event's log return per label, and a
    verdict on whether sell labels precede falls and buy labels rises."""
    keys = _keys(keys)

    def build(h, w):
        r = F.log(div(F.col("close"), F.lag("close").over(w)))
        return h.withColumn("_r", r)

    s = chunked_windows(ordered, keys, build, before=1)

    def build2(h, w):
        return h.withColumn("_fwd", F.lead("_r").over(w))

    s = chunked_windows(s, keys, build2, after=1).filter(F.col("_fwd").isNotNull())
    a = s.groupBy(*keys, "label").agg(
        F.bround(F.avg("_fwd"), 4).alias("mean_fwd"),
        F.count(F.lit(1)).alias("n"),
        F.bround(100.0 * F.avg((F.col("_fwd") > 0).cast("double")), 4).alias("win_pct"),
    )
    w = Window.partitionBy(*keys)
    sell = F.coalesce(F.max(F.when(F.col("label") == -1, F.col("mean_fwd"))).over(w), F.lit(0.0))
    buy = F.coalesce(F.max(F.when(F.col("label") == 1, F.col("mean_fwd"))).over(w), F.lit(0.0))
    verdict = F.when((sell < 0) & (buy > 0), "correct").when(sell < buy, "moderate").otherwise("incorrect")
    return a.withColumn("verdict", verdict)


def class_distribution(events: DataFrame, keys, col: str = "label") -> DataFrame:
    keys = _keys(keys)
    c = events.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
    name = F.when(F.col(col) == -1, "Sell").when(F.col(col) == 0, "Hold").when(F.col(col) == 1, "Buy")
    return c.select(
        *keys,
        col,
        name.alias("name"),
        "n",
        (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy(*keys))).alias("pct"),
    )


def concurrency_points(events: DataFrame, keys) -> DataFrame:
    """Open-label count at every distinct t0 or t1 of a series: +1 at t0, -1 at t1."""
    keys = _keys(keys)
    deltas = events.select(
        *keys,
        F.explode(F.array(F.struct(F.col("t0").alias("point"), F.lit(1).alias("d")), F.struct(F.col("t1").alias("point"), F.lit(-1).alias("d")))).alias("_e"),
    ).select(*keys, "_e.point", "_e.d")
    pts = deltas.groupBy(*keys, "point").agg(F.sum("d").alias("_d"))
    pts = index_series(pts, keys, ["point"])
    return running(pts, keys, {"concurrency": ("sum", "_d")}).withColumn("concurrency", F.col("concurrency").cast("long"))


def uniqueness_weights(events: DataFrame, keys) -> DataFrame:
    """Mean of 1/concurrency over the points inside each event's [t0, t1] with positive
    concurrency, from prefix sums over the points and two equi-joins; an event with no
    such point takes the mean weight of its series."""
    keys = _keys(keys)
    c = concurrency_points(events, keys)
    pos = F.col("concurrency") > 0
    c = c.withColumn("_u", F.when(pos, 1.0 / F.col("concurrency")).otherwise(F.lit(0.0))).withColumn(
        "_k", pos.cast("long")
    )
    c = running(c, keys, {"_su": ("sum", "_u"), "_sk": ("sum", "_k")})
    start = c.select(*keys, F.col("point").alias("t0"), (F.col("_su") - F.col("_u")).alias("_su0"), (F.col("_sk") - F.col("_k")).alias("_sk0"))
    end = c.select(*keys, F.col("point").alias("t1"), F.col("_su").alias("_su1"), F.col("_sk").alias("_sk1"))
    e = events.join(start, keys + ["t0"]).join(end, keys + ["t1"])
    e = e.withColumn("_w", div(F.col("_su1") - F.col("_su0"), (F.col("_sk1") - F.col("_sk0")).cast("double")))
    # The fallback mean is an aggregate joined back, not a window over all of a
    # series' events.
    means = e.groupBy(*keys).agg(F.avg("_w").alias("_mean_w"))
    e = e.join(means, keys, "left")
    return e.withColumn("weight", F.coalesce(F.col("_w"), F.col("_mean_w"))).drop(
        "_su0", "_sk0", "_su1", "_sk1", "_w", "_mean_w"
    )


__all__ = [
    "with_params",
    "order_events",
    "event_returns",
    "position_returns",
    "return_ratios",
    "trade_stats",
    "trade_returns",
    "compound_equity",
    "daily_equity",
    "daily_positions",
    "drawdown",
    "buy_and_hold",
    "equity_kpis",
    "active_win_rate",
    "signal_transitions",
    "forward_return_by_label",
    "class_distribution",
    "concurrency_points",
    "uniqueness_weights",
]
