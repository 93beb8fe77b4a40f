"""The full technical-indicator table (86 columns in five families: volume, volatility,
trend, momentum and returns) appended to an ordered OHLCV series.

The recurrences (exponential and Wilder smoothing, KAMA, PSAR and the indicators stacked
on them) run first, while rows are narrow, in one fused Arrow-batched pandas pass per
chunk.  All others are Spark window functions per ``(symbol, chunk)``, which share one
shuffle; after that the wide rows don't move any more.  Undefined values are forward filled
and then take a neutral default (50 for RSI, MFI, stochastic and ultimate oscillator,
-50 for Williams %R, 1 for vortex, otherwise 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import recurrences
from tidemark.functions.columns import div
from tidemark.plans.series import CHUNK, HOME, IDX, halo, held_rows, scan_chunks, warmup_rows

KEY = "symbol"

# Output names of the indicator table, by family, in table order.
VOLUME = ["volume_adi", "volume_obv", "volume_cmf", "volume_fi", "volume_em", "volume_sma_em", "volume_vpt",
          "volume_vwap", "volume_mfi", "volume_nvi"]
VOLATILITY = ["volatility_bbm", "volatility_bbh", "volatility_bbl", "volatility_bbw", "volatility_bbp",
              "volatility_bbhi", "volatility_bbli", "volatility_kcc", "volatility_kch", "volatility_kcl",
              "volatility_kcw", "volatility_kcp", "volatility_kchi", "volatility_kcli", "volatility_dcl",
              "volatility_dch", "volatility_dcm", "volatility_dcw", "volatility_dcp", "volatility_atr",
              "volatility_ui"]
TREND = ["trend_macd", "trend_macd_signal", "trend_macd_diff", "trend_sma_fast", "trend_sma_slow",
         "trend_ema_fast", "trend_ema_slow", "trend_vortex_ind_pos", "trend_vortex_ind_neg",
         "trend_vortex_ind_diff", "trend_trix", "trend_mass_index", "trend_dpo", "trend_kst", "trend_kst_sig",
         "trend_kst_diff", "trend_ichimoku_conv", "trend_ichimoku_base", "trend_ichimoku_a", "trend_ichimoku_b",
         "trend_stc", "trend_adx", "trend_adx_pos", "trend_adx_neg", "trend_cci", "trend_visual_ichimoku_a",
         "trend_visual_ichimoku_b", "trend_aroon_up", "trend_aroon_down", "trend_aroon_ind", "trend_psar_up",
         "trend_psar_down", "trend_psar_up_indicator", "trend_psar_down_indicator"]
MOMENTUM = ["momentum_rsi", "momentum_stoch_rsi", "momentum_stoch_rsi_k", "momentum_stoch_rsi_d", "momentum_tsi",
            "momentum_uo", "momentum_stoch", "momentum_stoch_signal", "momentum_wr", "momentum_ao", "momentum_roc",
            "momentum_ppo", "momentum_ppo_signal", "momentum_ppo_hist", "momentum_pvo", "momentum_pvo_signal",
            "momentum_pvo_hist", "momentum_kama"]
OTHERS = ["others_dr", "others_dlr", "others_cr"]
ALL = VOLUME + VOLATILITY + TREND + MOMENTUM + OTHERS

_FUSED = [
    "volume_fi", "volatility_atr", "trend_ema_fast", "trend_ema_slow", "trend_mass_index", "trend_stc",
    "momentum_stoch_rsi", "momentum_stoch_rsi_k", "momentum_stoch_rsi_d", "momentum_ppo", "momentum_ppo_signal",
    "momentum_ppo_hist", "momentum_pvo", "momentum_pvo_signal", "momentum_pvo_hist", "trend_psar_up",
    "trend_psar_down", "trend_psar_up_indicator", "trend_psar_down_indicator",
]


def _windowed(h: DataFrame, w: Window) -> DataFrame:
    """All bounded-window indicators over one window spec; undefined values are left NULL for a
    single forward fill afterwards.  They reach back 80 rows at most."""
    H, L, C, V = (F.col(c) for c in ("high", "low", "close", "volume"))
    TP = (H + L + C) / 3.0
    CLV = F.when(H == L, F.lit(0.0)).otherwise(div((C - L) - (H - C), H - L))

    def fr(w, n):
        return w.rowsBetween(-(n - 1), 0)

    pc, ph, pl, pv = (F.lag(c).over(w) for c in ("close", "high", "low", "volume"))
    ptp = F.lag(TP).over(w)
    h = h.select(
        "*",
        pc.alias("_pc"),
        (CLV * V).alias("_adi_x"),
        F.when(pc.isNotNull() & (C < pc), -V).otherwise(V).alias("_obv_x"),
        F.when(TP > ptp, TP * V).otherwise(F.lit(0.0)).alias("_mpos"),
        F.when(TP < ptp, TP * V).otherwise(F.lit(0.0)).alias("_mneg"),
        div(F.sum(CLV * V).over(fr(w, 20)), F.sum(V).over(fr(w, 20))).alias("volume_cmf"),
        div(F.sum(TP * V).over(fr(w, 14)), F.sum(V).over(fr(w, 14))).alias("volume_vwap"),
        (div(((H - ph) + (L - pl)) * (H - L), 2 * V) * 1e8).alias("volume_em"),
        F.when(V < pv, div(C, pc)).otherwise(F.lit(1.0)).alias("_nvi_f"),
        (V * (div(C, pc) - 1.0)).alias("_vpt_x"),
        F.avg(C).over(fr(w, 20)).alias("volatility_bbm"),
        F.stddev_pop(C).over(fr(w, 20)).alias("_bbs"),
        F.avg(TP).over(fr(w, 10)).alias("volatility_kcc"),
        F.avg((4 * H - 2 * L + C) / 3.0).over(fr(w, 10)).alias("volatility_kch"),
        F.avg((-2 * H + 4 * L + C) / 3.0).over(fr(w, 10)).alias("volatility_kcl"),
        F.min(L).over(fr(w, 20)).alias("volatility_dcl"),
        F.max(H).over(fr(w, 20)).alias("volatility_dch"),
        (100.0 * div(C - F.max(C).over(fr(w, 14)), F.max(C).over(fr(w, 14)))).alias("_dd"),
        F.avg(C).over(fr(w, 12)).alias("trend_sma_fast"),
        F.avg(C).over(fr(w, 26)).alias("trend_sma_slow"),
        div(F.sum(F.abs(H - pl)).over(fr(w, 14)), F.sum(F.greatest(H, pc) - F.least(L, pc)).over(fr(w, 14))).alias("trend_vortex_ind_pos"),
        div(F.sum(F.abs(L - ph)).over(fr(w, 14)), F.sum(F.greatest(H, pc) - F.least(L, pc)).over(fr(w, 14))).alias("trend_vortex_ind_neg"),
        (F.lag("close", 11).over(w) - F.avg(C).over(fr(w, 20))).alias("trend_dpo"),
        *[(100.0 * div(C - F.lag("close", r).over(w), F.lag("close", r).over(w))).alias(f"_roc{r}") for r in (10, 15, 20, 30)],
        ((F.max(H).over(fr(w, 9)) + F.min(L).over(fr(w, 9))) / 2.0).alias("trend_ichimoku_conv"),
        ((F.max(H).over(fr(w, 26)) + F.min(L).over(fr(w, 26))) / 2.0).alias("trend_ichimoku_base"),
        ((F.max(H).over(fr(w, 52)) + F.min(L).over(fr(w, 52))) / 2.0).alias("trend_ichimoku_b"),
        TP.alias("_tp"),
        F.collect_list(TP).over(fr(w, 20)).alias("_tp20"),
        F.avg(TP).over(fr(w, 20)).alias("_tpm"),
        F.collect_list(H).over(w.rowsBetween(-25, 0)).alias("_hi26"),
        F.collect_list(L).over(w.rowsBetween(-25, 0)).alias("_lo26"),
        F.max(H).over(fr(w, 14)).alias("_hh14"),
        F.min(L).over(fr(w, 14)).alias("_ll14"),
        F.when(F.col(IDX) >= 12, 100.0 * (div(C, F.lag("close", 12).over(w)) - 1.0)).otherwise(F.lit(0.0)).alias("momentum_roc"),
        (F.avg((H + L) / 2).over(fr(w, 5)) - F.avg((H + L) / 2).over(fr(w, 34))).alias("momentum_ao"),
        (100.0 * (div(C, pc) - 1.0)).alias("others_dr"),
        (100.0 * F.log(div(C, pc))).alias("others_dlr"),
    )
    bbh = F.col("volatility_bbm") + 2 * F.col("_bbs")
    bbl = F.col("volatility_bbm") - 2 * F.col("_bbs")
    bp = C - F.least(L, F.col("_pc"))
    tr = F.greatest(H, F.col("_pc")) - F.least(L, F.col("_pc"))
    uo_r = [div(F.sum(bp).over(fr(w, n)), F.sum(tr).over(fr(w, n))) for n in (7, 14, 28)]
    mad = F.aggregate("_tp20", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_tpm"))) / F.size("_tp20")
    p14, n14 = F.sum("_mpos").over(fr(w, 14)), F.sum("_mneg").over(fr(w, 14))
    h = h.select(
        "*",
        bbh.alias("volatility_bbh"),
        bbl.alias("volatility_bbl"),
        (100.0 * div(bbh - bbl, F.col("volatility_bbm"))).alias("volatility_bbw"),
        div(C - bbl, bbh - bbl).alias("volatility_bbp"),
        F.when(C > bbh, 1.0).otherwise(0.0).alias("volatility_bbhi"),
        F.when(C < bbl, 1.0).otherwise(0.0).alias("volatility_bbli"),
        (100.0 * div(F.col("volatility_kch") - F.col("volatility_kcl"), F.col("volatility_kcc"))).alias("volatility_kcw"),
        div(C - F.col("volatility_kcl"), F.col("volatility_kch") - F.col("volatility_kcl")).alias("volatility_kcp"),
        F.when(C > F.col("volatility_kch"), 1.0).otherwise(0.0).alias("volatility_kchi"),
        F.when(C < F.col("volatility_kcl"), 1.0).otherwise(0.0).alias("volatility_kcli"),
        ((F.col("volatility_dch") + F.col("volatility_dcl")) / 2.0).alias("volatility_dcm"),
        (100.0 * div(F.col("volatility_dch") - F.col("volatility_dcl"), F.col("volatility_bbm"))).alias("volatility_dcw"),
        div(C - F.col("volatility_dcl"), F.col("volatility_dch") - F.col("volatility_dcl")).alias("volatility_dcp"),
        F.sqrt(F.avg(F.col("_dd") * F.col("_dd")).over(fr(w, 14))).alias("volatility_ui"),
        F.avg("volume_em").over(fr(w, 14)).alias("volume_sma_em"),
        F.when((n14 == 0) & (p14 > 0), F.lit(100.0)).otherwise(F.lit(100.0) - div(F.lit(100.0), F.lit(1.0) + div(p14, n14))).alias("volume_mfi"),
        (
            F.avg("_roc10").over(fr(w, 10)) + 2 * F.avg("_roc15").over(fr(w, 10))
            + 3 * F.avg("_roc20").over(fr(w, 10)) + 4 * F.avg("_roc30").over(fr(w, 15))
        ).alias("trend_kst"),
        div(F.col("_tp") - F.col("_tpm"), 0.015 * mad).alias("trend_cci"),
        (4.0 * (F.lit(25) - (F.size("_hi26") - F.array_position("_hi26", F.array_max("_hi26"))))).alias("trend_aroon_up"),
        (4.0 * (F.lit(25) - (F.size("_lo26") - F.array_position("_lo26", F.array_min("_lo26"))))).alias("trend_aroon_down"),
        (100.0 * (4 * uo_r[0] + 2 * uo_r[1] + uo_r[2]) / 7.0).alias("momentum_uo"),
        (100.0 * div(C - F.col("_ll14"), F.col("_hh14") - F.col("_ll14"))).alias("momentum_stoch"),
        (-100.0 * div(F.col("_hh14") - C, F.col("_hh14") - F.col("_ll14"))).alias("momentum_wr"),
    )
    h = h.withColumn("trend_ichimoku_a", (F.col("trend_ichimoku_conv") + F.col("trend_ichimoku_base")) / 2.0)
    h = h.select(
        "*",
        F.coalesce(F.lag("trend_ichimoku_a", 26).over(w), F.lit(0.0)).alias("trend_visual_ichimoku_a"),
        F.coalesce(F.lag("trend_ichimoku_b", 26).over(w), F.lit(0.0)).alias("trend_visual_ichimoku_b"),
        F.avg("trend_kst").over(fr(w, 9)).alias("trend_kst_sig"),
    )
    h = h.withColumn("trend_vortex_ind_diff", F.col("trend_vortex_ind_pos") - F.col("trend_vortex_ind_neg"))
    h = h.withColumn("trend_kst_diff", F.col("trend_kst") - F.col("trend_kst_sig"))
    h = h.withColumn("trend_aroon_ind", F.col("trend_aroon_up") - F.col("trend_aroon_down"))
    return h.drop("_pc", "_mpos", "_mneg", "_bbs", "_dd", "_roc10", "_roc15", "_roc20", "_roc30", "_tp",
                  "_tp20", "_tpm", "_hi26", "_lo26", "_hh14", "_ll14")


_DEFAULTS = {
    "volume_cmf": 0.0, "volume_vwap": 0.0, "volume_em": 0.0, "volume_sma_em": 0.0, "volume_mfi": 50.0,
    "volatility_bbw": 0.0, "volatility_bbp": 0.0, "volatility_kcw": 0.0, "volatility_kcp": 0.0,
    "volatility_dcw": 0.0, "volatility_dcp": 0.0, "volatility_ui": 0.0,
    "trend_vortex_ind_pos": 1.0, "trend_vortex_ind_neg": 1.0, "trend_vortex_ind_diff": 0.0, "trend_dpo": 0.0,
    "trend_kst": 0.0, "trend_kst_sig": 0.0, "trend_kst_diff": 0.0, "trend_cci": 0.0,
    "momentum_uo": 50.0, "momentum_stoch": 50.0, "momentum_wr": -50.0, "momentum_roc": 0.0,
    "others_dr": 0.0, "others_dlr": 0.0,
}


# Running sums (the product for the last) of the columns beside them.
_RUNNING = {"volume_adi": "_adi_x", "volume_obv": "_obv_x", "volume_vpt": "_vpt_x", "volume_nvi": "_nvi_f"}
# Rows before a chunk whose filled values its own rows read.
_FILLED_BEFORE = 3


def recurrent_indicators(series: DataFrame, key: str = KEY) -> DataFrame:
    """``series`` with every recurrence-based indicator, in one Arrow-batched pass per chunk."""
    names = ["momentum_rsi", "trend_macd", "trend_macd_signal", "trend_macd_diff", "trend_trix", "momentum_tsi",
             "momentum_kama", "trend_adx", "trend_adx_pos", "trend_adx_neg", *_FUSED]
    fields = [T.StructField(c, T.DoubleType()) for c in names]

    def kernel(pdf):
        h, lo, c, v = (pdf[n].to_numpy(dtype="float64") for n in ("high", "low", "close", "volume"))
        ix = pdf[IDX].to_numpy()
        out = recurrences.extra_trend_momentum(h, lo, c, v, ix)
        out["momentum_rsi"] = recurrences.fill_forward(recurrences.rsi(c, 14).tolist(), 50.0)
        out["trend_macd"], out["trend_macd_signal"], out["trend_macd_diff"] = recurrences.macd(c)
        out["trend_trix"] = recurrences.trix(c)
        out["momentum_tsi"] = recurrences.tsi(c)
        out["momentum_kama"] = recurrences.kama(c, ix)
        out["trend_adx"], out["trend_adx_pos"], out["trend_adx_neg"] = recurrences.adx(h, lo, c)
        return out

    decay = 1.0 - (2.0 / 31) ** 2
    return scan_chunks(series, key, kernel, fields, before=warmup_rows(decay), pass_through=series.columns)


def windowed_indicators(series: DataFrame, key: str = KEY, lagged: Sequence[str] = ()) -> DataFrame:
    """``series`` with all indicators but the recurrence-based ones, and ``{col}_lag_{n}``, the value
    1 to 3 rows earlier, of the filled columns ``lagged``.

    Fills, running sums and lags continue within a chunk in the same pass as the windows.  What
    a chunk takes over from those before it stands in their last rows, a table with one row for
    each chunk.
    """
    size = max(held_rows(series), 80)
    h = halo(series, before=80, size=size)
    w = Window.partitionBy(key, CHUNK).orderBy(IDX)
    until = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = F.col(IDX) >= F.col(CHUNK) * size - _FILLED_BEFORE
    h = _windowed(h, w)
    sums = [(F.product if out == "volume_nvi" else F.sum)(F.when(F.col(HOME), F.col(x))).over(until).alias(out) for out, x in _RUNNING.items()]
    plain = [c for c in h.columns if c not in (*_DEFAULTS, *_RUNNING.values(), CHUNK, HOME)]
    h = h.select(
        *plain, CHUNK, HOME,
        *[F.last(F.when(filled, F.col(c)), ignorenulls=True).over(until).alias(c) for c in _DEFAULTS],
        *sums,
    )
    lags = {f"_{c}_{n}": (c, n) for c in ("momentum_stoch", *lagged) for n in range(1, _FILLED_BEFORE + 1)}
    h = h.select("*", *[F.lag(c, n).over(w).alias(name) for name, (c, n) in lags.items()])
    s = h.where(HOME).drop(HOME).checkpoint()

    # A chunk that others follow is full: its sums are complete in its last row, and what later
    # rows are filled with is known right before the first ones that the next chunk fills itself.
    at = F.col(IDX) % size
    edges = s.where(at.isin(size - 1, size - 1 - _FILLED_BEFORE) | (F.col(IDX) == 0))
    edges = edges.select(key, CHUNK, IDX, "close", *_RUNNING, *_DEFAULTS).checkpoint()
    ends = edges.where(F.col(IDX) % size > 0).groupBy(key, CHUNK).agg(
        *[F.max(F.when(at == size - 1, F.col(c))).alias(c) for c in _RUNNING],
        *[F.max(F.when(at != size - 1, F.col(c))).alias(c) for c in _DEFAULTS],
    )
    so_far = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    carried = ends.select(
        key, (F.col(CHUNK) + 1).alias(CHUNK),
        *[(F.product if c == "volume_nvi" else F.sum)(c).over(so_far).alias(f"_before_{c}") for c in _RUNNING],
        *[F.last(c, ignorenulls=True).over(so_far).alias(f"_before_{c}") for c in _DEFAULTS],
    )
    firsts = edges.where(F.col(IDX) == 0).select(key, F.col("close").alias("_c0"))
    s = s.join(F.broadcast(carried), [key, CHUNK], "left").join(F.broadcast(firsts), key, "left")

    def known(name: str, col: str):
        return F.coalesce(F.col(name), F.col(f"_before_{col}"), F.lit(_DEFAULTS[col]))

    def earlier(col: str, n: int):
        return F.when(F.col(IDX) >= n, known(f"_{col}_{n}", col))

    stoch = [earlier("momentum_stoch", 2), earlier("momentum_stoch", 1), known("momentum_stoch", "momentum_stoch")]
    total = sum((F.coalesce(x, F.lit(0.0)) for x in stoch), F.lit(0.0))
    added = {c: F.coalesce(F.col(f"_before_{c}"), F.lit(0.0)) + F.coalesce(F.col(c), F.lit(0.0)) for c in _RUNNING}
    added["volume_nvi"] = 1000.0 * (F.coalesce(F.col("_before_volume_nvi"), F.lit(1.0)) * F.coalesce(F.col("volume_nvi"), F.lit(1.0)))
    return s.select(
        *plain,
        *[known(c, c).alias(c) for c in _DEFAULTS],
        *[value.alias(c) for c, value in added.items()],
        (total / F.least(F.col(IDX) + 1, F.lit(3))).alias("momentum_stoch_signal"),
        (100.0 * (div(F.col("close"), F.col("_c0")) - 1.0)).alias("others_cr"),
        *[earlier(c, n).alias(f"{c}_lag_{n}") for c in lagged for n in range(1, _FILLED_BEFORE + 1)],
    )


def all_indicators(series: DataFrame, key: str = KEY) -> DataFrame:
    """Append the 86 indicator columns to an OHLCV series with ``symbol`` and ``idx``."""
    s = windowed_indicators(recurrent_indicators(series, key), key)
    return s.select(*series.columns, *[F.col(c).cast("double").alias(c) for c in ALL])
