"""Jobs whose results SQL cannot state simply (recurrences, arrays, wavelets, barrier
paths) against direct per-instrument loops written from the published formulas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.features import frac_diff_weights
from tidemark.jobs import bars as BJ
from tidemark.jobs import tick_features as T
from tidemark.operators import indicators, oscillators
from tidemark.plans.series import CHUNK_CONF

from conftest import data_dir

OHLCV = ["open", "high", "low", "close", "volume"]


def tick_frame(folder: str, fields, positive_close: bool = False) -> pd.DataFrame:
    t = pd.read_parquet(f"{data_dir(folder)}/ticks.parquet")
    t = t[t["ts"].notna()]
    for f in fields:
        t = t[t[f].notna()]
    if positive_close:
        t = t[t["close"] > 0]
    t = t.drop_duplicates("tick_id")
    return t.sort_values(["symbol", "ts", "tick_id"]).reset_index(drop=True)


def per_symbol(frame: pd.DataFrame, fn) -> pd.DataFrame:
    parts = []
    for _, g in frame.groupby("symbol", sort=False):
        g = g.reset_index(drop=True)
        out = fn(g)
        out["tick_id"] = g["tick_id"].to_numpy()
        parts.append(out)
    return pd.concat(parts, ignore_index=True)


def ffill_default(values, default):
    out, last = [], None
    for v in values:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(default if last is None else last)
        else:
            out.append(v)
            last = v
    return out


def compare(got: pd.DataFrame, want: pd.DataFrame, cols, rel=1e-7, abs_=1e-9):
    g = got.set_index("tick_id").sort_index()
    w = want.set_index("tick_id").sort_index()
    assert len(g) == len(w)
    assert (g.index == w.index).all()
    for c in cols:
        a = g[c].to_numpy(dtype="float64")
        b = w[c].to_numpy(dtype="float64")
        ok = np.isclose(a, b, rtol=rel, atol=abs_, equal_nan=True)
        assert ok.all(), (c, g.index[~ok][:5].tolist(), a[~ok][:5], b[~ok][:5])


def ema(xs, a):
    out, y = [], None
    for x in xs:
        y = x if y is None else a * x + (1 - a) * y
        out.append(y)
    return out


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rsi(spark, folder):
    def fn(g):
        c = g["close"].tolist()
        ag = al = None
        raw = [float("nan")]
        for i in range(1, len(c)):
            d = c[i] - c[i - 1]
            gain, loss = max(d, 0.0), max(-d, 0.0)
            ag = gain if ag is None else gain / 14 + (1 - 1 / 14) * ag
            al = loss if al is None else loss / 14 + (1 - 1 / 14) * al
            if al == 0:
                raw.append(100.0 if ag > 0 else float("nan"))
            else:
                raw.append(100 - 100 / (1 + ag / al))
        return pd.DataFrame({"rsi": ffill_default(raw, 50.0)})

    want = per_symbol(tick_frame(folder, OHLCV), fn)
    compare(T.rsi(spark, data_dir(folder)).toPandas(), want, ["rsi"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_macd_trix_tsi(spark, folder):
    def fn(g):
        c = g["close"].tolist()
        line = [a - b for a, b in zip(ema(c, 2 / 13), ema(c, 2 / 27))]
        sig = ema(line, 2 / 10)
        e3 = ema(ema(ema(c, 2 / 16), 2 / 16), 2 / 16)
        trix = [0.0] + [100 * (e3[i] / e3[i - 1] - 1) for i in range(1, len(e3))]
        m = [c[i] - c[i - 1] for i in range(1, len(c))]
        num = ema(ema(m, 2 / 26), 2 / 14)
        den = ema(ema([abs(x) for x in m], 2 / 26), 2 / 14)
        raw = [float("nan")] + [100 * n / d if d != 0 else float("nan") for n, d in zip(num, den)]
        return pd.DataFrame(
            {"macd": line, "macd_signal": sig, "macd_diff": [a - b for a, b in zip(line, sig)], "trix": trix,
             "tsi": ffill_default(raw, 0.0)}
        )

    want = per_symbol(tick_frame(folder, OHLCV), fn)
    d = data_dir(folder)
    compare(T.macd(spark, d).toPandas(), want, ["macd", "macd_signal", "macd_diff"])
    compare(T.trix(spark, d).toPandas(), want, ["trix"])
    compare(T.true_strength_index(spark, d).toPandas(), want, ["tsi"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_kama(spark, folder):
    def fn(g):
        c = g["close"].tolist()
        out = []
        for i, x in enumerate(c):
            if i < 10:
                out.append(x)
                continue
            vol = sum(abs(c[k] - c[k - 1]) for k in range(i - 9, i + 1))
            er = abs(c[i] - c[i - 10]) / vol if vol != 0 else 0.0
            sc = (er * (2 / 3 - 2 / 31) + 2 / 31) ** 2
            out.append(out[-1] + sc * (x - out[-1]))
        return pd.DataFrame({"kama": out})

    want = per_symbol(tick_frame(folder, OHLCV), fn)
    compare(T.kama(spark, data_dir(folder)).toPandas(), want, ["kama"])


def atr_loop(h, lo, c, n):
    tr = [0.0] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, len(c))]
    atr = []
    for i in range(len(c)):
        if i < n - 1:
            atr.append(0.0)
        elif i == n - 1:
            atr.append(sum(tr[: n]) / n)
        else:
            atr.append((atr[-1] * (n - 1) + tr[i]) / n)
    return tr, atr


@pytest.mark.parametrize("folder", FOLDERS)
def test_wilder_atr(spark, folder):
    def fn(g):
        tr, atr = atr_loop(g["high"].tolist(), g["low"].tolist(), g["close"].tolist(), 14)
        return pd.DataFrame({"tr": tr, "atr": atr})

    want = per_symbol(tick_frame(folder, ["high", "low", "close"]), fn)
    compare(T.wilder_atr(spark, data_dir(folder)).toPandas(), want, ["tr", "atr"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_adx(spark, folder):
    def fn(g):
        h, lo, c = g["high"].tolist(), g["low"].tolist(), g["close"].tolist()
        sp = sn = st = sd = None
        pos_raw, neg_raw, dx_raw = [float("nan")], [float("nan")], [float("nan")]
        for i in range(1, len(c)):
            up, dn = h[i] - h[i - 1], lo[i - 1] - lo[i]
            pdm = up if up > dn and up > 0 else 0.0
            ndm = dn if dn > up and dn > 0 else 0.0
            tr = max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1]))
            sp = pdm if sp is None else pdm / 14 + 13 / 14 * sp
            sn = ndm if sn is None else ndm / 14 + 13 / 14 * sn
            st = tr if st is None else tr / 14 + 13 / 14 * st
            pos_raw.append(100 * sp / st if st != 0 else float("nan"))
            neg_raw.append(100 * sn / st if st != 0 else float("nan"))
        pos = ffill_default(pos_raw, 0.0)
        neg = ffill_default(neg_raw, 0.0)
        for i in range(1, len(c)):
            tot = pos[i] + neg[i]
            dx_raw.append(100 * abs(pos[i] - neg[i]) / tot if tot != 0 else float("nan"))
        dx = ffill_default(dx_raw, 0.0)
        adx = [0.0]
        for i in range(1, len(c)):
            sd = dx[i] if sd is None else dx[i] / 14 + 13 / 14 * sd
            adx.append(sd)
        return pd.DataFrame({"adx": adx, "adx_pos": pos, "adx_neg": neg})

    want = per_symbol(tick_frame(folder, OHLCV), fn)
    compare(T.average_directional_index(spark, data_dir(folder)).toPandas(), want, ["adx", "adx_pos", "adx_neg"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_windowed_oscillators(spark, folder):
    def fn(g):
        h, lo, c, v = (g[k].to_numpy() for k in ("high", "low", "close", "volume"))
        n = len(c)
        tp = (h + lo + c) / 3
        out = {k: [] for k in ("cci", "stoch", "mfi", "cmf", "uo", "aroon_up", "aroon_down", "bbm", "bbp", "kcp")}
        for i in range(n):
            s20 = slice(max(0, i - 19), i + 1)
            m = tp[s20].mean()
            d = np.abs(tp[s20] - m).mean()
            out["cci"].append((tp[i] - m) / (0.015 * d) if d != 0 else np.nan)
            s14 = slice(max(0, i - 13), i + 1)
            hh, ll = h[s14].max(), lo[s14].min()
            out["stoch"].append(100 * (c[i] - ll) / (hh - ll) if hh != ll else np.nan)
            pos = sum(tp[k] * v[k] for k in range(max(1, i - 13), i + 1) if tp[k] > tp[k - 1])
            neg = sum(tp[k] * v[k] for k in range(max(1, i - 13), i + 1) if tp[k] < tp[k - 1])
            if neg == 0:
                out["mfi"].append(100.0 if pos > 0 else np.nan)
            else:
                den = 1 + pos / neg
                out["mfi"].append(100 - 100 / den if den != 0 else np.nan)
            clv = np.where(h[s20] == lo[s20], 0.0, ((c[s20] - lo[s20]) - (h[s20] - c[s20])) / np.where(h[s20] == lo[s20], 1, h[s20] - lo[s20]))
            sv = v[s20].sum()
            out["cmf"].append((clv * v[s20]).sum() / sv if sv != 0 else np.nan)
            rs = []
            for w in (7, 14, 28):
                bp = tr = 0.0
                for k in range(max(0, i - w + 1), i + 1):
                    pc = c[k - 1] if k > 0 else None
                    mn = min(lo[k], pc) if pc is not None else lo[k]
                    mx = max(h[k], pc) if pc is not None else h[k]
                    bp += c[k] - mn
                    tr += mx - mn
                rs.append(bp / tr if tr != 0 else None)
            out["uo"].append(np.nan if None in rs else 100 * (4 * rs[0] + 2 * rs[1] + rs[2]) / 7)
            s26 = slice(max(0, i - 25), i + 1)
            hi_w, lo_w = h[s26], lo[s26]
            a_hi = len(hi_w) - 1 - int(np.argmax(hi_w))
            a_lo = len(lo_w) - 1 - int(np.argmin(lo_w))
            out["aroon_up"].append(4.0 * (25 - a_hi))
            out["aroon_down"].append(4.0 * (25 - a_lo))
            bbm = c[s20].mean()
            sd = c[s20].std(ddof=0)
            out["bbm"].append(bbm)
            out["bbp"].append((c[i] - (bbm - 2 * sd)) / (4 * sd) if sd != 0 else np.nan)
            s10 = slice(max(0, i - 9), i + 1)
            kch = ((4 * h[s10] - 2 * lo[s10] + c[s10]) / 3).mean()
            kcl = ((-2 * h[s10] + 4 * lo[s10] + c[s10]) / 3).mean()
            out["kcp"].append((c[i] - kcl) / (kch - kcl) if kch != kcl else np.nan)
        res = pd.DataFrame(out)
        for col, dflt in (("cci", 0.0), ("stoch", 50.0), ("mfi", 50.0), ("cmf", 0.0), ("uo", 50.0), ("bbp", 0.0), ("kcp", 0.0)):
            res[col] = ffill_default(res[col].tolist(), dflt)
        res["stoch_signal"] = res["stoch"].rolling(3, min_periods=1).mean()
        return res

    want = per_symbol(tick_frame(folder, OHLCV), fn)
    d = data_dir(folder)
    compare(T.commodity_channel_index(spark, d).toPandas(), want, ["cci"], rel=1e-6)
    compare(T.stochastic_oscillator(spark, d).toPandas(), want, ["stoch", "stoch_signal"])
    compare(T.money_flow_index(spark, d).toPandas(), want, ["mfi"], rel=1e-6)
    compare(T.chaikin_money_flow(spark, d).toPandas(), want, ["cmf"], rel=1e-6)
    compare(T.ultimate_oscillator(spark, d).toPandas(), want, ["uo"], rel=1e-6)
    compare(T.aroon(spark, d).toPandas(), want, ["aroon_up", "aroon_down"])
    compare(T.bollinger_bands(spark, d).toPandas(), want, ["bbm", "bbp"], rel=1e-6, abs_=1e-6)
    compare(T.keltner_channel(spark, d).toPandas(), want, ["kcp"], rel=1e-6, abs_=1e-6)


def returns_of(g):
    c = g["close"].to_numpy()
    return np.concatenate([[np.nan], np.log(c[1:]) - np.log(c[:-1])])


def ewm_loop(r, span=30):
    dcy = 1 - 2 / (span + 1)
    out = []
    for i in range(len(r)):
        js = [j for j in range(i + 1) if not np.isnan(r[j])]
        if len(js) < 2:
            out.append(np.nan)
            continue
        u = np.array([dcy ** (i - j) for j in js])
        x = r[js]
        su, suu = u.sum(), (u * u).sum()
        m = (u * x).sum() / su
        var = ((u * x * x).sum() / su - m * m) * su * su / (su * su - suu)
        out.append(math.sqrt(max(var, 0.0)))
    return np.array(out)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_ewm_volatility(spark, folder):
    def fn(g):
        return pd.DataFrame({"ewm_vol": ewm_loop(returns_of(g))})

    want = per_symbol(tick_frame(folder, ["close"], positive_close=True), fn)
    compare(T.ewm_volatility(spark, data_dir(folder)).toPandas(), want, ["ewm_vol"], rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frac_diff(spark, folder):
    # Generalised binomial coefficients by the gamma function.
    w = [math.gamma(k - 0.4) / math.gamma(-0.4) / math.gamma(k + 1) for k in range(150)]
    w += [-math.exp(math.lgamma(k - 0.4) - math.lgamma(k + 1)) / abs(math.gamma(-0.4)) for k in range(150, 282)]
    assert w[:5] == pytest.approx([1, -0.4, -0.12, -0.064, -0.0416])
    assert frac_diff_weights() == pytest.approx(w)

    def fn(g):
        c = g["close"].to_numpy()
        out = [float(np.dot(w, c[i - np.arange(282)])) if i >= 281 else 0.0 for i in range(len(c))]
        return pd.DataFrame({"close_ffd": out})

    want = per_symbol(tick_frame(folder, ["close"], positive_close=True), fn)
    compare(T.frac_diff(spark, data_dir(folder)).toPandas(), want, ["close_ffd"], rel=1e-9, abs_=1e-9)


LO = [-0.010597401785069032, 0.0328830116668852, 0.030841381835560764, -0.18703481171909309,
      -0.027983769416859854, 0.6308807679298589, 0.7148465705529157, 0.2303778133088965]


@pytest.mark.parametrize("folder", FOLDERS)
def test_wavelet(spark, folder):
    hi = [(-1) ** (j + 1) * LO[7 - j] for j in range(8)]

    def fn(g):
        x = g["close"].to_numpy()
        n = len(x)
        if n < 8:
            return pd.DataFrame({"close_cA": [np.nan] * n, "close_cD": [np.nan] * n})

        def at(p):
            if p < 0:
                return x[-p - 1]
            if p >= n:
                return x[2 * n - 1 - p]
            return x[p]

        k_count = (n + 7) // 2
        ca = [sum(LO[j] * at(2 * k + 1 - j) for j in range(8)) for k in range(k_count)]
        cd = [sum(hi[j] * at(2 * k + 1 - j) for j in range(8)) for k in range(k_count)]
        rows = [min(i, k_count - 1) for i in range(n)]
        return pd.DataFrame({"close_cA": [ca[k] for k in rows], "close_cD": [cd[k] for k in rows]})

    want = per_symbol(tick_frame(folder, ["close"]), fn)
    compare(T.wavelet_features(spark, data_dir(folder)).toPandas(), want, ["close_cA", "close_cD"], rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_sequence_windows(spark, folder):
    frame = tick_frame(folder, OHLCV)
    got = T.sequence_windows(spark, data_dir(folder)).toPandas().set_index("tick_id")
    n_expected = sum(max(len(g) - 48, 0) for _, g in frame.groupby("symbol"))
    assert len(got) == n_expected
    g = frame[frame["symbol"] == frame["symbol"].iloc[0]].reset_index(drop=True)
    j = 60
    arr = g.loc[j - 48 : j - 1, OHLCV].to_numpy()
    want = arr / (arr[0] + 1e-8) - 1
    have = np.array([list(r) for r in got.loc[g.loc[j, "tick_id"], "window"]])
    assert have.shape == (48, 5)
    assert np.allclose(have, want.astype("float32"), rtol=1e-6, atol=1e-6)


def barrier_loop(g, pt, sl, n=12):
    """ATR barrier labels: first close at or past close +- factor * atr within n rows."""
    h, lo, c = g["high"].tolist(), g["low"].tolist(), g["close"].tolist()
    _, atr = atr_loop(h, lo, c, 24)
    ts = g["ts"].tolist()
    labels, vb = [], []
    for i in range(len(c)):
        up, dn = c[i] + pt * atr[i], c[i] - sl * atr[i]
        lab, t = 0, ts[min(i + n, len(c) - 1)]
        for j in range(i + 1, min(i + n, len(c) - 1) + 1):
            if c[j] >= up:
                lab, t = 1, ts[j]
                break
            if c[j] <= dn:
                lab, t = -1, ts[j]
                break
        labels.append(lab)
        vb.append(t)
    return labels, vb


@pytest.mark.parametrize("folder", FOLDERS)
def test_atr_triple_barrier(spark, folder):
    def fn(g):
        labels, vb = barrier_loop(g, 2.5, 1.5)
        return pd.DataFrame({"label": labels, "vb": [pd.Timestamp(t).value for t in vb]})

    want = per_symbol(tick_frame(folder, ["high", "low", "close"]), fn)
    got = BJ.atr_triple_barrier(spark, data_dir(folder)).toPandas()
    got["vb"] = got["vb_ts"].map(lambda t: pd.Timestamp(t).value)
    compare(got, want, ["label", "vb"], rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_triple_barrier_labels(spark, folder):
    frame = tick_frame(folder, ["close"], positive_close=True)
    rows = []
    for sym, g in frame.groupby("symbol"):
        g = g.reset_index(drop=True)
        c = g["close"].to_numpy()
        r_diff = returns_of(g)
        r_ratio = np.concatenate([[np.nan], np.log(c[1:] / c[:-1])])
        v12 = pd.Series(r_diff).rolling(12).std().to_numpy()
        v48 = pd.Series(r_diff).rolling(48).std().to_numpy()
        up = np.nan_to_num(v12 > v48) & ~np.isnan(v12) & ~np.isnan(v48)
        vol = ewm_loop(r_ratio)
        for i in range(len(c)):
            if not up[i] or (i > 0 and up[i - 1]):
                continue
            if np.isnan(vol[i]) or vol[i] == 0:
                continue
            hi_l, lo_l = c[i] * (1 + 2 * vol[i]), c[i] * (1 - 2 * vol[i])
            lab, end = 0, min(i + 12, len(c) - 1)
            for j in range(i + 1, min(i + 12, len(c) - 1) + 1):
                if c[j] >= hi_l:
                    lab, end = 1, j
                    break
                if c[j] <= lo_l:
                    lab, end = -1, j
                    break
            rows.append((g.loc[i, "tick_id"], lab, g.loc[end, "tick_id"], vol[i]))
    want = pd.DataFrame(rows, columns=["tick_id", "label", "end_tick_id", "target_vol"])
    got = BJ.triple_barrier_labels(spark, data_dir(folder)).toPandas()
    compare(got, want, ["label", "end_tick_id"], rel=0, abs_=0)
    compare(got, want, ["target_vol"], rel=1e-6)


def mean_of(x, i, n):
    part = x[max(0, i - n + 1) : i + 1]
    return sum(part) / len(part)


def ratio(a, b):
    return a / b if b else math.nan


def from_row_1(x, a):
    """The average that starts on row 1; row 0 has none."""
    return [0.0, *ema(x[1:], a)]


def place(x, i, n):
    part = x[max(0, i - n + 1) : i + 1]
    return (x[i] - min(part)) / (max(part) - min(part)) if max(part) - min(part) >= 1e-9 else math.nan


def trend_loop(g):
    h, lo, c = (g[x].tolist() for x in ("high", "low", "close"))
    rows = range(len(c))
    tr = [0.0] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in rows[1:]]
    plus, minus = ([0.0] + [abs(a[i] - b[i - 1]) for i in rows[1:]] for a, b in ((h, lo), (lo, h)))
    e = ema([a - b for a, b in zip(h, lo)], 0.2)
    share = [0.0 if not b else a / b for a, b in zip(e, ema(e, 0.2))]
    mid = [(a + b) / 2 for a, b in zip(h, lo)]
    out = {
        "sma_fast": [mean_of(c, i, 12) for i in rows], "sma_slow": [mean_of(c, i, 26) for i in rows],
        "ema_fast": ema(c, 2 / 13), "ema_slow": ema(c, 2 / 27),
        "mass_index": [sum(share[max(0, i - 24) : i + 1]) for i in rows],
        "dpo": [c[i - 11] - mean_of(c, i, 20) if i >= 11 else 0.0 for i in rows],
        "ao": [mean_of(mid, i, 5) - mean_of(mid, i, 34) for i in rows],
    }
    for name, x in (("pos", plus), ("neg", minus)):
        sums = [ratio(sum(x[max(0, i - 13) : i + 1]), sum(tr[max(0, i - 13) : i + 1])) if i else math.nan for i in rows]
        out[f"vortex_ind_{name}"] = ffill_default(sums, 1.0)
    out["vortex_ind_diff"] = [a - b for a, b in zip(out["vortex_ind_pos"], out["vortex_ind_neg"])]
    return out


def volume_loop(g):
    h, lo, c, v = (g[x].tolist() for x in ("high", "low", "close", "volume"))
    em, vpt, nvi = [math.nan], [0.0], [1000.0]
    for i in range(1, len(c)):
        em.append(1e8 * ratio((h[i] - h[i - 1] + lo[i] - lo[i - 1]) * (h[i] - lo[i]), 2 * v[i]))
        vpt.append(vpt[-1] + (v[i] * (c[i] / c[i - 1] - 1) if c[i - 1] else 0))
        nvi.append(nvi[-1] * c[i] / c[i - 1] if v[i] < v[i - 1] and c[i - 1] else nvi[-1])
    em = ffill_default(em, 0.0)
    fi = from_row_1([0.0] + [(c[i] - c[i - 1]) * v[i] for i in range(1, len(c))], 1 / 7)
    return {"fi": fi, "em": em, "sma_em": [mean_of(em, i, 14) for i in range(len(c))], "vpt": vpt, "nvi": nvi}


def rsi_loop(c):
    up = from_row_1([0.0] + [max(b - a, 0.0) for a, b in zip(c, c[1:])], 1 / 14)
    down = from_row_1([0.0] + [max(a - b, 0.0) for a, b in zip(c, c[1:])], 1 / 14)
    return ffill_default([math.nan if not a and not b else 100.0 if not b else 100 - 100 / (1 + a / b) for a, b in zip(up, down)], 50.0)


def cycle_loop(g):
    c, v = g["close"].tolist(), g["volume"].tolist()
    rows = range(len(c))
    r = {n: ffill_default([100 * ratio(c[i] - c[i - n], c[i - n]) if i >= n else 0.0 for i in rows], 0.0) for n in (10, 15, 20, 30)}
    kst = [mean_of(r[10], i, 10) + 2 * mean_of(r[15], i, 10) + 3 * mean_of(r[20], i, 10) + 4 * mean_of(r[30], i, 15) for i in rows]
    out = {"kst": kst, "kst_sig": [mean_of(kst, i, 9) for i in rows]}
    out["kst_diff"] = [a - b for a, b in zip(kst, out["kst_sig"])]
    m = [a - b for a, b in zip(ema(c, 2 / 24), ema(c, 2 / 51))]
    for _ in range(2):
        m = ema(ffill_default([100 * place(m, i, 10) for i in rows], 0.0), 0.5)
    out["stc"] = m
    strength = rsi_loop(c)
    out["stoch_rsi"] = ffill_default([place(strength, i, 14) for i in rows], 0.0)
    for name, x in (("stoch_rsi_k", "stoch_rsi"), ("stoch_rsi_d", "stoch_rsi_k")):
        out[name] = [mean_of(out[x], i, 3) for i in rows]
    for name, x in (("ppo", c), ("pvo", v)):
        fast, slow = ema(x, 2 / 13), ema(x, 2 / 27)
        out[name] = ffill_default([100 * ratio(a - b, b) for a, b in zip(fast, slow)], 0.0)
        out[f"{name}_signal"] = ema(out[name], 0.2)
        out[f"{name}_hist"] = [a - b for a, b in zip(out[name], out[f"{name}_signal"])]
    return out


def range_loop(g, n=10):
    h, lo, c = (g[x].tolist() for x in ("high", "low", "close"))
    rows = range(len(c))
    tr = [h[0] - lo[0]] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in rows[1:]]
    atr = []
    for i in rows:
        atr.append(0.0 if i < n - 1 else sum(tr[:n]) / n if i == n - 1 else (atr[-1] * (n - 1) + tr[i]) / n)
    top = [max(c[max(0, i - 13) : i + 1]) for i in rows]
    q = ffill_default([100 * ratio(a - b, b) for a, b in zip(c, top)], 0.0)
    growth = [1.0] + [ratio(b, a) for a, b in zip(c, c[1:])]
    return {
        "atr": atr,
        "ui": [math.sqrt(mean_of([x * x for x in q], i, 14)) for i in rows],
        "dr": ffill_default([100 * (x - 1) for x in growth], 0.0),
        "dlr": ffill_default([100 * math.log(x) if x > 0 else math.nan for x in growth], 0.0),
        "cr": ffill_default([100 * (ratio(x, c[0]) - 1) for x in c], 0.0),
    }


FAMILIES = {"trend_averages": trend_loop, "volume_pressure": volume_loop, "cycle_oscillators": cycle_loop, "range_and_returns": range_loop}


@pytest.mark.parametrize("chunk", [None, 500])
@pytest.mark.parametrize("name", FAMILIES)
def test_indicator_families(spark, name, chunk):
    """On the odd table, also where each instrument is cut into many chunks."""
    want = per_symbol(tick_frame("odd", OHLCV), lambda g: pd.DataFrame(FAMILIES[name](g)))
    if chunk:
        spark.conf.set(CHUNK_CONF, str(chunk))
    try:
        got = getattr(T, name)(spark, data_dir("odd")).toPandas()
    finally:
        spark.conf.unset(CHUNK_CONF)
    compare(got, want, [c for c in want.columns if c != "tick_id"], rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("chunk", [500, 10_000])
def test_equal_prices_over_chunk_edges(spark, chunk):
    """After 2,000 equal prices an index still is what it was before them."""
    draw = np.random.default_rng(1)
    close = np.concatenate([100 + draw.normal(size=300).cumsum(), np.full(2000, 90.0), 90 + draw.normal(size=50).cumsum()])
    rows = [("A", i, c + 1, c - 1, c) for i, c in enumerate(close.tolist())]
    rows = [(s, i, c, c, c) if 301 <= i < 2300 else (s, i, h, lo, c) for s, i, h, lo, c in rows]
    series = spark.createDataFrame(rows, "symbol string, idx long, high double, low double, close double")
    spark.conf.set(CHUNK_CONF, str(chunk))
    try:
        found = {f.__name__: f(series).orderBy("idx").toPandas()[f.__name__].to_numpy() for f in (oscillators.rsi, oscillators.tsi, oscillators.adx)}
    finally:
        spark.conf.unset(CHUNK_CONF)
    assert np.allclose(found["rsi"], rsi_loop(close.tolist()), atol=1e-6)
    assert found["rsi"][2299] == pytest.approx(found["rsi"][300]) and found["rsi"][2299] != 50
    moves = np.diff(close).tolist()
    slow, size = (ema(ema(x, 2 / 26), 2 / 14) for x in (moves, [abs(m) for m in moves]))
    assert np.allclose(found["tsi"][1:], [100 * a / b for a, b in zip(slow, size)], atol=1e-6)
    assert found["adx"][2299] > 1


def stops_loop(highs, lows, step=0.02, cap=0.2):
    """Wilder's stops: (stop, trend is up, trend starts here) of each row after the first."""
    rising, speed, extreme, stop, out = True, step, highs[0], lows[0], []
    for i in range(1, len(highs)):
        stop = stop + speed * (extreme - stop)
        turns = lows[i] < stop if rising else highs[i] > stop
        if turns:
            rising, speed, stop = not rising, step, extreme
            extreme = highs[i] if rising else lows[i]
        else:
            ahead = highs[i] > extreme if rising else lows[i] < extreme
            if ahead:
                speed, extreme = min(speed + step, cap), highs[i] if rising else lows[i]
            near = (lows if rising else highs)[max(i - 2, 0) : i]
            stop = min(stop, *near) if rising else max(stop, *near)
        out.append((stop, rising, turns))
    return out


@pytest.mark.parametrize("chunk", [40, 1_000_000])
def test_parabolic_sar(spark, chunk):
    """Chunks continue each other exactly, also within trends that outlast many chunks and
    through equal prices."""
    draw = np.random.default_rng(3)
    walk = 100 + draw.normal(0, 1, 300).cumsum()
    prices = {"walk": walk, "climb": np.arange(300.0) + 50, "flat": np.r_[walk[:50], np.full(150, walk[49]), walk[50:]], "one": walk[:1]}
    rows = [(s, i, x + 0.5 * (i % 3 > 0), x - 0.25 * (i % 2), x) for s, xs in prices.items() for i, x in enumerate(xs.tolist())]
    rows += [("still", i, 9.0 - (i > 4), 9.0 - (i > 4), 8.0) for i in range(200)]
    series = spark.createDataFrame(rows, "symbol string, idx long, high double, low double, close double")
    spark.conf.set(CHUNK_CONF, str(chunk))
    try:
        got = indicators.parabolic_sar(series).toPandas().sort_values(["symbol", "idx"])
    finally:
        spark.conf.unset(CHUNK_CONF)
    assert len(got) == len(rows)
    for _, g in got.groupby("symbol"):
        want = stops_loop(g.high.tolist(), g.low.tolist())
        found = zip(g.psar_up.tolist(), g.psar_down.tolist(), (g.psar_up_start + g.psar_down_start).tolist(), strict=True)
        found = [(down if up != up else up, up == up, bool(turns)) for up, down, turns in found]
        assert found[1:] == want
