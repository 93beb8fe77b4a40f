"""Sequential recurrence kernels run on one chunk of one series inside a pandas task.

Each kernel takes numpy arrays in series order plus the global row index ``idx`` and
returns numpy arrays.  A chunk normally starts with warm-up rows copied from the
previous chunk; when its first row has ``idx == 0`` it is the true start of the series
and the documented seeding rules apply exactly.  Undefined values are NaN here and
become NULL in Spark.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np

NAN = float("nan")


def ema(x, a: float) -> list[float]:
    """y = a*x + (1-a)*y', seeded with the first value."""
    b = 1.0 - a
    out = [0.0] * len(x)
    y = 0.0
    for i, v in enumerate(x):
        y = v if i == 0 else a * v + b * y
        out[i] = y
    return out


def fill_forward(values: list[float], default: float) -> list[float]:
    """Undefined (NaN) values take the last defined earlier value, else ``default``."""
    last = default
    out = [0.0] * len(values)
    for i, v in enumerate(values):
        if v != v:
            out[i] = last
        else:
            out[i] = v
            last = v
    return out


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder RSI; NaN where undefined (first row, or no gain and no loss yet)."""
    c = close.tolist()
    out = [NAN] * len(c)
    ag = al = 0.0
    keep = 1.0 - 1.0 / n
    for i in range(1, len(c)):
        d = c[i] - c[i - 1]
        g = d if d > 0 else 0.0
        lo = -d if -d > 0 else 0.0
        if i == 1:
            ag, al = g, lo
        else:
            ag = g / n + keep * ag
            al = lo / n + keep * al
        if al == 0.0:
            out[i] = 100.0 if ag > 0.0 else NAN
        else:
            out[i] = 100.0 - 100.0 / (1.0 + ag / al)
    return np.asarray(out)


def macd(close: np.ndarray, fast: int = 12, slow: int = 26, sign: int = 9):
    c = close.tolist()
    e1 = ema(c, 2.0 / (fast + 1))
    e2 = ema(c, 2.0 / (slow + 1))
    line = [a - b for a, b in zip(e1, e2)]
    sig = ema(line, 2.0 / (sign + 1))
    diff = [a - b for a, b in zip(line, sig)]
    return np.asarray(line), np.asarray(sig), np.asarray(diff)


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14):
    """ADX, +DI and -DI with Wilder smoothing seeded on the second row."""
    h, lo, c = high.tolist(), low.tolist(), close.tolist()
    m = len(c)
    adx_o, pos_o, neg_o = [0.0] * m, [0.0] * m, [0.0] * m
    keep = (n - 1.0) / n
    s_p = s_n = s_tr = s_dx = 0.0
    last_pos = last_neg = last_dx = 0.0
    for i in range(1, m):
        up = h[i] - h[i - 1]
        dn = lo[i - 1] - lo[i]
        pdm = up if (up > dn and up > 0) else 0.0
        ndm = dn if (dn > up and dn > 0) else 0.0
        tr = max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1]))
        if i == 1:
            s_p, s_n, s_tr = pdm, ndm, tr
        else:
            s_p = pdm / n + keep * s_p
            s_n = ndm / n + keep * s_n
            s_tr = tr / n + keep * s_tr
        if s_tr != 0.0:
            last_pos = 100.0 * s_p / s_tr
            last_neg = 100.0 * s_n / s_tr
        tot = last_pos + last_neg
        if tot != 0.0:
            last_dx = 100.0 * abs(last_pos - last_neg) / tot
        s_dx = last_dx if i == 1 else last_dx / n + keep * s_dx
        adx_o[i], pos_o[i], neg_o[i] = s_dx, last_pos, last_neg
    return np.asarray(adx_o), np.asarray(pos_o), np.asarray(neg_o)


def tsi(close: np.ndarray, slow: int = 25, fast: int = 13) -> np.ndarray:
    c = close.tolist()
    m = len(c)
    out = [0.0] * m
    if m < 2:
        return np.asarray(out)
    mom = [c[i] - c[i - 1] for i in range(1, m)]
    num = ema(ema(mom, 2.0 / (slow + 1)), 2.0 / (fast + 1))
    den = ema(ema([abs(v) for v in mom], 2.0 / (slow + 1)), 2.0 / (fast + 1))
    last = 0.0
    for i in range(1, m):
        d = den[i - 1]
        if d != 0.0:
            last = 100.0 * num[i - 1] / d
        out[i] = last
    return np.asarray(out)


def trix(close: np.ndarray, n: int = 15) -> np.ndarray:
    a = 2.0 / (n + 1)
    e3 = ema(ema(ema(close.tolist(), a), a), a)
    out = [0.0] * len(e3)
    for i in range(1, len(e3)):
        out[i] = 100.0 * (e3[i] / e3[i - 1] - 1.0) if e3[i - 1] != 0.0 else NAN
    return np.asarray(out)


def kama(close: np.ndarray, idx: np.ndarray, window: int = 10, fast: int = 2, slow: int = 30) -> np.ndarray:
    """Kaufman adaptive moving average; equals close on the first ``window`` rows of a series."""
    c = close.tolist()
    ix = idx.tolist()
    m = len(c)
    out = [0.0] * m
    fsc = 2.0 / (fast + 1)
    ssc = 2.0 / (slow + 1)
    absd = [0.0] + [abs(c[i] - c[i - 1]) for i in range(1, m)]
    prev = None
    for i in range(m):
        if ix[i] < window or i < window:
            out[i] = c[i]
            prev = c[i]
            continue
        vol = 0.0
        for k in range(i - window + 1, i + 1):
            vol += absd[k]
        er = abs(c[i] - c[i - window]) / vol if vol != 0.0 else 0.0
        sc = (er * (fsc - ssc) + ssc) ** 2
        prev = prev + sc * (c[i] - prev)
        out[i] = prev
    return np.asarray(out)


def wilder_atr(high: np.ndarray, low: np.ndarray, close: np.ndarray, idx: np.ndarray, n: int):
    """True range (0 on a series' first row) and Wilder ATR that is 0 during warm-up."""
    h, lo, c, ix = high.tolist(), low.tolist(), close.tolist(), idx.tolist()
    m = len(c)
    tr = [0.0] * m
    atr = [0.0] * m
    for i in range(m):
        if i == 0:
            tr[i] = 0.0
        else:
            tr[i] = max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1]))
    prev = 0.0
    for i in range(m):
        if ix[i] < n - 1:
            atr[i] = 0.0
        elif ix[i] == n - 1 and i >= n - 1:
            s = 0.0
            for k in range(i - n + 1, i + 1):
                s += tr[k]
            atr[i] = s / n
        else:
            if i == 0:
                prev = tr[i]
            atr[i] = (prev * (n - 1) + tr[i]) / n
        prev = atr[i]
    return np.asarray(tr), np.asarray(atr)


def ewm_std(r: np.ndarray, span: int = 30) -> np.ndarray:
    """Bias-corrected exponentially weighted standard deviation (NaN terms are skipped)."""
    d = 1.0 - 2.0 / (span + 1)
    d2 = d * d
    x = r.tolist()
    out = [NAN] * len(x)
    su = suu = sx = sxx = 0.0
    cnt = 0
    for i, v in enumerate(x):
        su *= d
        suu *= d2
        sx *= d
        sxx *= d
        if v == v:
            su += 1.0
            suu += 1.0
            sx += v
            sxx += v * v
            cnt += 1
        if cnt >= 2:
            mean = sx / su
            var = (sxx / su - mean * mean) * (su * su) / (su * su - suu)
            out[i] = math.sqrt(var) if var >= 0 else 0.0
    return np.asarray(out)


def psar(high: np.ndarray, low: np.ndarray, close: np.ndarray, step: float = 0.02, cap: float = 0.2):
    """Parabolic SAR: (up, down, up_start, down_start); up/down are NaN outside their trend."""
    return continued_psar(high, low, None, 0, step, cap)[0]


def continued_psar(high: np.ndarray, low: np.ndarray, state: list[float] | None, earlier: int, step: float, cap: float):
    """The columns of ``psar``, and the state after the last row: whether the trend is up, the
    acceleration, the extreme price and the stop.  With a ``state``, the first ``earlier`` rows
    are those before it; without one, the series starts here, rising, with its first low as stop."""
    h, lo = high.tolist(), low.tolist()
    m = len(h)
    up, dn, up_i, dn_i = [NAN] * m, [NAN] * m, [0.0] * m, [0.0] * m
    rising, af, ep, stop = state if state is not None else (1.0, step, h[0], lo[0])
    for i in range(1 if state is None else earlier, m):
        stop += af * (ep - stop)
        reversal = lo[i] < stop if rising else h[i] > stop
        if reversal:
            rising = 1.0 - rising
            stop, ep, af = ep, h[i] if rising else lo[i], step
        elif rising:
            if h[i] > ep:
                ep, af = h[i], min(af + step, cap)
            stop = min(stop, *lo[max(i - 2, 0) : i])
        else:
            if lo[i] < ep:
                ep, af = lo[i], min(af + step, cap)
            stop = max(stop, *h[max(i - 2, 0) : i])
        (up if rising else dn)[i] = stop
        (up_i if rising else dn_i)[i] = float(reversal)
    return tuple(map(np.asarray, (up, dn, up_i, dn_i))), [rising, af, ep, stop]


def ema_np(x: np.ndarray, n: int) -> np.ndarray:
    """EMA with a = 2/(n+1) seeded by the first value (NaN inputs keep the previous value)."""
    a = 2.0 / (n + 1)
    out = np.empty(len(x))
    y = float("nan")
    for i, v in enumerate(x.tolist()):
        if v != v:
            out[i] = y
            continue
        y = v if y != y else a * v + (1 - a) * y
        out[i] = y
    return out


def _stoch(x: np.ndarray, n: int) -> np.ndarray:
    import pandas as pd

    s = pd.Series(x)
    lo = s.rolling(n, min_periods=1).min()
    hi = s.rolling(n, min_periods=1).max()
    rng = (hi - lo).to_numpy()
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(rng != 0, 100.0 * (x - lo.to_numpy()) / np.where(rng != 0, rng, 1.0), np.nan)


def extra_trend_momentum(high: np.ndarray, low: np.ndarray, close: np.ndarray, volume: np.ndarray, idx: np.ndarray):
    """Recurrence-based indicators of the full table in one pass: force index, ATR(10)
    with TR[0] = H-L, EMAs 12/26, mass index, STC, stochastic RSI, PPO, PVO and PSAR."""
    import pandas as pd

    c = close
    prev_c = np.concatenate([[np.nan], c[:-1]])
    fi = ema_np(np.where(np.isnan(prev_c), 0.0, (c - prev_c) * volume), 13)
    tr = np.where(
        np.isnan(prev_c), high - low, np.maximum(high - low, np.maximum(np.abs(high - prev_c), np.abs(low - prev_c)))
    )
    atr10 = np.zeros(len(c))
    prev = 0.0
    for i in range(len(c)):
        if idx[i] < 9 and i == idx[i]:
            atr10[i] = 0.0
        elif idx[i] == 9 and i == 9:
            prev = float(tr[:10].mean())
            atr10[i] = prev
        else:
            prev = tr[i] if i == 0 else (prev * 9 + tr[i]) / 10
            atr10[i] = prev
    ema12, ema26 = ema_np(c, 12), ema_np(c, 26)
    rng = high - low
    e1 = ema_np(rng, 9)
    e2 = ema_np(e1, 9)
    with np.errstate(invalid="ignore", divide="ignore"):
        mass = pd.Series(e1 / e2).rolling(25, min_periods=1).sum().to_numpy()
    m = ema_np(c, 23) - ema_np(c, 50)
    k = _stoch(m, 10)
    d = ema_np(np.asarray(fill_forward(k.tolist(), 0.0)), 3)
    kd = _stoch(d, 10)
    stc = ema_np(np.asarray(fill_forward(kd.tolist(), 0.0)), 3)
    r = np.asarray(fill_forward(rsi(c, 14).tolist(), 50.0))
    rs = pd.Series(r)
    lo, hi = rs.rolling(14, min_periods=1).min().to_numpy(), rs.rolling(14, min_periods=1).max().to_numpy()
    with np.errstate(invalid="ignore", divide="ignore"):
        srsi = np.where(hi != lo, (r - lo) / np.where(hi != lo, hi - lo, 1.0), np.nan)
    srsi = np.asarray(fill_forward(srsi.tolist(), 0.0))
    srsi_k = pd.Series(srsi).rolling(3, min_periods=1).mean().to_numpy()
    srsi_d = pd.Series(srsi_k).rolling(3, min_periods=1).mean().to_numpy()

    def ppo_of(x):
        f, s_ = ema_np(x, 12), ema_np(x, 26)
        with np.errstate(invalid="ignore", divide="ignore"):
            line = np.where(s_ != 0, 100.0 * (f - s_) / np.where(s_ != 0, s_, 1.0), np.nan)
        line = np.asarray(fill_forward(line.tolist(), 0.0))
        sig = ema_np(line, 9)
        return line, sig, line - sig

    ppo, ppo_s, ppo_h = ppo_of(c)
    pvo, pvo_s, pvo_h = ppo_of(volume)
    up, dn, up_i, dn_i = psar(high, low, close)
    return {
        "volume_fi": fi,
        "volatility_atr": atr10,
        "trend_ema_fast": ema12,
        "trend_ema_slow": ema26,
        "trend_mass_index": np.nan_to_num(mass),
        "trend_stc": stc,
        "momentum_stoch_rsi": srsi,
        "momentum_stoch_rsi_k": srsi_k,
        "momentum_stoch_rsi_d": srsi_d,
        "momentum_ppo": ppo,
        "momentum_ppo_signal": ppo_s,
        "momentum_ppo_hist": ppo_h,
        "momentum_pvo": pvo,
        "momentum_pvo_signal": pvo_s,
        "momentum_pvo_hist": pvo_h,
        "trend_psar_up": np.nan_to_num(up, nan=0.0),
        "trend_psar_down": np.nan_to_num(dn, nan=0.0),
        "trend_psar_up_indicator": up_i,
        "trend_psar_down_indicator": dn_i,
    }


def quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, undefined where b is 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(b != 0, a / b, np.nan)


def true_range(high: np.ndarray, low: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The range of each row and the close before it; undefined without one."""
    return np.maximum(high - low, np.maximum(np.abs(high - before), np.abs(low - before)))


class Past:
    """What calculations over one chunk need of the rows before it.

    Each one takes its part of the ``state`` after the chunk before, or starts anew if there is
    none, and leaves what the next chunk needs.  They must come in the same order for each chunk.
    ``rows`` says for each row how many the series has up to it.
    """

    def __init__(self, rows: np.ndarray, state: list[float] | None):
        self.rows = rows
        self.earlier = state
        self.state: list[float] = []

    def shifted(self, x: np.ndarray, n: int, missing: float = NAN) -> list[np.ndarray]:
        """The values n - 1 rows earlier, n - 2 rows earlier, and so on to ``x`` itself."""
        at = len(self.state)
        earlier = [missing] * (n - 1) if self.earlier is None else self.earlier[at : at + n - 1]
        both = np.concatenate([earlier, x])
        self.state += both[len(x) :].tolist()
        return [both[i : i + len(x)] for i in range(n)]

    def _from_last(self, x: np.ndarray, start: float, follow) -> np.ndarray:
        import pandas as pd

        start = start if self.earlier is None else self.earlier[len(self.state)]
        out = follow(pd.Series(np.concatenate([[start], x]))).to_numpy()[1:]
        self.state.append(float(out[-1]))
        return out

    def average(self, x: np.ndarray, a: float) -> np.ndarray:
        """y = a*x + (1-a)*y', seeded with the first value."""
        return self._from_last(x, NAN, lambda s: s.ewm(alpha=a, adjust=False, ignore_na=True).mean())

    def filled(self, x: np.ndarray, default: float) -> np.ndarray:
        """Undefined values take the last defined earlier one, else ``default``."""
        return self._from_last(x, default, lambda s: s.ffill())

    def mean(self, x: np.ndarray, n: int) -> np.ndarray:
        """Over a row and up to n - 1 before it."""
        return sum(self.shifted(x, n, 0.0)) / np.minimum(self.rows, n)

    def place(self, x: np.ndarray, n: int) -> np.ndarray:
        """Where ``x`` lies between its lowest and highest value of ``n`` rows; undefined if they are
        equal but for rounding."""
        parts = self.shifted(x, n)
        low, high = reduce(np.fmin, parts), reduce(np.fmax, parts)
        return np.where(high - low >= 1e-9, quotient(x - low, high - low), np.nan)
