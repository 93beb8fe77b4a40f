"""Each job equals its DuckDB statement on the small and the odd tables (nulls, NaN,
repeated rows and keys)."""

from __future__ import annotations

import pytest

from tidemark.jobs import bars as B
from tidemark.jobs import events as E
from tidemark.jobs import scores as S
from tidemark.jobs import tick_features as T

from conftest import assert_same, data_dir, duck

CASES = [
    ("model_drift_report", S.model_drift_report, S.MODEL_DRIFT_REPORT_SQL, ["model_id", "week"]),
    ("portfolio_backtest", E.portfolio_backtest, E.PORTFOLIO_BACKTEST_SQL, ["day"]),
    ("build_time_candles", B.build_time_candles, B.TIME_CANDLES_SQL, ["symbol", "bar_idx"]),
    ("signal_execution", S.signal_execution, S.SIGNAL_EXECUTION_SQL, ["score_id"]),
    ("encode_labels", S.encode_labels, S.ENCODE_LABELS_SQL, ["score_id"]),
    ("clean_weights", S.clean_weights, S.CLEAN_WEIGHTS_SQL, ["score_id"]),
    ("meta_labels", S.meta_labels, S.META_LABELS_SQL, ["score_id"]),
    ("gate_signals", S.gate_signals, S.GATE_SIGNALS_SQL, ["score_id"]),
    ("probability_signals", S.probability_signals, S.PROBABILITY_SIGNALS_SQL, ["score_id"]),
    ("confusion_matrix", S.confusion_matrix, S.CONFUSION_MATRIX_SQL, ["model_id", "label", "pred"]),
    ("classification_report", S.classification_report, S.CLASSIFICATION_REPORT_SQL, ["model_id", "row_name"]),
    ("confidence_sweep", S.confidence_sweep, S.CONFIDENCE_SWEEP_SQL, ["model_id", "threshold"]),
    ("best_confidence", S.best_confidence, S.BEST_CONFIDENCE_SQL, ["model_id"]),
    ("chronological_split", S.chronological_split, S.CHRONOLOGICAL_SPLIT_SQL, ["score_id"]),
    ("walk_forward_folds", S.walk_forward_folds, S.WALK_FORWARD_FOLDS_SQL, ["fold", "score_id"]),
    ("embargo_folds", S.embargo_folds, S.EMBARGO_FOLDS_SQL, ["fold", "score_id"]),
    ("class_weights", S.class_weights, S.CLASS_WEIGHTS_SQL, ["score_id"]),
    ("class_distribution", E.class_distribution, E.CLASS_DISTRIBUTION_SQL, ["symbol", "label"]),
    ("label_concurrency", E.label_concurrency, E.LABEL_CONCURRENCY_SQL, ["symbol", "point"]),
    ("uniqueness_weights", E.uniqueness_weights, E.UNIQUENESS_WEIGHTS_SQL, ["event_id"]),
    ("forward_return_by_label", E.forward_return_by_label, E.FORWARD_RETURN_BY_LABEL_SQL, ["symbol", "label"]),
    ("active_win_rate", E.active_win_rate, E.ACTIVE_WIN_RATE_SQL, ["symbol"]),
    ("signal_transitions", E.signal_transitions, E.SIGNAL_TRANSITIONS_SQL, ["symbol", "transition"]),
    ("position_returns", E.position_returns, E.POSITION_RETURNS_SQL, ["event_id"]),
    ("trade_returns", E.trade_returns, E.TRADE_RETURNS_SQL, ["event_id"]),
    ("log_returns", T.log_returns, T.LOG_RETURNS_SQL, ["tick_id"]),
    ("lag_features", T.lag_features, T.LAG_FEATURES_SQL, ["tick_id"]),
    ("rolling_volatility", T.rolling_volatility, T.ROLLING_VOLATILITY_SQL, ["tick_id"]),
    ("volatility_summary", T.volatility_summary, T.VOLATILITY_SUMMARY_SQL, ["symbol"]),
    ("breakout_events", T.breakout_events, T.BREAKOUT_EVENTS_SQL, ["tick_id"]),
    ("accumulation_distribution", T.accumulation_distribution, T.ACCUMULATION_DISTRIBUTION_SQL, ["tick_id"]),
    ("on_balance_volume", T.on_balance_volume, T.ON_BALANCE_VOLUME_SQL, ["tick_id"]),
    ("rolling_vwap", T.rolling_vwap, T.ROLLING_VWAP_SQL, ["tick_id"]),
    ("williams_r", T.williams_r, T.WILLIAMS_R_SQL, ["tick_id"]),
    ("rate_of_change", T.rate_of_change, T.RATE_OF_CHANGE_SQL, ["tick_id"]),
    ("donchian_channel", T.donchian_channel, T.DONCHIAN_CHANNEL_SQL, ["tick_id"]),
    ("ichimoku", T.ichimoku, T.ICHIMOKU_SQL, ["tick_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, key, rel=1e-7, abs_=1e-9)


LISTS = [
    ("frac_diff", T.frac_diff, T.FRAC_DIFF_SQL, ["tick_id"]),
    ("aroon", T.aroon, T.AROON_SQL, ["tick_id"]),
    ("commodity_channel_index", T.commodity_channel_index, T.COMMODITY_CHANNEL_INDEX_SQL, ["tick_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", LISTS, ids=[c[0] for c in LISTS])
def test_list_jobs_match_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, key, rel=1e-6, abs_=1e-6)


RECURSIVE = [
    ("wilder_atr", T.wilder_atr, T.WILDER_ATR_SQL, ["tick_id"]),
    ("rsi", T.rsi, T.RSI_SQL, ["tick_id"]),
    ("macd", T.macd, T.MACD_SQL, ["tick_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", RECURSIVE, ids=[c[0] for c in RECURSIVE])
def test_recursive_jobs_match_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, key, rel=1e-6, abs_=1e-6)


MORE_RECURSIVE = [
    ("kama", T.kama, T.KAMA_SQL, ["tick_id"]),
    ("trix", T.trix, T.TRIX_SQL, ["tick_id"]),
    ("true_strength_index", T.true_strength_index, T.TRUE_STRENGTH_INDEX_SQL, ["tick_id"]),
    ("ewm_volatility", T.ewm_volatility, T.EWM_VOLATILITY_SQL, ["tick_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", MORE_RECURSIVE, ids=[c[0] for c in MORE_RECURSIVE])
def test_more_recursive_jobs_match_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, key, rel=1e-6, abs_=1e-6)


def test_triple_barrier_labels_match_sql(spark):
    from tidemark.jobs import bars as BJ

    for folder in ("sf0.001", "odd"):
        d = data_dir(folder)
        assert_same(BJ.triple_barrier_labels(spark, d), duck(d), T.TRIPLE_BARRIER_LABELS_SQL, ["tick_id"], rel=1e-6)


def test_atr_triple_barrier_matches_sql(spark):
    from tidemark.jobs import bars as BJ

    for folder in ("sf0.001", "odd"):
        d = data_dir(folder)
        assert_same(BJ.atr_triple_barrier(spark, d), duck(d), T.ATR_TRIPLE_BARRIER_SQL, ["tick_id"], rel=1e-7)


def test_sequence_windows_match_sql(spark):
    for folder in ("sf0.001", "odd"):
        d = data_dir(folder)
        assert_same(T.sequence_windows(spark, d), duck(d), T.SEQUENCE_WINDOWS_SQL, ["tick_id"], rel=1e-6, abs_=1e-6)


def test_wavelet_features_match_sql(spark):
    for folder in ("sf0.001", "odd"):
        d = data_dir(folder)
        assert_same(T.wavelet_features(spark, d), duck(d), T.WAVELET_FEATURES_SQL, ["tick_id"], rel=1e-9, abs_=1e-9)
