"""Jobs over the model scoring log: label encodings, weights, splits, folds and
classifier evaluation.  Each has a DuckDB statement of the same result over a
``scored_bars`` view, used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.bars import time_candles
from tidemark.operators import validation as V
from tidemark.operators.bars import valid_ticks
from tidemark.operators.executions import executions
from tidemark.operators.labels import settled
from tidemark.session import output_dir
from tidemark.sources import tables
from tidemark.sources.series import CLOSE_ONLY, tick_series
from tidemark.sources.versions import publish


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scored_bars(spark, data_dir)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal-form labels and predictions as classes 0 hold, 1 buy, 2 sell, with names."""
    return V.encode_labels(_scores(spark, data_dir))


def clean_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample weights with missing or infinite values replaced by the largest finite one."""
    s = V.distinct_scores(_scores(spark, data_dir))
    return V.clean_weights(s.select("score_id", "weight"))


def meta_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each non-zero prediction's direction matched the realised label."""
    return V.meta_labels(_scores(spark, data_dir))


def gate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions kept as signals where the meta model is confident (> 0.5)."""
    return V.gate_signals(_scores(spark, data_dir))


def signal_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trading signal filled at the first trade print after it was written and closed at
    the first one from its label end on, with slippage and net return."""
    scored = V.distinct_scores(_scores(spark, data_dir))
    signals = V.gate_signals(scored).where(F.col("signal") != 0).select("score_id", "symbol", "signal")
    signals = signals.join(scored.select("score_id", "scored_at", "t1"), "score_id").checkpoint()
    ticks = tick_series(tables.ticks(spark, data_dir), CLOSE_ONLY, positive_close=True, extra=["recv_ts"]).checkpoint()
    cost = tables.run_configs(spark, data_dir).where("config_id = 1").first()["cost"]
    return executions(signals, ticks, cost)


def settle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring log with realised outcomes for bars whose label was still unknown, published
    as the live log that model reports read."""
    scored = V.distinct_scores(_scores(spark, data_dir)).checkpoint()
    candles = time_candles(valid_ticks(tables.ticks(spark, data_dir))).checkpoint()
    log = publish(settled(scored, candles), output_dir(spark, "scoring_log", data_dir), "model_id")
    return log.select("score_id", "symbol", "bar_ts", "model_id", "pred", "label", "t1", "settled")


def probability_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy when P(buy) > 0.1, else sell when P(sell) > 0.9, else hold."""
    return V.probability_signals(_scores(spark, data_dir))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quality and calibration of each model version, to see when it needs retraining."""
    return V.drift(V.distinct_scores(tables.scored_bars(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-by-prediction counts per model version, zeros included."""
    return V.confusion_matrix(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and averages per model version."""
    return V.classification_report(_scores(spark, data_dir))


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and buy/sell precision of meta-gated signals at confidence 0.50 .. 0.70."""
    return V.confidence_sweep(_scores(spark, data_dir))


def best_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confidence level with the best buy plus sell precision per model version."""
    return V.best_confidence(V.confidence_sweep(_scores(spark, data_dir)))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of labelled rows in time order train, the rest test."""
    s = V.labelled(_scores(spark, data_dir)).select("score_id", "bar_ts")
    return V.chronological_split(s, 0.8).select("score_id", "row_idx", "part")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four expanding-window folds over five ordered blocks of labelled rows."""
    s = V.labelled(_scores(spark, data_dir)).select("score_id", "bar_ts")
    return V.walk_forward_folds(s, 4).select("fold", "score_id", "block", "role")


def embargo_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward folds without test rows that start before a training label ends."""
    s = V.labelled(_scores(spark, data_dir)).select("score_id", "bar_ts", "t1")
    return V.embargo_folds(s, 4).select("fold", "score_id", "role")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights times cleaned sample weights, and fixed class weights."""
    s = V.labelled(_scores(spark, data_dir)).select("score_id", "label", "weight")
    return V.class_weights(s)


_ROWS = "(SELECT DISTINCT * FROM scored_bars)"
_LABELLED = "(SELECT DISTINCT * FROM scored_bars WHERE label IS NOT NULL)"

ENCODE_LABELS_SQL = f"""
WITH s AS (SELECT *, CASE label WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN -1 THEN 2 END AS lc,
                     CASE pred WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN -1 THEN 2 END AS pc FROM {_ROWS})
SELECT score_id, lc AS label_class, pc AS pred_class,
       CASE lc WHEN 0 THEN 'HOLD' WHEN 1 THEN 'BUY' WHEN 2 THEN 'SELL' END AS label_name FROM s
"""

CLEAN_WEIGHTS_SQL = f"""
WITH s AS (SELECT score_id, weight, weight IS NOT NULL AND isfinite(weight) AS ok FROM {_ROWS}),
m AS (SELECT coalesce(max(weight) FILTER (WHERE ok), 1.0) AS m FROM s)
SELECT score_id, CASE WHEN ok THEN weight ELSE m END AS weight FROM s, m
"""

META_LABELS_SQL = f"""
SELECT score_id, model_id, pred, label, CAST(pred * label > 0 AS INTEGER) AS meta_label
FROM {_LABELLED} WHERE pred <> 0
"""

GATE_SIGNALS_SQL = f"""
SELECT score_id, symbol, bar_ts, CASE WHEN meta_prob IS NULL OR meta_prob > 0.5 THEN pred ELSE 0 END AS signal
FROM {_ROWS}
"""

SIGNAL_EXECUTION_SQL = f"""
WITH prints AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS n
  FROM (SELECT DISTINCT tick_id, symbol, ts, recv_ts, close FROM ticks
        WHERE ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0)
), signals AS (
  SELECT score_id, symbol, pred AS signal, scored_at, t1
  FROM {_ROWS} WHERE pred <> 0 AND (meta_prob IS NULL OR meta_prob > 0.5)
), seen AS (
  SELECT score_id, arg_max(p.close, p.n) AS seen_price
  FROM signals s JOIN prints p ON p.symbol = s.symbol AND p.recv_ts <= s.scored_at GROUP BY score_id
), fills AS (
  SELECT score_id, min(p.n) AS n FROM signals s JOIN prints p ON p.symbol = s.symbol AND p.ts > s.scored_at GROUP BY score_id
), exits AS (
  SELECT score_id, min(p.n) AS n
  FROM signals s JOIN fills f USING (score_id) JOIN prints p ON p.symbol = s.symbol AND p.n > f.n AND p.ts >= s.t1 GROUP BY score_id
)
SELECT s.score_id, s.symbol, s.signal, seen_price, f.tick_id AS fill_tick_id, f.ts AS fill_ts, f.close AS fill_price,
  e.tick_id AS exit_tick_id, e.ts AS exit_ts, e.close AS exit_price, s.signal * (f.close / seen_price - 1) AS slippage,
  s.signal * (e.close / f.close - 1) - 2 * (SELECT cost FROM run_configs WHERE config_id = 1) AS net_return
FROM signals s LEFT JOIN seen USING (score_id) LEFT JOIN fills USING (score_id) LEFT JOIN exits USING (score_id)
LEFT JOIN prints f ON f.symbol = s.symbol AND f.n = fills.n LEFT JOIN prints e ON e.symbol = s.symbol AND e.n = exits.n
"""

PROBABILITY_SIGNALS_SQL = f"""
SELECT score_id,
  CASE WHEN prob IS NULL OR prob[2] IS NULL THEN NULL WHEN prob[2] > 0.1 THEN 1
       WHEN prob[3] IS NULL THEN NULL WHEN prob[3] > 0.9 THEN -1 ELSE 0 END AS signal
FROM {_ROWS}
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS {_LABELLED},
g AS (SELECT model_id, l.v AS label, p.v AS pred FROM (SELECT DISTINCT model_id FROM s),
      (VALUES (-1), (0), (1)) l(v), (VALUES (-1), (0), (1)) p(v))
SELECT g.model_id, g.label, g.pred, CAST(count(s.score_id) AS BIGINT) AS n
FROM g LEFT JOIN s ON s.model_id = g.model_id AND s.label = g.label AND s.pred = g.pred
GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS {_LABELLED},
c AS (SELECT model_id, k.v AS c,
        count(*) FILTER (WHERE label = k.v AND pred = k.v) AS tp,
        count(*) FILTER (WHERE pred = k.v) AS pp,
        count(*) FILTER (WHERE label = k.v) AS sup
      FROM s, (VALUES (-1), (0), (1)) k(v) GROUP BY ALL),
m AS (SELECT *, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS p,
                CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS r FROM c),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m),
t AS (SELECT model_id, count(*) AS total, count(*) FILTER (WHERE label = pred) AS correct FROM s GROUP BY ALL)
SELECT model_id, CAST(c AS VARCHAR) AS row_name, p AS precision, r AS recall, f1, CAST(sup AS BIGINT) AS support FROM f
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, correct / total, CAST(total AS BIGINT) FROM t
UNION ALL
SELECT f.model_id, 'macro avg', avg(p), avg(r), avg(f1), CAST(any_value(total) AS BIGINT) FROM f JOIN t USING (model_id) GROUP BY ALL
UNION ALL
SELECT f.model_id, 'weighted avg', sum(p * sup) / any_value(total), sum(r * sup) / any_value(total),
       sum(f1 * sup) / any_value(total), CAST(any_value(total) AS BIGINT) FROM f JOIN t USING (model_id) GROUP BY ALL
"""

CONFIDENCE_SWEEP_SQL = f"""
WITH s AS (SELECT * FROM {_LABELLED} WHERE meta_prob IS NOT NULL),
g AS (SELECT model_id, label, t.v AS threshold, CASE WHEN meta_prob > t.v THEN pred ELSE 0 END AS gated
      FROM s, (VALUES (0.50::DOUBLE), (0.55::DOUBLE), (0.60::DOUBLE), (0.65::DOUBLE), (0.70::DOUBLE)) t(v))
SELECT model_id, threshold, CAST(count(*) FILTER (WHERE gated <> 0) AS BIGINT) AS trades,
  coalesce(count(*) FILTER (WHERE gated = 1 AND label = 1) / nullif(count(*) FILTER (WHERE gated = 1), 0), 0.0) AS buy_precision,
  coalesce(count(*) FILTER (WHERE gated = -1 AND label = -1) / nullif(count(*) FILTER (WHERE gated = -1), 0), 0.0) AS sell_precision
FROM g GROUP BY ALL
"""

BEST_CONFIDENCE_SQL = f"""
WITH sweep AS ({CONFIDENCE_SWEEP_SQL}),
r AS (SELECT *, buy_precision + sell_precision AS score,
        row_number() OVER (PARTITION BY model_id ORDER BY buy_precision + sell_precision DESC, threshold) AS rn FROM sweep)
SELECT model_id, threshold, score, trades FROM r WHERE rn = 1
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH s AS (SELECT score_id, row_number() OVER (ORDER BY bar_ts, score_id) - 1 AS row_idx, count(*) OVER () AS n
           FROM {_LABELLED})
SELECT score_id, row_idx, CASE WHEN row_idx < floor(n * 0.8) THEN 'train' ELSE 'test' END AS part FROM s
"""

_BLOCKS_SQL = f"""
b AS (SELECT score_id, bar_ts, t1, CAST(ntile(5) OVER (ORDER BY bar_ts, score_id) - 1 AS INTEGER) AS block FROM {_LABELLED}),
folds AS (SELECT CAST(f.v AS INTEGER) AS fold, score_id, bar_ts, t1, block,
            CASE WHEN block <= f.v THEN 'train' ELSE 'test' END AS role
          FROM b, (VALUES (0), (1), (2), (3)) f(v) WHERE block <= f.v + 1)
"""

WALK_FORWARD_FOLDS_SQL = "WITH " + _BLOCKS_SQL + "SELECT fold, score_id, block, role FROM folds"

EMBARGO_FOLDS_SQL = "WITH " + _BLOCKS_SQL + """,
e AS (SELECT fold, max(t1) AS emb FROM folds WHERE role = 'train' GROUP BY fold),
k AS (SELECT folds.* FROM folds LEFT JOIN e USING (fold)
      WHERE role = 'train' OR e.emb IS NULL OR bar_ts > e.emb)
SELECT fold, score_id, role FROM k WHERE fold IN (SELECT fold FROM k WHERE role = 'test')
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS (SELECT score_id, label, weight, weight IS NOT NULL AND isfinite(weight) AS ok FROM {_LABELLED}),
m AS (SELECT coalesce(max(weight) FILTER (WHERE ok), 1.0) AS m, count(*) AS n, count(DISTINCT label) AS k FROM s),
c AS (SELECT label, count(*) AS nc FROM s GROUP BY label)
SELECT score_id, label, n / (k * nc) * CASE WHEN ok THEN weight ELSE m END AS balanced_weight,
  CASE label WHEN 0 THEN 1.0 WHEN 1 THEN 3.0 WHEN -1 THEN 1.5 END AS fixed_weight
FROM s JOIN c USING (label), m
"""


MODEL_DRIFT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM scored_bars),
r AS (SELECT *, CAST(date_trunc('week', bar_ts) AS DATE) AS week, prob[CASE label WHEN -1 THEN 3 ELSE label + 1 END] AS p,
        CAST(pred * label > 0 AS INTEGER) AS hit, pred != 0 AND meta_prob IS NOT NULL AND NOT isnan(meta_prob) AS sure
      FROM s WHERE label IS NOT NULL),
w AS (SELECT model_id, week, count(*) AS n, avg(CAST(pred = label AS INTEGER)) AS accuracy,
        avg(-ln(greatest(p, 1e-15))) FILTER (WHERE p IS NOT NULL AND NOT isnan(p)) AS cross_entropy,
        count(*) FILTER (WHERE pred != 0) AS trades, avg(hit) FILTER (WHERE pred != 0) AS hit_rate,
        avg(meta_prob) FILTER (WHERE sure) - avg(hit) FILTER (WHERE sure) AS calibration_gap
      FROM r GROUP BY model_id, week)
SELECT *, accuracy - lag(accuracy) OVER (PARTITION BY model_id ORDER BY week) AS accuracy_change FROM w
"""
