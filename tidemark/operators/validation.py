"""Validation splits, class weights and classifier evaluation over a scoring log.

The scoring log has one row per scored bar: ``score_id``, ``symbol``, ``bar_ts``,
``model_id``, ``pred`` (-1, 0, 1), class probabilities ``prob`` in the order hold, buy,
sell, an optional meta probability ``meta_prob``, the realised ``label`` and its end
``t1``, and a sample ``weight``.  Every operator here is a filter, a projection or a
grouped aggregate, so it runs with partial aggregation and never gathers a group.
Global order (splits and folds) uses the distributed dense index of
``tidemark.plans.series.index_series``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import div, finite, present
from tidemark.plans.series import index_series

CLASSES = (-1, 0, 1)
# Meta-probability thresholds swept when choosing a confidence level.
CONFIDENCE_LEVELS = (0.50, 0.55, 0.60, 0.65, 0.70)


def distinct_scores(scored: DataFrame) -> DataFrame:
    """One row per score_id (a re-scored bar repeats its row exactly)."""
    return scored.dropDuplicates(["score_id"])


def labelled(scored: DataFrame) -> DataFrame:
    return distinct_scores(scored).filter(F.col("label").isNotNull())


def signal_to_class(c: Column) -> Column:
    """-1/0/1 signal form to class form: 0 hold, 1 buy, 2 sell; anything else NULL."""
    return F.when(c == 0, 0).when(c == 1, 1).when(c == -1, 2).cast("int")


def class_to_signal(c: Column) -> Column:
    return F.when(c == 0, 0).when(c == 1, 1).when(c == 2, -1).cast("int")


def class_name(c: Column) -> Column:
    return F.when(c == 0, "HOLD").when(c == 1, "BUY").when(c == 2, "SELL")


def encode_labels(scored: DataFrame) -> DataFrame:
    s = distinct_scores(scored)
    lc = signal_to_class(F.col("label"))
    return s.select(
        "score_id",
        lc.alias("label_class"),
        signal_to_class(F.col("pred")).alias("pred_class"),
        class_name(lc).alias("label_name"),
    )


def clean_weights(df: DataFrame, col: str = "weight") -> DataFrame:
    """Replace a missing, NaN or infinite weight by the largest finite weight (1.0 if none)."""
    m = df.agg(F.max(F.when(finite(col), F.col(col))).alias("_m"))
    # One-row aggregate: broadcast is bounded by construction.
    return df.crossJoin(F.broadcast(m)).withColumn(
        col, F.when(finite(col), F.col(col)).otherwise(F.coalesce(F.col("_m"), F.lit(1.0)))
    ).drop("_m")


def meta_labels(scored: DataFrame) -> DataFrame:
    s = labelled(scored).filter(F.col("pred") != 0)
    return s.select(
        "score_id", "model_id", "pred", "label", (F.col("pred") * F.col("label") > 0).cast("int").alias("meta_label")
    )


def gate_signals(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep ``pred`` where the meta probability is strictly above ``threshold``; pass it
    through where there is no meta model (NULL meta probability)."""
    s = distinct_scores(scored)
    keep = F.col("meta_prob").isNull() | (F.col("meta_prob") > threshold)
    return s.select("score_id", "symbol", "bar_ts", F.when(keep, F.col("pred")).otherwise(F.lit(0)).alias("signal"))


def probability_signal(prob: Column, buy: Column | float, sell: Column | float) -> Column:
    """1 if P(buy) > buy, else -1 if P(sell) > sell, else 0 (prob order hold, buy, sell);
    NULL when prob or a tested element is NULL."""
    pb, ps = F.get(prob, 1), F.get(prob, 2)
    return (
        F.when(prob.isNull() | pb.isNull(), F.lit(None))
        .when(pb > buy, F.lit(1))
        .when(ps.isNull(), F.lit(None))
        .when(ps > sell, F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def probability_signals(scored: DataFrame, buy: float = 0.1, sell: float = 0.9) -> DataFrame:
    s = distinct_scores(scored)
    return s.select("score_id", probability_signal(F.col("prob"), buy, sell).alias("signal"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts of (label, pred) per model_id over labelled rows, all nine cells."""
    s = labelled(scored)
    counts = s.groupBy("model_id", "label", "pred").agg(F.count(F.lit(1)).alias("n"))
    grid = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("pred")) for a in CLASSES for b in CLASSES])
    models = s.select("model_id").distinct().select("model_id", F.inline(grid))
    return models.join(counts, ["model_id", "label", "pred"], "left").select(
        "model_id", "label", "pred", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _safe(a: Column, b: Column) -> Column:
    return F.coalesce(div(a, b), F.lit(0.0))


def classification_report(scored: DataFrame, key: str = "model_id") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    s = labelled(scored)
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(F.col("label") == F.col("pred")).alias("_correct")]
    for c in CLASSES:
        tag = str(c).replace("-", "m")
        aggs += [
            F.count_if((F.col("label") == c) & (F.col("pred") == c)).alias(f"_tp_{tag}"),
            F.count_if(F.col("pred") == c).alias(f"_pp_{tag}"),
            F.count_if(F.col("label") == c).alias(f"_sup_{tag}"),
        ]
    a = s.groupBy(key).agg(*aggs)
    per_class = []
    for c in CLASSES:
        tag = str(c).replace("-", "m")
        p = _safe(F.col(f"_tp_{tag}"), F.col(f"_pp_{tag}"))
        r = _safe(F.col(f"_tp_{tag}"), F.col(f"_sup_{tag}"))
        a = a.withColumn(f"_p_{tag}", p).withColumn(f"_r_{tag}", r)
        a = a.withColumn(
            f"_f_{tag}", _safe(2 * F.col(f"_p_{tag}") * F.col(f"_r_{tag}"), F.col(f"_p_{tag}") + F.col(f"_r_{tag}"))
        )
        per_class.append(tag)

    def row(name, p, r, f, sup):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("long").alias("support"),
        )

    total = F.col("_total")
    rows = [
        row(str(c), F.col(f"_p_{t}"), F.col(f"_r_{t}"), F.col(f"_f_{t}"), F.col(f"_sup_{t}"))
        for c, t in zip(CLASSES, per_class)
    ]
    rows.append(row("accuracy", F.lit(None), F.lit(None), _safe(F.col("_correct"), total), total))

    def mean(m):
        return sum((F.col(f"_{m}_{t}") for t in per_class), F.lit(0.0)) / len(per_class)

    def weighted(m):
        return _safe(sum((F.col(f"_{m}_{t}") * F.col(f"_sup_{t}") for t in per_class), F.lit(0.0)), total)

    rows.append(row("macro avg", mean("p"), mean("r"), mean("f"), total))
    rows.append(row("weighted avg", weighted("p"), weighted("r"), weighted("f"), total))
    return a.select(key, F.inline(F.array(*rows)))


def confidence_sweep(scored: DataFrame, levels: Sequence[float] = CONFIDENCE_LEVELS, key: str = "model_id") -> DataFrame:
    """Trades and buy/sell precision of meta-gated predictions at each confidence level."""
    s = labelled(scored).filter(F.col("meta_prob").isNotNull())
    s = s.select(key, "pred", "label", "meta_prob", F.explode(F.array(*[F.lit(float(t)) for t in levels])).alias("threshold"))
    gated = F.when(F.col("meta_prob") > F.col("threshold"), F.col("pred")).otherwise(F.lit(0))
    s = s.withColumn("_g", gated)
    a = s.groupBy(key, "threshold").agg(
        F.count_if(F.col("_g") != 0).alias("trades"),
        F.count_if((F.col("_g") == 1) & (F.col("label") == 1)).alias("_bh"),
        F.count_if(F.col("_g") == 1).alias("_bn"),
        F.count_if((F.col("_g") == -1) & (F.col("label") == -1)).alias("_sh"),
        F.count_if(F.col("_g") == -1).alias("_sn"),
    )
    return a.select(
        key,
        "threshold",
        F.col("trades").cast("long").alias("trades"),
        _safe(F.col("_bh"), F.col("_bn")).alias("buy_precision"),
        _safe(F.col("_sh"), F.col("_sn")).alias("sell_precision"),
    )


def best_confidence(sweep: DataFrame, key: str = "model_id") -> DataFrame:
    """The level with the largest buy plus sell precision per key, the lowest on ties."""
    s = sweep.withColumn("score", F.col("buy_precision") + F.col("sell_precision"))
    w = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("threshold").asc())
    return s.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(key, "threshold", "score", "trades")


def drift(scores: DataFrame) -> DataFrame:
    """Quality and calibration of each model version by week (its Monday), over scores with a
    realised label: accuracy, cross-entropy, hit rate and calibration of its trades, and how much
    the accuracy changed since the version's last week."""
    stored = F.get("prob", F.when(F.col("label") == -1, 2).otherwise(F.col("label")))
    trade = F.col("pred") != 0
    hit = F.when(trade, (F.col("pred") * F.col("label") > 0).cast("double"))
    sure = F.when(trade & present("meta_prob"), F.col("meta_prob"))
    weekly = scores.where(F.col("label").isNotNull()).groupBy("model_id", F.trunc(F.col("bar_ts").cast("date"), "week").alias("week")).agg(
        F.count("*").alias("n"),
        F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.when(present(stored), -F.log(F.greatest(stored, F.lit(1e-15))))).alias("cross_entropy"),
        F.count_if(trade).alias("trades"),
        F.avg(hit).alias("hit_rate"),
        (F.avg(sure) - F.avg(F.when(sure.isNotNull(), hit))).alias("calibration_gap"),
    )
    before = F.lag("accuracy").over(Window.partitionBy("model_id").orderBy("week"))
    return weekly.withColumn("accuracy_change", F.col("accuracy") - before)


def ordered(df: DataFrame, order: Sequence[str] = ("bar_ts", "score_id")) -> DataFrame:
    """Number rows 0.. over the whole table in ``order`` without a single-task window."""
    return index_series(df, None, list(order), idx="row_idx")


def chronological_split(df: DataFrame, train_size: float = 0.8, order: Sequence[str] = ("bar_ts", "score_id")) -> DataFrame:
    """``part`` train for the first floor(n * train_size) rows in ``order``, else test."""
    o = ordered(df, order)
    n = o.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n").cast("double") * F.lit(float(train_size)))
    return o.crossJoin(F.broadcast(n)).withColumn(
        "part", F.when(F.col("row_idx") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_n")


def with_blocks(df: DataFrame, blocks: int, order: Sequence[str] = ("bar_ts", "score_id")) -> DataFrame:
    """``block``: position of the row among ``blocks`` consecutive blocks in ``order`` whose
    sizes differ by at most one, larger blocks first (as ntile)."""
    o = ordered(df, order)
    n = o.agg(F.count(F.lit(1)).alias("_n"))
    base = F.floor(F.col("_n") / blocks)
    rem = F.col("_n") - base * blocks
    big = rem * (base + 1)
    i = F.col("row_idx")
    block = F.when(i < big, F.floor(i / (base + 1))).otherwise(rem + F.floor((i - big) / base))
    return o.crossJoin(F.broadcast(n)).withColumn("block", block.cast("int")).drop("_n")


def walk_forward_folds(df: DataFrame, n_splits: int = 4, order: Sequence[str] = ("bar_ts", "score_id")) -> DataFrame:
    """Fold f trains on blocks 0..f and tests on block f+1 of ``n_splits + 1`` blocks."""
    b = with_blocks(df, n_splits + 1, order)
    roles = F.array(
        *[
            F.when(F.col("block") <= f, F.struct(F.lit(f).alias("fold"), F.lit("train").alias("role")))
            .when(F.col("block") == f + 1, F.struct(F.lit(f).alias("fold"), F.lit("test").alias("role")))
            for f in range(n_splits)
        ]
    )
    return b.select("*", F.inline(F.filter(roles, lambda r: r.isNotNull())))


def embargo_folds(df: DataFrame, n_splits: int = 4, order: Sequence[str] = ("bar_ts", "score_id")) -> DataFrame:
    """Walk-forward folds keeping only test rows that start after every train label ends;
    folds with no test rows left are dropped."""
    folds = walk_forward_folds(df, n_splits, order)
    # Largest t1 per block (at most n_splits + 1 rows), then a running max per fold.
    per_block = folds.filter(F.col("role") == "train").groupBy("fold").agg(F.max("t1").alias("_emb"))
    f = folds.join(F.broadcast(per_block), "fold", "left")
    keep = (F.col("role") == "train") | F.col("_emb").isNull() | (F.col("bar_ts") > F.col("_emb"))
    f = f.filter(keep)
    alive = f.filter(F.col("role") == "test").select("fold").distinct()
    return f.join(F.broadcast(alive), "fold", "left_semi").drop("_emb")


def class_weights(df: DataFrame, fixed: dict[int, float] | None = None) -> DataFrame:
    """Balanced weight n/(k*n_c) times the cleaned sample weight, and fixed class weights."""
    fixed = fixed or {0: 1.0, 1: 3.0, -1: 1.5}
    d = clean_weights(df, "weight")
    per = d.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    tot = per.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    # At most one row per class: bounded broadcasts.
    d = d.join(F.broadcast(per), "label").crossJoin(F.broadcast(tot))
    fx = F.lit(None).cast("double")
    for c, wt in fixed.items():
        fx = F.when(F.col("label") == c, F.lit(float(wt))).otherwise(fx)
    return d.select(
        "score_id",
        "label",
        (F.col("_n") / (F.col("_k") * F.col("_nc")) * F.col("weight")).alias("balanced_weight"),
        fx.alias("fixed_weight"),
    )
