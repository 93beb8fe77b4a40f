"""Ordered per-instrument series laid out for parallel execution.

These computations are row-ordered per instrument: windows count rows,
recurrences run from the first row and warm-up rules name row numbers.  A plain
``Window.partitionBy("symbol")`` would put each instrument in one task, and an
instrument may hold a third of all rows.  This module therefore

* numbers rows densely per key (``index_series``) with one range-partitioned
  shuffle, a per-partition row count and a small offset table;
* cuts every key into chunks of ``chunk_rows`` consecutive rows and copies the
  few rows a bounded window needs from the neighbouring chunk (``halo``), so
  windows run per ``(key, chunk)`` (``chunked_windows``);
* carries unbounded state across chunks through a per-chunk summary of size
  rows/chunk_rows (``ffill``, ``running_sum``);
* runs true recurrences in Arrow-batched pandas per chunk, warmed up over a halo
  long enough for the recurrence to forget its start (``scan_chunks``).

The chunk size comes from the Spark setting ``tidemark.series.chunkRows``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ensure_checkpoint_dir

# Ship the package to Python workers with each closure, so kernels import
# from any working directory on any executor.
cloudpickle.register_pickle_by_value(sys.modules["tidemark"])

CHUNK_CONF = "tidemark.series.chunkRows"
DEFAULT_CHUNK_ROWS = 1_000_000
# Python tasks hold a chunk as a whole, so theirs have no more rows.
MOST_HELD_ROWS = 100_000
IDX = "idx"
CHUNK = "_chunk"
HOME = "_home"


def chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(CHUNK_CONF, str(DEFAULT_CHUNK_ROWS)))


def held_rows(df: DataFrame) -> int:
    """Rows of a chunk that a Python task holds."""
    return min(chunk_rows(df), MOST_HELD_ROWS)


def warmup_rows(decay: float, tol: float = 1e-20) -> int:
    """Rows after which a recurrence with this per-row decay forgets its start (decay^n < tol)."""
    if decay <= 0.0:
        return 1
    return int(math.ceil(math.log(tol) / math.log(decay))) + 1


def _keys(key) -> list[str]:
    if key is None:
        return []
    if isinstance(key, str):
        return [key]
    return list(key)


def index_series(
    df: DataFrame,
    key: Sequence[str] | str | None,
    order: Sequence[str],
    idx: str = IDX,
    dedupe: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``idx``: the dense 0-based position of each row within its key in ``order``.

    ``(key, order)`` must be unique (with ``dedupe=True`` rows equal on it are kept once,
    which is right when such rows are exact copies).  The rows are range-partitioned on
    ``(key, order)``, so each partition holds a contiguous stretch of one or more keys and
    a large key spans many partitions.  A row's position inside its partition is free after
    the local sort; the offset of each ``(key, partition)`` is the count of the key's rows
    in earlier partitions, from a table of at most ``partitions + keys`` rows.
    """
    keys = _keys(key)
    cols = keys + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(n, *[F.col(c) for c in cols])
    if dedupe:
        # Range partitioning on exactly these columns already clusters equal rows,
        # so this aggregate adds no shuffle.
        r = r.dropDuplicates(cols)
    r = r.sortWithinPartitions(*cols)
    r = r.withColumn("_mid", F.monotonically_increasing_id())
    r = r.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.shiftright("_mid", 33), 33)
    )
    # Partition ids are physical: adaptive execution may coalesce the range shuffle
    # differently for each consumer, and a lost executor may recompute a partition.
    # Materialise the tagged rows once so every consumer, and every retry, sees the
    # same ids.
    ensure_checkpoint_dir(df.sparkSession)
    r = r.checkpoint(eager=True)
    stats = r.groupBy(*keys, "_pid").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *keys, "_pid", (F.coalesce(F.sum("_cnt").over(w), F.lit(0)) - F.col("_first")).alias("_base")
    )
    # One row for each partition and key in it: adaptive execution broadcasts it if small.
    out = r.join(stats, keys + ["_pid"])
    return out.select(*df.columns, (F.col("_pos") + F.col("_base")).alias(idx))


def halo(
    df: DataFrame, before: int = 0, after: int = 0, idx: str = IDX, size: int | None = None
) -> DataFrame:
    """Assign ``_chunk = idx div size`` and copy edge rows into neighbouring chunks.

    A row also goes to the next chunk when it is among the last ``before`` rows of its chunk
    and to the previous chunk when among the first ``after``.  ``_home`` is true on the
    original row only.
    """
    size = max(size or chunk_rows(df), before, after, 1)
    ch = F.floor(F.col(idx) / F.lit(size)).cast("long")
    off = F.col(idx) - ch * F.lit(size)
    cand = F.array(
        F.struct(ch.alias(CHUNK), F.lit(True).alias(HOME)),
        F.struct((ch + 1).alias(CHUNK), F.lit(False).alias(HOME)),
        F.struct((ch - 1).alias(CHUNK), F.lit(False).alias(HOME)),
    )
    keep = F.filter(
        cand,
        lambda s: s[HOME]
        | ((s[CHUNK] == ch + 1) & (off >= F.lit(size - before)) & F.lit(before > 0))
        | ((s[CHUNK] == ch - 1) & (off < F.lit(after)) & (ch > 0)),
    )
    return df.select("*", F.inline(keep))


def chunked_windows(
    df: DataFrame,
    key: Sequence[str] | str,
    build: Callable[[DataFrame, Window], DataFrame],
    before: int = 0,
    after: int = 0,
    idx: str = IDX,
) -> DataFrame:
    """Run ``build(frame, w)`` with ``w`` partitioned by ``(key, chunk)`` and ordered by ``idx``.

    Frames that reach at most ``before`` rows back and ``after`` rows ahead give the same
    values as over the whole key; only the original rows are returned.
    """
    keys = _keys(key)
    h = halo(df, before, after, idx)
    w = Window.partitionBy(*keys, CHUNK).orderBy(idx)
    out = build(h, w)
    return out.filter(F.col(HOME)).drop(CHUNK, HOME)


def _chunk_col(df: DataFrame, idx: str) -> Column:
    return F.floor(F.col(idx) / F.lit(chunk_rows(df))).cast("long")


def ffill(
    df: DataFrame,
    key: Sequence[str] | str,
    cols: dict[str, float | None],
    idx: str = IDX,
) -> DataFrame:
    """Replace NULL in each column by the last non-NULL earlier value of the key, else a default.

    ``cols`` maps column name to its default (``None`` keeps NULL before the first value).
    """
    keys = _keys(key)
    d = df.withColumn(CHUNK, _chunk_col(df, idx))
    w = Window.partitionBy(*keys, CHUNK).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    summary = d.groupBy(*keys, CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(idx))).alias(f"_l_{c}") for c in cols]
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, CHUNK, *[F.last(f"_l_{c}", ignorenulls=True).over(wc).alias(f"_c_{c}") for c in cols]
    )
    local = d.select(
        *[F.col(c) for c in d.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols],
    )
    out = local.join(carry, keys + [CHUNK], "left")
    filled = []
    for c, default in cols.items():
        e = F.coalesce(F.col(c), F.col(f"_c_{c}"))
        if default is not None:
            e = F.coalesce(e, F.lit(float(default)))
        filled.append(e.alias(c))
    return out.select(*[F.col(c) for c in df.columns if c not in cols], *filled).select(*df.columns)


def running_sum(
    df: DataFrame, key: Sequence[str] | str, cols: dict[str, str], idx: str = IDX
) -> DataFrame:
    """Add running sums: ``cols`` maps output name to input column; NULL terms add nothing."""
    keys = _keys(key)
    d = df.withColumn(CHUNK, _chunk_col(df, idx))
    w = Window.partitionBy(*keys, CHUNK).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    summary = d.groupBy(*keys, CHUNK).agg(
        *[F.sum(F.col(src)).alias(f"_t_{out}") for out, src in cols.items()]
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        CHUNK,
        *[F.coalesce(F.sum(f"_t_{out}").over(wc), F.lit(0.0)).alias(f"_c_{out}") for out in cols],
    )
    local = d.select(
        "*", *[F.coalesce(F.sum(src).over(w), F.lit(0.0)).alias(f"_s_{out}") for out, src in cols.items()]
    )
    out = local.join(carry, keys + [CHUNK], "left")
    return out.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_c_{o}"), F.lit(0.0)) + F.col(f"_s_{o}")).alias(o) for o in cols],
    )


def scan_chunks(
    df: DataFrame,
    key: Sequence[str] | str,
    kernel: Callable,
    out_fields: Sequence[T.StructField],
    before: int,
    pass_through: Sequence[str] = (),
    idx: str = IDX,
) -> DataFrame:
    """Run a pandas recurrence per ``(key, chunk)`` with ``before`` warm-up rows from earlier chunks.

    ``kernel(pdf)`` receives the chunk's rows (warm-up rows first, sorted by ``idx``) and
    returns a dict of equal-length arrays named as ``out_fields``.  The recurrence must
    forget its start within ``before`` rows, or treat ``idx == 0`` as the true start.
    """
    keys = _keys(key)
    h = halo(df, before, 0, idx, held_rows(df))
    keep = list(dict.fromkeys(keys + [idx] + list(pass_through)))
    in_schema = {f.name: f for f in h.schema.fields}
    schema = T.StructType([in_schema[c] for c in keep] + list(out_fields))
    names = [f.name for f in out_fields]

    def run(pdf):
        import pandas as pd

        pdf = pdf.sort_values(idx, kind="stable").reset_index(drop=True)
        res = kernel(pdf)
        out = pdf[keep].copy()
        for n in names:
            out[n] = res[n]
        return out[pdf[HOME].to_numpy()].reset_index(drop=True) if len(out) else pd.DataFrame(columns=keep + names)

    return h.groupBy(*keys, CHUNK).applyInPandas(run, schema)


def settle_chunks(
    df: DataFrame,
    key: Sequence[str] | str,
    kernel: Callable,
    out_fields: Sequence[T.StructField],
    before: int = 0,
    idx: str = IDX,
    reads: Sequence[str] | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add the columns of a recurrence that must continue from its exact state, because it can
    remember its start for any number of rows.

    ``kernel(pdf, state)`` gets a chunk's rows, ``before`` earlier ones first, and the state (a
    list of doubles) after the chunk before it, or None to start anew.  It returns a dict of
    equal-length arrays named as ``out_fields``, and the state after its last row.  ``reads`` names
    the columns that it needs, if not all.

    All chunks first start anew, side by side.  Then those whose start differs from the end of
    the chunk before them, by more than the share ``tolerance`` of a value, run again, until none
    does.  Paths from different starts mostly meet within a chunk, so that one repetition settles
    all; only a state that lasts for several chunks takes one more for each of them.
    """
    keys, size = _keys(key), held_rows(df)
    h = halo(df, before, 0, idx, size)
    kinds = {f.name: f for f in h.schema.fields}
    columns = [*df.columns, *[f.name for f in out_fields]]
    state = T.StructType([*[kinds[c] for c in (*keys, CHUNK)], T.StructField("_start", T.ArrayType(T.DoubleType()))])

    def run(pdf, start):
        pdf = pdf.sort_values(idx, kind="stable", ignore_index=True)
        return pdf, *kernel(pdf, [math.nan if v is None else v for v in start["_start"].iloc[0]] if len(start) else None)

    def ends(pdf, start):
        pdf, _, end = run(pdf, start)
        out = pdf[[*keys, CHUNK]].iloc[:1].copy()
        out[CHUNK] += 1
        out["_start"] = [[None if v != v else v for v in end]]
        return out

    def changed_ends(pdf, start):
        return ends(pdf, start) if len(pdf) and len(start) else start.iloc[:0]

    def values(pdf, start):
        if not len(pdf):  # after the last chunk
            return pdf.reindex(columns=columns)
        pdf, found, _ = run(pdf, start)
        return pdf.assign(**found)[pdf[HOME]][columns]

    whole = T.StructType([*df.schema.fields, *out_fields])
    if df.where(F.col(idx) >= size).isEmpty():
        return h.groupBy(*keys, CHUNK).applyInPandas(lambda pdf: values(pdf, ()), whole)
    narrow = h if reads is None else h.select(*dict.fromkeys([*keys, CHUNK, HOME, idx, *reads]))
    starts = changed = narrow.groupBy(*keys, CHUNK).applyInPandas(lambda pdf: ends(pdf, ()), state).checkpoint()
    same = F.zip_with("_start", "_known", lambda x, y: x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y)), F.lit(False)))
    while not changed.isEmpty():
        found = narrow.groupBy(*keys, CHUNK).cogroup(changed.groupBy(*keys, CHUNK)).applyInPandas(changed_ends, state)
        known = starts.withColumnRenamed("_start", "_known")
        changed = found.join(known, [*keys, CHUNK]).where(~F.forall(same, lambda x: x)).drop("_known").checkpoint()
        starts = starts.join(changed, [*keys, CHUNK], "left_anti").unionByName(changed).checkpoint()
    return h.groupBy(*keys, CHUNK).cogroup(starts.groupBy(*keys, CHUNK)).applyInPandas(values, whole)


_RUNNING_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "product": F.product, "count": F.count}


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if op == "product":
        return F.coalesce(carry, F.lit(1.0)) * F.coalesce(local, F.lit(1.0))
    if op == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(
    df: DataFrame,
    key: Sequence[str] | str,
    specs: dict[str, tuple[str, Column | str]],
    idx: str = IDX,
) -> DataFrame:
    """Add running aggregates up to and including each row of its key, in ``idx`` order.

    ``specs`` maps an output name to ``(op, expression)`` with op one of sum, max, min,
    product or count.  Each ``(key, chunk)`` computes its local running value in one
    window pass; the value carried in from earlier chunks comes from a table with one
    row per chunk, so a key of any length is spread over many tasks.  NULL terms are
    skipped; a sum or count over no terms is 0, a product 1, and a max or min NULL.
    """
    keys = _keys(key)
    d = df.withColumn(CHUNK, _chunk_col(df, idx)).select(
        "*", *[(F.col(e) if isinstance(e, str) else e).alias(f"_x_{o}") for o, (_, e) in specs.items()]
    )
    w = Window.partitionBy(*keys, CHUNK).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    summary = d.groupBy(*keys, CHUNK).agg(
        *[_RUNNING_AGG[op](f"_x_{o}").alias(f"_t_{o}") for o, (op, _) in specs.items()]
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_aggs = []
    for o, (op, _) in specs.items():
        outer = F.sum if op == "count" else _RUNNING_AGG[op]
        carry_aggs.append(outer(f"_t_{o}").over(wc).alias(f"_c_{o}"))
    carry = summary.select(*keys, CHUNK, *carry_aggs)
    local = d.select("*", *[_RUNNING_AGG[op](f"_x_{o}").over(w).alias(f"_s_{o}") for o, (op, _) in specs.items()])
    out = local.join(carry, keys + [CHUNK], "left")
    return out.select(
        *df.columns,
        *[_combine(op, F.col(f"_c_{o}"), F.col(f"_s_{o}")).alias(o) for o, (op, _) in specs.items()],
    )


def with_lags(df: DataFrame, key: Sequence[str] | str, cols: dict[str, tuple[str, int]], idx: str = IDX) -> DataFrame:
    """Add ``out = value of column c, n rows earlier in the key`` for each ``out -> (c, n)``;
    a negative n looks ahead."""
    before = max([n for _, n in cols.values() if n > 0], default=0)
    after = max([-n for _, n in cols.values() if n < 0], default=0)

    def build(h, w):
        return h.select("*", *[F.lag(c, n).over(w).alias(o) for o, (c, n) in cols.items()])

    return chunked_windows(df, key, build, before=before, after=after, idx=idx)


def smooth(df: DataFrame, key: Sequence[str] | str, cols: dict[str, tuple[str, float]], idx: str = IDX) -> DataFrame:
    """Add exponential averages: for ``out -> (col, a)``, y = a*x + (1-a)*y' over the rows of a
    key, seeded with the first value of ``col``.  Before that y is NULL.

    What a chunk adds to the average at its end doesn't depend on what came before it, so one
    aggregate finds it for all chunks, and a table with one row for each chunk passes the average
    on from chunk to chunk.  Each chunk then continues from the exact value.
    """
    keys, size = _keys(key), held_rows(df)
    d = df.withColumn(CHUNK, F.floor(F.col(idx) / F.lit(size)).cast("long"))
    ahead = (F.col(CHUNK) + 1) * size - 1 - F.col(idx)  # rows to the chunk's end
    parts = []
    for out, (col, a) in cols.items():
        x = F.col(col)
        first = F.min_by(F.struct(x.alias("x"), ahead.alias("ahead")), F.when(x.isNotNull(), F.col(idx)))
        parts += [F.sum(a * x * F.pow(F.lit(1 - a), ahead)).alias(f"{out}_sum"), first.alias(f"{out}_first")]
    sums = d.groupBy(*keys, CHUNK).agg(*parts).select(*keys, CHUNK, *[c for out in cols for c in (f"{out}_sum", f"{out}_first.x", f"{out}_first.ahead")])
    names = [f"{out}_{part}" for out in cols for part in ("sum", "x", "ahead")]
    sums = sums.toDF(*keys, CHUNK, *names)
    before = [f"_before_{out}" for out in cols]

    def passed_on(pdf):
        pdf = pdf.sort_values(CHUNK, ignore_index=True)
        for out, (_, a) in cols.items():
            y, held = math.nan, []
            for total, x, rest in zip(*(pdf[f"{out}_{part}"].astype(float).tolist() for part in ("sum", "x", "ahead")), strict=True):
                held.append(y)
                if x == x:
                    start = (1 - a) * x * (1 - a) ** rest if y != y else y * (1 - a) ** size
                    y = total + start
                elif y == y:
                    y *= (1 - a) ** size
            pdf[f"_before_{out}"] = held
        return pdf[[*keys, CHUNK, *before]]

    kinds = {f.name: f for f in sums.schema.fields}
    carry = T.StructType([*[kinds[c] for c in (*keys, CHUNK)], *[T.StructField(c, T.DoubleType()) for c in before]])
    d = d.join(sums.groupBy(*keys).applyInPandas(passed_on, carry), [*keys, CHUNK])
    schema = T.StructType([*[f for f in df.schema.fields if f.name not in cols], *[T.StructField(out, T.DoubleType()) for out in cols]])

    def run(pdf):
        import pandas as pd

        pdf = pdf.sort_values(idx, kind="stable", ignore_index=True)
        for out, (col, a) in cols.items():
            x = pd.concat([pdf[f"_before_{out}"].iloc[:1], pdf[col].astype(float)])
            pdf[out] = x.ewm(alpha=a, adjust=False, ignore_na=True).mean().to_numpy()[1:]
        return pdf[[f.name for f in schema.fields]]

    return d.groupBy(*keys, CHUNK).applyInPandas(run, schema)
