"""Order-dependent building blocks that hold up when one key is very hot.

A plain ``Window.partitionBy(device_id).orderBy(...)`` sorts a device's
whole history in one task, and telemetry fleets have relays and gateways that
carry a large share of all rows.  The helpers here cut each key's ordered
rows into pieces by a bucket of the leading sort column (an hour of time by
default), number rows within each piece, and stitch the pieces together with
a small per-piece summary.  Pieces come from the data alone, so a recomputed
task after an executor loss lands every row in the same piece again.

``interval_join`` matches instants to intervals (stop periods, boots) on key
and hour, so no instant is tested against all intervals of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.session import materialize

# Width of the default piece of a time-ordered key: one hour, in microseconds.
PIECE_MICROS = 3_600_000_000

# Pieces with more rows than this are cut into up to SUB_PIECES contiguous
# sub-pieces at approximate quantiles of the leading order column.
PIECE_MAX_ROWS = 2_000_000
SUB_PIECES = 64

# Bucket width in seconds of the interval join.
INTERVAL_BUCKET_SECONDS = 3_600


def default_bucket(df: DataFrame, column: str | Column) -> Column:
    """Bucket of a leading sort column: its hour for times, its whole part for numbers."""
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(column, str):
        dtype = df.schema[column].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(PIECE_MICROS))
        if isinstance(dtype, T.DateType):
            return F.unix_date(c)
        if isinstance(dtype, T.NumericType):
            return F.floor(c)
    return F.lit(0)


def _order_value(df: DataFrame, column: str | Column) -> Column:
    # The leading order column as a double that preserves its order.
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(column, str):
        dtype = df.schema[column].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.unix_micros(c.cast("timestamp")).cast("double")
        if isinstance(dtype, T.DateType):
            return F.unix_date(c).cast("double")
    return c.cast("double")


def split_hot_pieces(df: DataFrame, keys: Sequence[str], first: str | Column, piece: Column,
                     max_rows: int = PIECE_MAX_ROWS, parts: int = SUB_PIECES) -> tuple[DataFrame, Column]:
    """Piece column that cuts pieces holding more than ``max_rows`` rows.

    Rows are counted per (key, piece).  Only when some piece is larger, cut
    points at ``parts`` approximate quantiles of the leading order column are
    computed for those pieces and checkpointed, so every branch of a plan
    cuts alike.  Returns ``(df, piece column)``; the piece stays
    non-decreasing along the order, and rows equal in the leading column
    stay in one sub-piece.
    """
    marked = df.withColumn("_coarse", piece)
    scaled = F.col("_coarse") * F.lit(parts)
    counts = marked.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(counts.where(F.col("_n") > max_rows).select(*keys, "_coarse"))
    if hot.count() == 0:
        return marked, scaled
    value = _order_value(df, first)
    fractions = [i / parts for i in range(1, parts)]
    cuts = materialize(
        marked.join(hot, [*keys, "_coarse"], "left_semi")
        .withColumn("_v", value)
        .groupBy(*keys, "_coarse")
        .agg(F.percentile_approx("_v", fractions, 10_000).alias("_cuts"))
    )
    with_cuts = marked.withColumn("_v", value).join(cuts, [*keys, "_coarse"], "left")
    sub = F.coalesce(F.size(F.filter(F.col("_cuts"), lambda x: x < F.col("_v"))), F.lit(0))
    split = with_cuts.withColumn(
        "_split", scaled + F.when(F.col("_cuts").isNotNull(), sub).otherwise(F.lit(0))
    ).drop("_cuts")
    return split, F.col("_split")


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    pos_col: str = "pos",
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    bucket: Column | None = None,
    cumulative: Sequence[str] = (),
    max_piece_rows: int | None = PIECE_MAX_ROWS,
) -> DataFrame:
    """Add ``pos``, the 0-based position of each row within its key in ``order``.

    ``order`` is ascending.  For every column named in ``previous`` a
    ``prev_<name>`` column holds its value on the preceding row of the same
    key, and for every column in ``following`` a ``next_<name>`` column holds
    its value on the next row (null at the ends).  For every numeric column
    in ``cumulative`` a ``cum_<name>`` column holds its running sum over the
    key's rows up to and including this one.

    ``bucket`` must not decrease along ``order`` (default: the hour, or the
    whole part, of the first order column).  Rows are numbered within each
    (key, bucket) piece and offset by the row counts of the key's earlier
    pieces; the last and first rows of neighbouring pieces supply the values
    across piece borders.  A piece with more than ``max_piece_rows`` rows
    (a hot key's busy hour) is cut further by :func:`split_hot_pieces`;
    ``None`` skips the row count.  Rows equal in every order column get
    distinct, interchangeable positions.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    piece = bucket if bucket is not None else default_bucket(df, order[0])
    if max_piece_rows is not None:
        df, piece = split_hot_pieces(df, keys, order[0], piece, max_piece_rows)
    ranged = df.withColumn("_piece", piece)
    w = Window.partitionBy(*keys, "_piece").orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(w) - 1).withColumn(
        "_size", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_piece"))
    )
    for c in previous:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in following:
        local = local.withColumn(f"_lead_{c}", F.lead(c).over(w))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cumulative:
        local = local.withColumn(f"_run_{c}", F.coalesce(F.sum(c).over(running), F.lit(0)))

    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).alias(f"_tot_{c}") for c in cumulative]
    if previous:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in previous]), order_key).alias("_last"))
    if following:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in following]), order_key).alias("_first"))
    pieces = local.groupBy(*keys, "_piece").agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy("_piece")
    pieces = pieces.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    for c in cumulative:
        pieces = pieces.withColumn(f"_base_{c}", F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)))
    if previous:
        pieces = pieces.withColumn("_before", F.lag("_last").over(wk))
    if following:
        pieces = pieces.withColumn("_after", F.lead("_first").over(wk))
    pieces = pieces.drop("_n", "_last", "_first", *[f"_tot_{c}" for c in cumulative])

    # Null keys and null leading times form pieces of their own, as they do in windows.
    borders = [*keys, "_piece"]
    pieces = pieces.withColumnsRenamed({c: f"_of_{c}" for c in borders})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in borders]
    out = local.join(pieces, same).drop(*[f"_of_{c}" for c in borders]).withColumn(
        pos_col, (F.col("_offset") + F.col("_local")).cast("long")
    )
    for c in previous:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_local") == 0, F.col("_before").getField(c)).otherwise(F.col(f"_lag_{c}")),
        )
    for c in following:
        out = out.withColumn(
            f"next_{c}",
            F.when(F.col("_local") == F.col("_size") - 1, F.col("_after").getField(c)).otherwise(
                F.col(f"_lead_{c}")
            ),
        )
    for c in cumulative:
        out = out.withColumn(f"cum_{c}", F.col(f"_base_{c}") + F.col(f"_run_{c}"))
    drop = ["_piece", "_local", "_size", "_offset", "_coarse", "_v", "_split"] + [f"_lag_{c}" for c in previous]
    drop += [f"_run_{c}" for c in cumulative] + [f"_base_{c}" for c in cumulative]
    drop += [f"_lead_{c}" for c in following]
    if previous:
        drop.append("_before")
    if following:
        drop.append("_after")
    return out.drop(*drop)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    time_col: str,
    start_col: str,
    end_col: str,
    keys: Sequence[str],
    how: str = "left",
    bucket_seconds: int = INTERVAL_BUCKET_SECONDS,
) -> DataFrame:
    """Join each point to the intervals with ``start <= time < end``.

    A null ``end`` is open-ended.  ``keys`` must also match exactly.  ``how``
    is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Every interval is repeated for the time buckets it touches, and the join
    is on ``keys`` and bucket.  So a point meets only the intervals of its own
    hour, however many its key has, and a hot key spreads over its hours.
    Intervals are first cut to the span of the points, which keeps open and
    very long ones short.  Whether the interval side is broadcast is left to
    the planner and to adaptive execution, which go by its size in bytes.
    """
    def bucket(c: Column) -> Column:
        return F.floor(F.unix_seconds(c) / F.lit(int(bucket_seconds)))

    first = points.select(F.min(time_col)).scalar()
    last = points.select(F.max(time_col)).scalar()
    pieces = (
        intervals.withColumn("_from", bucket(F.greatest(F.col(start_col), first)))
        .withColumn("_to", bucket(F.least(F.col(end_col), last)))
        .where(F.col("_from") <= F.col("_to"))
        .withColumn("_bucket", F.explode(F.sequence("_from", "_to")))
        .drop("_from", "_to")
        .alias("_i")
    )
    p = points.withColumn("_bucket", bucket(F.col(time_col))).alias("_p")
    t = F.col(f"_p.{time_col}")
    end = F.col(f"_i.{end_col}")
    cond = (t >= F.col(f"_i.{start_col}")) & (end.isNull() | (t < end))
    for k in [*keys, "_bucket"]:
        cond = cond & (F.col(f"_p.{k}") == F.col(f"_i.{k}"))
    joined = p.join(pieces, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_bucket")
    return joined.select(
        *[F.col(f"_p.{c}") for c in points.columns],
        *[F.col(f"_i.{c}") for c in intervals.columns if c not in keys],
    )
