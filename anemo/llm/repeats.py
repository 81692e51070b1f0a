"""Long byte strings that occur more than once in a corpus, found by induction from sampled suffixes.

A suffix array over all bytes would carry a tuple for every byte through
several sorts.  Here only sampled suffixes are sorted: every string of the
asked length holds one at a place that its bytes alone decide, so equal
strings hold equal samples at equal places.  From a sample, whether the
strings around it repeat is induced in steps.  Strings that start next to each
other have a common part and span a hull.  If the common part is unique, none
of them repeats; if the hull repeats, all do; else the run is cut into shorter
ones, down to single strings.  Spark's sorted shuffles, which spill to disk,
bring equal parts together, so nothing needs to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.lookup import parted
from anemo.llm.text import Prints, U, mixed, slices
from anemo.session import stage

#: Bytes of a repeated string.
LENGTH = 400
#: Starts in each run after the first step; the last step looks at single strings.
RUNS = (16, 1)

PART = "c1 long, c2 long, h1 long, h2 long, at int, low int, high int"
PARTS = ["c1", "c2", "h1", "h2", "at", "low", "high"]


def sampled(data: np.ndarray, offsets: np.ndarray, prints: Prints, length: int):
    """For each run of starts whose strings hold the same sample: the sample's place, and first and last start.

    The sample of a string is the least of its quarter-length parts, in an
    order given by their fingerprints; of equal ones, the first.
    """
    part = length // 4
    n = len(data) - part + 1
    if n <= length - part:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n)
    bits = U(max(24, int(n).bit_length()))
    least = (mixed(prints.of(at, at + part)) >> bits << bits) | at.astype(U)
    width, reach = length - part + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & ((U(1) << bits) - U(1))).astype(np.int64)
    starts = np.arange(len(place))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = starts + length <= offsets[rows + 1]
    starts, place = starts[inside], place[inside]
    new = np.r_[True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)][: len(starts)]
    low = starts[new]
    high = starts[np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]] if len(starts) else low
    return place[new], low, high


def columns(both, common, hull, origin, place, low, high) -> list[pa.Array]:
    """Fingerprints of the common parts and hulls, and places counted from each text's start."""
    size = (hull[1] - hull[0]).astype(U)
    out = [p.of(*common).view(np.int64) for p in both] + [mixed(p.of(*hull) ^ (size << U(32))).view(np.int64) for p in both]
    return [pa.array(x) for x in out] + [pa.array((x - origin).astype(np.int32)) for x in (place, low, high)]


def first_runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs of starts that share a sample: the sample is their common part."""

    def run(batches):
        for batch in batches:
            for first, offsets, data in slices(batch.column(2)):
                both = [Prints(data, k) for k in (0, 1)]
                place, low, high = sampled(data, offsets, both[0], length)
                rows = np.searchsorted(offsets, low, "right") - 1
                held = pa.array(first + rows)
                found = columns(both, (place, place + length // 4), (low, high + length), offsets[rows], place, low, high)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(held), batch.column(1).take(held), *found], names=["doc_id", "print", *PARTS])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long, {PART}")


def shorter_runs(texts: DataFrame, length: int, width: int) -> DataFrame:
    """The open runs of each text cut into runs of ``width`` starts, at whole multiples of it before the sample."""

    def run(batches):
        for batch in batches:
            for k, (text, runs) in enumerate(zip(batch.column(2), batch.column(3))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at, low, high = (runs.values.field(c).to_numpy().astype(np.int64) for c in ("at", "low", "high"))
                # Distances from sample to start, from the nearest run of starts to the farthest.
                near, far = (at - high) // width, (at - low) // width
                owner = np.repeat(np.arange(len(at)), far - near + 1)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(far - near + 1) - (far - near + 1), far - near + 1) + near[owner]
                last = at[owner] - step * width
                start = last - width + 1
                both = [Prints(data, p) for p in (0, 1)]
                # A hull that the text does not hold whole stands for all of the text, at this place.
                whole = (start >= 0) & (last + length <= len(data))
                hull = np.where(whole, start, 0), np.where(whole, last + length, len(data))
                found = columns(both, (last, start + length), hull, 0, at[owner], np.maximum(start, low[owner]), np.minimum(last, high[owner]))
                # Runs around two samples of one text can span the same bytes; the distance to the sample tells them apart.
                apart = mixed(step.astype(U)), mixed(step.astype(U) + np.where(whole, U(0), start.astype(U) << U(20)))
                found[:4] = [pa.array((x.to_numpy().view(U) ^ apart[k // 2]).view(np.int64)) for k, x in enumerate(found[:4])]
                held = pa.array(np.full(len(owner), k))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(held), batch.column(1).take(held), *found], names=["doc_id", "print", *PARTS])

    return texts.select("doc_id", "print", "text", "runs").mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, print long, {PART}")


def settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all repeat, and the runs to cut further.

    The latter are those with a repeated common part but a unique hull, and
    one copy of each repeated hull that shares its common part with such runs.
    """
    runs = stage(runs)
    common = stage(runs.groupBy("c1", "c2").agg(F.count("*").alias("n")).filter("n > 1").drop("n"))
    live = stage(runs.join(common, ["c1", "c2"]))
    place = F.struct("doc_id", "print", "low")
    hulls = stage(live.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("one")).filter("n > 1").drop("n"))
    marked = stage(live.join(hulls, ["h1", "h2"], "left"))
    unique = marked.filter("one is null")
    shared = stage(unique.select("c1", "c2").distinct())
    copies = marked.filter(F.col("one").eqNullSafe(place)).join(shared, ["c1", "c2"], "left_semi")
    return marked.filter("one is not null").select("doc_id", "print", "low", "high"), unique.unionByName(copies).select("doc_id", "print", "at", "low", "high")


def with_runs(texts: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with their ``runs`` as an array; texts of equal id and content share them."""
    held = [c for c in runs.columns if c not in ("doc_id", "print")]
    grouped = runs.groupBy(F.col("doc_id").alias("_id"), F.col("print").alias("_print")).agg(F.collect_set(F.struct(*held)).alias("runs"))
    grouped = stage(grouped)
    names = [F.col("doc_id"), F.col("print")]
    likely, others = parted(texts.select("doc_id", "print", "text"), names, grouped, [F.col("_id"), F.col("_print")])
    on = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    joined = likely.join(grouped, on, how).select("doc_id", "print", "text", "runs")
    return joined if how == "inner" else joined.unionByName(others, allowMissingColumns=True)


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``print``, and ``low`` to ``high``, the first bytes of strings that also start elsewhere."""
    found, open_runs = settled(first_runs(texts, length))
    for width in RUNS:
        texts = stage(with_runs(texts, open_runs))
        more, open_runs = settled(shorter_runs(texts, length, width))
        found = found.unionByName(more)
    return found


def removals(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, ``spans`` (byte ranges of repeated strings) and ``kept`` (the other bytes).

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in another text or the same.  Texts are compared as UTF-8 and never
    across their ends; null is empty.  Every copy of a repeated row goes, as
    each starts elsewhere than the other.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("print"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    long_enough = texts.filter(F.octet_length("text") >= length)
    starts = repeated_starts(long_enough, length)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data, own, last = text.as_py(), [], 0
                for low, high in sorted((r["low"], r["high"] + length) for r in runs.as_py() or ()):
                    if own and low <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], high)
                    else:
                        own.append({"start": low, "end": high})
                ends = [0, *(x for s in own for x in (s["start"], s["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
                spans.append(own)
            size = [len(t.as_buffer()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return with_runs(texts, starts, "left").select("doc_id", "text", "runs").mapInArrow(run, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def summary(removed: DataFrame) -> DataFrame:
    """Sizes of what was removed and a digest of what was kept."""
    return removed.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
