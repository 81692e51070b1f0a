"""Personal data in texts: fixed patterns, and identifiers found by the words they stand among."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.lookup import parted
from anemo.session import stage

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only their context gives away.
FOUND = "id"
#: Rounds in which patterns find identifiers and these find further patterns.
ROUNDS = 3
#: A pattern is trusted from so many different known identifiers and this share of them among all it finds.
SUPPORT, CONFIDENCE = 3, 0.8

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words of a text that can be identifiers.
CODE = re.compile(r"(?<!\S)\S*[0-9]\S*[0-9]\S*[0-9]\S*")


def emails(text: str):
    """Start and end of each address; looks at the surroundings of at signs only."""
    last, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            yield start, last
        at = text.find("@", max(last, at + 1))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of what the fixed patterns find, by kind and start."""
    spans = [("email", *x) for x in emails(text)]
    digit = DIGIT.search(text)
    if digit:
        at = digit.start()
        spans += [("ip", *m.span()) for m in IP.finditer(text, at) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text, at):
            if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub(r"[\x20-]", "", m[0])) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text, max(0, at - 1)) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def in_context(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Identifiers and words that could be such, each with the pattern it stands in: the two words before it."""
    taken = sorted((start, end) for _, start, end in spans)
    held, k = [(kind, *x) for kind, *x in spans], 0
    for m in CODE.finditer(text) if DIGIT.search(text) else ():
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            word = m[0].strip(".,;:!?\"'()[]")
            start = m.start() + m[0].find(word)
            held.append((None, start, start + len(word)))
    found = []
    for kind, start, end in held:
        before = text[max(0, start - 80) : start].lower().split()[-2:]
        if len(before) == 2:
            found.append({"kind": kind, "start": start, "end": end, "value": text[start:end], "pattern": " ".join(before)})
    return found


def scan(docs: DataFrame) -> DataFrame:
    """One row for each document with its fixed spans and the identifiers in context, written once."""
    ids = docs.select("doc_id", F.xxhash64("text").alias("print"), "text")
    kind = ids.schema["doc_id"].dataType.simpleString()
    place = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("pattern", pa.string())])
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in batches:
            fixed = [fixed_spans(t.as_py() or "") for t in batch.column(2)]
            found = [in_context(t.as_py() or "", s) for t, s in zip(batch.column(2), fixed)]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in fixed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)), pa.array(found, pa.list_(place))],
                names=["doc_id", "print", "fixed", "found"],
            )

    schema = (
        f"doc_id {kind}, print long, fixed array<struct<kind: string, start: long, end: long>>, "
        "found array<struct<kind: string, start: long, end: long, value: string, pattern: string>>"
    )
    return stage(ids.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))


def discover(scanned: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Further identifiers by ``row``: arrays ``more`` of spans that trusted patterns find.

    Patterns and the values they find form a graph.  In each round a pattern
    is scored by its different values: how many are known identifiers, and
    their share of all.  What trusted patterns find counts as known from then on.
    """
    places = scanned.select("row", F.explode("found").alias("f")).select("row", "f.*")
    graph = stage(places.groupBy("pattern", "value").agg(F.max(F.col("kind").isNotNull()).alias("seed")))
    known = stage(graph.filter("seed").select("value").distinct())
    for _ in range(rounds):
        scored = graph.join(known.withColumn("known", F.lit(1)), "value", "left").groupBy("pattern").agg(F.count("known").alias("n"), F.count("*").alias("all"))
        trusted = stage(scored.filter((F.col("n") >= support) & (F.col("n") >= confidence * F.col("all"))).select("pattern"))
        known = stage(known.union(graph.join(trusted, "pattern").select("value")).distinct())
    more = places.filter("kind is null").join(trusted, "pattern")
    return stage(more.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "start", "end"))).alias("more")))


def find(docs: DataFrame) -> DataFrame:
    """Personal data of every row: ``doc_id``, ``print`` (the text's hash), ``fixed`` and ``spans`` (with those found by context).

    Null and empty texts have no spans.  Repeated rows each get their own.
    """
    scanned = scan(docs)
    every = F.concat("fixed", F.coalesce("more", F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")))
    return scanned.drop("found").join(discover(scanned), "row", "left").select("doc_id", "print", "fixed", every.alias("spans"))


def listed(spans: str):
    """Spans as text, ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed spans and all spans as text."""
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def blanked(text: str, spans: list[dict]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the kind of its first."""
    out, last = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= last:
            out += [text[last : s["start"]], f"[{s['kind'].upper()}]"]
        last = max(last, s["end"])
    return "".join(out) + text[last:]


def redact(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``."""
    names = docs.columns
    spans = find(docs).filter(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), F.col("spans").alias("_spans"))
    spans = stage(spans.dropDuplicates(["_id", "_print"]))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"))
    key = [F.col("_row.doc_id"), F.xxhash64("_row.text")]
    likely, others = parted(rows, key, spans, [F.col("_id"), F.col("_print")])
    joined = likely.join(spans, key[0].eqNullSafe(F.col("_id")) & (key[1] == F.col("_print")), "left")
    at = names.index("text")

    def run(batches):
        for batch in batches:
            row = batch.column(0)
            columns = row.flatten()
            texts = [t.as_py() if not s.is_valid else blanked(t.as_py(), s.as_py()) for t, s in zip(columns[at], batch.column(1))]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.select("_row", "_spans").mapInArrow(run, docs.schema).union(others.select("_row.*"))
