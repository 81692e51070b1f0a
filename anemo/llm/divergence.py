"""How the sources of each language differ in their words: a pattern tree of word counts, exact to the last digit.

Every pair of sources is compared over all words of a language, though most
words occur in few sources.  A pair starts from the value it would have if no
word occurred in either source.  Words that occur in one of the two are put
right by how often each count occurs there, and words that occur in both by a
tree of the words' counts, in which words with equal counts in the first
sources share a path.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.text import U, mixed, slices, words
from anemo.session import stage

#: Documents of a language that must hold a word for it to count.
MIN_DOCUMENTS = 10
#: Words reported for each source.
TOP_WORDS = 10
#: Shares of words are whole numbers out of this many.
SCALE = 1_000_000_000
#: Bits of the map of frequent words, 8 MB whatever the size of the corpus.  More words only let more rare ones through.
MAP_BITS = 1 << 26
#: Words that a task counts before it hands them on, and pairs of counts that it compares at once.
HELD_WORDS, HELD_PAIRS = 1 << 18, 1 << 18

#: What each byte means within a word: A-Z as a-z, bytes of letters beyond ASCII as they are, 0 for all that parts words.
LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in bytes(range(256)).lower()], np.uint8)
APART = np.arange(256) == 0

COUNTS = "lang string, source string, word string, n long, docs long"
WHOLE = "lang string, word string, total long, sources array<string>, n array<long>"
FOUND = "part string, lang string, source string, item string, value long, words long"


def hashes(names: pa.Array) -> np.ndarray:
    """A hash of each name, the same in every task."""
    kinds = names.dictionary_encode()
    each = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in kinds.dictionary.to_pylist()]
    return np.array(each, U)[kinds.indices.to_numpy()]


def summed(prints: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(prints)
    prints = prints[order]
    first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]]) if len(prints) else np.zeros(0, np.int64)
    return prints[first], np.add.reduceat(n[order], first) if len(first) else n


def often(batches):
    """Hashes of the words of each language with how often they occur, as far as one task sees them."""
    held, size = [], 0

    def out():
        prints, n = summed(*(np.concatenate(x) for x in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], names=["print", "n"])

    for batch in batches:
        lang = hashes(batch.column(0))
        for first, offsets, data in slices(batch.column(2).cast(pa.large_binary())):
            _, _, prints, row = words(offsets, LETTER[data], APART)
            held.append(summed(mixed(prints + lang[first + row]), np.ones(len(row), np.int64)))
            size += len(held[-1][0])
            if size > HELD_WORDS:
                yield out()
                held, size = [], 0
    if held:
        yield out()


def word_counts(batches, bits: np.ndarray):
    """Occurrences of each frequent word, and texts that hold it, by language and source, as far as one task sees them."""
    held, keys = [], ["lang", "source", "word"]

    def merged():
        table = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        return table.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*keys, "n", "docs"])

    for batch in batches:
        lang = hashes(batch.column(0))
        for first, offsets, data in slices(batch.column(2).cast(pa.large_binary())):
            data = LETTER[data]
            start, end, prints, row = words(offsets, data, APART)
            at = mixed(prints + lang[first + row]) % U(MAP_BITS)
            kept = (bits[at >> U(3)] >> (at & U(7)).astype(np.uint8) & 1).astype(bool)
            letters, ends = data[data != 0][np.repeat(kept, end - start)], np.cumsum((end - start)[kept])
            found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(letters)])
            each = pa.table({"row": row[kept] + first, "word": found.cast(pa.string())}).group_by(["row", "word"], use_threads=False).aggregate([([], "count_all")])
            rows = each["row"].combine_chunks()
            each = pa.table({"lang": batch.column(0).take(rows), "source": batch.column(1).take(rows), "word": each["word"], "n": each["count_all"]})
            held.append(each.group_by(keys, use_threads=False).aggregate([("n", "sum"), ("n", "count")]).rename_columns({"n_sum": "n", "n_count": "docs"}))
            if sum(t.num_rows for t in held) > HELD_WORDS:
                held = [merged()]
                if held[0].num_rows > HELD_WORDS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from merged().to_batches()


def frequent(rows: DataFrame) -> np.ndarray:
    """A map with a bit for each word that occurs often enough to be in enough documents, and for few others."""
    bit = F.pmod(F.col("print"), F.lit(MAP_BITS))
    # The remainder of a hash above 2^63, which is stored as a negative number, is the same: the map's size is a power of two.
    kept = rows.mapInArrow(often, "print long, n long").groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_DOCUMENTS)
    blocks = kept.select((bit % 32768).alias("bit"), F.expr(f"pmod(print, {MAP_BITS}) div 32768").alias("block")).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("held"))
    bits = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for row in blocks.collect():
        bits[row.block] = np.frombuffer(row.held, np.uint8)
    return bits.ravel()


def whole_words(batches):
    """One row for each word in enough documents, with its count in every source that holds it.

    Rows come sorted by language and word, so only the last word of a batch
    can go on in the next one.
    """
    held = None
    for batch in chain(batches, [None]):
        table = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if table is None or not table.num_rows:
            continue
        lang, word = (table[c].combine_chunks() for c in ("lang", "word"))
        new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(word[1:], word[:-1])).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(np.r_[True, new])
        if batch is not None:
            held, table, begins = table.slice(begins[-1]), table.slice(0, begins[-1]), begins[:-1]
            if not len(begins):
                continue
        size = np.diff(np.r_[begins, table.num_rows])
        enough = np.add.reduceat(table["docs"].to_numpy(), begins) >= MIN_DOCUMENTS
        rows, first = table.filter(pa.array(np.repeat(enough, size))), pa.array(begins[enough])
        ends = pa.array(np.r_[0, np.cumsum(size[enough])].astype(np.int32))
        total = np.add.reduceat(table["n"].to_numpy(), begins)[enough]
        yield pa.RecordBatch.from_arrays(
            [lang.take(first), word.take(first), pa.array(total), *(pa.ListArray.from_arrays(ends, rows[c].combine_chunks()) for c in ("source", "n"))],
            names=["lang", "word", "total", "sources", "n"],
        )


def shares(n: np.ndarray, total, kinds: int) -> np.ndarray:
    """Smoothed shares of words with ``n`` of ``total`` occurrences among ``kinds`` words."""
    n = n + 2
    wide = len(n) and n.max() > (1 << 63) // SCALE
    return (1 + SCALE * (n.astype(object) if wide else n) // (total + 2 * kinds)).astype(np.int64)


def gaps(p, q):
    """How far two shares are apart."""
    return (p - q) ** 2 // (p + q)


def compare(batches, totals: dict):
    """What a stretch of words says about its sources, as rows of three kinds (``part``).

    ``term``: the words that a source uses more than its language does, as far
    as they can be among its first.  ``one``: how many words have the share
    ``value`` in a source.  ``both``: corrections of pairs of sources for the
    words that occur in both.  ``totals`` has the number of words of each
    language and the occurrences of them in each of its sources.
    """
    def rows(part, lang, source, item, value, words):
        fixed = [pa.array([x] * len(source), pa.string()) for x in (part, lang)]
        return pa.RecordBatch.from_arrays([*fixed, source, item, pa.array(value), pa.array(words)], names=["part", "lang", "source", "item", "value", "words"])

    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            kinds, all_words, of_source = totals[lang]
            some = batch.filter(pa.array(langs.indices.to_numpy() == k))
            size = some.column("sources").value_lengths().to_numpy().astype(np.int64)
            named = some.column("sources").flatten().dictionary_encode()
            source, names = named.indices.to_numpy().astype(np.int64), named.dictionary
            total = np.array([of_source[x] for x in names.to_pylist()])
            p = shares(some.column("n").flatten().to_numpy(), total[source], kinds)
            q = np.repeat(shares(some.column("total").to_numpy(), all_words, kinds), size)

            value, at = gaps(p, q), np.flatnonzero(p > q)
            texts = some.column("word").take(pa.array(np.repeat(np.arange(len(size)), size)[at]))
            found = pa.table({"source": source[at], "value": value[at], "word": texts}).sort_by([("source", "ascending"), ("value", "descending"), ("word", "ascending")])
            by = found["source"].to_numpy()
            found = found.filter(pa.array(np.arange(len(by)) - np.searchsorted(by, by) < TOP_WORDS))
            yield rows("term", lang, names.take(found["source"].combine_chunks()), found["word"].combine_chunks(), found["value"].to_numpy(), np.ones(found.num_rows, np.int64))

            order = np.lexsort((p, source))
            first = np.flatnonzero(np.r_[True, (p[order[1:]] != p[order[:-1]]) | (source[order[1:]] != source[order[:-1]])])
            held = names.take(pa.array(source[order[first]]))
            yield rows("one", lang, held, held, p[order[first]], np.diff(np.r_[first, len(order)]))

            none = shares(np.zeros(len(total), np.int64), total, kinds)
            rank = np.argsort(np.argsort(np.array(names.to_pylist(), object)))
            for a, b, sums in tree(rank[source], p, size, none[np.argsort(rank)]):
                a, b = (names.take(pa.array(np.argsort(rank)[x])) for x in (a, b))
                yield rows("both", lang, a, b, sums, np.zeros(len(sums), np.int64))


def tree(source: np.ndarray, p: np.ndarray, size: np.ndarray, none: np.ndarray):
    """Corrections of pairs of sources for the words that occur in both, from a pattern tree.

    ``source`` and ``p`` are the paths of the words, laid end to end: the
    sources that hold a word, in order, with their shares of it; ``size`` has
    the paths' lengths and ``none`` each source's share of a word without
    occurrences.  A node is where a path leaves the one before it in sorted
    order.  It meets each of its ancestors once, for all words below it.
    """
    ends = np.cumsum(size)
    steps = np.stack([source, p], axis=1).astype(">i8")
    # Big-endian, so that paths sort as their steps do and equal beginnings lie together.
    order = np.array(sorted(range(len(size)), key=[steps[e - n : e].tobytes() for e, n in zip(ends, size)].__getitem__), np.int64)
    size, old = size[order], (ends - size)[order]
    begin = np.cumsum(size) - size
    row = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(source)) - begin[row]
    source, p = source[old[row] + depth], p[old[row] + depth]

    before = np.where((row > 0) & (depth < size[row - 1]), begin[row - 1] + depth, -1)
    apart = (before < 0) | (source != source[before]) | (p != p[before])
    shared = np.minimum.reduceat(np.where(apart, depth, size[row]), begin)
    since, nodes = [], []
    for at, (common, length) in enumerate(zip([*shared.tolist(), 0], [*size.tolist(), 0])):
        while len(since) > common:
            began = since.pop()
            if since:
                nodes.append((began, len(since), at - began))
        since += [at] * (length - common)
    if not nodes:
        return
    began, above, below = np.array(nodes, np.int64).T
    for part in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(np.cumsum(above) // HELD_PAIRS)) + 1):
        count = above[part]
        b = np.repeat(begin[began[part]] + count, count)
        a = b - np.repeat(np.cumsum(count), count) + np.arange(len(b))
        x, y = none[source[a]], none[source[b]]
        value = np.repeat(below[part], count) * (gaps(p[a], p[b]) - gaps(p[a], y) - gaps(x, p[b]) + gaps(x, y))
        pairs, sums = summed(source[a] * len(none) + source[b], value)
        yield pairs // len(none), pairs % len(none), sums


def divergence(docs: DataFrame) -> DataFrame:
    """How far the sources of each language are apart, and the words that mark each source.

    Reads ``lang``, ``source`` and ``text``; nulls are empty strings, and
    every row counts as a document, repeated ones too.  Words are runs of
    letters A-Z, in either case, and of characters beyond ASCII; those in at
    least 10 documents of a language count.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source of the language, the farthest first;
    * part ``term``: up to ten words that the source uses more than the
      language as a whole, the most telling first.

    Equal values are ranked by name.  Sources without such words still have
    their pairs, and an empty table gives none.  Texts are read whole, however
    long.  Sums are whole numbers, so the result does not depend on how the
    rows are spread.

    The sources' names and sizes pass through the driver.  They are few next
    to the result, which has a row for each pair of them.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), text)
    sources = stage(rows.select("lang", "source").distinct())
    bits = docs.sparkSession.sparkContext.broadcast(frequent(rows))
    # Tasks have summed up their own texts, so the words are brought together at once.
    counted = rows.mapInArrow(lambda batches: word_counts(batches, bits.value), COUNTS).repartition("lang", "word")
    counted = counted.groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    ordered = counted.select("lang", "source", "word", "n", "docs").sortWithinPartitions("lang", "word", "source")
    words = stage(ordered.mapInArrow(whole_words, WHOLE))

    langs = words.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("all_words"))
    single = words.select("lang", F.inline(F.arrays_zip("sources", "n"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("n").alias("total"))
    groups = stage(sources.join(langs, "lang", "left").join(single, ["lang", "source"], "left").fillna(0, ["v", "all_words", "total"]))
    totals = {}
    for r in groups.collect():
        totals.setdefault(r.lang, (r.v, r.all_words, {}))[2][r.source] = r.total

    found = stage(words.mapInArrow(lambda batches: compare(batches, totals), FOUND))
    terms = found.filter("part = 'term'").select("lang", "source", "item", "value")
    return _ranked(_pairs(groups, found), "pair").unionByName(_ranked(terms, "term", TOP_WORDS))


def _pairs(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` of every source and each other one of its language."""
    gap = lambda p, q: f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"
    # Without a word, v is 0 and no share is needed.
    none = F.when(F.col("v") > 0, F.expr(f"1 + {2 * SCALE}L div (total + 2 * v)")).otherwise(1)
    groups = groups.select("lang", "source", "v", none.alias("none"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    different = F.col("source") != F.col("item")
    start = groups.join(others, "lang").filter(different).select("lang", "source", "item", F.expr(f"v * ({gap('none', 'other')})").alias("value"))
    # Words of one source, as if none of them occurred in the other.
    often = found.filter("part = 'one'").groupBy("lang", "source", F.col("value").alias("p")).agg(F.sum("words").alias("words")).join(groups, ["lang", "source"])
    one = often.join(others, "lang").filter(different).groupBy("lang", "source", "item").agg(
        F.sum(F.expr(f"words * ({gap('p', 'other')} - {gap('none', 'other')})")).alias("value"))
    both = found.filter("part = 'both'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    turned = lambda rows: rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    total = start.unionByName(one).unionByName(turned(one)).unionByName(both).unionByName(turned(both))
    return total.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked.filter(F.col("rank") <= most) if most else ranked
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
