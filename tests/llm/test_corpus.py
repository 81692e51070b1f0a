"""Corpus operations against brute force, round trips and hand-made odd rows.  All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from anemo.llm import graph, leaks, packing, private, quality, repeats, sharding, similar, toxicity, urls, vectors

DOCS = "doc_id long, text string, score string, id string"


def words(rng, n, kinds=4000):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def odd(spark, rows=()):
    """Null and empty texts, a null id, a repeated row, and columns named like the operations' own."""
    rows = [*rows, (901, None), (902, ""), (None, "no id here"), (903, "twice"), (903, "twice")]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def test_shard_table_is_even_and_steady():
    names = [f"s{k}" for k in range(10)]
    table = sharding.shard_table(names, 10007)
    sizes = collections.Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.shard_table(names[:-1], 10007)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 10007
    with pytest.raises(ValueError):
        sharding.shard_table(names, 10)


def test_every_row_gets_a_shard(spark):
    placed = sharding.place(odd(spark), "doc_id", ["a", "b", "c"], 101).collect()
    assert len(placed) == 5 and all(r.shard in "abc" for r in placed)
    assert len({r.shard for r in placed if r.doc_id == 903}) == 1
    assert sharding.place(odd(spark).limit(0), "doc_id", ["a"], 101).count() == 0


def test_placement_reads_texts_only_of_rows_without_a_key(spark, tmp_dir):
    odd(spark, [(1, "long " * 300_000)]).write.parquet(f"{tmp_dir}/docs")
    placed = sharding.place(spark.read.parquet(f"{tmp_dir}/docs"), "doc_id", ["a", "b"], 101)
    assert placed.count() == 6
    plan = placed._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    with_text = [line for line in scans if "text:" in line.partition("ReadSchema")[2]]
    assert len(scans) > len(with_text) and all("IsNull(doc_id)" in line for line in with_text)


def test_repeats_match_brute_force(spark):
    rng = random.Random(5)
    shared, rows, length = [words(rng, 60) for _ in range(3)], [], 100
    for i in range(30):
        p = rng.choice(shared)
        rows.append((i, words(rng, rng.randrange(20)) + p[rng.randrange(80) : 80 + rng.randrange(220)] + "é" + words(rng, rng.randrange(20))))
    rows += [(50, "x" * 300), (51, "ab" * 120), (52, "y" * 100), rows[3], (53, None), (None, shared[0])]
    texts = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    want = []
    for (i, _), t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            gone[k : k + length] |= seen[t[k : k + length]] > 1
        want.append((i, len(t), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()),
                     hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    got = repeats.summary(repeats.removals(spark.createDataFrame(rows, "doc_id long, text string"), length)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_leaks_found_through_edits_only_where_they_are(spark):
    rng = random.Random(2)
    items = [words(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[20] = "changed"
    del edited[30]
    rows = [(1, f"{words(rng, 50)} {items[0].upper()}, {words(rng, 9)}"), (2, f"before {' '.join(edited)} after"), (3, words(rng, 300)), (4, " ".join(items[2].split()[:15]))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    docs = odd(spark, rows)
    assert {(r.doc_id, r.item_id, r.n_edits) for r in leaks.leaks(docs, benchmark).collect()} == {(1, 0, 0), (2, 1, 2)}
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert leaks.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_and_much_edited_items_match_brute_force(spark):
    rng = random.Random(8)
    items = [words(rng, n) for n in (3, 5, 8, 10, 15, 17, 24, 40) for _ in range(12)]
    rows = []
    for k, item in enumerate(items):
        copy = item.split()
        for _ in range((k % 3) * len(copy) // 10 + (k % 4 == 3)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([["new"], [], [copy[at], "new"]])
        rows.append((k, f"{words(rng, rng.randrange(60))} {' '.join(copy)} {words(rng, rng.randrange(60))}"))

    def fewest(item, text):
        line = [0] * (len(text) + 1)
        for k, word in enumerate(item, 1):
            above, line = line, [k]
            for j, other in enumerate(text):
                line.append(min(above[j] + (word != other), above[j + 1] + 1, line[j] + 1))
        return min(line)

    want = {(d, k, n) for d, t in rows for k, i in enumerate(items) if (n := fewest(i.split(), t.split())) <= len(i.split()) // 5}
    assert len({d for d, _, n in want if n}) > 20
    got = leaks.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == want


def test_fixed_spans_match_the_plain_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice("ab1.@-_ 2") for _ in range(rng.randrange(25)))
        assert [m.span() for m in email.finditer(text)] == list(private.emails(text))
        assert [m.span() for m in ip.finditer(text)] == [m.span() for m in private.IP.finditer(text)]
    text = "é 4539 1488 0343 6467 or 4539148803436468, +1 (555) 010-9999 at 10.0.0.256 and 10.0.0.255"
    assert [(k, text[a:b]) for k, a, b in private.fixed_spans(text)] == [("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")]


def test_context_reveals_identifiers_and_blanking_keeps_the_rest(spark):
    rows = [(k, f"please reach me: user{k}@mail.example.com today") for k in range(9)] + [(20, "please reach me: badge-77-1234 today"), (21, "unit 12345 sold")]
    docs = odd(spark, rows)
    found = {r.doc_id: r.spans for r in private.summary(private.find(docs)).collect()}
    assert found[20] == "id:17:30" and found[21] == "" and found[1].startswith("email:17:")
    blank = private.redact(docs)
    assert blank.columns == docs.columns and blank.count() == docs.count()
    assert {r.doc_id: r.text for r in blank.collect()}[1] == "please reach me: [EMAIL] today"


def test_blocks_reach_aliases_but_not_what_is_allowed(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://Bad.net/x/1?q", link.format("https://mirror.org/a")), (2, "https://mirror.org/a#top", ""), (3, "https://good.com/b", link.format("//mirror.org/a")),
        (4, "https://other.org/", "<meta http-equiv='refresh' content='0; url=/moved'>"), (5, None, None), (6, "no scheme", None), (7, "https://x.notbad.net/x/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, [("block", "bad.net", "/x/"), ("allow", "com", "/")]).collect()}
    assert got == {
        1: ("bad.net", "/x/1", "bad.net/x/", "block"), 2: ("mirror.org", "/a", None, "block"), 3: ("good.com", "/b", "com/", "allow"),
        4: ("other.org", "/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("x.notbad.net", "/x/", None, "allow"),
    }


def test_a_block_stays_with_its_own_query_and_reaches_relative_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://shop.org/view?id=1&p=2", link.format("http://bad.net/x")), (2, "http://shop.org/view?id=2", ""), (3, "http://a.org/f/a.html", link.format("b.html")),
        (4, "http://a.org/f/b.html", link.format("http://bad.net/y")), (5, "http://a.org/f/g/c", link.format("../b.html")), (6, "http://a.org/b.html", ""),
        (7, "http://shop.org/view", link.format("?id=1&amp;p=2")), (8, "http://a.org/f/d", link.format("#top")), (9, "http://a.org/g", link.format("./f/../f/./b.html#x")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("block", "bad.net", "/")]
    assert {r.page_id for r in urls.judge(pages, rules).collect() if r.verdict == "block"} == {1, 3, 4, 5, 7, 9}
    log = spark.createDataFrame([("http://bad.net/f/a", "b"), ("http://a.org/g", "http://bad.net/f/b")], "url string, target string")
    assert {r.page_id for r in urls.judge(pages, rules, log).collect() if r.verdict == "block"} == {9}


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(1, 9)] + [(20, k) for k in range(21, 30)] + [(5, 5)]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 10)}, **{k: 20 for k in range(20, 30)}}


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_rows(spark, data_dir, module, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = module.fit(docs, labels)
    rows = module.score(docs, model).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.95
    assert len(module.score(odd(spark), model).filter("score between 0 and 1").collect()) == 5
    assert module.score(odd(spark), module.fit(docs.limit(0), labels.limit(0))).count() == 5


def test_quality_goes_by_words_and_not_only_by_their_shape(spark):
    rng = random.Random(12)
    # Made-up words of equal length, so that good and bad texts differ in wording alone.
    kinds = [["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=40))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels)).where("held_out").collect()
    assert len(scored) > 100 and np.mean([(r.score > 0.5) == r.doc_id % 2 for r in scored]) > 0.95


def test_packed_pieces_give_the_texts_back(spark):
    rng = random.Random(4)
    rows = [(k, "é" * 30000 if k == 3 else words(rng, rng.randrange(900))) for k in range(60)]
    packed = packing.pack(odd(spark, rows), block_bytes=40000).collect()
    texts = collections.defaultdict(list)
    for r in packed:
        assert r.used == sum(p.end - p.start for p in r.pieces) <= r.length in packing.LENGTHS
        for p in r.pieces:
            texts[p.doc_id].append((p.start, p.text))
    assert all("".join(t for _, t in sorted(texts[k])) == text for k, text in rows if text)
    assert len({r.sequence_id for r in packed}) == len(packed)


def cost(bins, costs=packing.COSTS):
    return sum(costs[n] for n, _ in bins)


def test_several_lengths_cost_no_more_than_the_best_one_and_mostly_less():
    rng = random.Random(8)
    mixes = [[1500] * 2000, [5000] * 300 + [900] * 900, [rng.randrange(1, 16385) for _ in range(900)],
             [int(min(16384, rng.lognormvariate(7, 1))) for _ in range(3000)], [16384, 1]]
    cheaper = []
    for sizes in mixes:
        bins = packing.best_fit(sizes)
        assert sorted(i for _, held in bins for i in held) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in held) <= n for n, held in bins)
        alone = min(cost(packing.best_fit(sizes, {n: c})) for n, c in packing.COSTS.items() if n >= max(sizes))
        assert cost(bins) <= alone
        cheaper.append(cost(bins) < 0.97 * alone)
    # One length suits the first three mixes; many short texts beside few long ones need several.
    assert cheaper == [False, False, False, True, True]
    # Five of these texts fill 92 % of the third length; a shorter one each would be 73 % full.
    assert collections.Counter(n for n, _ in packing.best_fit(mixes[0])) == {8192: 400}


def test_small_packings_are_near_the_cheapest():
    rng, costs = random.Random(2), {10: 11.0, 20: 20.0, 40: 44.0}

    def cheapest(left, bins=()):
        if not left:
            return sum(min(c for n, c in costs.items() if n >= b) for b in bins)
        fits = [k for k, b in enumerate(bins) if b + left[0] <= 40]
        return min(cheapest(left[1:], (*bins[:k], bins[k] + left[0], *bins[k + 1 :])) if k in fits else cheapest(left[1:], (*bins, left[0]))
                   for k in [*fits, len(bins)])

    ratios = []
    for _ in range(150):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 8))]
        ratios.append(cost(packing.best_fit(sizes, costs), costs) / cheapest(sizes))
    assert 1 <= min(ratios) and max(ratios) <= 1.25 and sum(ratios) / len(ratios) <= 1.03
    assert packing.best_fit([]) == []


def test_paths_keep_the_stated_share_of_links_at_the_threshold():
    # Pairs of sets with 8 of 10 shingles in common, none shared with another pair.
    pairs = 40000
    held = np.random.default_rng(9).integers(0, 1 << 64, (pairs, 10), np.uint64)
    sets = np.concatenate([held[:, :9], held[:, 1:]], axis=1).ravel()
    ends = similar.paths(similar.samples(sets, np.arange(0, len(sets), 9))).reshape(pairs, 2, -1)
    assert (ends[:, 0] == ends[:, 1]).any(axis=1).mean() >= similar.RECALL


def test_near_copies_match_brute_force(spark):
    rng = random.Random(6)
    base, rows = words(rng, 200), []
    for k in range(40):
        copy = base.split()
        for _ in range(k % 7):
            copy[rng.randrange(200)] = f"new{k}"
        rows.append((k, " ".join(copy)))
    rows += [(100 + k, words(rng, 150)) for k in range(20)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t in rows]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    docs = odd(spark, rows)
    got = {r.doc_id: (r.n_links, r.kept) for r in similar.near_copies(docs).collect()}
    assert [got[i][0] for i, _ in rows] == links
    assert got[901] == got[902] == got[None] == (0, True)
    once = similar.without_copies(docs)
    assert once.columns == docs.columns and collections.Counter(r.doc_id for r in once.collect())[903] == 1


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal((60, 64)), rng.standard_normal(64) + 0.3 * rng.standard_normal((40, 64))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(200, None), (201, [0.0] * 64), (202, [float("nan")] * 64), (203, []), (204, [None, 1.0]), (None, x[0].tolist())]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[k].n_links for k in range(100)] == links.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (200, 201, 202, 203, 204, None))
