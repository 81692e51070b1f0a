"""The comparison of sources against a plain one over all words.  All texts are made up for the tests."""

import collections
import random
import re

import numpy as np

from anemo.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def gap(p, q):
    return (p - q) * (p - q) // (p + q)


def plain(rows):
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts[lang or "", source or ""].update(WORD.findall(lower))
        docs[lang or ""].update(set(WORD.findall(lower)))
    found = set()
    for lang in docs:
        words = [w for w, n in docs[lang].items() if n >= 10]
        sources = [s for x, s in counts if x == lang]

        def shares(held):
            total = sum(held[w] for w in words)
            return {w: 1 + 10**9 * (held[w] + 2) // (total + 2 * len(words)) for w in words}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        for s in sources:
            pairs = [(-sum(gap(p[s][w], p[o][w]) for w in words), o) for o in sources if o != s]
            terms = [(-gap(p[s][w], q[w]), w) for w in words if counts[lang, s][w] and p[s][w] > q[w]]
            for part, held in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(held, 1)}
    return found


def rows(rng):
    long = ["a" * 40, "a" * 40 + "b", "überlänge" * 3, "word"]
    for k in range(400):
        words = [f"{chr(97 + k % 26)}{int(rng.paretovariate(0.7)) % 60 * 'x'}" for k in (rng.randrange(26) for _ in range(rng.randrange(40)))]
        yield rng.choice(["en", "en", "en", None, "de"]), rng.choice(["a", "a", "a", "b", "c", "Z", None]), " ".join([*words, rng.choice(long).upper()])


def test_matches_a_plain_comparison(spark):
    made = [*rows(random.Random(3)), ("en", "empty", None), ("en", "only-rare", "once"), ("fr", "a", "seul"), ("fr", "b", ""), ("it", "alone", "x"), ("en", "a", "Tie tie_TIE")]
    made += made[:5]
    docs = spark.createDataFrame([(*r, 1, "x") for r in made], "lang string, source string, text string, value long, part string").repartition(3)
    got = divergence.divergence(docs).collect()
    assert set(map(tuple, got)) == plain(made) and len(got) == len(plain(made))
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_small_stretches_give_the_same(spark, monkeypatch):
    made = [*rows(random.Random(4))]
    monkeypatch.setattr(divergence, "HELD_WORDS", 50)
    monkeypatch.setattr(divergence, "HELD_PAIRS", 3)
    docs = spark.createDataFrame(made, "lang string, source string, text string")
    assert set(map(tuple, divergence.divergence(docs).collect())) == plain(made)


def test_shares_beyond_64_bits_are_exact():
    assert divergence.shares(np.array([10**13, 5]), 3 * 10**13, 7).tolist() == [1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 14), 1]
