import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from reelhouse.llm.divergence import count_terms, source_divergence
from tests.llm.rows import WORDS, odd_texts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


def price(p, q):
    return (p - q) ** 2 // (p + q)


def brute_force(rows, least=10):
    """Every two sources and every term priced one at a time."""
    count, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        count[lang, source].update(terms(text))
        docs[lang].update(set(terms(text)))
    out = set()
    for lang, named in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((count[lang, s] for s in named), Counter())

        def shares(held):
            total = sum(held[t] for t in kept)
            return {t: 1 + 1000000000 * (held[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(count[lang, s]) for s in named}, shares(whole)
        for s in named:
            pairs = [(-sum(price(p[s][t], p[o][t]) for t in kept), o.encode()) for o in named if o != s]
            best = [(-price(p[s][t], q[t]), t.encode()) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:10])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    draw = random.Random(7)
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None]),
             " ".join(draw.choices(WORDS, weights=range(1, len(WORDS) + 1), k=60)) + draw.choice([" İst", ". Öl", "_x9Y"]))
            for _ in range(150)]
    return rows + [("en", "b", t) for t in odd_texts()] + [("xx", "a", None), ("xx", "b", "one"), ("en", "empty", "12 -")]


def test_values_match_brute_force(spark):
    rows = made_up_rows()
    df = (spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
          .withColumns({"n": F.lit(1), "term": F.lit("x"), "terms": F.lit(5)}))
    right = brute_force(rows)
    for settings in ({}, {"block_terms": 5}):
        got = source_divergence(df, **settings).collect()
        assert len(got) == len(right) and {tuple(r) for r in got} == right


def test_long_texts_are_counted_in_parts():
    texts = odd_texts()
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "source": ["a"] * len(texts), "text": texts})
    n, docs = Counter(), Counter()
    for out in count_terms([batch], max_bytes=50):
        for r in out.to_pylist():
            n[r["term"]] += r["n"]
            docs[r["term"]] += r["docs"]
    assert n == Counter(t for text in texts for t in terms(text))
    assert docs == Counter(t for text in texts for t in set(terms(text)))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
