import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tributary.llm import source_audit
from tributary.llm.source_audit import audit_sources, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _plain(rows, min_docs, top):
    uses, total, holders = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        total[lang or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang in total:
        kept = [t for t in total[lang] if holders[lang][t] >= min_docs]

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (size + 5 * len(kept)) for t in kept}

        whole = shares(total[lang])
        by_source = {s: shares(c) for (of, s), c in uses.items() if of == lang}
        for s, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in by_source.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block,tile", [(2048, 256), (16, 3)])
def test_equals_plain_counting(spark, monkeypatch, block, tile):
    monkeypatch.setattr(source_audit, "TERM_BLOCK", block)
    monkeypatch.setattr(source_audit, "SOURCE_TILE", tile)
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("x", "Y", "é", "你", "zz") for b in "abcdefghijklmnop"]
    rows = [(" 7".join(rng.choices(words[i % 9:], k=rng.randrange(30))) or None, rng.choice(["en", "en", "de", None]),
             rng.choice([None, "", *"stuvwÖ"])) for i in range(500)]
    rows += [("rare", "it", "a"), (None, "it", "b"), ("", "it", "c"), ("only one", "fr", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int").repartition(5)
    assert sorted(map(tuple, audit_sources(docs, min_docs=8, top=5).collect())) == _plain(rows, 8, 5)


def test_odd_documents(odd_docs, no_docs):
    rows = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    assert sorted(map(tuple, audit_sources(odd_docs, min_docs=3).collect())) == _plain(rows, 3, 50)
    assert audit_sources(no_docs).count() == 0


def test_skyband_drops_only_dominated_terms():
    rng = random.Random(2)
    rows = [("en", rng.choice("ab"), f"t{k:04}", rng.randrange(20), rng.randrange(20, 60)) for k in range(1500)]
    table = pa.table(dict(zip(("lang", "source", "term", "n", "lang_n"), map(list, zip(*rows)))))
    kept = {(r["source"], r["term"]) for r in skyband(table, 7).to_pylist()}
    want = {(s, t) for _, s, t, n, whole in rows
            if sum(s == s2 and n2 >= n and w2 <= whole and t2 < t for _, s2, t2, n2, w2 in rows) < 7}
    assert kept == want and len(kept) < len(rows)
