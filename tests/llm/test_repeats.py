import random
import re

from pyspark.sql import functions as F

from tributary.llm import repeats
from tributary.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NO_ID = 2**63 - 1


def _plain(rows, length):
    """The same result by comparing all windows as tuples of words."""
    texts = [(NO_ID if i is None else i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for s in range(len(words) - length + 1):
            key = tuple(words[s:s + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = {w for s in range(len(words) - length + 1) if first[tuple(words[s:s + length])] < i
                for w in range(s, s + length)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def _found(docs, length):
    return sorted((NO_ID if r.doc_id is None else r.doc_id, r.n_words, sum(s.stop - s.start for s in r.removed), r.text)
                  for r in remove_repeats(docs, length).collect())


def test_equals_comparing_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_CHARS", 4000)
    monkeypatch.setattr(repeats, "BUCKET_CHARS", 9000)
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    shared = [rng.choices(words, k=rng.randrange(5, 60)) for _ in range(8)]
    rows = []
    for i in range(300):
        text = rng.choices(words, k=rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            passage = shared[min(rng.randrange(16), 7)]  # one passage in every other document
            text += passage[rng.randrange(4):] + rng.choices(words, k=rng.randrange(3))
        rows.append((None if i % 50 == 49 else i // 2 * 2 if i % 40 == 1 else i, rng.choice([" ", "\n ", "\t"]).join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for length in (13, 6):
        assert _found(docs, length) == _plain(rows, length)


def test_odd_texts(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert _found(odd_docs, 13) == _plain(rows, 13)
    assert remove_repeats(no_docs).count() == 0
    assert remove_repeats(odd_docs.withColumn("text", F.lit(None).cast("string"))).where("n_words > 0").count() == 0


def test_spans(spark):
    line = " ".join(map(str, range(15)))
    rows = [(1, f"a {line}"), (2, f"{line} b {line}"), (3, line[:-6])]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].removed == [] and got[1].text == f"a {line}"
    assert [tuple(s) for s in got[2].removed] == [(0, 15), (16, 31)] and got[2].text == "b"
    assert [tuple(s) for s in got[3].removed] == [(0, 13)] and got[3].text == ""
