import random

import numpy as np
import xxhash

from tributary.llm.simhash import bk_components, near_duplicates, without_near_duplicates


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    """Smallest reachable index of each fingerprint, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i] = label[j]
                    changed = True
    return label


def _near_copies(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randrange(1, 5) + str(rng.randrange(50)) for _ in range(300)]
        for _ in range(rng.choice([1, 4, 9])):
            words = list(words)
            words[rng.randrange(300)] = "other"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_all_pairs(spark, odd_texts, no_docs):
    texts = [*odd_texts, *_near_copies(1)]
    docs = spark.createDataFrame([(i + 5, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string").repartition(5)
    prints = [_fingerprint(t) for t in texts]
    expected = _components(prints, 4)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert len(set(expected)) < len(set(prints)) < len(texts)
    for r in rows:
        assert r.fingerprint == f"{prints[r.doc_id - 5]:016x}"
        assert r.component_id == expected[r.doc_id - 5] + 5
    assert near_duplicates(no_docs).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id - 5 for r in kept.collect()) == sorted(set(expected))


def test_trees_find_all_links_in_any_portion():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 8, dtype=np.uint64)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 7)))
                        for c in centres for _ in range(40)]).astype(np.uint64)
    rng.shuffle(prints)
    tree = np.sort(rng.integers(0, 3, len(prints)))
    for visits in (1, 500, 20_000_000):
        label = bk_components(tree, prints, 4, visits)
        for t in range(3):
            own = np.flatnonzero(tree == t)
            assert (label[own] - own[0]).tolist() == _components([int(p) for p in prints[own]], 4)
