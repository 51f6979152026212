import re

from tributary.llm.host_quality import judge_documents


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen: dict = {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_statistics_equal_a_plain_count(odd_docs, odd_texts, no_docs):
    rows = judge_documents(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 9
    for r in rows:
        assert tuple(r)[1:7] == _expected(odd_texts[r.doc_id])
        assert not (r.kept and r.base_failed)
    assert judge_documents(no_docs).count() == 0


def test_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, good if i % 20 == 0 else "too short", "junk") for i in range(400)]
    rows += [(1000 + i, good if i % 5 else "too short", f"host{i % 9}") for i in range(900)]
    rows += [(5000, "short", "new"), (5001, good, None)]
    judged = {r.doc_id: r for r in judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(judged[i].kept for i in range(400))
    assert all(judged[1000 + i].kept == bool(i % 5) for i in range(900))
    assert judged[5001].kept and not judged[5000].kept
