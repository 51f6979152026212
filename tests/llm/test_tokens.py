import base64
import hashlib
import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tributary.llm import bpe
from tributary.llm.packing import PackingPlan, pack_documents
from tributary.llm.token_counts import count_tokens


def _tiktoken(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(odd_docs, odd_texts, vocabulary):
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        path = vocabulary(name)
        library = _tiktoken(path)
        rows = bpe.decode_ids(bpe.encode_texts(odd_docs, path), path).collect()
        assert len(rows) == len(odd_texts) + 9
        for r in rows:
            text = odd_texts[r.doc_id] or ""
            assert r.token_ids == library.encode_ordinary(text)
            assert bytes(r.decoded) == text.encode()


def test_digests(odd_docs, odd_texts, no_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.tiktoken")
    library = _tiktoken(path)
    for r in bpe.token_digests(odd_docs, path).collect():
        text = odd_texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())
    assert bpe.token_digests(no_docs, path).count() == 0


def test_full_chunk_table_starts_anew(odd_texts, vocabulary):
    path = vocabulary("byte_bpe_50k.tiktoken")
    data = bpe.read_vocabulary(path)
    table = bpe.id_table(path, data)
    small = bpe.ChunkTable(table.code, b"".join, max_chunks=3)
    texts = [t or "" for t in odd_texts]
    assert [small.values([t])[0] for t in texts] == table.values(texts)


def test_counts_equal_the_library(odd_docs, odd_texts, no_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in count_tokens(odd_docs, path).collect():
        text = odd_texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
    assert count_tokens(no_docs, path).count() == 0


def test_packing_places_every_token_once(odd_docs, odd_texts, no_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(odd_docs, path, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(odd_texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        copies = 2 if doc_id < 9 else 1
        assert sum(r.length for r in pieces[doc_id]) == copies * len(ids)
        for r in pieces[doc_id]:
            part = ids[r.start:r.start + r.length]
            assert r.length == (len(ids) % 64 or 64 if r.piece == 0 else 64)
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert pack_documents(no_docs, path).count() == 0


def test_packing_takes_white_space_without_end(spark, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    text = " " * 1_000_000 + "a"
    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect()
    assert sorted((r.start, r.ids_crc32) for r in rows)[-1] == (
        len(ids) - 1024, zlib.crc32(struct.pack("<1024I", *ids[-1024:])))
    assert sum(r.length for r in rows) == len(ids)


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 1025, 50_000), np.minimum(1024, rng.lognormal(6, 1, 50_000).astype(int) + 1)):
        values, counts = np.unique(lengths, return_counts=True)
        plan = PackingPlan(dict(zip(values.tolist(), counts.tolist())), 1024)
        assert plan.sequences <= 1.01 * lengths.sum() / 1024 + 1


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
