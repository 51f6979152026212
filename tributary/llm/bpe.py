"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

The merges are replayed over a corpus of distinct words at once. All words of a
block lie in one array of symbols; an index from each mergeable pair to its
positions is kept, and the merges are applied in rank order, each to all of its
positions together. A merge touches only the symbols next to it, so only those
pairs are looked up again. Words are independent of each other, therefore the
result of every word is the one that encoding it alone would give.

Texts are cut at single spaces before the split pattern runs: a chunk between
two spaces splits and encodes the same way wherever it stands, so the ids of a
chunk are computed once and kept in a bounded table of the Python worker.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern published with the vocabulary; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_SHIFT = 20
_NO_PAIR = np.int32(2**31 - 1)


class MergeTable:
    """The merges of a byte-level BPE vocabulary, as sorted arrays for bulk lookup."""

    def __init__(self, tokens: list[bytes], pairs: Iterable[tuple[int, int, int, int]]):
        """``tokens`` by id; ``pairs`` as (left id, right id, rank, merged id)."""
        self.tokens = tokens
        by_bytes = {t: i for i, t in enumerate(tokens) if len(t) == 1}
        self.byte_ids = np.array([by_bytes[bytes([b])] for b in range(256)], np.int32)
        table = np.array(sorted(((a << _SHIFT) | b, rank, new) for a, b, rank, new in pairs), np.int64)
        self.keys = table[:, 0].copy()
        self.ranks = table[:, 1].astype(np.int32)
        self.merged = np.zeros(int(self.ranks.max()) + 1, np.int32)
        self.merged[self.ranks] = table[:, 2]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or a value above all ranks where they do not merge."""
        key = (left.astype(np.int64) << _SHIFT) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], _NO_PAIR)


@lru_cache(maxsize=4)
def load_tokens(path: str, data: bytes) -> list[bytes]:
    """The bytes of every token, by id: all that decoding needs of a vocabulary."""
    if path.endswith(".json"):
        to_byte = _visible_bytes()
        ids = {bytes(to_byte[c] for c in text): i for text, i in json.loads(data)["model"]["vocab"].items()}
    else:
        ids = {base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return tokens


@lru_cache(maxsize=4)
def load_merges(path: str, data: bytes) -> MergeTable:
    """Read a vocabulary: a ``.tiktoken`` rank file or a ``tokenizers`` JSON file.

    In a rank file every split of a token into two tokens is a merge of that
    token's rank; the JSON file lists its merges in order.
    """
    tokens = load_tokens(path, data)
    if path.endswith(".json"):
        model = json.loads(data)["model"]
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return MergeTable(tokens, ((ids[a], ids[b], r, ids[a + b]) for r, (a, b) in enumerate(merges)))
    ranks = {t: r for r, t in enumerate(tokens) if t}
    return MergeTable(tokens, ((ranks[t[:k]], ranks[t[k:]], r, r) for t, r in ranks.items()
                               for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks))


def _visible_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level JSON vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    take the characters from code point 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Ids of each word, as little-endian uint32, by replaying all merges over all words in rank order."""
    if not any(words):
        return [b""] * len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    raw = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum(lengths)
    n = len(raw)
    symbol = table.byte_ids[raw]
    after = np.arange(1, n + 1, dtype=np.int64)
    after[ends[lengths > 0] - 1] = -1
    before = np.arange(-1, n - 1, dtype=np.int64)
    before[(ends - lengths)[lengths > 0]] = -1
    right = np.where(after >= 0, symbol[np.minimum(after, n - 1)], -1)
    rank_at = table.pair_ranks(symbol, right)

    index: dict[int, list[np.ndarray]] = {}
    due: list[int] = []

    def add(positions: np.ndarray) -> None:
        """Enter positions in the index under the rank of the pair that begins there."""
        ranks = rank_at[positions]
        positions, ranks = positions[ranks != _NO_PAIR], ranks[ranks != _NO_PAIR]
        if not len(positions):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, group in zip(ranks[np.r_[0, cuts]].tolist(), np.split(positions, cuts), strict=True):
            if rank in index:
                index[rank].append(group)
            else:
                index[rank] = [group]
                heapq.heappush(due, rank)

    add(np.arange(n))
    while due:
        rank = heapq.heappop(due)
        groups = index.pop(rank)
        at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
        at = at[rank_at[at] == rank]
        if len(at) > 1:
            at = _every_other_of_a_run(at, after)
        if not len(at):
            continue
        gone = after[at]
        follows = after[gone]
        symbol[at] = table.merged[rank]
        symbol[gone] = -1
        rank_at[gone] = _NO_PAIR
        after[at] = follows
        inner = follows >= 0
        before[follows[inner]] = at[inner]
        left = before[at]
        touched = np.concatenate([at, left[left >= 0]])
        follows = after[touched]
        rank_at[touched] = table.pair_ranks(symbol[touched], np.where(follows >= 0, symbol[follows], -1))
        add(touched)
    alive = symbol >= 0
    stops = (4 * np.cumsum(alive)[ends - 1] * (ends > 0)).tolist()
    ids = symbol[alive].astype("<u4").tobytes()
    return [ids[a:b] for a, b in zip([0, *stops], stops)]


def _every_other_of_a_run(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (as in ``aaaa``), the first, third, ... of each run, left to right."""
    linked = np.concatenate([[False], after[at[:-1]] == at[1:]])
    if not linked.any():
        return at
    place = np.arange(len(at))
    start = np.maximum.accumulate(np.where(linked, 0, place))
    return at[(place - start) % 2 == 0]


class ChunkTable:
    """Values of texts through a bounded table of chunk values that lives as long as the worker.

    ``code`` gives the values of distinct words (matches of the split pattern) and
    ``join`` combines the values of parts to that of a whole, as ``b"".join`` does
    for ids and ``sum`` for counts. ``special`` maps strings that are never
    split to their values; the texts around them count as texts of their own.
    """

    def __init__(self, code: Callable[[list[str]], list], join: Callable[[Iterable], Any],
                 special: dict[str, Any] | None = None, max_chunks: int = 300_000):
        self.code, self.join, self.max_chunks = code, join, max_chunks
        self.special = special or {}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.spaced: dict[str, Any] = {}  # chunk that follows one space
        self.plain: dict[str, Any] = {}  # chunk at the start of a text, or one match of the pattern

    def values(self, texts: list[str]) -> list:
        """The value of each text."""
        if not any(s in t for s in self.special for t in texts):
            return self._values(texts)
        parts = [self.cut.split(t) for t in texts]  # text, special string, text, ...
        found = iter(self._values([x for p in parts for x in p[::2]]))
        return [self.join([self.special[x] if k % 2 else next(found) for k, x in enumerate(p)]) for p in parts]

    def _values(self, texts: list[str]) -> list:
        if len(self.spaced) + len(self.plain) > self.max_chunks:
            self.spaced, self.plain = {}, {}
        rows = [text.split(" ") for text in texts]
        new: set[str] = set()
        for chunks in rows:
            new.update(chunks)
        new.difference_update(self.spaced)
        # A chunk with white space at either end does not split alone as it does in its text.
        new = {c for c in new if c and not (c[0].isspace() or c[-1].isspace())}
        self._learn(self.spaced, new, " ")
        self._learn(self.plain, {chunks[0] for chunks in rows if chunks[0] in self.spaced}, "")
        out = []
        for text, chunks in zip(texts, rows):
            try:
                first = self.plain[chunks[0]]
                out.append(self.join((first, self.join(map(self.spaced.__getitem__, chunks[1:])))))
            except KeyError:
                matches = _SPLIT.findall(text)
                self._learn(self.plain, set(matches), "")
                out.append(self.join(map(self.plain.__getitem__, matches)))
        return out

    def _learn(self, known: dict[str, Any], chunks: set[str], prefix: str) -> None:
        """Enter the values of ``prefix + chunk`` for the chunks not yet known."""
        new = [c for c in chunks if c not in known]
        whole = [c for c in new if c.isalpha() and c.isascii()]
        mixed = [(c, _SPLIT.findall(prefix + c)) for c in new if not (c.isalpha() and c.isascii())]
        parts = list({w for _, matches in mixed for w in matches})
        values = self.code([*(prefix + c for c in whole), *parts])
        known.update(zip(whole, values))
        part = dict(zip(parts, values[len(whole):]))
        known.update((c, self.join([part[w] for w in matches])) for c, matches in mixed)


@lru_cache(maxsize=4)
def id_table(path: str, data: bytes, special: tuple[tuple[str, int], ...] = ()) -> ChunkTable:
    """The worker's table of token ids (little-endian uint32), shared by all tasks the worker runs."""
    merges = load_merges(path, data)
    return ChunkTable(lambda words: replay_merges([w.encode("utf-8", "surrogatepass") for w in words], merges),
                      b"".join, {text: np.uint32(i).astype("<u4").tobytes() for text, i in special})


def special_tokens(data: bytes) -> tuple[tuple[str, int], ...]:
    """The added tokens of a ``tokenizers`` JSON file, which are found inside texts before any splitting."""
    added = json.loads(data)["added_tokens"]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("added tokens that take in neighbouring white space or need word borders are not supported")
    return tuple((t["content"], t["id"]) for t in sorted(added, key=lambda t: -len(t["content"])))


def text_blocks(texts: list[str], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows of about ``max_chars`` characters (one row at least)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's bytes, read where the job is started and sent along with it (1-2 MB)."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 with_decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``(<id_col>, token_ids array<int>)``, one row per input row.

    ``with_decoded`` adds the column of :func:`decode_ids` in the same pass, without a
    second Python worker for each task.

    Special tokens are not recognised: their strings are ordinary text. A null
    text counts as empty and gives an empty array; other columns are ignored.
    """
    data = read_vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = id_table(vocabulary, data)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in text_blocks(texts):
                coded = table.values(texts[start:stop])
                ends = np.cumsum([0, *map(len, coded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(coded), "<i4")))
                columns = [batch.column(0).slice(start, stop - start), ids]
                if with_decoded:
                    columns.append(_decode(ids, load_tokens(vocabulary, data)))
                yield pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "decoded"][:len(columns)])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids array<int>" + ", decoded binary" * with_decoded
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with a column ``decoded`` holding the bytes its token ids stand for.

    A null array decodes to null. Ids outside the vocabulary raise an error.
    """
    data = read_vocabulary(vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, load_tokens(vocabulary, data))

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def _decode(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    """The bytes of each row of a list column of ids."""
    token = tokens.__getitem__
    return pa.array((b"".join(map(token, row.values.to_numpy(zero_copy_only=False).tolist())) if row.is_valid else None
                     for row in ids), pa.binary())


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    one space) and ``decoded_sha256`` (of the decoded bytes).
    """
    decoded = encode_texts(docs, vocabulary, with_decoded=True)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
