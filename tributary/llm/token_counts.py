"""Token counts of texts without encoding most of their words.

Before the job starts, every string of the vocabulary is encoded alone; those
that come out as one token are shipped as a set. A word of a text found in the
set counts as one token at once, and only the other words go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.bpe import (SPLIT_PATTERN, ChunkTable, MergeTable, load_merges, read_vocabulary, replay_merges,
                               special_tokens, text_blocks)


def whole_tokens(merges: MergeTable) -> frozenset[str]:
    """The vocabulary strings that form one word of the split pattern and encode to one token."""
    texts = []
    for token in merges.tokens:
        try:
            text = token.decode()
        except UnicodeDecodeError:
            continue
        if text and regex.fullmatch(SPLIT_PATTERN, text) and regex.findall(SPLIT_PATTERN, text) == [text]:
            texts.append(text)
    coded = replay_merges([t.encode() for t in texts], merges)
    return frozenset(t for t, ids in zip(texts, coded) if len(ids) == 4)


@lru_cache(maxsize=2)
def _count_table(path: str, data: bytes, single: frozenset[str]) -> ChunkTable:
    merges = load_merges(path, data)

    def count(words: list[str]) -> list[int]:
        rest = [w for w in words if w not in single]
        merged = iter(replay_merges([w.encode("utf-8", "surrogatepass") for w in rest], merges))
        return [1 if w in single else len(next(merged)) // 4 for w in words]

    return ChunkTable(count, sum, {text: 1 for text, _ in special_tokens(data)})


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Size of every whole text in bytes and tokens.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library; its
    special strings count as one token each where they occur in a text, and no
    begin or end tokens are added. Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row per input
    row. A null text counts as empty: zero bytes, zero tokens.
    """
    data = read_vocabulary(vocabulary)
    single = whole_tokens(load_merges(vocabulary, data))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _count_table(vocabulary, data, single)
        for texts in batches:
            rows = texts.to_pylist()
            yield pa.array([n for a, b in text_blocks(rows) for n in table.values(rows[a:b])], pa.int64())

    text = F.coalesce("text", F.lit(""))
    n = F.arrow_udf(count, "bigint")(text)
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), n.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
