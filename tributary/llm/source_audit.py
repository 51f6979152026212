"""How the wording of each source differs from the other sources of its language.

Terms are counted per language and source, smoothed to shares, and compared: every
source with every other one over all terms, and with its whole language term by term.

The terms a source overuses most are found through a dominance skyband. A term with a
higher count in the source, a lower one in the language and an earlier name than
another always ranks before it, whatever the sizes of both. So each partition keeps only
the terms that fewer than ``top`` others dominate; the merged rest is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import stored

#: Shares are counted in billionths; every term counts as seen five more times than it was.
SCALE, EXTRA = 1_000_000_000, 5

#: Terms and sources that one task compares at a time.
TERM_BLOCK, SOURCE_TILE = 2048, 256

#: ASCII letters in lower case; every other ASCII character separates terms.
_TO_TERMS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term).

    An empty term with zeros stands for the source itself, so one without terms is known too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter({b"": 0})))
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.translate(_TO_TERMS).split()
                uses, holders = seen[lang, source]
                uses.update(terms)
                holders.update(set(terms))
            if sum(len(uses) for uses, _ in seen.values()) > 400_000:
                yield from flush(seen)
        yield from flush(seen)

    def flush(seen: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, holders) in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(uses), pa.string()), pa.array([source] * len(uses), pa.string()),
                 pa.array(uses.keys(), pa.binary()), pa.array(uses.values(), pa.int64()),
                 pa.array(map(holders.__getitem__, uses), pa.int64())], ["lang", "source", "term", "n", "docs"])
        seen.clear()

    empty = F.lit("")
    rows = docs.select(F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"),
                       F.coalesce("text", empty).cast("binary").alias("text"))
    found = rows.mapInArrow(count, "lang string, source string, term binary, n bigint, docs bigint")
    return (found.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: str, size: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact at any size."""
    return F.expr(f"cast({SCALE} AS decimal(20,0)) * ({n} + {EXTRA}) div greatest({size} + {EXTRA} * terms, 1) + 1")


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """The terms of each source that fewer than ``k`` of its other terms dominate."""
    by_name = pc.sort_indices(rows["term"]).to_numpy()
    name = np.empty(len(rows), np.int64)
    name[by_name] = np.arange(len(rows))
    rows = rows.append_column("name", pa.array(name)).take(pc.sort_indices(rows, [
        ("lang", "ascending"), ("source", "ascending"), ("n", "descending"), ("lang_n", "ascending"), ("term", "ascending")]))
    in_lang, name = rows["lang_n"].to_numpy(), rows["name"].to_numpy()
    ends = pc.run_end_encode(pc.binary_join_element_wise(
        rows["lang"], rows["source"], pc.cast(pc.binary_length(rows["lang"]), pa.string()), "\n").combine_chunks())
    kept, start = [np.zeros(0, np.int64)], 0
    for end in ends.run_ends.to_pylist():
        band = np.zeros(0, np.int64)
        for a in range(start, end, 256):  # whoever dominates a term stands before it
            at = np.arange(a, min(a + 256, end))
            ahead = np.concatenate([band, at])
            dominated = ((in_lang[ahead] <= in_lang[at, None]) & (name[ahead] < name[at, None]) & (ahead < at[:, None])).sum(1)
            band = np.concatenate([band, at[dominated < k]])
        kept.append(band)
        start = end
    return rows.take(np.concatenate(kept)).drop_columns("name")


def _keep_skyband(k: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            band.append(batch)
            if sum(map(len, band)) > 2 * size + 50_000:
                band = skyband(pa.Table.from_batches(band), k).to_batches()
                size = sum(map(len, band))
        if band:
            yield from skyband(pa.Table.from_batches(band), k).to_batches()
    return keep


def _distances(rows: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between the shares of two sources, over one block of terms and two tiles of sources."""
    names = sources["source"].to_pylist()
    order = {name: i for i, name in enumerate(names)}
    terms = {term: i for i, term in enumerate(rows["term"].unique().to_pylist())}
    absent = sources["absent"].to_numpy()
    shares = np.repeat(absent[:, None], len(terms), 1)
    shares[[order[s] for s in rows["source"].to_pylist()], [terms[t] for t in rows["term"].to_pylist()]] = rows["share"]
    tile, unseen = sources["tile"].to_numpy(), sources["block_terms"].to_numpy() - len(terms)
    out: list[tuple[str, str, int]] = []
    for a in np.flatnonzero(tile == tile.min()) if len(tile) else []:
        others = np.flatnonzero(tile != tile[a]) if sources["low"][0] != sources["high"][0] else np.arange(a + 1, len(tile))
        sums = np.abs(shares[others] - shares[a]).sum(1) + np.abs(absent[others] - absent[a]) * unseen[others]
        out += [(names[a], names[b], s) for b, s in zip(others.tolist(), sums.tolist())]
    a, b, sums = zip(*out) if out else ((), (), ())
    lang = sources["lang"][0].as_py() if len(sources) else None
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "a": pa.array(a, pa.string()),
                     "b": pa.array(b, pa.string()), "value": pa.array(sums, pa.int64())})


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Rank, for every source, the other sources of its language by distance, and the terms it overuses.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as empty. Terms are runs
    of ASCII letters and non-ASCII characters, A-Z in lower case. A language compares the
    terms that at least ``min_docs`` of its documents have. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``: part ``pair`` gives every other source
    and the summed difference of all shares (0 without terms), part ``term`` the
    ``top`` terms used more than in the whole language and by how much, in billionths.
    Ties go to the item that comes first by UTF-8. Repeated rows count each time; no
    documents give no rows.
    """
    counted = stored(term_counts(docs), "term-counts")
    common = stored(counted.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"), "common-terms")
    kept = stored(counted.drop("docs").join(common, ["lang", "term"]), "kept-terms")

    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    tiles = counted.where("term = ''").groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCE_TILE).alias("tiles"))
    sources = stored(counted.where("term = ''").select("lang", "source").join(tiles, "lang").join(langs, "lang", "left")
                     .join(sizes, ["lang", "source"], "left").na.fill(0)
                     .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
                     .withColumn("blocks", F.ceil(F.greatest("terms", F.lit(1)) / TERM_BLOCK)), "sources")

    overused = (kept.mapInArrow(_keep_skyband(top), kept.schema).join(sources, ["lang", "source"])
                .withColumn("value", _share("n", "size") - _share("lang_n", "lang_size")).where("value > 0")
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    block_terms = common.join(langs, "lang").withColumn("blocks", F.ceil(F.col("terms") / TERM_BLOCK)).groupBy(
        "lang", block).agg(F.count(F.lit(1)).alias("block_terms"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("other")
    meeting = [F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]
    shares = (kept.join(sources, ["lang", "source"]).select("lang", "source", "term", _share("n", "size").alias("share"),
                                                            block, "tile", other)
              .select("lang", "source", "term", "share", "block", *meeting))
    every = (sources.select("lang", "source", _share("0", "size").alias("absent"), "tile", "tiles",
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
             .join(block_terms, ["lang", "block"], "left").na.fill(0, ["block_terms"]).select("*", other)
             .select("lang", "source", "absent", "block_terms", "tile", "block", *meeting))
    key = ["lang", "block", "low", "high"]
    apart = (shares.groupBy(*key).cogroup(every.groupBy(*key))
             .applyInArrow(_distances, "lang string, a string, b string, value bigint")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = apart.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value"),
        F.struct(F.col("b").alias("source"), F.lit("pair").alias("part"), F.col("a").alias("item"), "value"))))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", F.row_number().over(order))))
