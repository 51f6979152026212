"""Find the licence of every file in a collection of source trees.

The wordings of known licences - short notices, the headers of source files and whole
licence texts - are laid over every text, word by word across line ends and comment
marks, and compared by the cosine of their TF-IDF vectors. An SPDX tag says the licence
outright. A file that states no licence takes that of the nearest licence file in its
folder or above; if nobody knows that one's wording, the licence is unknown.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.license_texts import TEMPLATES
from tributary.operators.skew import lookup
from tributary.session import spread, stored

_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
#: A tag with one identifier, or several joined by operators.
_SPDX = re.compile(r"SPDX-License-Identifier:\s*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)", re.IGNORECASE)
#: One of these in or just before a short notice denies it; wordings from this length on use them themselves.
_NEGATIONS, _SHORT_NOTICE = ("not", "never", "neither", "nor", "no"), 12
_TERM = re.compile(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*")


class Wordings:
    """Known wordings, ready to be found in texts.

    A word weighs more the fewer wordings have it. Words that none of them has weigh
    most, and each counts as a word of its own.
    """

    def __init__(self, templates: list[tuple[str, str]]):
        terms = [_TERM.findall(text.lower()) for _, text in templates]
        holders = Counter(term for words in terms for term in set(words))
        self.ids = {term: i for i, term in enumerate(holders)}
        self.idf = np.log((len(templates) + 1.0) / np.array([*holders.values(), 1])) + 0.1
        self.known = []
        for (license, _), words in zip(templates, terms):
            vector = np.bincount([self.ids[w] for w in words], minlength=len(self.idf)) * self.idf
            self.known.append((license, len(words), vector / np.linalg.norm(vector) * self.idf))

    def _cosines(self, at: np.ndarray, products: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """Exact cosines of the windows of ``n`` words at ``starts``."""
        out = []
        for some in np.array_split(starts, len(starts) * n // 1_000_000 + 1):
            words = np.sort(np.lib.stride_tricks.sliding_window_view(at, n)[some], axis=1)
            place = np.arange(n)
            first = np.maximum.accumulate(np.where(np.diff(words, axis=1, prepend=-1) != 0, place, 0), axis=1)
            times = np.where(words == len(self.ids), 0, place - first)  # earlier occurrences of the word in the window
            out.append(products[some] / np.sqrt((self.idf[words] ** 2 * (2 * times + 1)).sum(1)))
        return np.concatenate(out)

    def find(self, text: str, threshold: float) -> tuple[str, float] | None:
        """The licence that ``text`` states and its cosine, if any reaches the ``threshold``.

        Wordings less than half as long as the longest one found only repeat or mention a
        licence, and do not count. Of equally near licences the first by name is taken.
        """
        if tag := _SPDX.search(text):
            return re.sub(r"(-only|-or-later|\+)(?=\s|$)", "", tag[1]), 1.0
        other = len(self.ids)
        terms = _TERM.findall(text.lower())
        at = np.fromiter(map(self.ids.get, terms, repeat(other)), np.int64, len(terms))
        if not len(at):
            return None
        squares = np.concatenate([[0.0], np.cumsum(self.idf[at] ** 2)])
        denied = np.array([i for i, term in enumerate(terms) if term in _NEGATIONS], np.int64)
        found = []
        for license, length, weights in self.known:
            n = min(length, len(at))
            sums = np.concatenate([[0.0], np.cumsum(weights[at])])
            products = sums[n:] - sums[:-n]
            bounds = products / np.sqrt(squares[n:] - squares[:-n])  # as if no word came twice
            hopeful = np.flatnonzero(bounds >= threshold - 1e-9)
            if length < _SHORT_NOTICE:
                hopeful = hopeful[np.searchsorted(denied, hopeful - 2) == np.searchsorted(denied, hopeful + n)]
            if len(hopeful):
                score = round(float(self._cosines(at, products, hopeful, n).max()), 9)
                if score >= threshold:
                    found.append((length, -score, license))
        if not found:
            return None
        longest = max(found)[0]
        _, distance, license = min((f for f in found if 2 * f[0] >= longest), key=lambda f: f[1:])
        return license, -distance


@cache
def known_wordings() -> Wordings:
    return Wordings(TEMPLATES)


def scan_licenses(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The licence of every file, and where it comes from.

    ``files`` has ``file_id``, ``path`` (with ``/`` between folders) and ``text``. Returns
    ``file_id``, ``path``, ``own_license`` and ``own_score`` (stated in the file itself),
    ``license`` (its own, else that of the nearest licence file in its folder or one
    above) and ``licensed_by`` (the folder of that file, empty for the top; null when
    the licence is its own or there is no such file). A licence file with a wording that is
    not known leaves the files below it without a licence. Whole texts are searched; a
    wording counts from a cosine of ``threshold``. A null or empty text states nothing, and as
    a licence file it does not count. Files without a path inherit nothing. One row
    per input row.
    """
    @F.arrow_udf("struct<license: string, score: double>")
    def stated(texts: pa.Array) -> pa.Array:
        found = [text.as_py() and known_wordings().find(text.as_py(), threshold) for text in texts]
        return pa.array([{"license": f[0], "score": f[1]} if f else None for f in found],
                        pa.struct([("license", pa.string()), ("score", pa.float64())]))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    is_grant = F.coalesce(F.col("path").rlike(_LICENSE_FILE) & F.col("text").rlike(r"\S"), F.lit(False))
    searched = spread(files).select("file_id", "path", folder.alias("folder"), is_grant.alias("grants"),
                                    stated("text").alias("own"))
    known = stored(searched.select("file_id", "path", "folder", "grants", F.col("own.license").alias("own_license"),
                                   F.col("own.score").alias("own_score")), "licensed-files")

    granted = known.where("grants").groupBy("folder").agg(F.min(F.struct(
        F.coalesce(-F.col("own_score"), F.lit(1.0)).alias("distance"), F.col("own_license").alias("license"))).alias("best"))
    folders = known.where("folder IS NOT NULL").groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        parts, lambda _, i: F.concat_ws("/", F.slice(parts, F.lit(1), i + 1))))).alias("ancestor")).distinct()
    asked = above.groupBy("ancestor").agg(F.count(F.lit(1)).alias("asked"))
    grants = granted.select(F.col("folder").alias("ancestor"), F.col("best.license").alias("license")).join(asked, "ancestor")
    nearest = lookup(above, stored(grants, "license-grants"), "ancestor", "asked").groupBy("folder").agg(
        F.max(F.struct(F.length("ancestor").alias("depth"), F.col("ancestor"), F.col("license"))).alias("nearest"))
    inherited = stored(folders.join(nearest, "folder", "left"), "folder-licenses")
    nothing = known.where("folder IS NULL").withColumn("nearest", F.lit(None).cast(inherited.schema["nearest"].dataType))
    every = lookup(known.where("folder IS NOT NULL"), inherited, "folder", "n").drop("n").unionByName(nothing)
    return every.select("file_id", "path", "own_license", "own_score",
                        F.coalesce("own_license", "nearest.license").alias("license"),
                        F.when(F.col("own_license").isNull(), F.col("nearest.ancestor")).alias("licensed_by"))
