import datetime as dt
import math
import random
from collections import Counter

from tributary.llm.license_texts import TEMPLATES
from tributary.llm.licenses import _NEGATIONS, _TERM, known_wordings, scan_licenses
from tributary.llm.url_lists import filter_captures

ENTRIES = "list_name string, pattern string, listed boolean, effective timestamp, url string"
CAPTURES = "page_id long, url string, fetched_at timestamp, kept string"


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_list_of_their_day(spark):
    entries = [("spam", "Bad.example", True, day(10)), ("spam", "bad.example", False, day(20)),
               ("spam", "bad.example", True, day(30)), ("spam", "bad.example", True, day(30)),
               ("ads", "shop.example/ads/", True, day(0)), ("ads", "sub.bad.example", True, day(0)),
               ("ads", "once.example", True, day(5)), ("ads", "once.example", False, day(5)),
               (None, "x.example", True, day(1)), ("ads", None, True, day(1)), ("ads", "y.example", True, None)]
    cases = [("http://bad.example/", 9, []), ("http://bad.example/", 10, ["spam"]), ("https://u@SUB.bad.example:8080/x?q", 19,
             ["ads", "spam"]), ("http://bad.example", 20, []), ("http://bad.example/a#b", 99, ["spam"]),
             ("http://notbad.example/", 15, []), ("http://shop.example/ads/1.html", 3, ["ads"]),
             ("http://shop.example/ads", 3, []), ("http://shop.example/x/ads/", 3, []), ("http://once.example/", 5, []),
             (None, 15, []), ("", 15, []), ("no url", 15, []), ("http://x.example/", 9, []), ("http://y.example/", 9, [])]
    rows = [(i, url, day(n), "clash") for i, (url, n, _) in enumerate(cases)]
    rows += [(99, "http://bad.example/", None, ""), (None, "http://bad.example/", day(10), ""), rows[1]]
    history = spark.createDataFrame([(*e, "clash") for e in entries], ENTRIES)
    captures = spark.createDataFrame(rows, CAPTURES)
    result = filter_captures(captures, history).collect()
    assert len(result) == len(rows)
    expected = {i: lists for i, (_, _, lists) in enumerate(cases)} | {99: [], None: ["spam"]}
    for r in result:
        assert (r.lists, r.kept) == (expected[r.page_id], not expected[r.page_id]), r
    assert next(r.pattern for r in result if r.page_id == 2) == "sub.bad.example"
    assert filter_captures(captures.limit(0), history).count() == 0
    assert all(r.kept for r in filter_captures(captures, history.limit(0)).collect())


def test_licences_are_found_and_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [(1, "a/LICENSE", f"some words\n{mit}\nmore words"), (2, "a/x.py", "no word of it"),
             (3, "a/b/c/y.py", None), (4, "a/b/LICENSE.txt", apache), (5, "a/b/z.py", mit), (6, "top.py", ""),
             (7, None, apache), (8, None, None), (9, "d/LICENSE", "I have no license to park here, said the driver."),
             (10, "d/q.py", "x"), (11, "ab/x.py", "x"), (12, "a/h.c", "// licensed under the apache license version 2.0"),
             (13, "a/b/c/long.txt", "word " * 50_000 + "\n" + "This work is licensed under the GNU General Public "
                                                              "License, version 3.")]
    expected = {1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", "a/b"), 4: ("Apache-2.0", None), 5: ("MIT", None),
                6: (None, None), 7: ("Apache-2.0", None), 8: (None, None), 9: (None, "d"), 10: (None, "d"),
                11: (None, None), 12: ("Apache-2.0", None), 13: ("GPL-3.0", None)}
    frame = spark.createDataFrame([(*f, "clash") for f in [*files, files[1]]],
                                  "file_id long, path string, text string, license string")
    rows = scan_licenses(frame).collect()
    assert len(rows) == len(files) + 1
    for r in rows:
        assert (r.license, r.licensed_by) == expected[r.file_id], r
    assert scan_licenses(frame.limit(0)).count() == 0
    below = frame.where("file_id = 11").unionByName(spark.createDataFrame([(20, "COPYING", mit, "")], frame.schema))
    assert {r.file_id: (r.license, r.licensed_by) for r in scan_licenses(below).collect()} == {
        11: ("MIT", ""), 20: ("MIT", None)}


GNU_HEADER = """ * This {0} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {1}General Public
 * License as published by the Free Software Foundation; either
 * version {2} of the License, or (at your option) any later version.
"""

MPL_HEADER = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def test_wrapped_headers_and_whole_texts(spark):
    owner = "Copyright (c) 2020 A. Holder\n\n"
    prose = "the harbour was quiet and nobody had seen the boat since noon "
    stated = {
        "gpl2.c": ("GPL-2.0", "/*\n" + GNU_HEADER.format("program", "", "2") + " */\nint x;"),
        "gpl3.c": ("GPL-3.0", "/*\n" + GNU_HEADER.format("program", "", "3") + " */\nint x;"),
        "lgpl21.c": ("LGPL-2.1", "/*\n" + GNU_HEADER.format("library", "Lesser ", "2.1") + " */\nint x;"),
        "agpl3.c": ("AGPL-3.0", "/*\n" + GNU_HEADER.format("program", "Affero ", "3") + " */\nint x;"),
        "mpl.py": ("MPL-2.0", MPL_HEADER + "x = 1"),
        "mit/LICENSE": ("MIT", owner + MIT_TEXT),
        "isc/COPYING": ("ISC", owner + ISC_TEXT),
        "bsd2/LICENSE": ("BSD-2-Clause", owner + BSD_CONDITIONS + BSD_DISCLAIMER),
        "bsd3/LICENSE": ("BSD-3-Clause", owner + BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
        "long_line.txt": ("MIT", prose * 9 + "Released under the MIT License. " + prose * 9),
        "prose.txt": (None, prose * 9 + "they asked for permission and a license to fish " + prose * 9),
    }
    below = {f"{folder}/x.py": stated[f"{folder}/{name}"][0] for folder, name in
             [("mit", "LICENSE"), ("isc", "COPYING"), ("bsd2", "LICENSE"), ("bsd3", "LICENSE")]}
    files = [(path, text) for path, (_, text) in stated.items()] + [(path, "x = 1") for path in below]
    frame = spark.createDataFrame([(i, *f) for i, f in enumerate(files)], "file_id long, path string, text string")
    found = {r.path: r.license for r in scan_licenses(frame).collect()}
    assert found == {path: license for path, (license, _) in stated.items()} | below


def _licenses(spark, texts):
    rows = [(i, path, text) for i, (path, text) in enumerate(texts.items())]
    return {r.path: (r.license, r.licensed_by) for r in
            scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}


def test_nearest_licence_file_wins_even_if_unknown(spark):
    found = _licenses(spark, {  # made-up texts
        "LICENSE": MIT_TEXT, "x.py": "x", "vendor/acme/LICENSE": "All rights reserved by Acme. Ask before you copy this.",
        "vendor/acme/deep/y.py": "y", "vendor/acme/z.py": "// SPDX-License-Identifier: (MIT OR Apache-2.0)",
        "vendor/COPYING": "  ", "vendor/a.c": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "vendor/b.c": "This file is NOT released under the MIT License.", "vendor/c.c": "Not so fast. Released under the MIT License.",
        "vendor/boost/LICENSE": dict((k, t) for k, t in TEMPLATES)["BSL-1.0"], "vendor/boost/x.hpp": "x",
        "vendor/bsd/x.c": BSD_CONDITIONS + BSD_DISCLAIMER})
    acme = (None, "vendor/acme")
    assert found == {
        "LICENSE": ("MIT", None), "x.py": ("MIT", ""), "vendor/acme/LICENSE": acme, "vendor/acme/deep/y.py": acme,
        "vendor/acme/z.py": ("MIT OR Apache-2.0", None), "vendor/COPYING": ("MIT", ""), "vendor/a.c": ("GPL-2.0", None),
        "vendor/b.c": ("MIT", ""), "vendor/c.c": ("MIT", None), "vendor/boost/LICENSE": ("BSL-1.0", None),
        "vendor/boost/x.hpp": ("BSL-1.0", "vendor/boost"), "vendor/bsd/x.c": ("BSD-2-Clause", None)}


def _plain_find(text, threshold):
    """Every window of every wording compared word by word."""
    known = [(license, _TERM.findall(t.lower())) for license, t in TEMPLATES]
    holders = Counter(w for _, words in known for w in set(words))
    top = math.log(len(known) + 1) + 0.1
    idf = {w: math.log((len(known) + 1) / n) + 0.1 for w, n in holders.items()}
    words, found = _TERM.findall(text.lower()), []
    for license, wanted in known:
        target = {w: n * idf[w] for w, n in Counter(wanted).items()}
        length, n, best = math.hypot(*target.values()), min(len(wanted), len(words)), 0.0
        for i in range(len(words) - n + 1 if words else 0):
            if len(wanted) < 12 and set(words[max(0, i - 2):i + n]) & set(_NEGATIONS):
                continue
            counts = Counter(words[i:i + n])
            norm = math.sqrt(sum((c * idf[w]) ** 2 if w in idf else c * top ** 2 for w, c in counts.items()))
            best = max(best, sum(c * idf[w] * target.get(w, 0.0) for w, c in counts.items() if w in idf) / norm / length)
        if round(best, 9) >= threshold:
            found.append((len(wanted), -round(best, 9), license))
    longest = max(found, default=(0,))[0]
    return min(((d, name) for n, d, name in found if 2 * n >= longest), default=None)


def test_equals_comparing_every_window():
    rng = random.Random(12)
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 4)):
            words += rng.choices(["boat", "the", "license", "not", "software", "under", "harbour"], k=rng.randrange(12))
            wording = _TERM.findall(rng.choice(TEMPLATES)[1])[:60]
            words += [w for w in wording if rng.random() < 0.9]
        text = " ".join(words)
        found, want = known_wordings().find(text, 0.7), _plain_find(text, 0.7)
        assert (found is None) == (want is None) and (found is None or abs(found[1] + want[0]) < 1e-8), text
