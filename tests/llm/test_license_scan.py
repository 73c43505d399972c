import random
import re

from storehouse.llm.license_rules import rules
from storehouse.llm.license_scan import scan_licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def labels(spark, text):
    return scan_licenses(spark.createDataFrame([(text,)], "text string"), PHRASES).first()


def test_there_are_hundreds_of_distinct_rules():
    assert len({r.pattern for r in rules()}) == len(rules()) > 300
    assert all(r.keyword for r in rules())


def test_the_fullest_notice_wins(spark):
    got = labels(spark, "Foo.\nLicensed under the Apache License, Version 2.0. SPDX-License-Identifier: GPL-3.0-or-later; CC BY-NC 4.0")
    assert got.labels == ["apache", "apache-2.0", "cc-by", "cc-by-nc-4.0", "gpl-3.0"]
    assert [(x.label, x.first_word, x.n_words) for x in got.licenses] == [("apache-2.0", 1, 8), ("gpl-3.0", 9, 6), ("cc-by-nc-4.0", 17, 5)]
    assert got.license_score == 1.0
    assert labels(spark, "mit general free reserved").labels == []


def test_identifiers_and_joined_names(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: ISC\nimport os": "isc",
        "/* SPDX-License-Identifier: Zlib */": "zlib",
        "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
        "SPDX-License-Identifier: BSL-1.0": "bsl-1.0",
        "SPDX-License-Identifier: OFL-1.1": "ofl-1.1",
        "SPDX-License-Identifier: Artistic-2.0": "artistic-2.0",
        "SPDX-License-Identifier: LPPL-1.3c": "lppl-1.3c",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: Zlib OR MIT OR ISC": "isc mit zlib",
        "/* SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR MIT) */": "gpl-2.0 mit",
        "SPDX-License-Identifier: Apache-2.0\nCopyright Example and MIT": "apache-2.0",
        "This program is licensed under the GPLv3.": "gpl-3.0",
        "License: GPLv2+": "gpl-2.0",
        "GNU GPLv3 2007": "gpl-3.0",
        "released under the LGPLv2.1 or later": "lgpl-2.1",
        "Licensed under AGPLv3": "agpl-3.0",
        "MPLv2.0, see LICENSE": "mpl-2.0",
        "Licensed under MIT.": "mit",
        "Licensed under the MIT license": "mit",
        "CC BY-NC-SA": "cc-by-nc-sa",
        "Creative Commons Attribution-NoDerivatives 4.0 International": "cc-by-nd-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa-3.0",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        "https://creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0",
        "it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the "
        "License, or\n * (at your option) any later version.": "gpl-2.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
        "the License": "lgpl-2.1",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "License: MIT": "mit",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "https://opensource.org/licenses/MIT": "mit",
        "She studied at MIT and wrote it in vim with Python 2.0": "",
    }
    docs = spark.createDataFrame([(text,) for text in notices], "text string")
    assert {row.text: " ".join(row.labels) for row in scan_licenses(docs, {}).collect()} == notices


def test_phrases_equal_brute_force(spark):
    rng = random.Random(7)
    parts = ["MIT", "license", "cc", "by", "Apache", " ", "-", "\n", "é", "gnu general public license", "x1", "İ"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(30))), "x") for i in range(300)]
    rows += [(1, None, ""), (None, "", ""), (2, "mit license " * 20_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    for row in scan_licenses(docs, PHRASES).collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        if len(words) > 1000:
            assert (row.n_words, row.n_phrases, row.first_word, row.last_word) == (40_000, 20_000, 0, 39_998)
            continue
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_phrases) == (len(words), len(found))
        assert (row.first_word, row.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert row.phrase_labels == sorted({label for _, label in found})
        assert set(row.phrase_labels) <= set(row.labels)
        assert 0 <= row.license_score <= 1


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string"), PHRASES).count() == 0
