"""Signatures of software, data and content licenses, for texts as lower-case words with one space between.

Punctuation is gone from such texts: "Apache License, Version 2.0" reads
"apache license version 2 0".
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

#: Family, a word that its texts must hold, the name as a pattern, and the versions.
VERSIONED = """
gpl       | general    | (?:gnu )?general public licen[cs]e          | 1.0 2.0 3.0
gpl       | gpl        | (?:gnu )?gpl                                | 1.0 2.0 3.0
lgpl      | lesser     | (?:gnu )?lesser general public licen[cs]e   | 2.1 3.0
lgpl      | library    | (?:gnu )?library general public licen[cs]e  | 2.0
lgpl      | lgpl       | (?:gnu )?lgpl                               | 2.0 2.1 3.0
agpl      | affero     | (?:gnu )?affero general public licen[cs]e   | 1.0 3.0
agpl      | agpl       | (?:gnu )?agpl                               | 1.0 3.0
gfdl      | free       | (?:gnu )?free documentation licen[cs]e      | 1.1 1.2 1.3
apache    | apache     | apache(?: software)?(?: licen[cs]e)?        | 1.0 1.1 2.0
apache    | apache     | apache org licenses license                 | 1.0 1.1 2.0
gpl       | general    | (?:gnu )?general public licen[cs]e as published by the free software foundation(?: inc)?(?: either)? | 1.0 2.0 3.0
lgpl      | lesser     | (?:gnu )?lesser general public licen[cs]e as published by the free software foundation(?: inc)?(?: either)? | 2.1 3.0
lgpl      | library    | (?:gnu )?library general public licen[cs]e as published by the free software foundation(?: inc)?(?: either)? | 2.0
agpl      | affero     | (?:gnu )?affero general public licen[cs]e as published by the free software foundation(?: inc)?(?: either)? | 1.0 3.0
mpl       | mozilla    | mozilla public licen[cs]e                   | 1.0 1.1 2.0
mpl       | mpl        | mpl                                         | 1.0 1.1 2.0
epl       | eclipse    | eclipse public licen[cs]e                   | 1.0 2.0
cddl      | cddl       | cddl                                        | 1.0 1.1
cddl      | common     | common development and distribution licen[cs]e | 1.0 1.1
cpl       | common     | common public licen[cs]e                    | 1.0
cpal      | common     | common public attribution licen[cs]e        | 1.0
eupl      | european   | european union public licen[cs]e            | 1.0 1.1 1.2
eupl      | eupl       | eupl                                        | 1.0 1.1 1.2
osl       | open       | open software licen[cs]e                    | 1.0 1.1 2.0 2.1 3.0
afl       | academic   | academic free licen[cs]e                    | 1.1 1.2 2.0 2.1 3.0
ofl       | sil        | sil open font licen[cs]e                    | 1.0 1.1
artistic  | artistic   | artistic licen[cs]e                         | 1.0 2.0
bsl       | boost      | boost software licen[cs]e                   | 1.0
zpl       | zope       | zope public licen[cs]e                      | 1.1 2.0 2.1
php       | php        | php licen[cs]e                              | 3.0 3.01
psf       | python     | python software foundation licen[cs]e       | 2.0
lppl      | latex      | latex project public licen[cs]e             | 1.0 1.1 1.2 1.3
cecill    | cecill     | cecill(?: free software licen[cs]e)?        | 1.0 1.1 2.0 2.1
upl       | universal  | universal permissive licen[cs]e             | 1.0
odbl      | database   | open (?:data commons open )?database licen[cs]e | 1.0
odc-by    | attribution | open data commons attribution licen[cs]e   | 1.0
cc0       | cc0        | (?:cc )?cc0                                 | 1.0
cc0       | creativecommons | creativecommons org publicdomain zero  | 1.0
"""

#: Label, a word that its texts must hold, and the pattern, for licenses without versions and for telling phrases.
PLAIN = """
mit            | mit           | mit licen[cs]e
mit            | expat         | expat licen[cs]e
mit            | opensource    | opensource org licenses mit(?: licen[cs]e)?
mit            | merchantability | permission is hereby granted free of charge to any person obtaining a copy
isc            | isc           | isc licen[cs]e
isc            | permission    | permission to use copy modify and or distribute this software for any purpose
bsd-2-clause   | bsd           | (?:2 clause|simplified|freebsd) bsd(?: licen[cs]e)?|bsd 2 clause(?: licen[cs]e)?
bsd-3-clause   | bsd           | (?:3 clause|new|revised|modified) bsd(?: licen[cs]e)?|bsd 3 clause(?: licen[cs]e)?
bsd-4-clause   | bsd           | (?:4 clause|original) bsd(?: licen[cs]e)?|bsd 4 clause(?: licen[cs]e)?
bsd            | bsd           | bsd(?: style)? licen[cs]e
bsd            | redistribution | redistribution and use in source and binary forms with or without modification
0bsd           | 0bsd          | 0bsd|zero clause bsd
zlib           | zlib          | zlib(?: libpng)? licen[cs]e
unlicense      | unlicense     | (?:the )?unlicense
wtfpl          | wtfpl         | wtfpl
ncsa           | ncsa          | (?:university of illinois )?ncsa open source licen[cs]e
ms-pl          | microsoft     | microsoft public licen[cs]e
ms-rl          | microsoft     | microsoft reciprocal licen[cs]e
openssl        | openssl       | openssl licen[cs]e
postgresql     | postgresql    | postgresql licen[cs]e
vim            | vim           | vim licen[cs]e
beerware       | beerware      | beerware(?: licen[cs]e)?
public-domain  | domain        | (?:dedicated to|released into|in) the public domain
gpl            | general       | gnu general public licen[cs]e
lgpl           | lesser        | gnu lesser general public licen[cs]e
apache         | apache        | apache licen[cs]e
mpl            | mozilla       | mozilla public licen[cs]e
proprietary    | reserved      | all rights reserved
"""

#: The Creative Commons licenses by code, and what their names say.
COMMONS = """
by       | attribution
by-sa    | attribution share ?alike
by-nd    | attribution no ?deriv(?:ative)?s(?: works)?
by-nc    | attribution non ?commercial
by-nc-sa | attribution non ?commercial share ?alike
by-nc-nd | attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
"""
COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Rows as in ``VERSIONED``: SPDX identifiers that mean a license only where one is declared or granted.
VERSIONED_IDENTIFIERS = """
gfdl      | gfdl       | gfdl       | 1.1 1.2 1.3
epl       | epl        | epl        | 1.0 2.0
cpl       | cpl        | cpl        | 1.0
cpal      | cpal       | cpal       | 1.0
osl       | osl        | osl        | 1.0 1.1 2.0 2.1 3.0
afl       | afl        | afl        | 1.1 1.2 2.0 2.1 3.0
ofl       | ofl        | ofl        | 1.0 1.1
artistic  | artistic   | artistic   | 1.0 2.0
bsl       | bsl        | bsl        | 1.0
zpl       | zpl        | zpl        | 1.1 2.0 2.1
php       | php        | php        | 3.0 3.01
psf       | psf        | psf        | 2.0
psf       | python     | python     | 2.0
lppl      | lppl       | lppl       | 1.0 1.1 1.2 1.3a 1.3c
upl       | upl        | upl        | 1.0
odbl      | odbl       | odbl       | 1.0
odc-by    | odc        | odc by     | 1.0
"""

#: Rows as in ``PLAIN``, for such identifiers without versions.
PLAIN_IDENTIFIERS = """
mit            | mit           | mit(?! 0 )
mit-0          | mit           | mit 0
isc            | isc           | isc
zlib           | zlib          | zlib
ncsa           | ncsa          | ncsa
ms-pl          | ms            | ms pl
ms-rl          | ms            | ms rl
openssl        | openssl       | openssl
postgresql     | postgresql    | postgresql
vim            | vim           | vim
"""

#: Families whose version is often written as a part of the name, like "GPLv3" and "LGPLv2.1".
JOINED = """
gpl       | 1.0 2.0 3.0
lgpl      | 2.0 2.1 3.0
agpl      | 1.0 3.0
gfdl      | 1.1 1.2 1.3
mpl       | 1.0 1.1 2.0
epl       | 1.0 2.0
eupl      | 1.0 1.1 1.2
"""

GRANT = r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"
DECLARED = r"(?:spdx )?licen[cs]e identifier "
#: What comes before a later identifier of a declared expression, as in "GPL-2.0-or-later OR MIT".
EXPRESSION = (r"licen[cs]e identifier (?:\S+(?: (?:\d\S*|by|nc|nd|sa|pl|rl|clause|only|or later|exception|syscall|note)(?= ))*+"
              r" (?:or|and|with) )+")


class Rule(NamedTuple):
    """``order``: of overlapping matches, the rule with the smaller one wins."""

    order: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    confidence: float


def _rows(table: str) -> list[list[str]]:
    return [re.split(r"\s+\|\s+", line) for line in table.strip().splitlines()]


def _version(version: str) -> str:
    """A version as words, where a final zero may be absent: "version 2 0", "v 2 0", "v2", "2"."""
    major, minor = version.split(".")
    return rf"(?: version| v)? v?{major}" + (r"(?: 0)?(?! \d)" if minor == "0" else f" {minor}")


def _joined(version: str) -> str:
    """What follows the major version in a joined name: "GPLv3", "GPLv3.0", "LGPLv2.1"."""
    minor = version.split(".")[1]
    return r"(?: 0)?(?! [1-9] )" if minor == "0" else f" {minor}"


@cache
def rules() -> list[Rule]:
    """Every signature in order: declared identifiers, then grants, then names; with a version before without.

    If a pattern has a group, that is the notice, and the rest is what must stand before it.
    """
    signatures = [(f"{family}-{v}", word, f"(?:{name}){_version(v)}", 0)
                  for family, word, name, versions in _rows(VERSIONED) for v in versions.split()]
    signatures += [(label, word, f"(?:{name})", 1) for label, word, name in _rows(PLAIN)]
    signatures += [(f"{family}-{v}", word, f"(?:gnu )?{word}{_joined(v)}", 0) for family, versions in _rows(JOINED)
                   for v in versions.split() for word in (f"{family}{v[0]}", f"{family}v{v[0]}")]
    for code, words in _rows(COMMONS):
        spaced = code.replace("-", " ")
        for word, name in (("cc", f"cc {spaced}"), ("commons", f"creative commons {words}"),
                           ("creativecommons", f"creativecommons org licenses {spaced}")):
            signatures += [(f"cc-{code}-{v}", word, f"{name}{_version(v)}", 0) for v in COMMONS_VERSIONS]
            signatures.append((f"cc-{code}", word, name, 1))
    identifiers = [(f"{family}-{v}", word, f"{name}{_version(v)}")
                   for family, word, name, versions in _rows(VERSIONED_IDENTIFIERS) for v in versions.split()]
    identifiers += [(label, word, name) for label, word, name in _rows(PLAIN_IDENTIFIERS)]
    forms = [(0, DECLARED, 1.0), (1, GRANT, 0.95), (2, "", 0.8)]
    found = [(2 * form + plain, label, word, rf"(?<= ){prefix}{name}(?= )", confidence - 0.1 * plain)
             for label, word, name, plain in signatures for form, prefix, confidence in forms]
    for label, word, name in identifiers:
        found += [(0, label, word, rf"(?<= ){DECLARED}{name}(?= )", 1.0), (0, label, word, rf"(?<= ){EXPRESSION}({name})(?= )", 1.0),
                  (3, label, word, rf"(?<= )licen[cs]e {name}(?= )", 0.75),
                  (3, label, word, rf"(?<= )licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{name}(?= )", 0.85)]
    found.sort()
    return [Rule(order, label, word.encode(), re.compile(pattern.encode()), confidence)
            for order, label, word, pattern, confidence in found]
