"""Signature rules for license statements: names of licenses times the forms in which texts state them.

Rules match normalised text: lower-case words joined by single spaces, punctuation dropped ("Version 2.0" reads
"version 2 0"). They are tried in order of priority: identifiers, then grants, then full texts, then bare titles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Label: the names that texts use for the license, as normalised words (regular expressions).
LICENSES: dict[str, list[str]] = {
    "0bsd": ["zero clause bsd", "0bsd"],
    "afl": ["academic free license", "afl(?= 3)"],
    "agpl": ["gnu affero general public license", "affero general public license", "agpl(?:v3)?"],
    "apache-1": ["apache (?:software )?license(?: version)? 1 [01]"],
    "apache-2": ["apache (?:software )?license(?: version)? (?:v2|2 0|2)", "apache 2(?: 0)?"],
    "apache": ["apache (?:software )?license", "apache"],
    "artistic": ["artistic license(?: 2 0)?", "perl artistic license"],
    "beerware": ["beer ?ware"],
    "boost": ["boost software license", "bsl 1 0"],
    "bsd-2": ["bsd 2 clause", "simplified bsd", "two clause bsd", "freebsd"],
    "bsd-3": ["bsd 3 clause", "modified bsd", "new bsd", "revised bsd", "three clause bsd"],
    "bsd": ["bsd", "berkeley software distribution"],
    "cc-by-nc": ["cc by nc", "creative commons attribution non ?commercial"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv\\w*"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution no ?deriv\\w*"],
    "cc-by-sa": ["cc by sa", "creative commons attribution share ?alike"],
    "cc-by": ["creative commons attribution"],
    "cc0": ["cc0", "creative commons zero"],
    "cddl": ["common development and distribution license", "cddl"],
    "cecill": ["cecill"],
    "cpl": ["common public license"],
    "ecl": ["educational community license"],
    "epl": ["eclipse public license", "epl(?= [12] 0)"],
    "eupl": ["european union public licence", "eupl"],
    "fdl": ["gnu free documentation license", "gfdl"],
    "gpl-2": ["(?:gnu )?general public license (?:version |v)2", "gplv2", "gnu gpl (?:version |v)?2"],
    "gpl-3": ["(?:gnu )?general public license (?:version |v)3", "gplv3", "gnu gpl (?:version |v)?3"],
    "gpl": ["gnu general public license", "gnu gpl", "gpl"],
    "isc": ["isc", "internet systems consortium"],
    "lgpl": ["gnu (?:lesser|library) general public license", "lesser general public license", "lgpl(?:v[23])?"],
    "lppl": ["latex project public license"],
    "mit": ["mit", "expat", "x11"],
    "mpl": ["mozilla public license", "mpl(?= [12])"],
    "ms-pl": ["microsoft public license"],
    "mulan": ["mulan p\\w* software license"],
    "ncsa": ["university of illinois ncsa", "ncsa open source"],
    "odbl": ["open database license", "odbl"],
    "ofl": ["sil open font license", "open font license"],
    "openssl": ["openssl"],
    "osl": ["open software license"],
    "postgresql": ["postgresql"],
    "proprietary": ["proprietary", "commercial software"],
    "psf": ["python software foundation", "psf"],
    "public-domain": ["public domain", "unlicense"],
    "ruby": ["ruby"],
    "sspl": ["server side public license"],
    "upl": ["universal permissive license"],
    "vim": ["vim"],
    "wtfpl": ["do what the f\\w* you want to(?: public)?", "wtfpl"],
    "zlib": ["zlib(?: libpng)?"],
    "zope": ["zope public"],
}

#: Names that are also ordinary words, programs or organisations. "Provided by Apache" or "distributed with Vim" grants
#: nothing, so these need the word "license" beside them, or a text that is "licensed" or "released under" them.
ORDINARY_NAMES: set[str] = {
    "apache", "bsd", "freebsd", "expat", "isc", "internet systems consortium", "mit", "openssl", "postgresql",
    "proprietary", "commercial software", "python software foundation", "psf", "ruby", "vim", "x11", "zlib(?: libpng)?",
}

#: Sentences that open or mark the full text of a license, as normalised words.
FULL_TEXTS: list[tuple[str, str]] = [
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("agpl", "gnu affero general public license as published by the free software foundation"),
    ("boost", "free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("epl", "accompanying materials are made available under the terms of the eclipse public license"),
    ("lgpl", "gnu (?:lesser|library) general public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("ofl", "this font software is licensed under the sil open font license"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it"),
    ("bsd", "redistributions? (?:and use|of source code)(?: in source and binary forms)?"),
    ("bsd-3", "neither the name of .{1,80} nor the names of its contributors may be used"),
    ("gpl", "you can redistribute it and or modify it under the terms of"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event"),
    ("reserved", "reproduction (?:is )?prohibited|may not be (?:reproduced|copied|redistributed)"),
    ("copyright", "copyright (?:c |by )?(?:19|20)\\d\\d"),
]

_GRANTED = ["licensed", "licenced", "released", "distributed", "published", "available", "provided", "covered", "offered"]
_BY = ["under", "by", "with"]

_TERMS = "(?:the |an? )?(?:terms of )?(?:the )?"
_VERSION = "(?: (?:version |v)?\\d+(?: \\d)?)?"
_GRANT = f"(?:{'|'.join(_GRANTED)}) (?:{'|'.join(_BY)}) {_TERMS}{{name}}"
#: The grant of a license whose name is ordinary.
ORDINARY_GRANT = f"(?:{_GRANT} licen[sc]e|(?:licen[sc]ed|released) under {_TERMS}{{name}}){_VERSION}"

#: Form: (confidence, regular expression around a license's name).
FORMS: dict[str, tuple[float, str]] = {
    "identifier": (1.0, "spdx license identifier {name}"),
    "grant": (0.95, f"{_GRANT}(?: licen[sc]e)?{_VERSION}"),
    "subject": (0.9, "(?:subject to|governed by|dual licensed with|see) (?:the )?(?:terms of )?(?:the )?{name}"
                     "(?: licen[sc]e)"),
    "title": (0.7, "{name} licen[sc]e"),
}

#: Every text in which a form matches holds one of these.
CUES: dict[str, tuple[bytes, ...]] = {
    "identifier": (b" spdx license identifier ",),
    "grant": tuple(f" {granted} {by} ".encode() for granted in _GRANTED for by in _BY),
    "subject": (b" licen",),
    "title": (b" licen",),
}


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    confidence: float
    cues: tuple[bytes, ...]  # the rule is tried only on texts that hold one of these
    keyword: bytes  # and this
    pattern: re.Pattern[bytes]


def _keyword(pattern: str) -> bytes:
    """The longest plain word that every match of ``pattern`` must hold, or nothing if it has alternatives."""
    plain = re.sub(r"\(\?[:=](?:[^()]|\([^()]*\))*\)\??|\\?.[?*+]|\[[^]]*\]|\{[^}]*\}|\\.", "\0", pattern)
    return b"" if "|" in plain else max(re.findall(r"[a-z0-9]+", plain), key=len, default="").encode()


def build_rules() -> list[Rule]:
    """All rules in order of priority; longer names of a license come before the shorter ones they contain."""
    found = []
    for order, (form, (confidence, around)) in enumerate(FORMS.items()):
        for label, names in LICENSES.items():
            for name in names:
                form_text = ORDINARY_GRANT if form == "grant" and name in ORDINARY_NAMES else around
                text = form_text.format(name=f"(?:{name})")
                found.append((10 * order, -len(name), label, confidence, CUES[form], _keyword(name), text))
    found += [(15, 0, label, 0.9, (b"",), _keyword(text), f"(?:{text})") for label, text in FULL_TEXTS]
    return [Rule(p, label, c, cues, key, re.compile(f"(?<= ){text}(?= )".encode()))
            for p, _, label, c, cues, key, text in sorted(found)]
