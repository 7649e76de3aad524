"""Sentence patterns for common licenses, and the rules the license scanner uses to combine them.

Patterns expect normalised sentences: lowercase, with the American spelling of ``license``, and with
each run of non-alphanumeric characters collapsed to a space, except dots inside version numbers.
"""

import re
from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain")


class LicenseRule(NamedTuple):
    """A rule that identifies a license by a sequence of consecutive sentence IDs."""

    license: str
    category: str
    sentences: str


# Prefilter: only sentences containing one of these keywords are matched against the patterns.
LEGAL_KEYWORDS = (
    r"licen[cs]",
    r"liable",
    r"copyright",
    r"creative\W+commons",
    r"cc[ -]?(?:by|0)\b",
    r"permission",
    r"public\W+domain",
    r"redistribut",
    r"rights\W+reserved",
    r"warrant",
    r"advertising\W+materials",
    r"not\W+evil",
)

# Clauses of licenses that are usually included in full.
_CLAUSE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "mit-as-is": "the software is provided as is without warranty of any kind",
    "mit-liability": "in no event shall .{1,80} be liable for any claim damages or other liability",
    "json-good": "the software shall be used for good not evil",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the",
    "bsd-binary": "redistributions in binary form must reproduce the",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorse": "be used to endorse or promote products derived from this software",
    "bsd-as-is": "this software is provided .{0,80}as is and any express or implied warranties",
    "bsd-liability": "in no event shall .{1,80} be liable for any direct indirect incidental",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "isc-as-is": "the software is provided as is and .{1,60} disclaims? all warranties",
    "isc-liability": "in no event shall .{1,80} be liable for any special direct indirect",
    "unlicense": "free and unencumbered software released into the public domain",
}

# Boilerplate that is common to many licenses and does not identify any of them.
NEUTRAL_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": "all rights reserved",
    "compliance": "you may not use this file except in compliance with the license",
    "obtain-copy": "you (?:may obtain|should have received) a copy of the",
    "as-is-basis": "distributed on an as is basis",
    "no-warranty": "in the hope that it will be useful but without any warranty",
    "see-license": "see the .{0,40}license (?:file )?for",
}

_FULL_TEXT_RULES = (
    LicenseRule(
        "JSON", "restricted", "mit-grant mit-notice json-good mit-as-is mit-liability"
    ),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice mit-as-is mit-liability"),
    LicenseRule("MIT-0", "permissive", "mit-grant mit-as-is mit-liability"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorse bsd-as-is bsd-liability",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorse bsd-as-is bsd-liability",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-as-is bsd-liability",
    ),
    LicenseRule("ISC", "permissive", "isc-grant isc-notice isc-as-is isc-liability"),
    LicenseRule("0BSD", "permissive", "isc-grant isc-as-is isc-liability"),
    LicenseRule("Unlicense", "public_domain", "unlicense dedication"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
)


def _build_version_pattern(version: str) -> str:
    """Build a regex for a version, e.g. ``2.0`` written as "v2", "version 2.0" or "license 2"."""
    major, minor = version.split(".")
    minor_pattern = r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    return (
        rf"(?: license)?(?: ?v ?|.{{0,60}}? version | ){major}{minor_pattern}(?![.\d])"
    )


# Licenses referenced by name in a notice: identifier, category and a pattern for name variants.
_GNU_PATTERNS = {
    f"{family}-{version}": f"(?:{prefix}general public license|{family.lower()}){_build_version_pattern(version)}"
    for family, prefix, versions in (
        ("AGPL", "affero ", ["3.0"]),
        ("LGPL", "(?:lesser|library) ", ["2.0", "2.1", "3.0"]),
        ("GPL", "(?<!affero |lesser |library )", ["2.0", "3.0"]),
    )
    for version in versions
} | {
    f"GFDL-{version}": f"(?:free documentation license|gfdl){_build_version_pattern(version)}"
    for version in ("1.2", "1.3")
}
_CC_TERM_PATTERNS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv\w+)",
    "SA": "(?:sa|share ?alike)",
}
_CC_LICENSES = [
    (
        "-".join(["CC-BY", *terms, version]),
        category,
        " ".join(
            [
                "(?:cc ?by|creative commons attribution)",
                *map(_CC_TERM_PATTERNS.get, terms),
            ]
        )
        + rf" (?:license |version |v)?{re.escape(version)}",
    )
    for category, variants in {
        "restricted": (["NC"], ["ND"], ["NC", "ND"], ["NC", "SA"]),
        "copyleft": (["SA"],),
        "permissive": ([],),
    }.items()
    for terms in variants
    for version in ("2.0", "2.5", "3.0", "4.0")
]
_NAMED_LICENSES = [
    ("MIT", "permissive", "mit(?! 0)"),
    ("ISC", "permissive", "isc"),
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?{_build_version_pattern('2.0')}",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public|mpl){_build_version_pattern('2.0')}"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public|epl){_build_version_pattern('2.0')}"),
    (
        "EUPL-1.2",
        "copyleft",
        f"(?:european union public|eupl){_build_version_pattern('1.2')}",
    ),
    ("ODbL-1.0", "copyleft", "(?:open database license|odbl)"),
    ("Zlib", "permissive", "zlib"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    (
        "BUSL-1.1",
        "restricted",
        f"(?:business source|busl){_build_version_pattern('1.1')}",
    ),
    ("SSPL-1.0", "restricted", "(?:server side public license|sspl)"),
    ("CC0-1.0", "public_domain", "(?:cc ?0|creative commons zero)"),
    *_CC_LICENSES,
]

# Match a license name only in a grant statement, not in a negation or a passing mention.
_LICENSED_UNDER_PATTERN = "(?:licensed|released|distributed|available|published|modify (?:it|this document)) under"
_NEGATION_PATTERN = "(?:not|never|longer|n t) (?:yet )?(?:be |been )?"
_GRANT_PATTERN = (
    rf"(?:\b(?={_LICENSED_UNDER_PATTERN})(?<!{_NEGATION_PATTERN}){_LICENSED_UNDER_PATTERN}"
    r"|subject to the terms of|spdx license identifier|^license) (?:.{0,80} )?"
)

SENTENCE_PATTERNS = {
    **_CLAUSE_PATTERNS,
    **NEUTRAL_PATTERNS,
    "dedication": "(?<!not )(?:released into|dedicated to|placed in) the public domain",
    "or-later": r"\d(?: of the license)? or (?:at your option )?(?:any )?later",
    **{
        f"under-{name}": _GRANT_PATTERN + pattern
        for name, pattern in _GNU_PATTERNS.items()
    },
    **{
        f"under-{name}": rf"{_GRANT_PATTERN}{pattern}\b"
        for name, _, pattern in _NAMED_LICENSES
    },
}

# In order of precedence: a matching rule consumes its sentences, so later rules cannot match them.
RULES = (
    *_FULL_TEXT_RULES,
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"under-{name} or-later")
        for name in _GNU_PATTERNS
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", f"under-{name}")
        for name in _GNU_PATTERNS
    ),
    *(
        LicenseRule(name, category, f"under-{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
)
