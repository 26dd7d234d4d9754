"""License sentence patterns and the rules that identify a license from a sequence of matches.

Patterns are regular expressions over normalised sentences: lowercase words and numbers separated by single spaces,
with "licence" spelled "license". A pattern has at most one capturing group, which extracts the version.
"""

from __future__ import annotations

from typing import NamedTuple

# In order of precedence, most restrictive grant first. A document gets the first category among its licenses.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
    "reserved",
)

# Prefilter keywords. Every known sentence contains one, so other sentences can skip regex matching.
CUES = tuple(
    "advert governed liable licen permi public redistribut right software terms under version warrant".split()
)


class Rule(NamedTuple):
    """A rule that maps a sequence of sentences to a license.

    ``sentences`` lists sentence IDs that must appear consecutively; a trailing ``?`` marks an ID as optional. ``{}`` in
    ``name`` is replaced with a hyphen and the first sentence's version, or removed if there is no version.
    """

    name: str
    category: str
    sentences: str


_GRANT = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!no longer )"
    r"\b(?:licensed|licenses this file to you|released|distributed|published|available|provided|modify it) under"
    r"|governed by|subject to the terms of|spdx license identifier|^license)(?: \S+){0,14}?"
)
_VERSION = r"(?:(?: [a-z]+){0,10}? version| licenses?)?(?: v)?(?: ?v?(\d(?:\.\d)?))?\b"
_COMMONS = r"(?:cc by|creative commons (?:cc by|attribution))"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"
_NO_CC_MODIFIERS = rf"\b(?! (?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)"

# If a sentence matches several patterns, their IDs are emitted in this order.
SENTENCES = {
    "AGPL": rf"{_GRANT} (?:affero general public license|agpl){_VERSION}",
    "LGPL": rf"{_GRANT} (?:(?:lesser|library) general public license|lgpl){_VERSION}",
    "GPL": rf"{_GRANT}(?<!affero)(?<!lesser)(?<!library) (?:general public license|gpl){_VERSION}",
    "OR_LATER": r"\bany later version|\b(?:version |[al]?gpl ?v?)[\d.]+ or later",
    "APACHE": rf"{_GRANT} apache(?! software foundation){_VERSION}",
    "MPL": rf"{_GRANT} (?:mozilla public license|mpl){_VERSION}",
    "EPL": rf"{_GRANT} (?:eclipse public license|epl){_VERSION}",
    "MIT": rf"{_GRANT} mit(?: style)?(?: licenses?\b| or\b| and\b|$)|license identifier(?:(?: \S+){{1,6}} or)? mit\b",
    "ISC": rf"{_GRANT} isc\b",
    "BSD_3": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSD_2": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD": rf"{_GRANT} (?:a|the) bsd(?: style)? license",
    "CC_BY_NC_SA": rf"{_GRANT} {_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}{_VERSION}",
    "CC_BY_NC_ND": rf"{_GRANT} {_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}{_VERSION}",
    "CC_BY_NC": rf"{_GRANT} {_COMMONS} {_NON_COMMERCIAL}{_NO_CC_MODIFIERS}{_VERSION}",
    "CC_BY_SA": rf"{_GRANT} {_COMMONS} {_SHARE_ALIKE}{_VERSION}",
    "CC_BY_ND": rf"{_GRANT} {_COMMONS} {_NO_DERIVATIVES}{_VERSION}",
    "CC_BY": rf"{_GRANT} {_COMMONS}{_NO_CC_MODIFIERS}{_VERSION}",
    "CC_ZERO": rf"{_GRANT} (?:cc0|creative commons zero)\b",
    "UNLICENSE": rf"free and unencumbered software released into the public domain|{_GRANT} unlicense\b",
    "DEDICATION": r"(?<!not )\b(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_NOTICE": r"above copyright notice and this permission notice(?: \S+){0,4} shall be included in all copies",
    "GOOD_NOT_EVIL": r"the software shall be used for good not evil",
    "ISC_GRANT": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the(?: above)? copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the(?: above)? copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_NO_ENDORSEMENT": r"be used to endorse or promote products derived from this software without",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "APACHE_COMPLIANCE": r"may not use this file except in compliance with the license",
    "LICENSE_COPY": r"(?:obtain|have received|if) a copy of the(?: \S+){0,4} (?:license|mpl)\b",
    "SEE_LICENSE": r"see the(?: \S+){0,4} license(?: file)? for (?:more details|details|the specific language)",
    "AS_IS": r"software is provided(?: \S+){0,8} as is|distributed on an as is basis|without any warranty",
    "NO_LIABILITY": r"in no event (?:shall|will)(?: \S+){1,12} liable",
    "RESERVED": r"\ball rights reserved",
}

# A rule consumes the sentences it matches, so it must precede any rule that matches a subset of them.
RULES = (
    Rule("AGPL{}-or-later", "copyleft", "AGPL OR_LATER"),
    Rule("LGPL{}-or-later", "weak_copyleft", "LGPL OR_LATER"),
    Rule("GPL{}-or-later", "copyleft", "GPL OR_LATER"),
    Rule("AGPL{}", "copyleft", "AGPL"),
    Rule("LGPL{}", "weak_copyleft", "LGPL"),
    Rule("GPL{}", "copyleft", "GPL"),
    Rule("MPL{}", "weak_copyleft", "MPL"),
    Rule("EPL{}", "weak_copyleft", "EPL"),
    Rule(
        "Apache{}",
        "permissive",
        "APACHE APACHE_COMPLIANCE? LICENSE_COPY? AS_IS? SEE_LICENSE?",
    ),
    Rule("JSON", "permissive", "MIT_GRANT MIT_NOTICE GOOD_NOT_EVIL"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS? NO_LIABILITY?"),
    Rule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    Rule("MIT", "permissive", "MIT"),
    Rule("ISC", "permissive", "ISC_GRANT AS_IS?"),
    Rule("ISC", "permissive", "ISC"),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_NO_ENDORSEMENT",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_NO_ENDORSEMENT",
    ),
    Rule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    Rule("BSD-3-Clause", "permissive", "BSD_3"),
    Rule("BSD-2-Clause", "permissive", "BSD_2"),
    Rule("BSD", "permissive", "BSD"),
    Rule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    Rule("CC-BY-NC-SA{}", "non_commercial", "CC_BY_NC_SA"),
    Rule("CC-BY-NC-ND{}", "non_commercial", "CC_BY_NC_ND"),
    Rule("CC-BY-NC{}", "non_commercial", "CC_BY_NC"),
    Rule("CC-BY-ND{}", "no_derivatives", "CC_BY_ND"),
    Rule("CC-BY-SA{}", "copyleft", "CC_BY_SA"),
    Rule("CC-BY{}", "permissive", "CC_BY"),
    Rule("CC0-1.0", "public_domain", "CC_ZERO DEDICATION?"),
    Rule("Unlicense", "public_domain", "UNLICENSE DEDICATION?"),
    Rule("Public-Domain", "public_domain", "DEDICATION"),
    Rule("All-Rights-Reserved", "reserved", "RESERVED"),
)
