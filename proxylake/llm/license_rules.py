"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Sentence patterns match normalised text: lowercase, American spelling, and only letters, digits and the
dots inside version numbers, with tokens separated by single spaces.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A rule that matches ``license`` when ``sentences`` appear consecutively. A ``?`` suffix marks one as optional."""

    license: str
    usage: str
    sentences: tuple[str, ...]


class LicenseFamily(NamedTuple):
    """A licence that a single sentence can grant by naming its ``title`` and, optionally, one of its ``versions``."""

    name: str
    usage: str
    title: str
    versions: tuple[str, ...] = ()


# Prefilter: texts and sentences without any of these keywords are skipped. Every known sentence contains one.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "advertising",
    "domain",
    "under",
    "warrant",
)

GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!longer )(?<!not be )"
    r"\b(?:licensed|released|distributed|published|available|provided|offered|modify it|modify this document) under "
    r"(?:the terms of )?(?:the |an? )?"
)
CREATIVE_COMMONS_PATTERN = r"(?:cc|creative commons) (?:by|attribution)"
NON_COMMERCIAL = " (?:nc|non ?commercial)"
SHARE_ALIKE = " (?:sa|share ?alike)"
NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Order matters: each title must precede any shorter title that is a prefix of it.
LICENSE_FAMILIES = (
    LicenseFamily(
        "CC-BY-NC-ND",
        "non_commercial",
        CREATIVE_COMMONS_PATTERN + NON_COMMERCIAL + NO_DERIVATIVES,
        CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseFamily(
        "CC-BY-NC-SA",
        "non_commercial",
        CREATIVE_COMMONS_PATTERN + NON_COMMERCIAL + SHARE_ALIKE,
        CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseFamily(
        "CC-BY-NC",
        "non_commercial",
        CREATIVE_COMMONS_PATTERN + NON_COMMERCIAL,
        CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseFamily(
        "CC-BY-ND",
        "no_derivatives",
        CREATIVE_COMMONS_PATTERN + NO_DERIVATIVES,
        CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseFamily(
        "CC-BY-SA",
        "copyleft",
        CREATIVE_COMMONS_PATTERN + SHARE_ALIKE,
        CREATIVE_COMMONS_VERSIONS,
    ),
    LicenseFamily(
        "CC-BY", "permissive", CREATIVE_COMMONS_PATTERN, CREATIVE_COMMONS_VERSIONS
    ),
    LicenseFamily("CC0-1.0", "public_domain", "cc0|creative commons (?:zero|cc0)"),
    LicenseFamily(
        "AGPL", "copyleft", "(?:gnu )?(?:affero general public license|agpl)", ("3.0",)
    ),
    LicenseFamily(
        "LGPL",
        "copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    LicenseFamily(
        "GPL", "copyleft", "(?:gnu )?(?:general public license|gpl)", ("2.0", "3.0")
    ),
    LicenseFamily(
        "GFDL",
        "copyleft",
        "(?:gnu )?(?:free documentation license|g?fdl)",
        ("1.2", "1.3"),
    ),
    LicenseFamily("MPL", "copyleft", "mozilla public license|mpl", ("1.1", "2.0")),
    LicenseFamily("EPL", "copyleft", "eclipse public license|epl", ("1.0", "2.0")),
    LicenseFamily(
        "Apache",
        "permissive",
        r"apache(?= (?:software )?license| v| \d)",
        ("1.1", "2.0"),
    ),
    LicenseFamily(
        "BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"
    ),
    LicenseFamily(
        "BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"
    ),
    LicenseFamily("BSD", "permissive", "bsd"),
    LicenseFamily("MIT", "permissive", "mit"),
    LicenseFamily("ISC", "permissive", "isc"),
)

# Maps the id of each licence body sentence to a distinctive phrase that identifies it.
BODY_SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "to endorse or promote products derived from this software without",
    "mpl-notice": r"source code form is subject to the terms of the mozilla public license v 2\.0",
    "unlicense": "free and unencumbered software released into the public domain",
    "public-domain": r"(?<!not )\b(?:(?:dedicated|released|placed) (?:in|into|to)|work is in) the public domain",
    "reserved": r"\ball rights reserved\b",
}

BSD_PREFIX_SENTENCES = ("reserved?", "bsd-grant", "bsd-source", "bsd-binary")
# A rule consumes the sentences it matches, so longer rules must precede the shorter rules they contain.
BODY_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*BSD_PREFIX_SENTENCES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", (*BSD_PREFIX_SENTENCES, "bsd-endorsement")
    ),
    LicenseRule("BSD-2-Clause", "permissive", BSD_PREFIX_SENTENCES),
    LicenseRule("MIT", "permissive", ("reserved?", "mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("reserved?", "mit-grant")),
    LicenseRule("ISC", "permissive", ("reserved?", "isc-grant")),
    LicenseRule("MPL-2.0", "copyleft", ("reserved?", "mpl-notice")),
    LicenseRule("Unlicense", "public_domain", ("unlicense",)),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
)


def _iter_grant_patterns() -> Iterator[tuple[str, str, str]]:
    """Yield (licence, usage, sentence pattern) for each version of each family, then for its unversioned form."""
    for family in LICENSE_FAMILIES:
        grant_prefix = f"{GRANT_PATTERN}(?:{family.title})"
        for version in family.versions:
            version_pattern = version.replace(".0", "(?:.0)?").replace(".", r"\.")
            yield f"{family.name}-{version}", family.usage, rf"{grant_prefix}(?:v| \D{{0,80}})?{version_pattern}(?![.\d])"
        yield family.name, family.usage, rf"{grant_prefix}(?:v?\d|\b)"


# The first matching pattern determines a sentence's id.
SENTENCE_PATTERNS = BODY_SENTENCE_PATTERNS | {
    f"under-{name}": pattern for name, _, pattern in _iter_grant_patterns()
}

# "All rights reserved" directly before a grant is part of that notice. Elsewhere it is reported separately.
RULES = (
    *BODY_RULES,
    *(
        LicenseRule(name, usage, ("reserved?", f"under-{name}"))
        for name, usage, _ in _iter_grant_patterns()
    ),
    LicenseRule("All-Rights-Reserved", "reserved", ("reserved",)),
)
