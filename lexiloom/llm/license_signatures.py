"""Regex signatures that ``license_scan`` uses to detect licences and rights notices.

Patterns match normalized text (lower-cased words separated by single spaces), so "CC BY-SA 4.0" becomes
``cc by sa 4 0``. An ``@`` marks a pattern's keyword: a whole word that appears in every match. The pattern is only
evaluated near occurrences of that keyword.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

# Match priorities, ordered by confidence that the terms apply. They also serve as percentage scores.
WORDING = 95
VERSIONED_NAME = 85
NAME = 70
NOTICE = 50
HINT = 30


@dataclass(frozen=True)
class Signature:
    label: str
    pattern: str
    priority: int

    @property
    def keyword(self) -> str:
        (keyword,) = re.findall(r"@(\w+)", self.pattern)
        return keyword


_LICENSE = "licen[sc]e"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_SPDX = "spdx license identifier"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:s|atives|ative works))"
_CREATIVE_COMMONS = (
    "@cc by",
    "creative @commons (?:attribution|by)",
    "@creativecommons org licenses by",
)
_CREATIVE_COMMONS_TERMS = {
    "cc-by": "",
    "cc-by-sa": f" {_SHARE_ALIKE}",
    "cc-by-nd": f" {_NO_DERIVATIVES}",
    "cc-by-nc": f" {_NON_COMMERCIAL}",
    "cc-by-nc-sa": f" {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc-by-nc-nd": f" {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
}

# Licence names with an optional version suffix. If two can match at the same keyword, list the more specific first.
_LICENSE_FAMILIES = {
    **{
        label: ("1.0 2.0 2.5 3.0 4.0", [f"{name}{terms}" for name in _CREATIVE_COMMONS])
        for label, terms in reversed(_CREATIVE_COMMONS_TERMS.items())
    },
    "cc0": (
        "1.0",
        [
            "@cc0",
            "@cc zero",
            "creative @commons zero",
            "@creativecommons org publicdomain zero",
        ],
    ),
    "agpl": (
        "1.0 3.0",
        [f"(?:gnu )?@affero (?:general public {_LICENSE}|gpl)", "(?:gnu )?@agpl"],
    ),
    "lgpl": (
        "2.0 2.1 3.0",
        [
            f"(?:gnu )?@lesser (?:general public {_LICENSE}|gpl)",
            f"(?:gnu )?library @general public {_LICENSE}",
            "(?:gnu )?@lgpl",
        ],
    ),
    "gpl": (
        "1.0 2.0 3.0",
        [
            f"(?:gnu )?@general public {_LICENSE}",
            f"@gnu public {_LICENSE}",
            "(?:gnu )?@gpl",
        ],
    ),
    "gfdl": (
        "1.1 1.2 1.3",
        [
            f"(?:gnu )?free @documentation {_LICENSE}",
            "@gfdl",
            "gnu (?:org licenses )?@fdl",
        ],
    ),
    "apache": (
        "1.0 1.1 2.0",
        [
            f"@apache (?:software )?{_LICENSE}",
            "@apache org licenses license",
            f"(?:{_LICENSED_UNDER}|{_SPDX} )@apache",
        ],
    ),
    "mpl": (
        "1.0 1.1 2.0",
        [
            f"@mozilla public {_LICENSE}",
            "@mozilla org mpl",
            f"(?:{_LICENSED_UNDER}|{_SPDX} )@mpl",
        ],
    ),
    "epl": (
        "1.0 2.0",
        [
            f"@eclipse public {_LICENSE}",
            "@eclipse org legal epl",
            f"(?:{_LICENSED_UNDER}|{_SPDX} )@epl",
        ],
    ),
    "eupl": ("1.0 1.1 1.2", [f"@european union public {_LICENSE}", "@eupl"]),
    "cddl": ("1.0 1.1", [f"common development and @distribution {_LICENSE}", "@cddl"]),
    "cpl": ("1.0", [f"common @public {_LICENSE}"]),
    "afl": ("2.0 2.1 3.0", [f"@academic free {_LICENSE}", f"{_SPDX} @afl"]),
    "osl": ("2.0 2.1 3.0", [f"open @software {_LICENSE}", f"{_SPDX} @osl"]),
    "artistic": ("1.0 2.0", [f"@artistic {_LICENSE}", f"{_SPDX} @artistic"]),
    "bsl": ("1.0", [f"@boost software {_LICENSE}", "@boost org license"]),
    "busl": ("1.1", [f"business @source {_LICENSE}", "@busl"]),
    "cecill": ("2.0 2.1", ["@cecill"]),
    "ecl": ("2.0", [f"@educational community {_LICENSE}"]),
    "elastic": ("2.0", [f"@elastic {_LICENSE}"]),
    "lppl": ("1.2 1.3", [f"@latex project public {_LICENSE}", "@lppl"]),
    "ofl": ("1.0 1.1", [f"(?:sil )?open @font {_LICENSE}", "sil (?:org )?@ofl"]),
    "sspl": ("1.0", [f"server side @public {_LICENSE}", "@sspl"]),
    "upl": ("1.0", [f"universal @permissive {_LICENSE}"]),
    "zpl": ("2.0 2.1", [f"@zope public {_LICENSE}"]),
    "mulan-psl": ("1.0 2.0", [f"@mulan (?:psl|permissive software {_LICENSE})"]),
    "odbl": ("1.0", [f"open @database {_LICENSE}", "@odbl"]),
    "odc-by": ("1.0", [f"open data @commons attribution(?: {_LICENSE})?", "@odc by"]),
    "pddl": (
        "1.0",
        [f"public domain @dedication and {_LICENSE}", "(?:odc|licenses) @pddl"],
    ),
    "cdla-permissive": (
        "1.0 2.0",
        ["@cdla permissive", f"community data {_LICENSE} agreement @permissive"],
    ),
    "cdla-sharing": (
        "1.0",
        ["@cdla sharing", f"community data {_LICENSE} @agreement sharing"],
    ),
    "ogl": ("1.0 2.0 3.0", ["open government @licence", "open government @license"]),
    "etalab": ("1.0 2.0", ["licence @ouverte", "licence @etalab"]),
    "dl-de": ("2.0", ["@datenlizenz deutschland(?: namensnennung| zero)?"]),
    "free-art": ("1.2 1.3", ["free art @license", "@licence art libre"]),
}

_NAME_PATTERNS = {
    "mit": [
        f"@mit (?:style )?{_LICENSE}d?",
        f"(?:{_LICENSED_UNDER}|{_SPDX} )@mit",
        "licenses? @mit",
        f"@expat {_LICENSE}",
    ],
    "0bsd": ["@0bsd", "zero clause @bsd", "@bsd zero clause"],
    "bsd-2-clause": [
        "@bsd (?:2|two) clause",
        "(?:(?:2|two) clause|simplified) @bsd",
        f"@freebsd {_LICENSE}",
    ],
    "bsd-3-clause": [
        "@bsd (?:3|three) clause",
        "(?:3|three) clause @bsd",
        f"(?:new|modified|revised) @bsd {_LICENSE}",
    ],
    "bsd-4-clause": [
        "@bsd (?:4|four) clause",
        "(?:4|four) clause @bsd",
        f"original @bsd {_LICENSE}",
    ],
    "bsd": [f"@bsd (?:style )?{_LICENSE}d?", f"{_LICENSED_UNDER}@bsd"],
    "gpl-2.0": ["@gplv2", "@gpl2"],
    "gpl-3.0": ["@gplv3", "@gpl3"],
    "lgpl-2.1": ["@lgplv2 1"],
    "lgpl-3.0": ["@lgplv3"],
    "agpl-3.0": ["@agplv3"],
    "isc": [f"@isc {_LICENSE}", f"(?:{_LICENSED_UNDER}|{_SPDX} )@isc"],
    "zlib": [f"@zlib (?:libpng )?{_LICENSE}", f"{_SPDX} @zlib"],
    "unlicense": [f"(?:the|{_SPDX}) @unlicense", "@unlicense org"],
    "wtfpl": ["@wtfpl"],
    "beerware": ["@beerware", f"beer @ware {_LICENSE}"],
    "x11": [f"@x11 {_LICENSE}"],
    "ncsa": [f"@ncsa (?:open source )?{_LICENSE}"],
    "psf": [f"@python software foundation {_LICENSE}", f"@psf {_LICENSE}"],
    "php": [f"the @php {_LICENSE}"],
    "ruby": [f"the @ruby {_LICENSE}", "same terms as @ruby"],
    "postgresql": [f"@postgresql {_LICENSE}"],
    "openssl": [f"@openssl {_LICENSE}"],
    "openldap": [f"@openldap public {_LICENSE}"],
    "vim": [f"@vim {_LICENSE}"],
    "unicode": [f"@unicode (?:inc )?{_LICENSE}"],
    "w3c": [
        f"@w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}"
    ],
    "ms-pl": [f"@microsoft public {_LICENSE}"],
    "ms-rl": [f"@microsoft reciprocal {_LICENSE}"],
    "apsl": [f"apple @public source {_LICENSE}"],
    "ipl": [f"ibm @public {_LICENSE}"],
    "qpl": [f"q @public {_LICENSE}"],
    "npl": [f"@netscape public {_LICENSE}"],
    "edl": [f"@eclipse distribution {_LICENSE}"],
    "nasa": ["@nasa open source agreement"],
    "sleepycat": [f"@sleepycat {_LICENSE}"],
    "hippocratic": [f"@hippocratic {_LICENSE}"],
    "polyform": ["@polyform (?:noncommercial|shield|strict|small business|perimeter)"],
    "commons-clause": ["@commons clause"],
    "openrail": ["@openrail", f"@responsible ai {_LICENSE}"],
    "open-publication": [f"open @publication {_LICENSE}"],
    "gutenberg": [f"project @gutenberg (?:tm )?{_LICENSE}"],
    "public-domain": [
        "(?:released|placed|dedicated) (?:in|into|to) the public @domain",
        "(?:work|file|text|image|code) is in the public @domain",
        "public @domain mark",
        "@creativecommons org publicdomain mark",
        "@gemeinfrei",
        "dans le @domaine public",
        "(?:de|en el) @dominio público",
    ],
    "cc-by": [
        "creative @commons (?:namensnennung|paternité|atribución|reconocimiento|attribuzione)"
    ],
}

# Phrases quoted from licence texts and their standard headers.
_WORDING_PATTERNS = {
    "mit": [
        "permission is @hereby granted free of charge to any person obtaining a copy of this software",
        "shall be included in all copies or @substantial portions of the software",
    ],
    "bsl-1.0": [
        "permission is @hereby granted free of charge to any person or organization obtaining a copy"
    ],
    "ofl": [
        "permission is @hereby granted free of charge to any person obtaining a copy of the font software"
    ],
    "isc": [
        "distribute this software for any purpose with or without fee is @hereby granted"
    ],
    "hpnd": [
        "this software and its documentation for any purpose and without fee is @hereby granted"
    ],
    "bsd": [
        "@redistribution and use in source and binary forms with or without modification are permitted"
    ],
    "bsd-3-clause": [
        "be used to @endorse or promote products derived from this software"
    ],
    "bsd-4-clause": [
        "all advertising materials @mentioning features or use of this software must display"
    ],
    "apache-2.0": [
        "licensed to the @apache software foundation asf under one or more contributor license agreements",
        "unless required by @applicable law or agreed to in writing software distributed under the license",
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the @mozilla public license(?: v 2 0)?"
    ],
    "gpl": ["you should have received a copy of the gnu @general public license"],
    "lgpl": [
        "you should have received a copy of the gnu @lesser general public license"
    ],
    "agpl": [
        "you should have received a copy of the gnu @affero general public license"
    ],
    "gfdl": ["with no @invariant sections no front cover texts"],
    "fsf-all-permissive": [
        "are permitted in any medium without @royalty provided the copyright notice"
    ],
    "zlib": ["the origin of this software must not be @misrepresented"],
    "unlicense": [
        "this is free and @unencumbered software released into the public domain"
    ],
    "cc0": ["has @waived all copyright and related or neighbou?ring rights"],
    "artistic": ["under the same terms as @perl itself"],
    "json": ["the software shall be used for good not @evil"],
    "beerware": ["this stuff is worth it you can buy me a @beer in return"],
    "sqlite-blessing": ["the author @disclaims copyright to this source code"],
    "gutenberg": ["this @ebook is for the use of anyone anywhere"],
}

_NOTICE_PATTERNS = {
    "reserved": [
        "all rights? (?:are )?@reserved",
        "alle rechte @vorbehalten",
        "tous @droits r(?:é|É|e)serv(?:é|É|e)s",
        "(?:todos los derechos|todos os direitos) @reservados",
        "tutti i diritti (?:sono )?@riservati",
        "alle rechten @voorbehouden",
        "wszelkie @prawa zastrzeżone",
        "(?:в|В)се права @защищены",
    ],
    "some-reserved": ["some rights @reserved"],
    "proprietary": [
        "@proprietary and confidential",
        "confidential and @proprietary",
        f"@proprietary {_LICENSE}",
    ],
    "eula": [f"end user {_LICENSE} @agreement", "is @licensed not sold"],
    "no-reproduction": [
        "no part of this (?:publication|book|work|document) may be @reproduced",
        "may not be (?:copied (?:or )?)?@reproduced",
        "may not be published broadcast rewritten or @redistributed",
        "unauthori[sz]ed (?:copying|reproduction|use|distribution) (?:[^ ]+ ){0,8}is (?:strictly )?@prohibited",
        "@nachdruck verboten",
        "reproduction @interdite",
        "@prohibida (?:su|la) reproducción",
    ],
    "non-commercial": [
        "for (?:personal (?:and )?)?non @commercial (?:use|purposes) only",
        "not for @commercial use",
    ],
    "research-only": ["for (?:academic )?@research (?:use|purposes) only"],
    "no-ai-training": [
        "(?:may|must) not be used (?:for|in) @training (?:of )?(?:ai|artificial intelligence|machine learning)",
        "(?:including those|rights reserved) for text and data @mining",
        "@noai",
    ],
    "crown-copyright": ["crown @copyright"],
}

_HINT_PATTERNS = {
    "creative-commons": ["creative @commons"],
    "copyright": [
        "@copyright (?:c |© ?)?(?:19|20)[0-9][0-9]",
        "protected by @copyright",
        "@urheberrechtlich geschützt",
    ],
    "by-permission": [
        "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?@permission"
    ],
}


def _family_signatures() -> Iterator[Signature]:
    version_prefix = f"(?: {_LICENSE})?(?: as published by the free software foundation(?: either)?)? (?:version |v ?)?"
    for label, (versions, names) in _LICENSE_FAMILIES.items():
        for name in names:
            yield Signature(label, name, NAME)
            # Emit the highest version first so that "2.1" is not matched as "2", the short form of "2.0".
            for version in reversed(versions.split()):
                version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
                yield Signature(
                    f"{label}-{version}",
                    name + version_prefix + version_pattern,
                    VERSIONED_NAME,
                )


def _plain_signatures(
    patterns_by_label: Mapping[str, Sequence[str]], priority: int
) -> Iterator[Signature]:
    return (
        Signature(label, pattern, priority)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    )


SIGNATURES = (
    *_plain_signatures(_WORDING_PATTERNS, WORDING),
    *_family_signatures(),
    *_plain_signatures(_NAME_PATTERNS, NAME),
    *_plain_signatures(_NOTICE_PATTERNS, NOTICE),
    *_plain_signatures(_HINT_PATTERNS, HINT),
)
