"""Regular expression signatures for detecting licenses and rights statements in normalised text.

Patterns run on lowercase, single-spaced text with no ASCII punctuation, so ``CC BY-NC 4.0`` becomes
``cc by nc 4 0``. They match whole words only. Labels follow the SPDX identifiers, in lower case, and a
label without a version refers to a license family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Evidence(IntEnum):
    """The type of evidence a match provides. Higher values take priority when matches overlap."""

    HINT = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    ADDRESS = 5
    TAG = 6


CONFIDENCE = {
    Evidence.HINT: 0.4,
    Evidence.NAME: 0.7,
    Evidence.VERSION: 0.85,
    Evidence.WORDING: 0.9,
    Evidence.ADDRESS: 0.95,
    Evidence.TAG: 1.0,
}


@dataclass(frozen=True)
class Signature:
    """A detection rule. ``pattern`` runs only on texts containing ``keyword``, so every match must contain it."""

    label: str
    keyword: str
    pattern: str
    evidence: Evidence


# Optional prefix of a version number: "version 2", "v2", "ver. 2" or just "2".
_VERSION_PREFIX = " ?(?:version |ver |v ?)?"
_LICENSE = "licen[sc]e"
_GPL = f"general public {_LICENSE}"
_PUBLISHED_BY_FSF = "(?: as published by the free software foundation(?: either)?)?"
_CC = "creative commons(?: licen[sc]e)?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

# Each row is (label, keyword, pattern).
_NAME_PATTERNS = (
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
    ("mit", "mit licen", "mit licen(?:ce|[sc]ed)"),
    ("mit", "mit style", f"mit style {_LICENSE}"),
    ("mit", "expat licen", f"(?:mit )?expat {_LICENSE}"),
    ("mit", "ed under mit", "(?:licen[sc]ed|released|distributed) under mit"),
    ("mit", "mit lizenz", "(?:der|die) mit lizenz"),
    ("mit", "licence mit", "licence mit"),
    ("mit", "licencia mit", "licencia mit"),
    ("x11", "x11 licen", f"(?:mit )?x11 {_LICENSE}"),
    ("apache", "apache licen", "apache licen(?:ce|[sc]ed)"),
    ("apache", "apache software licen", f"apache software {_LICENSE}"),
    ("apache", "apache lizenz", "apache lizenz"),
    ("gpl", "gnu general public", f"gnu {_GPL}"),
    ("gpl", "gnu gpl", "gnu gpl"),
    ("gpl", "gpl licen", "gpl licen[sc]ed?"),
    ("gpl", "gnu public licen", f"gnu public {_LICENSE}"),
    ("gpl", "licence publique g", "licence publique générale gnu"),
    ("gpl", "blica general", "licencia pública general (?:de )?gnu"),
    ("lgpl", "lesser ", f"(?:gnu )?lesser (?:gnu )?(?:{_GPL}|gpl)"),
    ("lgpl", "library general public", f"(?:gnu )?library {_GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero (?:gnu )?(?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "fdl", "gfdl|gnu fdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE}"),
    ("npl", "netscape public", f"netscape public {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common public", f"common public {_LICENSE}"),
    ("cpal", "common public attribution", f"common public attribution {_LICENSE}"),
    (
        "cddl",
        "common development",
        f"common development (?:and )?distribution {_LICENSE}",
    ),
    ("eupl", "european union public", f"european union public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic licen", f"(?:under the|perl|clarified) artistic {_LICENSE}"),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("osl", "open software licen", f"open software {_LICENSE}"),
    ("ecl", "educational community", f"educational community {_LICENSE}"),
    ("apsl", "apple public source", f"apple public source {_LICENSE}"),
    ("ipl", "ibm public", f"ibm public {_LICENSE}"),
    ("spl", "sun public", f"sun public {_LICENSE}"),
    ("qpl", "q public", f"q public {_LICENSE}"),
    ("rpl", "reciprocal public", f"reciprocal public {_LICENSE}"),
    ("ms-pl", "microsoft p", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("lppl", "latex project", f"latex project public {_LICENSE}"),
    ("ofl", "open font", f"(?:sil )?open font {_LICENSE}"),
    ("upl", "universal permissive", f"universal permissive {_LICENSE}"),
    ("isc", "isc licen", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}"),
    ("psf", "python software foundation", f"python software foundation {_LICENSE}"),
    ("php", "php licen", f"php {_LICENSE}"),
    ("ruby", "ruby licen", f"ruby {_LICENSE}"),
    ("postgresql", "postgresql licen", f"postgresql {_LICENSE}"),
    ("openssl", "openssl licen", f"openssl {_LICENSE}"),
    ("oldap", "openldap public", f"openldap public {_LICENSE}"),
    ("zpl", "zope public", f"zope public {_LICENSE}"),
    (
        "ncsa",
        "ncsa open source",
        f"(?:university of illinois )?ncsa open source {_LICENSE}",
    ),
    (
        "w3c",
        "w3c software",
        f"w3c software (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("nasa-1.3", "nasa open source", "nasa open source agreement"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", "blue oak model", f"blue oak model {_LICENSE}"),
    ("unlicense", "the unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware licen", f"beer ?ware {_LICENSE}"),
    ("sspl", "server side public", f"server side public {_LICENSE}"),
    ("busl", "business source", f"business source {_LICENSE}"),
    ("elastic", "elastic licen", f"elastic {_LICENSE}"),
    ("fsl", "functional source", f"functional source {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{_NC}|small business|shield|strict|perimeter|free trial)",
    ),
    ("commons-clause", "commons clause", f"commons clause (?:{_LICENSE}|restriction)"),
    ("hippocratic", "hippocratic licen", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("odbl", "open database", f"open database {_LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "open data commons attribution", "open data commons attribution"),
    (
        "pddl",
        "public domain dedication and",
        f"public domain dedication and {_LICENSE}",
    ),
    ("cdla", "community data licen", f"community data {_LICENSE} agreement"),
    ("ogl", "open government licen", f"open government {_LICENSE}"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland", "datenlizenz deutschland"),
    ("lal", "free art licen", f"free art {_LICENSE}"),
    ("lal", "licence art libre", "licence art libre"),
    (
        "cc-by",
        "cc by",
        f"(?:under|{_LICENSE}d?) (?:an? |the )?cc by(?! (?:nc|nd|sa) )|cc by {_LICENSE}d?",
    ),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("cc-by", "creative commons", f"{_CC} attribution"),
    ("cc-by-sa", "attribution share", f"(?:{_CC} )?attribution {_SA}"),
    ("cc-by-nd", "attribution no", f"(?:{_CC} )?attribution {_ND}"),
    ("cc-by-nc", "attribution non", f"(?:{_CC} )?attribution {_NC}"),
    ("cc-by-nc-sa", "attribution non", f"(?:{_CC} )?attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution non", f"(?:{_CC} )?attribution {_NC} {_ND}"),
    (
        "cc-by-sa",
        "namensnennung weitergabe",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung nicht", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "attribution pas d",
        "attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-sa", "compartir", "(?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-nc", "comercial", "(?:atribución|reconocimiento) no ?comercial"),
    ("cc0", "cc0", "(?:creative commons )?cc0"),
    ("cc0", "creative commons zero", "creative commons zero"),
    ("public-domain", "public domain mark", "public domain mark"),
)

_VERSION_PATTERNS = (
    (
        "apache-2.0",
        "apache",
        f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}2(?: 0)?|apache{_VERSION_PREFIX}2 0(?! [0-9])",
    ),
    ("apache-1.1", "apache", f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}1 0"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    ("0bsd", "bsd", "0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd licen", f"(?:simplified |free)bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd licen", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd licen", f"(?:original|old) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "clear bsd", f"clear bsd {_LICENSE}"),
    ("cecill-b", "cecill b", "cecill b"),
    ("cecill-c", "cecill c", "cecill c"),
    ("cc0-1.0", "cc0 1 0", "(?:creative commons )?cc0 1 0(?: universal)?"),
)

# Licenses cited by name and version. Each row is (label prefix, versions, keyword, name pattern).
_VERSIONED_FAMILIES = (
    ("gpl", "1.0 2.0 3.0", "general public", f"(?:gnu )?{_GPL}"),
    ("gpl", "1.0 2.0 3.0", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "2.0 2.1 3.0", "general public", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("lgpl", "2.0 2.1 3.0", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "1.0 3.0", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "1.0 3.0", "agpl", "(?:gnu )?agpl"),
    (
        "gfdl",
        "1.1 1.2 1.3",
        "free documentation",
        f"(?:gnu )?free documentation {_LICENSE}",
    ),
    ("mpl", "1.0 1.1 2.0", "mozilla public", f"mozilla public {_LICENSE}"),
    ("mpl", "1.1 2.0", " mpl", "mpl"),
    ("epl", "1.0 2.0", "eclipse public", f"eclipse public {_LICENSE}"),
    ("cddl", "1.0 1.1", "cddl", "cddl"),
    ("eupl", "1.0 1.1 1.2", " eupl", "eupl"),
    ("artistic", "1.0 2.0", "artistic licen", f"artistic {_LICENSE}"),
    ("afl", "2.1 3.0", "academic free", f"academic free {_LICENSE}"),
    ("osl", "2.1 3.0", "open software licen", f"open software {_LICENSE}"),
    ("ofl", "1.0 1.1", "open font", f"(?:sil )?open font {_LICENSE}"),
)

# Creative Commons license conditions (abbreviation to full-name pattern) and the supported versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "by sa": f"attribution {_SA}",
    "by nd": f"attribution {_ND}",
    "by nc": f"attribution {_NC}",
    "by nc sa": f"attribution {_NC} {_SA}",
    "by nc nd": f"attribution {_NC} {_ND}",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_WORDING_PATTERNS = (
    (
        "mit",
        "granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "person or organization",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "isc",
        "with or without fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "and without fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "source and binary forms",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse or promote",
        r"neither the names? of (?:\S+ ){1,24}?may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "contributor license",
        "foundation asf under one or more contributor license agreements",
    ),
    (
        "apache-2.0",
        "reproduction and distribution",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl",
        "free copyleft license",
        "is a free copyleft license for software and other kinds of works",
    ),
    (
        "agpl-3.0",
        "network server software",
        "cooperation with the community in the case of network server software",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "mpl-2.0",
        "copy of the mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "epl",
        "the accompanying program",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    ("cddl", "cddl header", "cddl header (?:start|end)"),
    (
        "zlib",
        "must not be misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "free and unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "has waived all copyright",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("json", "good not evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "buy me a beer",
        "this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "here is a blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "without royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "gives unlimited permission",
        "free software foundation gives unlimited permission to copy",
    ),
    ("artistic", "same terms as perl", "under the same terms as perl(?: 5)? itself"),
    (
        "postgresql",
        "without a written agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "openssl",
        "openssl project",
        "includes software developed by the openssl project",
    ),
    ("php", "includes php software", "this product includes php software"),
    ("ofl", "font software", "to any person obtaining a copy of the font software"),
    (
        "public-domain",
        "the public domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "the public domain",
        "this (?:work|file|code|software|text|image) is in the public domain",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government and is not subject",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,12}?strictly prohibited",
    ),
    (
        "proprietary",
        "may be reproduced",
        r"no part of this (?:\S+ ){1,3}?may be reproduced",
    ),
    (
        "proprietary",
        "rewritten or redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-ai-training",
        "not be used",
        "may not be used (?:to train|for training) (?:ai|artificial|machine learning)",
    ),
    (
        "no-ai-training",
        "text and data mining",
        r"rights (?:\S+ ){0,4}?for text and data mining (?:\S+ ){0,8}?reserved",
    ),
)

_URL_PATTERNS = (
    ("mit", "opensource org", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit license org", "mit license org"),
    ("isc", "opensource org", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl(?! [0-9])"),
    ("lgpl", "gnu org", "gnu org (?:licenses lgpl|copyleft lesser)(?! [0-9])"),
    ("agpl", "gnu org", "gnu org licenses agpl(?! [0-9])"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("ofl", "sil org", "scripts sil org ofl"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("odbl", "opendatacommons org", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org", "opendatacommons org licenses by"),
    ("cc0-1.0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org", "creativecommons org publicdomain mark"),
)

_HINT_PATTERNS = (
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        "los derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "alle rechten voorbehouden", "alle rechten voorbehouden"),
    ("creative-commons", "some rights reserved", "some rights reserved"),
    ("creative-commons", "creative commons", _CC),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© ?(?:19|20)[0-9]{2}"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "end user licen", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("non-commercial", "not for commercial", "not for commercial use"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

# The identifiers that are recognised after "SPDX-License-Identifier:".
_SPDX_IDS = """0bsd agpl-3.0 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsd-4-clause bsl-1.0 busl-1.1 cc-by-4.0
cc-by-nc-4.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 epl-1.0 epl-2.0 eupl-1.2 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 mit mit-0
mpl-2.0 ms-pl ncsa ofl-1.1 postgresql sspl-1.0 unlicense upl-1.0 wtfpl x11 zlib""".split()


def _build_signatures() -> Iterator[Signature]:
    patterns_by_evidence = {
        Evidence.NAME: _NAME_PATTERNS,
        Evidence.VERSION: _VERSION_PATTERNS,
        Evidence.WORDING: _WORDING_PATTERNS,
        Evidence.ADDRESS: _URL_PATTERNS,
        Evidence.HINT: _HINT_PATTERNS,
    }
    for evidence, rows in patterns_by_evidence.items():
        yield from (Signature(*row, evidence) for row in rows)
    for family, versions, keyword, name in _VERSIONED_FAMILIES:
        for version in versions.split():
            major, minor = version.split(".")
            number = (
                f"{major}(?: 0|(?! [1-9] ))" if minor == "0" else f"{major} {minor}"
            )
            pattern = f"{name}{_PUBLISHED_BY_FSF}{_VERSION_PREFIX}{number}|version {number} of the {name}"
            yield Signature(f"{family}-{version}", keyword, pattern, Evidence.VERSION)
    for short_name, full_name in _CC_CONDITIONS.items():
        for version in _CC_VERSIONS:
            label = f"cc-{short_name.replace(' ', '-')}-{version}"
            number = _identifier_to_words(version)
            url = f"creativecommons org licenses {short_name} {number}"
            yield Signature(
                label,
                f"cc {short_name} ",
                f"cc {short_name}{_VERSION_PREFIX}{number}",
                Evidence.VERSION,
            )
            yield Signature(
                label,
                "attribution",
                f"(?:{_CC} )?{full_name}(?: {_LICENSE})?{_VERSION_PREFIX}{number}",
                Evidence.VERSION,
            )
            yield Signature(label, url, url, Evidence.ADDRESS)
    for spdx_id in _SPDX_IDS:
        tag_text = f"spdx license identifier {_identifier_to_words(spdx_id)}"
        yield Signature(spdx_id, tag_text, tag_text, Evidence.TAG)


def _identifier_to_words(identifier: str) -> str:
    return identifier.replace("-", " ").replace(".", " ")


SIGNATURES = tuple(_build_signatures())

# The first three signatures match the unversioned names of the most common families: MIT, Apache and GPL.
PLAIN_NAME_RULE_INDICES = range(3)
