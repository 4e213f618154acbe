"""License detection rules, ordered from strongest to weakest evidence.

Patterns match whole lowercase words joined by single spaces, so "Apache-2.0" is normalized to
"apache 2 0". A pattern is evaluated only on texts that contain one of its keywords as a word.
Labels are lowercase SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keywords: str
    pattern: str
    confidence: float


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_GRANTED = "(?:licen[cs]ed|released|distributed|available|published)"
_UNDER = f"{_GRANTED} under (?:the terms of )?(?:the |an? )?"
_BY_FSF = "as published by the free software foundation (?:either )?version"

# Identifiers that follow "SPDX-License-Identifier:". No entry is a prefix of a later one.
_SPDX_IDENTIFIERS = """
    0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsd-4-clause
    bsl-1.0 busl-1.1 cc-by-4.0 cc-by-nc-4.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 epl-1.0 epl-2.0 eupl-1.2
    gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 mit-0 mit mpl-1.1 mpl-2.0 ms-pl ncsa ofl-1.1
    osl-3.0 postgresql unlicense upl-1.0 wtfpl zlib
""".split()

_SPDX_TAGS = [
    (
        name,
        "spdx",
        f"spdx license identifier {name.replace('-', ' ').replace('.', ' ')}",
    )
    for name in _SPDX_IDENTIFIERS
]

_LICENSE_URLS = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("gfdl-1.3", "fdl", "gnu org (?:licenses|copyleft) fdl(?: 1 3)?"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-1.1", "mozilla", "mozilla org (?:en us )?mpl (?:mpl )?1 1"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsd-3-clause", "eclipse", "eclipse org org documents edl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "ofl", "scripts sil org ofl"),
    (
        "ogl-uk-3.0",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("unicode-3.0", "unicode", "unicode org license"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Excerpts from license texts and their required notices.
_LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "font",
        "permission is hereby granted(?: [^ ]+){9} of the font software",
    ),
    (
        "unicode-3.0",
        "hereby",
        "permission is hereby granted(?: [^ ]+){9} of (?:the unicode )?data files",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "redistribution and use in source(?: [^ ]+){1,90}? all advertising materials mentioning"
        "(?:(?: [^ ]+){1,70}? to endorse or promote)?",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "redistribution and use in source(?: [^ ]+){1,110}? to endorse or promote",
    ),
    (
        "bsd-2-clause",
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    ("php-3.01", "php", "this product includes php software freely available from"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("agpl-3.0", "affero", f"affero general public {_LICENSE} {_BY_FSF} 3"),
    ("lgpl-3.0", "lesser", f"lesser general public {_LICENSE} {_BY_FSF} 3"),
    ("lgpl-2.1", "lesser", f"lesser general public {_LICENSE} {_BY_FSF} 2 1"),
    ("lgpl-2.0", "library", f"library general public {_LICENSE} {_BY_FSF} 2"),
    ("gpl-3.0", "foundation", f"general public {_LICENSE} {_BY_FSF} 3"),
    ("gpl-2.0", "foundation", f"general public {_LICENSE} {_BY_FSF} 2"),
    ("gpl-1.0", "foundation", f"general public {_LICENSE} {_BY_FSF} 1"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "classpath-exception-2.0",
        "modules",
        "permission to link this library with independent modules",
    ),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: [^ ]+){0,3}? itself",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("wtfpl", "want", "do what the [^ ]+ you want to public license"),
    (
        "ogl-uk-3.0",
        "sector",
        "public sector information licensed under the open government licence",
    ),
    (
        "elastic-2.0",
        "hosted",
        "may not provide the software to third parties as a hosted or managed",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
]

_VERSIONED_NAMES = [
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION}2 1"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION}3(?: 0)?"),
    ("agpl-1.0", "affero", f"affero general public {_LICENSE} {_VERSION}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"affero general public {_LICENSE} (?:agpl )?{_VERSION}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl ?{_VERSION}3(?: 0)?"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", f"(?:{_UNDER}|{_LICENSE} )apache {_VERSION}2(?: 0)?"),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("0bsd", "bsd", "(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("bsd-2-clause", "bsd", "(?:two|2) clause bsd|bsd (?:two|2) clause"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", "(?:three|3) clause bsd|bsd (?:three|3) clause"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:four|4) clause bsd|bsd (?:four|4) clause|original bsd {_LICENSE}",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("cc0-1.0", "cc0", f"cc0 (?:1 0|{_LICENSE}|public domain)|{_UNDER}cc0"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    (
        "cddl-1.1",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION}1 1",
    ),
    (
        "cddl-1.0",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION}1 0",
    ),
    (
        "cdla-permissive-2.0",
        "permissive",
        f"community data {_LICENSE} agreement permissive {_VERSION}2",
    ),
    ("cdla-sharing-1.0", "sharing", f"community data {_LICENSE} agreement sharing"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE} {_VERSION}2(?: 0)?"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} (?:epl )?{_VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} (?:epl )?{_VERSION}2(?: 0)?"),
    (
        "etalab-2.0",
        "ouverte",
        f"licence ouverte (?:open licence )?(?:etalab )?{_VERSION}2(?: 0)?",
    ),
    (
        "eupl-1.1",
        "eupl european",
        f"(?:eupl|european union public {_LICENSE}) {_VERSION}1 1",
    ),
    (
        "eupl-1.2",
        "eupl european",
        f"(?:eupl|european union public {_LICENSE}) {_VERSION}1 2",
    ),
    ("gfdl-1.1", "documentation", f"free documentation {_LICENSE} {_VERSION}1 1"),
    ("gfdl-1.2", "documentation", f"free documentation {_LICENSE} {_VERSION}1 2"),
    ("gfdl-1.3", "documentation", f"free documentation {_LICENSE} {_VERSION}1 3"),
    (
        "lgpl-2.0",
        "library",
        f"library general public {_LICENSE} (?:lgpl )?{_VERSION}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general public {_LICENSE} (?:lgpl )?{_VERSION}2(?: 1)?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser general public {_LICENSE} (?:lgpl )?{_VERSION}3(?: 0)?",
    ),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl ?{_VERSION}2 1"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl ?{_VERSION}3(?: 0)?"),
    ("gpl-1.0", "general", f"general public {_LICENSE} (?:gpl )?{_VERSION}1(?: 0)?"),
    ("gpl-2.0", "general", f"general public {_LICENSE} (?:gpl )?{_VERSION}2(?: 0)?"),
    ("gpl-3.0", "general", f"general public {_LICENSE} (?:gpl )?{_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl ?{_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl ?{_VERSION}3(?: 0)?"),
    ("hippocratic-2.1", "hippocratic", f"hippocratic {_LICENSE} {_VERSION}2 1"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("lal-1.3", "art", f"(?:licence art libre|free art {_LICENSE}) {_VERSION}1 3"),
    (
        "lppl-1.3c",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION}1 3c?",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 0"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2 0"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION}2",
    ),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION}1 1"),
    ("ogl-canada-2.0", "government", "open government licence (?:– )?canada"),
    ("ogl-uk-3.0", "government", f"open government licence {_VERSION}3(?: 0)?"),
    ("oldap-2.8", "openldap", f"openldap public {_LICENSE}"),
    ("osl-2.1", "software", f"open software {_LICENSE} {_VERSION}2 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} (?:osl )?{_VERSION}3(?: 0)?"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform noncommercial"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("qpl-1.0", "q", f"q public {_LICENSE}"),
    ("rpl-1.5", "reciprocal", f"reciprocal public {_LICENSE} (?:rpl )?{_VERSION}1 5"),
    ("spl-1.0", "sun", f"sun public {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION}2 1"),
]

# Creative Commons licenses: short names mapped to their spelled-out conditions, and versions.
_CC_VARIANTS = {
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-sa": "attribution share ?alike",
    "by": "attribution",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _cc_name_pattern(variant: str) -> str:
    abbreviated = f"(?:cc|creative commons|creativecommons org licenses) {variant.replace('-', ' ')}"
    return f"(?:{abbreviated}|creative commons {_CC_VARIANTS[variant]})"


_VERSIONED_CC_NAMES = [
    (
        f"cc-{variant}-{version}",
        "cc commons creativecommons",
        f"{_cc_name_pattern(variant)} (?:{_LICENSE} )?{_VERSION}{version.replace('.', ' ')}",
    )
    for variant in _CC_VARIANTS
    for version in _CC_VERSIONS
]

_NAMES = [
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "lesser library", f"(?:lesser|library) (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "lgpl", f"(?:gnu |{_UNDER})lgpl|lgpl {_LICENSE}d?"),
    ("gpl", "general", f"general public {_LICENSE}"),
    ("gpl", "gpl", f"(?:gnu |{_UNDER})gpl|gpl {_LICENSE}d?"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    (
        "gfdl",
        "gnu",
        "gnu lizenz für freie dokumentation|licence de documentation libre gnu",
    ),
    (
        "apache",
        "apache",
        f"apache (?:software )?(?:{_LICENSE}|lizenz)|licenc(?:e|ia) apache",
    ),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat)(?: style| x11)? {_LICENSE}d?",
    ),
    ("mit", "under", f"{_UNDER}mit"),
    ("mit", "license licence licencia", f"(?:{_LICENSE}|licencia) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("artistic", "artistic", f"(?:perl |{_UNDER})artistic {_LICENSE}"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}d?|{_UNDER}bsd"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "eupl european", f"european union public {_LICENSE}|{_UNDER}eupl"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group (?:s )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_UNDER}isc"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("openrail", "rail openrail", f"open ?rail(?: m)? {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?|document )(?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    *(
        (f"cc-{variant}", "cc commons creativecommons", _cc_name_pattern(variant))
        for variant in _CC_VARIANTS
    ),
]

_STATEMENTS = [
    (
        "cc",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domaine", "(?:est|placé|placée) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "no-mining",
        "mining",
        "(?:including|reserved) (?:those |rights )?for text and data mining",
    ),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "réservés", "tous droits réservés"),
    ("proprietary", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("proprietary", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,8}? prohibited",
    ),
]

RULES = [
    Rule(*signature, confidence)
    for signatures, confidence in (
        (_SPDX_TAGS, 1.0),
        (_LICENSE_URLS, 0.95),
        (_LICENSE_TEXTS, 0.95),
        (_VERSIONED_NAMES, 0.9),
        (_VERSIONED_CC_NAMES, 0.9),
        (_NAMES, 0.75),
        (_STATEMENTS, 0.5),
    )
    for signature in signatures
]

# Names of the most common license families, reported even when they overlap other matches.
FAMILY_PHRASES = [
    Rule("mit", "license", "mit license", 0.5),
    Rule("apache", "license", "apache license", 0.5),
    Rule("gpl", "license", "general public license", 0.5),
]
