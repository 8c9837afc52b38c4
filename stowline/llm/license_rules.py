"""Regex rules for license detection.

Patterns are matched against normalised text: lower-cased words joined by single spaces, so
"GPL-2.0" becomes "gpl 2 0". A pattern must start and end on a word boundary, and every match must
contain the rule's keyword. To suppress the generic rule for a license family, a variant's rule
must cover at least the same span and have at least the same priority.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule precedence, from the weakest evidence to the strongest."""

    HINT = 1  # an abbreviation or license family name
    NAME = 2  # the name of a specific license
    NOTICE = 3  # a license notice, URL or version
    TEXT = 4  # an excerpt of the license text
    TAG = 5  # a machine-readable identifier
    DENIAL = 6  # a known false positive or a negated license mention


class Rule(NamedTuple):
    """A detection rule. Unlabelled rules report no license and only suppress other matches."""

    label: str | None
    priority: Priority
    keyword: str
    pattern: str


HINT, NAME, NOTICE, TEXT, TAG, DENIAL = Priority

LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
SPDX = "spdx license identifier"
GPL = f"general public {LICENSE}"
FSF = f"as published by the free software foundation (?:either )?{VERSION_PREFIX}"
CC = "creative commons attribution"
CC_URL = "creativecommons org licenses"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"

# Literal phrases that are counted at every occurrence, regardless of surrounding matches.
BASE_RULES = (
    Rule("mit", NOTICE, "mit", "under the mit license"),
    Rule("apache-2", NOTICE, "apache", "apache license version 2"),
    Rule("cc-by-nc", NAME, "cc", "cc by nc"),
)

NEGATION_RULES = (
    Rule(
        None,
        DENIAL,
        "under",
        "not (?:licen[cs]ed|released|available) under (?:the |an? )?[^ ]+",
    ),
    Rule(
        None,
        DENIAL,
        "longer",
        "no longer (?:licen[cs]ed |available )?under (?:the |an? )?[^ ]+",
    ),
    Rule(
        None,
        DENIAL,
        "incompatible",
        "incompatible with (?:the )?(?:gnu|a?gpl(?:v[23])?|apache)",
    ),
    Rule(
        None,
        DENIAL,
        "compatible",
        "compatible with (?:the )?(?:gnu|a?gpl(?:v[23])?|apache)",
    ),
    Rule(None, DENIAL, "compatible", "gpl compatible"),
    Rule(None, DENIAL, "domain", "not (?:yet )?in the public domain"),
    Rule(None, DENIAL, "mit", f"mit (?:technology )?{LICENSE} (?:office|plates?)"),
    Rule(
        None,
        DENIAL,
        "artistic",
        f"(?:takes?|took|taken|taking|some|of) artistic {LICENSE}",
    ),
    Rule(None, DENIAL, "cc", "cc by (?:e ?mail|mail|fax|mistake|default)"),
)

PERMISSIVE_RULES = (
    Rule("mit", TAG, "spdx", f"{SPDX} mit"),
    Rule(
        "mit",
        TEXT,
        "hereby",
        "permission is hereby granted free of charge to any person obtaining "
        "a copy of this software",
    ),
    Rule(
        "mit",
        TEXT,
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    Rule("mit", NOTICE, "opensource", "opensource org licenses? mit"),
    Rule(
        "mit",
        NOTICE,
        "mit",
        f"(?:licen[cs]ed|released|distributed) under (?:the terms of )?(?:the "
        f"|an )?mit(?: {LICENSE})?",
    ),
    Rule("mit", NAME, "mit", f"mit (?:style )?{LICENSE}d?"),
    Rule("mit", NAME, "expat", f"expat {LICENSE}"),
    Rule("mit-0", TAG, "spdx", f"{SPDX} mit 0"),
    Rule("mit-0", TEXT, "attribution", "mit no attribution"),
    Rule("x11", NAME, "x11", f"(?:mit )?x11 {LICENSE}"),
    Rule(
        "x11",
        TEXT,
        "consortium",
        "name of the x consortium shall not be used in advertising",
    ),
    Rule("apache", HINT, "apache", f"apache (?:software |style )?{LICENSE}d?"),
    Rule(
        "apache-1.1",
        NOTICE,
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1",
    ),
    Rule(
        "apache-1.1",
        TEXT,
        "apache",
        "products derived from this software may not be called apache",
    ),
    Rule("apache-2", TAG, "spdx", f"{SPDX} apache 2 0"),
    Rule(
        "apache-2",
        NOTICE,
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    Rule("apache-2", NOTICE, "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    Rule("apache-2", NOTICE, "apache", "apache org licenses license 2 0"),
    Rule(
        "apache-2",
        TEXT,
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    Rule("bsd", HINT, "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    Rule(
        "bsd",
        TEXT,
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    Rule("bsd-2-clause", TAG, "spdx", f"{SPDX} bsd 2 clause"),
    Rule("bsd-2-clause", NAME, "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    Rule("bsd-2-clause", NAME, "simplified", f"simplified bsd {LICENSE}"),
    Rule("bsd-2-clause", NAME, "freebsd", f"freebsd {LICENSE}"),
    Rule("bsd-3-clause", TAG, "spdx", f"{SPDX} bsd 3 clause"),
    Rule("bsd-3-clause", NAME, "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    Rule("bsd-3-clause", NAME, "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    Rule(
        "bsd-3-clause",
        TEXT,
        "endorse",
        "neither the name of (?:[^ ]+ ){1,10}nor the names of its "
        "contributors may be used to endorse",
    ),
    Rule(
        "bsd-4-clause",
        NAME,
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    Rule(
        "bsd-4-clause",
        TEXT,
        "advertising",
        "all advertising materials mentioning features or use of this software must display",
    ),
    Rule("0bsd", NAME, "0bsd", "0bsd"),
    Rule("0bsd", NAME, "bsd", "bsd zero clause|zero clause bsd"),
    Rule("isc", TAG, "spdx", f"{SPDX} isc"),
    Rule("isc", NAME, "isc", f"isc {LICENSE}d?"),
    Rule(
        "isc",
        TEXT,
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    Rule("zlib", TAG, "spdx", f"{SPDX} zlib"),
    Rule("zlib", NAME, "zlib", f"zlib (?:libpng )?{LICENSE}"),
    Rule(
        "zlib",
        TEXT,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    Rule("libpng", NAME, "libpng", f"libpng {LICENSE}"),
    Rule("boost-1", TAG, "spdx", f"{SPDX} bsl 1 0"),
    Rule("boost-1", NAME, "boost", f"boost software {LICENSE}"),
    Rule("boost-1", NOTICE, "boost", "boost org license 1 0 txt"),
    Rule("python-2", NAME, "python", f"python software foundation {LICENSE}"),
    Rule("python-2", NAME, "psf", f"psf {LICENSE}"),
    Rule("postgresql", NAME, "postgresql", f"postgresql {LICENSE}"),
    Rule(
        "php-3",
        NAME,
        "php",
        f"php {LICENSE} {VERSION_PREFIX}3|version 3 01? of the php {LICENSE}",
    ),
    Rule("ruby", NAME, "ruby", f"ruby (?:s )?{LICENSE}|same terms as ruby"),
    Rule("openssl", NAME, "openssl", f"openssl {LICENSE}"),
    Rule(
        "openssl",
        TEXT,
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    Rule("openldap", NAME, "openldap", f"openldap public {LICENSE}"),
    Rule("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    Rule("curl", NAME, "curl", f"curl {LICENSE}"),
    Rule("unicode", NAME, "unicode", f"unicode (?:inc )?{LICENSE}"),
    Rule(
        "w3c",
        NAME,
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    Rule("afl", NAME, "academic", f"academic free {LICENSE}"),
    Rule("ecl-2", NAME, "educational", f"educational community {LICENSE}"),
    Rule("upl-1", NAME, "permissive", f"universal permissive {LICENSE}"),
    Rule("blueoak-1", NAME, "oak", f"blue oak model {LICENSE}"),
    Rule("mulan-psl", NAME, "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    Rule("zpl", NAME, "zope", f"zope public {LICENSE}"),
    Rule("ftl", NAME, "freetype", f"freetype (?:project )?{LICENSE}"),
    Rule(
        "ijg", TEXT, "jpeg", "based in part on the work of the independent jpeg group"
    ),
    Rule("hpnd", NAME, "historical", "historical permission notice and disclaimer"),
    Rule(
        "fsfap",
        TEXT,
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    Rule("ms-pl", NAME, "microsoft", f"microsoft public {LICENSE}"),
    Rule("artistic", HINT, "artistic", f"the artistic {LICENSE}"),
    Rule("artistic", NOTICE, "perl", "under the same terms as perl itself"),
    Rule(
        "artistic-2", NOTICE, "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}2 0"
    ),
)

COPYLEFT_RULES = (
    Rule("gpl", HINT, "gpl", "(?:gnu )?gpl"),
    Rule("gpl", NAME, "general", f"(?:gnu )?{GPL}"),
    Rule("gpl", NAME, "gnu", "licence publique g[ée]n[ée]rale gnu"),
    Rule("gpl", NAME, "gnu", "licencia p[úu]blica general (?:de )?gnu"),
    Rule("gpl-1", NOTICE, "general", f"(?:gnu )?{GPL} (?:{FSF}|{VERSION_PREFIX})1"),
    Rule("gpl-2", TAG, "spdx", f"{SPDX} gpl 2 0"),
    Rule(
        "gpl-2",
        NOTICE,
        "general",
        f"(?:gnu )?{GPL} (?:gpl )?(?:{FSF}|{VERSION_PREFIX})2",
    ),
    Rule("gpl-2", NOTICE, "general", f"version 2 of the gnu {GPL}"),
    Rule("gpl-2", NAME, "gpl", f"gpl {VERSION_PREFIX}2"),
    Rule("gpl-2", NAME, "gplv2", "gplv2"),
    Rule("gpl-2", NAME, "gpl2", "gpl2"),
    Rule("gpl-3", TAG, "spdx", f"{SPDX} gpl 3 0"),
    Rule(
        "gpl-3",
        NOTICE,
        "general",
        f"(?:gnu )?{GPL} (?:gpl )?(?:{FSF}|{VERSION_PREFIX})3",
    ),
    Rule("gpl-3", NOTICE, "general", f"version 3 of the gnu {GPL}"),
    Rule(
        "gpl-3", TEXT, "copyleft", f"gnu {GPL} is a free copyleft license for software"
    ),
    Rule("gpl-3", NAME, "gpl", f"gpl {VERSION_PREFIX}3"),
    Rule("gpl-3", NAME, "gplv3", "gplv3"),
    Rule("gpl-3", NAME, "gpl3", "gpl3"),
    Rule("lgpl", HINT, "lgpl", "(?:gnu )?lgpl"),
    Rule("lgpl", NAME, "general", f"(?:gnu )?(?:lesser|library) {GPL}"),
    Rule(
        "lgpl-2",
        NOTICE,
        "general",
        f"(?:gnu )?(?:lesser|library) {GPL} (?:{FSF}|{VERSION_PREFIX})2",
    ),
    Rule("lgpl-2", NAME, "lgpl", f"lgpl {VERSION_PREFIX}2"),
    Rule("lgpl-2", NAME, "lgplv2", "lgplv2"),
    Rule("lgpl-2.1", TAG, "spdx", f"{SPDX} lgpl 2 1"),
    Rule(
        "lgpl-2.1",
        NOTICE,
        "lesser",
        f"(?:gnu )?lesser {GPL} (?:{FSF}|{VERSION_PREFIX})2 1",
    ),
    Rule("lgpl-2.1", NAME, "lgpl", f"lgpl {VERSION_PREFIX}2 1"),
    Rule("lgpl-2.1", NAME, "lgplv2", "lgplv2 1"),
    Rule("lgpl-3", TAG, "spdx", f"{SPDX} lgpl 3 0"),
    Rule(
        "lgpl-3", NOTICE, "lesser", f"(?:gnu )?lesser {GPL} (?:{FSF}|{VERSION_PREFIX})3"
    ),
    Rule("lgpl-3", NAME, "lgpl", f"lgpl {VERSION_PREFIX}3"),
    Rule("lgpl-3", NAME, "lgplv3", "lgplv3"),
    Rule("agpl", HINT, "agpl", "(?:gnu )?agpl"),
    Rule("agpl", NAME, "affero", f"(?:gnu )?affero (?:gpl|{GPL})"),
    Rule("agpl-3", TAG, "spdx", f"{SPDX} agpl 3 0"),
    Rule(
        "agpl-3",
        NOTICE,
        "affero",
        f"(?:gnu )?affero (?:gpl|{GPL}) (?:{FSF}|{VERSION_PREFIX})3",
    ),
    Rule("agpl-3", NAME, "agpl", f"agpl {VERSION_PREFIX}3"),
    Rule("agpl-3", NAME, "agplv3", "agplv3"),
    Rule("classpath-exception", NAME, "classpath", "classpath exception"),
    Rule("gcc-exception", NAME, "gcc", "gcc runtime library exception"),
    Rule("llvm-exception", NAME, "llvm", "with llvm exceptions?"),
    Rule("mpl", NAME, "mozilla", f"mozilla public {LICENSE}"),
    Rule("mpl-1.1", NOTICE, "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}1 1"),
    Rule("mpl-1.1", NAME, "mpl", f"mpl {VERSION_PREFIX}1 1"),
    Rule("mpl-2", TAG, "spdx", f"{SPDX} mpl 2 0"),
    Rule(
        "mpl-2", NOTICE, "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}2(?: 0)?"
    ),
    Rule(
        "mpl-2", TEXT, "mpl", "if a copy of the mpl was not distributed with this file"
    ),
    Rule("mpl-2", NAME, "mpl", f"mpl {VERSION_PREFIX}2(?: 0)?"),
    Rule("epl", NAME, "eclipse", f"eclipse public {LICENSE}"),
    Rule("epl-1", NOTICE, "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}1 0"),
    Rule("epl-1", NAME, "epl", f"epl (?:v10|{VERSION_PREFIX}1 0)"),
    Rule("epl-2", TAG, "spdx", f"{SPDX} epl 2 0"),
    Rule("epl-2", NOTICE, "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}2 0"),
    Rule("epl-2", NAME, "epl", f"epl (?:v20|{VERSION_PREFIX}2 0)"),
    Rule(
        "cddl", NAME, "distribution", f"common development and distribution {LICENSE}"
    ),
    Rule("cddl", HINT, "cddl", "cddl"),
    Rule("cpl", NAME, "common", f"common public {LICENSE}"),
    Rule("cpal", NAME, "attribution", f"common public attribution {LICENSE}"),
    Rule("ipl", NAME, "ibm", f"ibm public {LICENSE}"),
    Rule("eupl", NAME, "european", f"european union public {LICENSE}"),
    Rule("eupl", HINT, "eupl", "eupl"),
    Rule("eupl-1.2", NOTICE, "eupl", f"eupl {VERSION_PREFIX}1 2"),
    Rule("cecill", HINT, "cecill", "cecill"),
    Rule("cecill-b", NAME, "cecill", "cecill b"),
    Rule("cecill-c", NAME, "cecill", "cecill c"),
    Rule("osl", NAME, "software", f"open software {LICENSE} {VERSION_PREFIX}[123]"),
    Rule("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {LICENSE}"),
    Rule("rpl", NAME, "reciprocal", f"reciprocal public {LICENSE}"),
    Rule("apsl", NAME, "apple", f"apple public source {LICENSE}"),
    Rule("npl", NAME, "netscape", f"netscape public {LICENSE}"),
    Rule("qpl", NAME, "q", f"q public {LICENSE}"),
    Rule("lppl", NAME, "latex", f"latex project public {LICENSE}"),
    Rule("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    Rule("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    Rule("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    Rule("ofl", NAME, "font", f"(?:sil )?open font {LICENSE}"),
    Rule("ofl", NOTICE, "ofl", "scripts sil org ofl|ofl 1 1"),
)

CREATIVE_COMMONS_RULES = (
    Rule("cc", HINT, "commons", f"creative commons {LICENSE}[ds]?"),
    Rule(
        "cc", HINT, "commons", "(?:licence|licencia|licenza) (?:de )?creative commons"
    ),
    Rule("cc", HINT, "lizenz", "creative commons lizenz"),
    Rule("cc-by", NAME, "cc", "cc by"),
    Rule("cc-by", NAME, "attribution", CC),
    Rule("cc-by", NOTICE, "creativecommons", f"{CC_URL} by"),
    Rule("cc-by", NAME, "namensnennung", "creative commons namensnennung"),
    Rule("cc-by", NAME, "commons", "creative commons (?:atribuci[óo]n|reconocimiento)"),
    Rule("cc-by-sa", NAME, "cc", "cc by sa"),
    Rule("cc-by-sa", NAME, "attribution", f"(?:creative commons )?attribution {SA}"),
    Rule("cc-by-sa", NOTICE, "creativecommons", f"{CC_URL} by sa"),
    Rule(
        "cc-by-sa",
        NOTICE,
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    Rule(
        "cc-by-sa",
        NOTICE,
        "partage",
        "attribution partage dans les m[êe]mes conditions",
    ),
    Rule(
        "cc-by-sa",
        NOTICE,
        "commons",
        "commons (?:atribuci[óo]n|reconocimiento) compartir ?igual",
    ),
    Rule("cc-by-nc", NAME, "attribution", f"(?:creative commons )?attribution {NC}"),
    Rule("cc-by-nc", NOTICE, "creativecommons", f"{CC_URL} by nc"),
    Rule("cc-by-nc", NOTICE, "namensnennung", "namensnennung nicht ?kommerziell"),
    Rule(
        "cc-by-nc",
        NOTICE,
        "commerciale",
        "attribution pas d[ ’]utilisation commerciale",
    ),
    Rule(
        "cc-by-nc",
        NOTICE,
        "commons",
        "commons (?:atribuci[óo]n|reconocimiento) no ?comercial",
    ),
    Rule("cc-by-nd", NAME, "cc", "cc by nd"),
    Rule("cc-by-nd", NAME, "attribution", f"(?:creative commons )?attribution {ND}"),
    Rule("cc-by-nd", NOTICE, "creativecommons", f"{CC_URL} by nd"),
    Rule(
        "cc-by-nd", NOTICE, "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"
    ),
    Rule("cc-by-nd", NOTICE, "attribution", "attribution pas de modification"),
    Rule("cc-by-nc-sa", NAME, "cc", "cc by nc sa"),
    Rule(
        "cc-by-nc-sa",
        NAME,
        "attribution",
        f"(?:creative commons )?attribution {NC} {SA}",
    ),
    Rule("cc-by-nc-sa", NOTICE, "creativecommons", f"{CC_URL} by nc sa"),
    Rule("cc-by-nc-nd", NAME, "cc", "cc by nc nd"),
    Rule(
        "cc-by-nc-nd",
        NAME,
        "attribution",
        f"(?:creative commons )?attribution {NC} {ND}",
    ),
    Rule("cc-by-nc-nd", NOTICE, "creativecommons", f"{CC_URL} by (?:nc nd|nd nc)"),
)

PUBLIC_DOMAIN_RULES = (
    Rule("cc0", TAG, "spdx", f"{SPDX} cc0 1 0"),
    Rule(
        "cc0", NAME, "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"
    ),
    Rule("cc0", NAME, "zero", "(?:creative commons|cc) zero"),
    Rule("cc0", NOTICE, "creativecommons", "creativecommons org publicdomain zero"),
    Rule(
        "public-domain", HINT, "domain", "in the public domain|public domain dedication"
    ),
    Rule(
        "public-domain",
        NOTICE,
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    Rule("public-domain", NAME, "domain", "public domain mark"),
    Rule(
        "public-domain",
        NOTICE,
        "creativecommons",
        "creativecommons org publicdomain mark",
    ),
    Rule("public-domain", NOTICE, "restrictions", "no known copyright restrictions"),
    Rule(
        "public-domain",
        TEXT,
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    Rule("public-domain", HINT, "gemeinfrei", "ist gemeinfrei"),
    Rule("public-domain", HINT, "domaine", "dans le domaine public"),
    Rule("public-domain", HINT, "dominio", "en el dominio p[úu]blico"),
    Rule(
        "us-government-work",
        NOTICE,
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government",
    ),
    Rule("unlicense", TAG, "spdx", f"{SPDX} unlicense"),
    Rule("unlicense", NAME, "unlicense", "the unlicense|unlicense org"),
    Rule(
        "unlicense",
        TEXT,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
    Rule("beerware", NAME, "beer", f"beer ware {LICENSE}"),
    Rule("beerware", TEXT, "beer", "you can buy me a beer in return"),
)

DATA_AND_DOCUMENT_RULES = (
    Rule("gfdl", NAME, "documentation", f"gnu free documentation {LICENSE}"),
    Rule("gfdl", HINT, "gfdl", "gfdl"),
    Rule(
        "gfdl",
        TEXT,
        "invariant",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    Rule("opl", NAME, "publication", f"open publication {LICENSE}"),
    Rule("free-art", NAME, "art", f"free art {LICENSE}|licence art libre"),
    Rule("open-game", NAME, "game", f"open game {LICENSE}"),
    Rule("gutenberg", NAME, "gutenberg", f"project gutenberg (?:tm )?{LICENSE}"),
    Rule("arxiv", NOTICE, "arxiv", "arxiv org licenses nonexclusive distrib"),
    Rule(
        "ietf-trust",
        TEXT,
        "ietf",
        "subject to bcp 78 and the ietf trust s legal provisions",
    ),
    Rule("odbl", NAME, "database", f"open database {LICENSE}"),
    Rule("odbl", HINT, "odbl", "odbl"),
    Rule("odc-by", NAME, "commons", f"open data commons attribution {LICENSE}"),
    Rule("odc-by", NAME, "odc", "odc by"),
    Rule("pddl", NAME, "dedication", f"public domain dedication and {LICENSE}"),
    Rule(
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    Rule(
        "cdla-sharing",
        NAME,
        "sharing",
        f"(?:cdla|community data {LICENSE} agreement) sharing",
    ),
    Rule("ogl", NAME, "government", f"open government {LICENSE}"),
    Rule("open-parliament", NAME, "parliament", f"open parliament {LICENSE}"),
    Rule("etalab", NAME, "ouverte", "licence ouverte"),
    Rule("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    Rule("nlod", NAME, "norwegian", f"norwegian {LICENSE} for open government data"),
)

RESTRICTED_RULES = (
    Rule("busl-1.1", NAME, "business", f"business source {LICENSE}"),
    Rule("busl-1.1", TAG, "spdx", f"{SPDX} busl 1 1"),
    Rule("sspl", NAME, "server", f"server side public {LICENSE}"),
    Rule("elastic-2", NAME, "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2"),
    Rule("fsl", NAME, "functional", f"functional source {LICENSE}"),
    Rule("commons-clause", NAME, "commons", "commons clause"),
    Rule("polyform-nc", NAME, "polyform", f"polyform {NC}"),
    Rule("polyform-shield", NAME, "polyform", "polyform shield"),
    Rule("hippocratic", NAME, "hippocratic", f"hippocratic {LICENSE}"),
    Rule("json", TEXT, "evil", "the software shall be used for good not evil"),
    Rule("openrail", NAME, "openrail", "openrail"),
    Rule("openrail", NAME, "responsible", f"responsible ai {LICENSE}"),
    Rule(
        "non-commercial",
        NOTICE,
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    Rule(
        "non-commercial",
        NOTICE,
        "commercial",
        "not for commercial use|commercial use is (?:strictly )?(?:prohibited|forbidden)",
    ),
    Rule(
        "research-only",
        NOTICE,
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    Rule(
        "no-redistribution",
        NOTICE,
        "redistributed",
        "may not be (?:[^ ]+ ){0,6}redistributed",
    ),
    Rule(
        "no-ai-training",
        NOTICE,
        "train",
        "(?:may|must|shall) not be used to train (?:any )?(?:ai|artificial|machine|language)",
    ),
    Rule(
        "no-ai-training",
        NOTICE,
        "mining",
        "including (?:those )?for text and data mining",
    ),
    Rule(
        "proprietary",
        NOTICE,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    Rule(
        "proprietary",
        TEXT,
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    Rule("proprietary", NAME, "agreement", f"end user {LICENSE} agreement"),
    Rule("all-rights-reserved", NAME, "reserved", "all rights (?:are )?reserved"),
    Rule(
        "all-rights-reserved",
        TEXT,
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    Rule("all-rights-reserved", NAME, "vorbehalten", "alle rechte vorbehalten"),
    Rule("all-rights-reserved", NAME, "droits", "tous droits r[ée]serv[ée]s"),
    Rule(
        "all-rights-reserved",
        NAME,
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    Rule(
        "all-rights-reserved", NAME, "riservati", "tutti i diritti (?:sono )?riservati"
    ),
    Rule("all-rights-reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
)

# If two rules match the same span with the same priority, the earlier rule takes precedence.
RULES = (
    *BASE_RULES,
    *NEGATION_RULES,
    *PERMISSIVE_RULES,
    *COPYLEFT_RULES,
    *CREATIVE_COMMONS_RULES,
    *PUBLIC_DOMAIN_RULES,
    *DATA_AND_DOCUMENT_RULES,
    *RESTRICTED_RULES,
)
