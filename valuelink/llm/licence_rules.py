"""Reference data for licence detection: licence name patterns, sentence patterns and sentence sequence rules.

Patterns match normalised text: lowercased, with ``licence`` replaced by ``license``, ``version`` by ``v`` and URLs by
``url``. Punctuation is collapsed to a single space, except for plus signs and dots inside numbers.
"""

from typing import NamedTuple

# Keyword prefilter. Every known sentence contains one of these, so all other sentences can be skipped.
LEGAL_WORDS = (
    "licen[cs]|copyright|rights|permission|warrant|liable|liability|redistribut|domain|endorse|advertising"
    "|misrepresented|distribut|released|under|attribution|cc0|commons|means|governed|subject"
)

# Ordered from least to most restrictive. An unknown licence may prohibit uses that all earlier categories allow.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Maps SPDX identifier prefixes to categories. The first matching pattern takes precedence.
CATEGORY_PATTERNS = (
    ("CC0|Unlicense|Public-Domain|0BSD|WTFPL", "public-domain"),
    ("CC-BY-N[CD]|BUSL|SSPL", "restricted"),
    ("CC-BY-SA|A?GPL|GFDL|EUPL|ODbL", "copyleft"),
    ("LGPL|MPL|EPL|CDDL", "weak-copyleft"),
    ("MIT|BSD|Apache|ISC|Zlib|BSL|Artistic|PSF|CC-BY", "permissive"),
    ("All-Rights-Reserved", "proprietary"),
)

# Free-text names for each licence family; a version may follow. Creative Commons names are built from their terms.
LICENCE_NAME_PATTERNS = {
    "AGPL": "(?:gnu )?(?:affero (?:general public license|gpl)|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) (?:general public license|gpl)|lgpl)",
    "GPL": "(?:gnu )?(?:general public license|gpl)|gnu public license",
    "GFDL": "(?:gnu )?(?:free documentation license|g?fdl)",
    "Apache": "apache(?: software)?",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    "EUPL": "european union public license|eupl",
    "CDDL": "common development and distribution license|cddl",
    "BSL": "boost software license",
    "Artistic": "artistic license",
    "ODbL": "open database license|odbl",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|two clause|simplified) bsd",
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd",
    "BSD": "bsd(?: style)?",
    "MIT": "mit(?: style)?|expat",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "WTFPL": "wtfpl",
    "CC0": "(?:creative commons )?cc0|creative commons zero",
    "CC-BY": "(?:cc|creative commons) (?:by|attribution)"
    "(?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:s|atives?(?: works)?)|share ?alike)\\b)*",
}
CREATIVE_COMMONS_TERMS = {
    "NC": r"\bnc\b|commercial",
    "ND": r"\bnd\b|deriv",
    "SA": r"\bsa\b|alike",
}

_COPYRIGHT_HOLDER = r"(?:\S+ ){1,12}?"
_NON_NEGATING_WORD = (
    r"(?!(?:no|not|nothing|none|neither|never|cannot|\S+n t|if|whether) )\S+"
)
# Without "is" or "are" (e.g. in a photo credit), the subject must be on the same line as its verb.
_SUBJECT = (
    r"(?:(?:except|unless) (?:where |as )?otherwise (?:noted|stated) )?"
    rf"(?:(?:{_NON_NEGATING_WORD}\x20)*?|(?:{_NON_NEGATING_WORD} ){{1,12}}?(?:is|are) (?:free software )?(?:and is )?)"
)

# Sentence patterns keyed by identifier. The ``names`` group captures the licence names in a sentence.
SENTENCE_PATTERNS = {
    "spdx_tag": r"spdx license identifier .+",
    "all_rights_reserved": r"(?:(?:copyright|\d{4}) (?:\S+ ){0,16}?)?all rights reserved",
    "gnu_grant": _COPYRIGHT_HOLDER
    + "is free software you can redistribute it and or modify it under the terms of "
    "(?P<names>.+)",
    "gnu_document_grant": "permission is granted to copy distribute and or modify this document under the terms of "
    "(?P<names>.+)",
    "gnu_no_warranty": _COPYRIGHT_HOLDER
    + "is distributed in the hope that it will be useful but without any warranty.*",
    "gnu_details": "see the gnu (?:\\S+ )?general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu (?:\\S+ )?general public license.*",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document.*",
    "apache_compliance": "you may not use this \\S+ except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at(?: url)?",
    "apache_as_is": "unless required by applicable law or agreed to in writing software distributed under the license "
    "is distributed on an as is basis.*",
    "apache_details": "see the license for the specific language governing permissions and limitations under the "
    "license",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "mozilla_grant": "(?:this source code form is|the contents of this file are) subject to (?:the terms of )?"
    "(?P<names>.+)",
    "mozilla_as_is": "software distributed under the license is distributed on an as is basis.*",
    "mozilla_details": "see the license for the specific language governing rights and limitations under the license",
    "mozilla_definition": r"(?:\S+ )?(?:contributor means each individual or legal entity that creates"
    "|commercial use means distribution or otherwise making the covered code available).*",
    "eclipse_grant": "this program and the accompanying materials are made available under the terms of (?P<names>.+)",
    "eclipse_agreement": "the accompanying program is provided under the terms of this eclipse public license.*",
    "commons_no_law_firm": "creative commons corporation (?:creative commons )?is not a law firm.*",
    "commons_acceptance": "by exercising the licensed rights defined below you accept and agree to be bound by the "
    "terms and conditions of this (?P<names>.+)",
    "mozilla_copy": "if a copy of the mpl was not distributed with this file you can obtain one at(?: url)?",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction.*",
    "mit_notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be "
    "included in all copies or substantial portions of the software",
    "mit_as_is": "the software is provided as is without warranty of any kind.*",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without "
    "fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "zero_clause_grant": "permission to use copy modify and or distribute this software for any purpose with or "
    "without fee is hereby granted",
    "isc_as_is": "the software is provided as is and "
    + _COPYRIGHT_HOLDER
    + "disclaims? all warranties.*",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice this list of conditions "
    "and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display the "
    "following acknowledge?ment",
    "bsd_endorsement": r"(?:neither )?the names? of (?:\S+ ){1,24}?be used to endorse or promote products derived "
    "from this software without specific prior written permission",
    "bsd_as_is": "this software is provided by "
    + _COPYRIGHT_HOLDER
    + "as is and any express(?:ed)? or implied warranties.*",
    "no_liability": "in no event (?:shall|will) "
    + _COPYRIGHT_HOLDER
    + "be (?:held )?liable for any.*",
    "zlib_as_is": "this software is provided as is without any express or implied warranty",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial "
    "applications and to alter it and redistribute it freely subject to the following restrictions",
    "zlib_origin": "the origin of this software must not be misrepresented.*",
    "zlib_altered": "altered source versions must be plainly marked as such and must not be misrepresented.*",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute this software.*",
    "public_domain": r"(?:this (?:\S+ ){1,2}?(?:is|has been) (?:hereby )?(?:(?:released|placed|dedicated) )?"
    "|(?:released|placed|dedicated) )(?:in|into|to) the public domain",
    "governed_by": "use of this source code is governed by (?P<names>.+)",
    "licence_field": "license (?P<names>.+)",
    "grant": _SUBJECT
    + "(?P<dual>dual )?(?:licensed|released|distributed|published|provided|(?:made )?available)"
    "(?: to you)? under (?:the terms (?:and conditions )?of )?(?P<names>.+)",
    "title": r"(?P<names>(?:(?:gnu|apache|mozilla|eclipse) (?:\S+ ){0,3}?license v|cc0) \d.*)",
}


class Rule(NamedTuple):
    """An ordered sequence of sentence identifiers, where ``?`` marks an optional sentence.

    If ``licence`` is None, the licences named in the matched sentences apply.
    """

    name: str
    sentences: str
    licence: str | None = None


# Rules run in order and consume the sentences they match, so a longer licence must precede any licence it contains.
RULES = (
    Rule(
        "bsd_4_text",
        "all_rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement bsd_as_is? no_liability?",
        "BSD-4-Clause",
    ),
    Rule(
        "bsd_3_text",
        "all_rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement bsd_as_is? no_liability?",
        "BSD-3-Clause",
    ),
    Rule(
        "bsd_2_text",
        "all_rights_reserved? bsd_grant bsd_source bsd_binary bsd_as_is no_liability?",
        "BSD-2-Clause",
    ),
    Rule(
        "mit_text",
        "all_rights_reserved? mit_grant mit_notice mit_as_is? no_liability?",
        "MIT",
    ),
    Rule(
        "mit_0_text", "all_rights_reserved? mit_grant mit_as_is no_liability?", "MIT-0"
    ),
    Rule("isc_text", "all_rights_reserved? isc_grant isc_as_is? no_liability?", "ISC"),
    Rule(
        "zero_clause_text",
        "all_rights_reserved? zero_clause_grant isc_as_is no_liability?",
        "0BSD",
    ),
    Rule(
        "zlib_text",
        "zlib_as_is? no_liability? zlib_grant zlib_origin zlib_altered zlib_notice",
        "Zlib",
    ),
    Rule("unlicense_text", "unlicense_release unlicense_grant?", "Unlicense"),
    Rule("gnu_text", "title gnu_verbatim"),
    Rule("apache_text", "title apache_terms"),
    Rule("mozilla_text", "title mozilla_definition"),
    Rule("eclipse_text", "title eclipse_agreement"),
    Rule("commons_zero_text", "title commons_no_law_firm"),
    Rule("commons_text", "commons_acceptance"),
    Rule(
        "gnu_header",
        "all_rights_reserved? gnu_grant gnu_no_warranty? gnu_details? gnu_copy?",
    ),
    Rule("gnu_document_header", "gnu_document_grant"),
    Rule(
        "apache_header",
        "all_rights_reserved? grant apache_compliance? apache_copy apache_as_is? apache_details?",
    ),
    Rule(
        "mozilla_1_header",
        "mozilla_grant apache_compliance apache_copy? mozilla_as_is? mozilla_details? all_rights_reserved?",
    ),
    Rule("eclipse_header", "all_rights_reserved? eclipse_grant"),
    Rule("mozilla_header", "all_rights_reserved? mozilla_grant mozilla_copy?"),
    Rule("governed_by", "all_rights_reserved? governed_by"),
    Rule("spdx_tag", "all_rights_reserved? spdx_tag"),
    Rule("notice", "all_rights_reserved? grant"),
    Rule("licence_field", "all_rights_reserved? licence_field"),
    Rule("public_domain", "public_domain", "Public-Domain"),
    Rule("all_rights_reserved", "all_rights_reserved", "All-Rights-Reserved"),
)
