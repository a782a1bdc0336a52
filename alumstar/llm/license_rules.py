"""Signature rules for licence statements, as data.

Rules are regular expressions over a text's words: lower case, punctuation gone, one space
between words. Each licence has a name pattern; the forms below turn it into one rule for each
way a text refers to a licence.
"""

from __future__ import annotations

from typing import NamedTuple

#: Label, keyword that every spelling of the name holds, and the name as a pattern.
LICENSES = [
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("apache-2.0", "apache", r"apache 2 0"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?1 0"),
    ("mit", "licen", r"(?:mit|expat)(?: x11)? licen[sc]e"),
    ("mit", "licen", r"mit licen[sc]ed"),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"(?:(?:berkeley )?bsd(?: style)?) licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost-1.0", "boost", r"boost software licen[sc]e(?: (?:version )?1 0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: (?:version |v)?3(?: 0)?)?(?: or later)?"),
    ("lgpl-2.1", "general", r"(?:gnu )?(?:lesser|library) general public licen[sc]e (?:version |v)?2(?: [01])?"),
    ("lgpl-3.0", "general", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[sc]e (?:version |v)?2(?: 0)?(?: or later)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[sc]e (?:version |v)?3(?: 0)?(?: or later)?"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1(?: or later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: or later)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: or later)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e(?: (?:version |v)?1 [123])?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 0"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: (?:version |v)?2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: (?:version |v)?2 0)?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?: (?:version |v)?1 [012])?"),
    ("cddl", "distribution", r"common development and distribution licen[sc]e(?: (?:version )?1 [01])?"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?: (?:version )?1 0)?"),
    ("ibmpl", "ibm", r"ibm public licen[sc]e(?: (?:version )?1 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e (?:version )?1 0"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: (?:version )?2 0)?"),
    ("unlicense", "unlicen", r"(?:the )?unlicen[sc]e"),
    ("wtfpl", "want", r"do what the f\S* you want to public licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e(?: (?:version )?2)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: (?:version )?3 01?)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e(?: (?:version )?1 [01])?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("bsl-1.1", "business", r"business source licen[sc]e(?: (?:version )?1 [01])?"),
    ("sspl-1.0", "server", r"server side public licen[sc]e(?: (?:version )?1)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: (?:version )?2 0)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e(?: (?:version |v)?1 0)?"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e(?: (?:version |v)?1 0)?"),
    ("ogl-uk-3.0", "government", r"open government licen[sc]e(?: (?:version |v)?[123] 0)?"),
    ("etalab-2.0", "ouverte", r"licence ouverte(?: (?:version )?2 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1234] [05])?"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by", "cc", r"cc by [123] [05]"),
    ("cc-by-nc-nd", "deriv", r"creative commons attribution non ?commercial no ?deriv\S*(?: [1234] [05])?"),
    ("cc-by-nc-sa", "alike", r"creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc", "commercial", r"creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nd", "deriv", r"creative commons attribution no ?deriv\S*(?: [1234] [05])?"),
    ("cc-by-sa", "alike", r"creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1234] [05])?"),
    ("public-domain", "public", r"(?:released into|dedicated to|in) the public domain"),
]
#: Identifiers that texts write out in words of their own, as in "SPDX-License-Identifier: MIT".
IDENTIFIER_WORDS = {"public-domain": None}
#: Paths of licence pages, and opening words of licence texts.
PAGES = [
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("gpl", "gnu", r"gnu org licen[sc]es(?: old licen[sc]es)? gpl(?: [23] 0)?"),
    ("lgpl", "gnu", r"gnu org licen[sc]es(?: old licen[sc]es)? lgpl(?: [23] [01])?"),
    ("agpl-3.0", "gnu", r"gnu org licen[sc]es agpl(?: 3 0)?"),
    ("mit", "opensource", r"opensource org licen[sc]es? mit"),
    ("bsd-3-clause", "opensource", r"opensource org licen[sc]es? bsd 3 clause"),
    ("mpl-2.0", "mozilla", r"mozilla org (?:en us )?mpl 2 0"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd [1234] [05]"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa [1234] [05]"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc [1234] [05]"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa [1234] [05]"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd [1234] [05]"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by [123] [05]"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
]
#: Plain phrases whose every place counts, whatever surrounds it.
PHRASES = [("cc-by", "cc", "cc by"), ("gpl", "general", "general public license"), ("reserved", "reserved", "all rights reserved")]

_GRANT = (r"(?:(?:re)?(?:licen[sc]ed|released|distributed|published|shared)|available|provided|covered)"
          r" (?:under|by|through)(?: the)?(?: terms of)?(?: the)?(?: an?)? ")
_FILE = r"see (?:the )?(?:accompanying )?(?:file )?(?:licen[sc]e|copying)(?: txt)? for(?: the)? "
#: Cues of which every rule's match holds one; texts without any are never searched.
CUES = ("licen", "reserved", "cc0", "cc by", "public domain", "creative commons", "creativecommons", "mozilla", "bsd", "mit no attribution",
        "gpl", "apache", "hereby granted", "redistribution and use")


class Rule(NamedTuple):
    """``priority`` 0 is strongest. ``confidence`` is the score of a text whose best rule this is."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    phrase: bool = False


def signature_rules() -> list[Rule]:
    """All rules, strongest first."""
    rules = []
    for label, keyword, name in LICENSES:
        rules.append(Rule(label, keyword, _GRANT + name, 0, 1.0))
        rules.append(Rule(label, keyword, _FILE + name, 1, 0.95))
        if IDENTIFIER_WORDS.get(label, label):
            words = label.replace("-", " ").replace(".", " ")
            rules.append(Rule(label, "spdx", rf"spdx licen[sc]e identifier {words}(?: only| or later)?", 0, 1.0))
        rules.append(Rule(label, keyword, name, 3, 0.8))
    rules += [Rule(label, keyword, page, 2, 0.9) for label, keyword, page in PAGES]
    rules += [Rule(label, keyword, phrase, 4, 0.5, True) for label, keyword, phrase in PHRASES]
    return sorted(rules, key=lambda rule: rule.priority)
