"""License scans: ordered signature rules over normalised words."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from obsflow.llm.frames import map_text
from obsflow.llm.words import ALNUM

# Phrases whose every occurrence counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label | keyword that must occur | pattern over lower-case words with single spaces.
# Earlier lines win over later ones that match the same or a part of the same words.
SIGNATURES = r"""
agpl-{v} | affero | (?:gnu )?affero general public licen[sc]e as published by the free software foundation (?:either )?version {v}(?: of the licen[sc]e)?(?: or at your option any later version)? | 3
lgpl-{v} | lesser | (?:gnu )?lesser general public licen[sc]e as published by the free software foundation (?:either )?version {v}(?: of the licen[sc]e)?(?: or at your option any later version)? | 3,2 1
lgpl-{v} | library | (?:gnu )?library general public licen[sc]e as published by the free software foundation (?:either )?version {v}(?: of the licen[sc]e)?(?: or at your option any later version)? | 2
gpl-{v} | general | (?:gnu )?general public licen[sc]e as published by the free software foundation (?:either )?version {v}(?: of the licen[sc]e)?(?: or at your option any later version)? | 3,2,1
gpl-{v} | general | version {v} of the (?:gnu )?general public licen[sc]e | 3,2,1
agpl-{v} | affero | (?:gnu )?affero general public licen[sc]e (?:version |v ?)?{v}(?: 0)?( or (?:any )?later)? | 3,1
lgpl-{v} | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v ?)?{v}( or (?:any )?later)? | 3,2 1
lgpl-{v} | library | gnu library general public licen[sc]e (?:version |v ?)?{v} | 2 1,2
gpl-{v} | general | (?:gnu )?general public licen[sc]e (?:version |v ?)?{v}(?: 0)?( or (?:any )?later)? | 3,2,1
gpl-{v} | gpl | gpl ?(?:version|v)? ?{v}(?: 0)?( or (?:any )?later)? | 3,2,1
lgpl-{v} | lgpl | lgpl ?(?:version|v)? ?{v}( or (?:any )?later)? | 3 0,3,2 1,2
agpl-{v} | agpl | agpl ?(?:version|v)? ?{v}(?: 0)?( or (?:any )?later)? | 3,1
gfdl-{v} | documentation | gnu free documentation licen[sc]e (?:version |v ?)?{v} | 1 3,1 2,1 1
apache-{v} | apache | apache (?:software )?licen[sc]e,? (?:version |v ?)?{v} | 2 0,1 1,1 0
mpl-{v} | mozilla | mozilla public licen[sc]e,? (?:version |v ?)?{v} | 2 0,1 1,1 0
epl-{v} | eclipse | eclipse public licen[sc]e (?:version |v ?)?{v} | 2 0,1 0
eupl-{v} | european | european union public licen[sc]e (?:version |v ?)?{v} | 1 2,1 1,1 0
cddl-{v} | distribution | common development and distribution licen[sc]e (?:version |v ?)?{v} | 1 1,1 0
artistic-{v} | artistic | artistic licen[sc]e (?:version |v ?)?{v} | 2 0,1 0
osl-{v} | open software | open software licen[sc]e (?:version |v ?)?{v} | 3 0,2 1,2 0,1 0
afl-{v} | academic | academic free licen[sc]e (?:version |v ?)?{v} | 3 0,2 1,2 0,1 2
bsl-{v} | boost | boost software licen[sc]e (?:version |v ?)?{v} | 1 0
ofl-{v} | open font | sil open font licen[sc]e (?:version |v ?)?{v} | 1 1,1 0
ecl-{v} | educational | educational community licen[sc]e (?:version |v ?)?{v} | 2 0,1 0
lppl-{v} | latex | latex project public licen[sc]e (?:version |v ?)?{v} | 1 3,1 2,1 1,1 0
zpl-{v} | zope | zope public licen[sc]e (?:version |v ?)?{v} | 2 1,2 0,1 1
php-{v} | php | php licen[sc]e (?:version |v ?)?{v} | 3 01,3 0
cecill-{v} | cecill | cecill (?:version |v ?)?{v} | 2 1,2 0,1 1
busl-{v} | business source | business source licen[sc]e (?:version |v ?)?{v} | 1 1
sspl-{v} | server side | server side public licen[sc]e(?: version)? {v} | 1
cc-by-nc-sa-{v} | cc by | cc by nc sa {v} | 4 0,3 0,2 5,2 0,1 0
cc-by-nc-nd-{v} | cc by | cc by nc nd {v} | 4 0,3 0,2 5,2 0,1 0
cc-by-nc-{v} | cc by | cc by nc {v} | 4 0,3 0,2 5,2 0,1 0
cc-by-nd-{v} | cc by | cc by nd {v} | 4 0,3 0,2 5,2 0,1 0
cc-by-sa-{v} | cc by | cc by sa {v} | 4 0,3 0,2 5,2 0,1 0
cc-by-{v} | cc by | cc by {v} | 4 0,3 0,2 5,2 0,1 0
cc-by-nc-sa-{v} | creative | creative commons attribution non ?commercial share ?alike {v} | 4 0,3 0,2 5,2 0
cc-by-nc-nd-{v} | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s {v} | 4 0,3 0,2 5,2 0
cc-by-nc-{v} | creative | creative commons attribution non ?commercial {v} | 4 0,3 0,2 5,2 0
cc-by-nd-{v} | creative | creative commons attribution no ?deriv(?:ative)?s {v} | 4 0,3 0,2 5,2 0
cc-by-sa-{v} | creative | creative commons attribution share ?alike {v} | 4 0,3 0,2 5,2 0
cc-by-{v} | creative | creative commons attribution {v} | 4 0,3 0,2 5,2 0
cc-by-nc-sa | cc by | cc by nc sa
cc-by-nc-nd | cc by | cc by nc nd
cc-by-nc | cc by | cc by nc
cc-by-nd | cc by | cc by nd
cc-by-sa | cc by | cc by sa
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-sa | creative | creative commons attribution share ?alike
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | creative | creative commons zero
agpl | affero | (?:gnu )?affero general public licen[sc]e
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl | library | gnu library general public licen[sc]e
gfdl | documentation | gnu free documentation licen[sc]e
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
eupl | european | european union public licen[sc]e
cddl | distribution | common development and distribution licen[sc]e
artistic | artistic | artistic licen[sc]e
bsl | boost | boost software licen[sc]e
ofl | open font | (?:sil )?open font licen[sc]e
sspl | server side | server side public licen[sc]e
busl | business source | business source licen[sc]e
elastic | elastic | elastic licen[sc]e(?: 2 0)?
bsd-4-clause | bsd | bsd 4 clause
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
bsd-3-clause | bsd | bsd 3 clause|(?:new|revised|modified) bsd licen[sc]e
bsd-2-clause | bsd | bsd 2 clause|(?:simplified|freebsd) bsd licen[sc]e
0bsd | bsd | 0bsd|zero clause bsd
bsd-3-clause | endorse | neither the name of .{1,120}? may be used to endorse or promote products
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd | bsd(?: style)? licen[sc]e
isc | isc | isc licen[sc]e
isc | permission | permission to use copy modify and or distribute this software for any purpose
mit | permission | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | mit no | mit no attribution
mit | mit | (?:licensed under|released under|under) (?:the )?(?:terms of the )?mit
mit | expat | expat licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
zlib | altered | altered source versions must be plainly marked as such
libpng | libpng | libpng licen[sc]e
unlicense | unlicense | the unlicense|unlicense org
unlicense | public domain | free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl
psf | python | python software foundation licen[sc]e
ruby | ruby | ruby licen[sc]e
openssl | openssl | openssl licen[sc]e
curl | curl | curl licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
odbl | database | open (?:data commons open )?database licen[sc]e
odc-by | open data | open data commons attribution licen[sc]e
pddl | public domain | public domain dedication and licen[sc]e
public-domain | public domain | (?:dedicated to|released into|placed in|in) the public domain
openrail | rail | (?:creativeml )?open ?rail(?: m)?(?: licen[sc]e)?
llama | llama | llama [234](?: \d)? community licen[sc]e
apache | apache | (?:licensed under|under) (?:the )?apache
gpl | gpl | gpl
lgpl | lgpl | lgpl
agpl | agpl | agpl
proprietary | all rights | all rights reserved
""".strip()


class Signature(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern


@lru_cache(maxsize=1)
def signatures() -> list[Signature]:
    """The rules in order of priority; a line with versions gives one rule for each."""
    out = []
    for line in SIGNATURES.splitlines():
        label, keyword, *rest = line.split(" | ")
        versions = rest.pop().split(",") if "{v}" in label else [""]
        for v in versions:
            pattern = f"(?<= )(?:{' | '.join(rest).replace('{v}', v)})(?= )"
            out.append(Signature(label.replace("{v}", v.replace(" ", ".")), keyword.encode(), re.compile(pattern.encode())))
    return out


def detections(joined: bytes) -> list[tuple[int, int, str]]:
    """(start, end, label) in normalised text: rules run in order, only if their keyword
    occurs, and a match inside the words of an earlier rule's match is dropped."""
    found: list[tuple[int, int, str]] = []
    present: dict[bytes, bool] = {}
    for label, keyword, pattern in signatures():
        if keyword not in present:
            present[keyword] = keyword in joined
        if not present[keyword]:
            continue
        starts = np.array(sorted(s for s, _, _ in found))
        reach = np.maximum.accumulate([e for _, e, _ in sorted(found)]) if found else starts
        for m in pattern.finditer(joined):
            at = int(np.searchsorted(starts, m.start(), "right")) - 1
            if at < 0 or reach[at] < m.end():
                found.append((m.start(), m.end(), label))
    return found


COLUMNS = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
           "base_labels": "string", "labels": "string", "score": "double"}


def scan_text(text: bytes | None):
    joined = b" %b " % b" ".join((text or b"").translate(ALNUM).split())
    words = joined.count(b" ") - 1 if len(joined) > 2 else 0
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = joined.find(wanted)
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = joined.find(wanted, at + 1)
    found = detections(joined)
    labels = base | {label for _, _, label in found}
    ends = [joined.count(b" ", 0, at) for at in (min(starts), max(starts))] if starts else [None, None]
    # Evidence adds up: each named license halves the remaining doubt, a bare
    # rights notice counts for less.
    doubt = 0.5 ** (len(starts) + sum(1 if label != "proprietary" else 0.25 for _, _, label in found))
    return words, len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), 1 - doubt


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the licenses it names.

    ``n_base`` counts every place of a phrase of ``PHRASES``; ``first_word`` and ``last_word``
    are the smallest and largest number of a word where one starts (null without any);
    ``base_labels`` their labels; ``labels`` those and the labels of the signature rules,
    distinct, sorted and comma-joined; ``score`` grows from 0 with the evidence. A null text
    has no words and no labels.
    """
    return map_text(docs, text, lambda: scan_text, COLUMNS)
