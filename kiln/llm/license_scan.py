"""Recognize software and content licences by their sentences.

Texts are parted into sentences, which are normalized and looked up in a table
of known licence sentences.  A sentence that is wrapped over lines is joined
again as long as the join is the beginning of a known one.  The resulting
sequence of sentence identifiers is matched with ordered rules; the first rule
whose identifiers occur in order names the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Known licence sentences by identifier, normalized as ``normalized`` does.
SENTENCES = {
    "apache2-short": [
        "licensed under the apache license version 2.0",
        "licensed under the apache license version 2.0 the license",
        "released under the apache license version 2.0",
        "this project is licensed under the apache license version 2.0",
    ],
    "apache2-comply": ["you may not use this file except in compliance with the license"],
    "apache2-copy": [
        "you may obtain a copy of the license at",
        "you may obtain a copy of the license at http www.apache.org licenses license-2.0",
    ],
    "mit-short": [
        "released under the mit license",
        "licensed under the mit license",
        "this project is licensed under the mit license",
        "distributed under the mit license",
    ],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ],
    "isc-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ],
    "bsd-short": ["licensed under the bsd license", "released under the bsd license"],
    "gpl3-short": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "released under the gnu general public license version 3",
    ],
    "gpl2-short": [
        "this work is licensed under the gnu general public license version 2",
        "licensed under the gnu general public license version 2",
    ],
    "gpl-free": ["this program is free software"],
    "gpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version"
    ],
    "gpl2-later": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 2 of the license or at your option any later version"
    ],
    "lgpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
        "published by the free software foundation either version 3 of the license or at your option any later version"
    ],
    "lgpl3-short": [
        "this work is licensed under the gnu lesser general public license version 3",
        "licensed under the gnu lesser general public license version 3",
    ],
    "lgpl2.1-later": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
        "published by the free software foundation either version 2.1 of the license or at your option any later version"
    ],
    "lgpl2.1-short": [
        "this work is licensed under the gnu lesser general public license version 2.1",
        "licensed under the gnu lesser general public license version 2.1",
    ],
    "agpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
        "published by the free software foundation either version 3 of the license or at your option any later version"
    ],
    "agpl3-short": [
        "this work is licensed under the gnu affero general public license version 3",
        "licensed under the gnu affero general public license version 3",
    ],
    "epl2": [
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "2.0 which is available at https www.eclipse.org legal epl-2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v2.0 which is available at https www.eclipse.org legal epl-2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v. 2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v. 2.0 which is available at https www.eclipse.org legal epl-2.0",
        "licensed under the eclipse public license version 2.0",
    ],
    "epl1": [
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v1.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v1.0 which accompanies this distribution",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v. 1.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "v. 1.0 which accompanies this distribution",
        "licensed under the eclipse public license version 1.0",
    ],
    "cc0": [
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to "
        "this work",
        "this work is licensed under cc0 1.0",
        "licensed under cc0 1.0",
        "released under cc0 1.0",
    ],
    "mpl2": [
        "this source code form is subject to the terms of the mozilla public license v. 2.0",
        "licensed under the mozilla public license version 2.0",
    ],
    "cc-by4": [
        "this work is licensed under a creative commons attribution 4.0 international license",
        "licensed under the creative commons attribution 4.0 international license",
        "licensed under cc by 4.0",
    ],
    "cc-by-sa4": [
        "this work is licensed under a creative commons attribution-sharealike 4.0 international license",
        "licensed under cc by-sa 4.0",
    ],
    "cc-by-nc4": [
        "this work is licensed under a creative commons attribution-noncommercial 4.0 international license",
        "licensed under cc by-nc 4.0",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "all-rights": ["all rights reserved"],
}

#: Licence rules in order: name and the sentence identifiers that must occur in this order.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-later")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-later")),
    ("Apache-2.0", ("apache2-short",)),
    ("Apache-2.0", ("apache2-comply", "apache2-copy")),
    ("MIT", ("mit-short",)),
    ("BSD", ("bsd-short",)),
    ("GPL-3.0", ("gpl3-short",)),
    ("GPL-2.0", ("gpl2-short",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("LGPL-2.1-or-later", ("lgpl2.1-later",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("LGPL-3.0", ("lgpl3-short",)),
    ("LGPL-2.1", ("lgpl2.1-short",)),
    ("AGPL-3.0", ("agpl3-short",)),
    ("EPL-2.0", ("epl2",)),
    ("EPL-1.0", ("epl1",)),
    ("CC0-1.0", ("cc0",)),
    ("MPL-2.0", ("mpl2",)),
    ("CC-BY-4.0", ("cc-by4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4",)),
    ("Unlicense", ("unlicense",)),
    ("All-rights-reserved", ("all-rights",)),
]

_KNOWN = {sentence: name for name, sentences in SENTENCES.items() for sentence in sentences}
_BEGINNINGS = {
    " ".join(words[:k]) for words in (sentence.split() for sentence in _KNOWN) for k in range(1, len(words))
}
_BREAK = re.compile(r"\n|[.;:!?](?=\s|$)|[()\"]")
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
#: A text without any of these words has no licence sentence.
_HINT = re.compile(
    r"licen[sc]e|permission|redistribut|copyright|free[\W_]+software|rights[\W_]+reserved|public[\W_]+domain"
    r"|\bcc[\W_]+by|\bcc0",
    re.I,
)
#: The owner that a BSD licence names in its third clause.
_OWNER = re.compile(
    r"(neither[\W_]+the[\W_]+name[\W_]+of[\W_]).{1,200}?([\W_]nor[\W_]+the[\W_]+names[\W_]+of[\W_]+its\b)", re.I | re.S
)


def normalized(text: str) -> str:
    """Lower-case words, dots and hyphens kept only inside a word, parted by one space."""
    return " ".join("v." if word == "v" else word for word in _WORD.findall(text.lower()))


def sentence_ids(text: str) -> tuple[list[str], int]:
    """Identifiers of the known licence sentences in order, and the number of unknown ones that name a licence."""
    text = _OWNER.sub(r"\1the copyright holder\2", text)
    fragments = [f for f in map(normalized, _BREAK.split(text)) if f]
    ids, unknown, k = [], 0, 0
    while k < len(fragments):
        joined, end, best = fragments[k], k + 1, None
        while True:
            if joined in _KNOWN:
                best = (_KNOWN[joined], end)
            if joined not in _BEGINNINGS or end == len(fragments):
                break
            joined = f"{joined} {fragments[end]}"
            end += 1
        if best:
            ids.append(best[0])
            k = best[1]
        else:
            unknown += bool(re.search(r"\blicen[sc]ed? under\b|\bunder the\b.*\blicen[sc]e\b", fragments[k]))
            k += 1
    return ids, unknown


def matched_licenses(ids: list[str]) -> list[str]:
    """Licences whose rule matches, in the order of the rules; a matched rule uses its sentences up."""
    left, found = list(ids), []
    for name, rule in RULES:
        places, start = [], 0
        for part in rule:
            if part not in left[start:]:
                break
            places.append(left.index(part, start))
            start = places[-1] + 1
        else:
            found.append(name)
            if places[0] and left[places[0] - 1] == "all-rights":
                del left[places[0] - 1]  # the copyright line above a licence is part of its notice
            left = [x for x in left if x not in rule]
    return list(dict.fromkeys(found))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or granted in each of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``licenses`` (by order of the rules, empty if none),
    ``sentences`` (identifiers of the licence sentences in text order) and
    ``n_unknown`` (sentences that name a licence but are not known).  Null and
    empty texts have none; repeated rows are scanned alike.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            licenses, sentences, unknown = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                ids, odd = sentence_ids(text) if _HINT.search(text) else ([], 0)
                licenses.append(matched_licenses(ids))
                sentences.append(ids)
                unknown.append(odd)
            names = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(licenses, names), pa.array(sentences, names), pa.array(unknown, pa.int64())],
                names=["doc_id", "licenses", "sentences", "n_unknown"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, licenses array<string>, sentences array<string>, n_unknown long"
    )
