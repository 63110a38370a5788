"""Licence notices and texts, recognised sentence by sentence.

A sentence is normalised to its lower-case words and looked up among known
licence sentences. The identifiers found, in text order, are then matched
against rules, each an ordered list of identifiers. Line breaks, comment signs,
quotes and letter case make no difference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Sentences of licence texts and headers.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                 'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
                 'to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
                    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                     "compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                       'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                  "option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                  "option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "library-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "rights-reserved": "All rights reserved.",
}

#: Identifier sequences and the licence each stands for.
RULES = {
    ("mit-grant", "mit-notice", "mit-warranty"): "MIT",
    ("mit-grant", "mit-notice"): "MIT",
    ("apache-header", "apache-copy", "apache-warranty"): "Apache-2.0",
    ("apache-header",): "Apache-2.0",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("isc-grant",): "ISC",
    ("gpl3-grant", "gpl-warranty"): "GPL-3.0-or-later",
    ("gpl3-grant",): "GPL-3.0-or-later",
    ("gpl2-grant", "gpl-warranty"): "GPL-2.0-or-later",
    ("gpl2-grant",): "GPL-2.0-or-later",
    ("mpl-header",): "MPL-2.0",
    ("unlicense",): "Unlicense",
    ("rights-reserved",): "All rights reserved",
}

#: GNU licences: short name, full name and versions.
GNU = [("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)),
       ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",))]
#: File headers of GNU licences, by what they allow.
GNU_HEADERS = {
    "or-later": "This {} is free software; you can redistribute it and/or modify it under the terms of the {} as published by the "
                "Free Software Foundation; either version {} of the License, or (at your option) any later version.",
    "only": "This {} is free software; you can redistribute it and/or modify it under the terms of the {} as published by the "
            "Free Software Foundation; version {} of the License.",
}
for _short, _full, _versions in GNU:
    for _version in _versions:
        for _kind, _header in GNU_HEADERS.items():
            for _what, _warranty in (("program", "gpl-warranty"), ("library", "library-warranty")):
                _name = f"{_short.lower()}{_version}-{_kind}-{_what}"
                if (_short, _kind, _what) != ("GPL", "or-later", "program") or _version == "1.0":
                    SENTENCES[_name] = _header.format(_what, _full, _version.removesuffix(".0"))
                    RULES[_name,] = RULES[_name, _warranty] = f"{_short}-{_version}-{_kind}"

#: Names by which one-sentence notices call a licence.
NAMES = {
    "MIT": ["MIT", "the MIT License"],
    "Apache-2.0": ["Apache-2.0", "the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["BSD-2-Clause", "the BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD-3-Clause", "the BSD 3-Clause License"],
    "GPL-2.0": ["GPL-2.0", "the GNU General Public License, version 2", "the GPL version 2"],
    "GPL-3.0": ["GPL-3.0", "the GNU General Public License, version 3", "the GPL version 3"],
    "LGPL-3.0": ["LGPL-3.0", "the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["AGPL-3.0", "the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["MPL-2.0", "the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0-1.0", "CC0 1.0"],
} | {f"CC-BY{kind}-4.0": [f"CC-BY{kind}-4.0", f"CC BY{kind} 4.0", f"a Creative Commons Attribution{name} 4.0 International License"]
     for kind, name in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
                        ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))}
for _short, _full, _versions in GNU:
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NAMES.setdefault(f"{_short}-{_version}", [f"{_short}-{_version}", f"the {_full}, version {_number}"])
        NAMES[f"{_short}-{_version}-only"] = [f"{_short}-{_version}-only", f"the {_full}, version {_number} only"]
        NAMES[f"{_short}-{_version}-or-later"] = [f"{_short}-{_version}-or-later", *(
            f"the {_full}, version {_number} {later}" for later in ("or later", "or any later version", "or (at your option) any later version"))]
NAMES |= {name: [name] for name in (f"{base}{part}-{kind}" for base in ("GFDL-1.1", "GFDL-1.2", "GFDL-1.3")
                                    for part in ("", "-invariants", "-no-invariants") for kind in ("only", "or-later"))}
NAMES |= {f"AGPL-1.0-{kind}": [f"AGPL-1.0-{kind}"] for kind in ("only", "or-later")}

#: Wordings of one-sentence notices.
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "This work is licensed under {}",
           "This project is licensed under {}", "This software is released under {}", "This code is licensed under {}",
           "SPDX-License-Identifier: {}"]

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
CLOSED = re.compile(r"[\s\"')*]*(?:[.;:!?,|\u2013\u2014]|--|$)|[\s\"')*]*\s-\s|[^\S\n]*\n")


def words_of(sentence: str) -> tuple[str, ...]:
    """A sentence as it is compared: its lower-case words and numbers."""
    return tuple(WORD.findall(sentence.lower()))


def _tables() -> tuple[dict[tuple[str, ...], str], dict[tuple[str, ...], str]]:
    known, rules = {words_of(s): name for name, s in SENTENCES.items()}, dict(RULES)
    for licence, names in NAMES.items():
        rules[f"notice:{licence}",] = licence
        known |= {words_of(form.format(name)): f"notice:{licence}" for name in names for form in NOTICES}
    return known, rules


KNOWN, SEQUENCES = _tables()
LONGEST = max(map(len, KNOWN))
BY_OPENING: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
for _words in sorted(KNOWN, key=len, reverse=True):
    BY_OPENING.setdefault(_words[:2], []).append(_words)
OPENING = re.compile(r"(?:\A|[\n.;:!?*#/|>(])[^a-z0-9\n]*(?=((?:%s)\b))" % "|".join(sorted({w[0] for w in KNOWN})))


def known_sentences(text: str) -> list[tuple[int, str]]:
    """Position and identifier of every known sentence, in text order.

    A sentence begins at a line's or sentence's beginning and ends at a line's
    end, at a punctuation mark or at a dash. The longest one that fits counts.
    """
    lower, found, end = text.replace("\u0130", "I").lower(), [], 0
    for opening in OPENING.finditer(lower):
        if (start := opening.start(1)) < end:
            continue
        marks = []
        for mark in WORD.finditer(lower, start):
            marks.append(mark)
            if len(marks) == 2 and (marks[0][0], marks[1][0]) not in BY_OPENING or len(marks) == LONGEST:
                break
        words = tuple(m[0] for m in marks)
        for sentence in BY_OPENING.get(words[:2], ()):
            if words[:len(sentence)] == sentence and CLOSED.match(lower, last := marks[len(sentence) - 1].end()):
                found.append((start, KNOWN[sentence]))
                end = last
                break
    return found


def find_licences(text: str) -> list[dict]:
    """Licences of a text: the longest rule that the sentences from each point on follow.

    Known sentences that complete no rule are skipped.
    """
    found, at, sentences = [], 0, known_sentences(text)
    names = [name for _, name in sentences]
    while at < len(names):
        for size in range(min(4, len(names) - at), 0, -1):
            if licence := SEQUENCES.get(tuple(names[at:at + size])):
                found.append({"licence": licence, "start": sentences[at][0], "sentences": names[at:at + size]})
                at += size
                break
        else:
            at += 1
    return found


def licences(text: Column) -> Column:
    """Array of the licences in each text: ``licence``, ``start`` (characters before it), ``sentences``.

    Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("sentences", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([find_licences(t or "") for t in batch.to_pylist()], kind)

    return arrow_udf(run, "array<struct<licence string, start int, sentences array<string>>>")(text)
