"""License scan by sentence rules.

Texts are cut into sentences and lines, normalised (lower case, letters and
digits only), and searched for known licence sentences. These begin and end with
a sentence or line of the text and may be wrapped anywhere between, also behind
comment signs. A licence is found where its rule's sentence identifiers stand in
the given order without another known sentence between them.

Rows: null texts have no sentences and no licences; repeated rows get equal
results; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from alertcast.session import ship_package

# Licences named in one sentence, as in "Licensed under the MIT License."
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
}
NAMING = ["Licensed under", "Released under", "Distributed under"]
NAMING += [f"This {thing} is {verb} under" for thing in ("work", "software", "project", "program", "library", "file") for verb in ("licensed", "released")]

# Licences of the Free Software Foundation, by name and version in their notices.
FREE_SOFTWARE = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
FREE = "* is free software: you can redistribute it and/or modify it under the terms of the"
PUBLISHED = "as published by the Free Software Foundation"

# Sentences of well-known licence notices, by identifier; * stands for a few words, such as a name.
SENTENCES = {
    "apache-2-you": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-2-asf": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-2-copy": "You may obtain a copy of the License at * www.apache.org/licenses/LICENSE-2.0",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-or": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "Neither the * may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name * may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Licence and the sentences that establish it, in order.
RULES = [
    ("Apache-2.0", ["apache-2-you", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-asf", "apache-2-copy"]),
    ("MIT", ["mit-notice", "as-is"]),
    ("ISC", ["isc"]),
    ("ISC", ["isc-or"]),
    ("BSD-4-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl-2"]),
]


def _add(licence: str, sentence: str) -> None:
    SENTENCES[sentence] = sentence
    RULES.append((licence, [sentence]))


for _licence, _names in NAMES.items():
    for _name in _names:
        for _naming in NAMING:
            _add(_licence, f"{_naming} {_name}.")
for _licence, (_name, _version) in FREE_SOFTWARE.items():
    _add(f"{_licence}-or-later", f"{FREE} {_name} {PUBLISHED}, either version {_version} of the License, or (at your option) any later version.")
    _add(f"{_licence}-only", f"{FREE} {_name} {PUBLISHED}, version {_version} of the License.")
    _add(f"{_licence}-only", f"{FREE} {_name} {PUBLISHED}, version {_version}.")
    _add(f"{_licence}-only", f"{FREE} {_name} version {_version} {PUBLISHED}.")

_ENDS = re.compile(r"(?<=[.!?;])\s+|\n+")
_OTHERS = re.compile(r"[^a-z0-9\n]+")
_GAP = r"[ \n]+"
_SOME_WORDS = rf"(?:[a-z0-9]+{_GAP}){{1,24}}?"
_SUBJECT = rf"(?:[a-z0-9]+ ){{0,7}}?[a-z0-9]+{_GAP}"


def _words(sentence: str) -> list[str]:
    return re.findall("[a-z0-9]+", sentence.lower())


def _pattern(sentence: str) -> str:
    """The sentence's words behind its subject, wherever its lines are broken."""
    return (_GAP + _SOME_WORDS).join(_GAP.join(_words(part)) for part in sentence.removeprefix("*").split("*"))


def _any_of(sentences: list[str]) -> str:
    """One group for each sentence, tried only where one of their first words stands."""
    if not sentences:
        return "(?!)"
    first = "|".join(sorted({_words(sentence)[0] for sentence in sentences}))
    return rf"(?=(?:{first})\b)(?:" + "|".join(f"({_pattern(sentence)})" for sentence in sentences) + ")"


class LicenseRules:
    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]]):
        # Longer sentences first, since some begin like others, and those with any subject last.
        self.names = sorted(sentences, key=lambda name: (sentences[name][0] == "*", -len(sentences[name])))
        self.rules = rules
        fixed, free = (
            _any_of([sentences[name] for name in self.names if (sentences[name][0] == "*") == any_subject])
            for any_subject in (False, True)
        )
        # A list item's number or letter may stand before a sentence.
        self.known = re.compile(rf"\n ?(?:[0-9a-d] )?(?:{fixed}|{_SUBJECT}{free})(?= ?\n)")
        # Every known sentence has one of these words, and most texts have none.
        self.longest_words = {max(_words(sentence), key=len) for sentence in sentences.values()}

    def scan(self, text: str) -> tuple[list[str], list[int]]:
        """Licences found, and the number of the sentence or line where each begins."""
        folded = text.lower()
        if not any(word in folded for word in self.longest_words):
            return [], []
        lines = "\n" + _OTHERS.sub(" ", _ENDS.sub("\n", folded)) + "\n"
        known = [(lines.count("\n", 0, x.start()), self.names[x.lastindex - 1]) for x in self.known.finditer(lines)]
        licences, places, at = [], [], 0
        while at < len(known):
            for licence, wanted in self.rules:
                if [name for _, name in known[at : at + len(wanted)]] == wanted:
                    licences.append(licence)
                    places.append(known[at][0])
                    at += len(wanted)
                    break
            else:
                at += 1
        return licences, places


def license_scan(
    docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES
) -> DataFrame:
    """One row per document: doc_id, licences in order of appearance, and their sentence numbers."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recogniser = LicenseRules(sentences, rules)
        for batch in batches:
            found = [recogniser.scan(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([x for _, x in found], pa.list_(pa.int32()))],
                ["doc_id", "licenses", "sentence_numbers"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, licenses array<string>, sentence_numbers array<int>")
