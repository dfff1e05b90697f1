"""Recognising licences in documents by the sentences they are made of.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, as are the single lines of those that are not known, and the identifiers found, in order, are matched against
rules. A rule is the sequence of sentences that makes up a licence or a notice
of it. Rules are tried in order, longest first, and what one has matched is
not matched again. So a BSD text counts as its own variant and not also as a
shorter one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.text import bind


def _gnu_grant(license_name: str, terms: str) -> list[str]:
    """The grant of a GNU licence, which has a comma or a semicolon before its terms."""
    grant = f"you can redistribute it and/or modify it under the terms of the GNU {license_name} as published by the Free Software Foundation"
    return [f"{grant}, {terms}", f"{grant}; {terms}"]


_EPL = "This program and the accompanying materials are made available under the terms of the Eclipse Public License"

# Sentences of common licences and licence notices, by identifier.
SENTENCES = {
    "apache_notice": ["Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'],
    "apache_use": ["you may not use this file except in compliance with the License"],
    "apache_copy": ["You may obtain a copy of the License at"],
    "apache_as_is": [
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'
    ],
    "apache_see": ["See the License for the specific language governing permissions and limitations under the License"],
    "mit_notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit_grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'
    ],
    "mit_0_grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so'
    ],
    "mit_keep": [
        f"The above copyright notice and this permission notice {also}shall be included in all copies or substantial portions of the Software"
        for also in ("", "(including the next paragraph) ")
    ],
    "mit_as_is": [
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT'
    ],
    "isc_grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd_grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ],
    "bsd_source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    ],
    "bsd_binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd_names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
    ],
    "gpl3_notice": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
    ],
    "gpl_grant_3": _gnu_grant("General Public License", "either version 3 of the License, or (at your option) any later version"),
    "gpl_grant_2": _gnu_grant("General Public License", "either version 2 of the License, or (at your option) any later version"),
    "gpl_only_3": _gnu_grant("General Public License", "version 3 of the License"),
    "gpl_only_2": _gnu_grant("General Public License", "version 2 of the License"),
    "mpl_notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc_by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc_by_sa": ["Licensed under CC BY-SA 4.0"],
    "cc_by_nc": ["Licensed under CC BY-NC 4.0"],
    "lgpl_grant_2": _gnu_grant("Library General Public License", "either version 2 of the License, or (at your option) any later version"),
    "lgpl_grant_21": _gnu_grant("Lesser General Public License", "either version 2.1 of the License, or (at your option) any later version"),
    "lgpl_grant_3": _gnu_grant("Lesser General Public License", "either version 3 of the License, or (at your option) any later version"),
    "lgpl_only_21": _gnu_grant("Lesser General Public License", "version 2.1 of the License"),
    "lgpl_only_3": _gnu_grant("Lesser General Public License", "version 3 of the License"),
    "agpl_grant_3": _gnu_grant("Affero General Public License", "either version 3 of the License, or (at your option) any later version"),
    "agpl_only_3": _gnu_grant("Affero General Public License", "version 3 of the License"),
    "epl_1": [
        f"{_EPL} v1.0 which accompanies this distribution, and is available at {at}://www.eclipse.org/legal/epl-v10.html" for at in ("http", "https")
    ],
    "epl_2": [
        f"{_EPL} {version} which is available at {at}://www.eclipse.org/legal/epl-2.0"
        for version in ("2.0", "v2.0", "v. 2.0") for at in ("http", "https")
    ],
    "cc0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
        "Licensed under CC0 1.0",
        "CC0 1.0 Universal",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "reserved": ["All rights reserved"],
}

# Licence and the sentences it takes, in order; the first rule that fits wins its sentences.
RULES = [
    ("Apache-2.0", ["apache_notice", "apache_use", "apache_copy", "apache_as_is", "apache_see"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit_grant", "mit_keep", "mit_as_is"]),
    ("MIT-0", ["mit_0_grant", "mit_as_is"]),
    ("ISC", ["isc_grant"]),
    ("Apache-2.0", ["apache_notice"]),
    ("MIT", ["mit_notice"]),
    ("GPL-3.0-or-later", ["gpl_grant_3"]),
    ("GPL-2.0-or-later", ["gpl_grant_2"]),
    ("GPL-3.0-only", ["gpl_only_3"]),
    ("GPL-2.0-only", ["gpl_only_2"]),
    ("GPL-3.0-only", ["gpl3_notice"]),
    ("MPL-2.0", ["mpl_notice"]),
    ("CC-BY-4.0", ["cc_by"]),
    ("CC-BY-SA-4.0", ["cc_by_sa"]),
    ("CC-BY-NC-4.0", ["cc_by_nc"]),
    ("LGPL-2.0-or-later", ["lgpl_grant_2"]),
    ("LGPL-2.1-or-later", ["lgpl_grant_21"]),
    ("LGPL-3.0-or-later", ["lgpl_grant_3"]),
    ("LGPL-2.1-only", ["lgpl_only_21"]),
    ("LGPL-3.0-only", ["lgpl_only_3"]),
    ("AGPL-3.0-or-later", ["agpl_grant_3"]),
    ("AGPL-3.0-only", ["agpl_only_3"]),
    ("EPL-1.0", ["epl_1"]),
    ("EPL-2.0", ["epl_2"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
]

# Every licence has a tag too, and those of the GNU licences can lack "only".
for _name in sorted({name for name, _ in RULES if name != "all-rights-reserved"}):
    _tags = {_name, _name.removesuffix("-only")}
    SENTENCES[f"tag_{_name}"] = [f"SPDX-License-Identifier: {tag}" for tag in sorted(_tags, reverse=True)]
    RULES.append((_name, [f"tag_{_name}"]))

# Where sentences end: at a mark before white space, at a blank line, or where
# a line ends after a mark. A list's numbers and bullets count as ends too.
_BREAK = r"[.:;!?]+(?:\s+|$)|\n\s*\n|\n(?=\s*(?:\d+\.|[*-])\s)|(?<=\n)\s*(?:\d+\.|[*-])\s+"
# A licence tag is one sentence, and a plus after its version means "or later".
_TAG = r"(?i)(SPDX-License-Identifier):[ \t]*"
_TAG_LATER = r"(?i)(SPDX-License-Identifier:[ \t]*[\w.-]+)\+"
# Comment marks at the start of a line.
_MARGIN = r"(?m)^[ \t]*(?://+|#+|\*+|--+)[ \t]?"


# A BSD licence names its holder in a sentence of its own.
_HOLDER = r"^((?:\d )?neither the )names? of .{1,200}? nor the names of (its|their|any) contributors may"
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors may"


def _normalised(sentence: Column) -> Column:
    words = F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, _HOLDER, _ANY_HOLDER)


def _sentences(text: Column) -> Column:
    tagged = F.regexp_replace(F.regexp_replace(text, _TAG_LATER, "$1-or-later"), _TAG, "$1 ")
    return F.split(tagged, _BREAK)


def find_licenses(
    documents: DataFrame,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
) -> DataFrame:
    """``documents`` with ``licenses``, sorted and distinct, and with
    ``unmatched``, the licence sentences found that complete no rule. A sentence
    that breaks off at a mark within it is there as its name and ``#1``.

    Both are empty for a null text or one without licence sentences. Every row
    comes back once. Columns with these names are replaced.
    """
    spark = documents.sparkSession
    known = [(name, text) for name, texts in sentences.items() for text in texts]
    # Known sentences pass through the same cuts as texts; one that is cut takes all its parts, in order.
    cut = spark.createDataFrame(known, "name string, text string").select("name", F.transform(_sentences(F.col("text")), _normalised).alias("pieces"))
    parts = [(r["name"], [p for p in r["pieces"] if p]) for r in cut.collect()]
    lookup = {pieces[0]: name for name, pieces in parts if len(pieces) == 1}
    joined = {}
    for name, pieces in parts:
        if len(pieces) > 1:
            names = [lookup.setdefault(p, f"{name}#{i}") for i, p in enumerate(pieces, 1)]
            joined[" " + "  ".join(names) + " "] = f" {name} "
    table = F.create_map(*[F.lit(x) for pair in lookup.items() for x in pair])
    # A text needs the first word pair of a known sentence to hold one.
    openings = sorted({r"[^a-z0-9]+".join(s.split()[:2]) for s in {pieces[0] for _, pieces in parts}})
    possible = F.col("text").rlike("(?i)" + "|".join(openings))

    def look_up(sentence: Column) -> Column:
        return F.try_element_at(table, _normalised(sentence))

    def names_in(sentence: Column) -> Column:
        # Lines without a closing mark run together; each may be a notice of its own.
        lines = F.when(F.contains(sentence, F.lit("\n")), F.transform(F.split(sentence, "\n"), look_up))
        return bind(look_up(sentence), lambda name: F.when(name.isNotNull(), F.array(name)).otherwise(lines))

    pieces = _sentences(F.regexp_replace("text", _MARGIN, ""))
    found = F.array_compact(F.flatten(F.array_compact(F.transform(pieces, names_in))))
    df = documents.withColumn("_left", F.when(possible, F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))))
    for sequence in sorted(joined, key=len, reverse=True):
        df = df.withColumn("_left", F.replace("_left", F.lit(sequence), F.lit(joined[sequence])))
    # Later parts on their own are everyday words, such as a version number.
    df = df.withColumn("_left", F.regexp_replace("_left", " [^ ]+#([2-9]|1[0-9]+) ", ""))
    names = []
    for i, (name, sequence) in enumerate(rules):
        rule = F.lit(" " + "  ".join(sequence) + " ")
        # What a rule has used leaves a mark, so that no later rule reaches across it.
        df = df.withColumn(f"_{i}", F.when(F.contains("_left", rule), F.lit(name))).withColumn(
            "_left", F.when(F.col(f"_{i}").isNull(), F.col("_left")).otherwise(F.replace("_left", rule, F.lit(" | ")))
        )
        names.append(f"_{i}")
    unmatched = F.filter(F.split(F.coalesce("_left", F.lit("")), "[ |]+"), lambda s: s != "")
    return (
        df.withColumn("licenses", F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))))
        .withColumn("unmatched", unmatched)
        .drop("_left", *names)
    )
