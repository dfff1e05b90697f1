"""Licence recognition on full texts, notices and incomplete ones."""

from quorum.llm.license_rules import RULES, SENTENCES, find_licenses


def text_of(names, mark=". "):
    return mark.join(SENTENCES[n][0] for n in names) + "."


def test_every_rule_finds_its_own_text(spark):
    rows = [(i, f"Some words before. {text_of(names)} And after.") for i, (_, names) in enumerate(RULES)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i].licenses for i, _ in rows} == {i: [name] for i, (name, _) in enumerate(RULES)}
    assert all(not r.unmatched for r in got.values())


def test_layouts_and_odd_texts(spark):
    # Made-up documents around licence sentences.
    bsd = SENTENCES["bsd_grant"][0] + ":\n\n 1. " + SENTENCES["bsd_source"][0] + ".\n\n 2. " + SENTENCES["bsd_binary"][0] + ".\n"
    wrapped = "\n".join(f" * {line}" for line in text_of(["mit_grant", "mit_keep", "mit_as_is"]).replace(", ", ",\n").split("\n"))
    rows = {
        1: (bsd, ["BSD-2-Clause"], []),
        2: ("/*\n" + wrapped + "\n */", ["MIT"], []),
        3: ("A line.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.\nMore", ["CC-BY-NC-4.0", "MIT"], []),
        4: (text_of(["mit_keep", "mit_grant"]), [], ["mit_keep", "mit_grant"]),
        5: ("We talk about the MIT License and Apache.", [], []),
        6: (None, [], []),
        7: ("", [], []),
        8: ("word " * 100_000 + ". LICENSED UNDER THE APACHE LICENSE, VERSION 2.0", ["Apache-2.0"], []),
        9: ("All rights reserved. All rights reserved.", ["all-rights-reserved"], []),
    }
    df = spark.createDataFrame([(k, v[0], "old") for k, v in rows.items()] * 2, "doc_id long, text string, licenses string")
    got = find_licenses(df).collect()
    assert len(got) == 2 * len(rows)
    assert {r.doc_id: (r.licenses, r.unmatched) for r in got} == {k: v[1:] for k, v in rows.items()}
    assert find_licenses(df.limit(0)).count() == 0


def test_every_part_of_a_cut_sentence_counts(spark):
    # Made-up notices that differ after the last semicolon only.
    grant = (
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
        "Public License as published by\nthe Free Software Foundation; "
    )
    later = " of the License, or\n(at your option) any later version."
    rows = {
        f"{grant}either version 2{later}": (["GPL-2.0-or-later"], []),
        f"{grant}either version 3{later}": (["GPL-3.0-or-later"], []),
        f"{grant}version 2 of the License.": (["GPL-2.0-only"], []),
        f"{grant}version 9 of the License.": ([], ["gpl_grant_3#1"]),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": ([], ["mpl_notice#1"]),
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert {r.text: (r.licenses, r.unmatched) for r in got} == rows


def test_lines_without_a_closing_mark(spark):
    # Made-up file headers.
    rows = {
        "Some code\nLicensed under the MIT License\nSee LICENSE for details.": (["MIT"], []),
        f"Notes\n{SENTENCES['bsd_source'][0]}\nMore": ([], ["bsd_source"]),
        f"{SENTENCES['bsd_source'][0]}\n": ([], ["bsd_source"]),
        "# Copyright Somebody\n# Licensed under the Apache License, Version 2.0\n# All rights reserved\nimport os": (
            ["Apache-2.0", "all-rights-reserved"], [],
        ),
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert {r.text: (r.licenses, r.unmatched) for r in got} == rows


def test_other_licences_and_tags(spark):
    # Made-up file headers.
    library = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."
    rows = {
        library: ["LGPL-2.1-or-later"],
        "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0 */\nint main": ["GPL-2.0-only"],
        "# SPDX-License-Identifier: GPL-2.0+\nimport os": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: Unknown-1.0\nMIT": [],
        "This is free and unencumbered software released into the public domain.\n\nAnyone": ["Unlicense"],
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert {r.text: r.licenses for r in got} == rows


def test_variants_of_one_licence(spark):
    # Made-up holders; the sentences are those of the licences.
    names = SENTENCES["bsd_names"][0]
    university = names.replace("the copyright holder", "the University of Somewhere, Inc")
    mit_0 = text_of(["mit_0_grant", "mit_as_is"])
    x11 = text_of(["mit_grant"]).rstrip(".") + ":\n\n" + SENTENCES["mit_keep"][1] + ".\n\n" + text_of(["mit_as_is"])
    rows = {
        text_of(["bsd_grant", "bsd_source", "bsd_binary"]) + "\n\n3. " + university + ".": (["BSD-3-Clause"], []),
        mit_0: (["MIT-0"], []),
        x11: (["MIT"], []),
        text_of(["mit_grant"]) + " Another sentence here. " + text_of(["mit_as_is"]): ([], ["mit_grant", "mit_as_is"]),
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert {r.text: (r.licenses, r.unmatched) for r in got} == rows
