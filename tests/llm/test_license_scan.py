"""Licence notices: places of base phrases, and notices that lost or changed words."""

from __future__ import annotations

import random
import re

from arborist.llm.license_scan import scan_licenses

# Made-up files with whole, changed and near-miss notices.
FILES = [
    (1, "Foo.\nLicensed under CC BY-NC 4.0. All rights reserved; all rights reserved."),
    (2, "permission is hereby granted free of charge to some people obtaining copies of this software"),
    (3, "permission is hereby sold, free of charge is nothing"),
    (4, None), (5, ""), (6, "General Public\nLicense"), (7, "all rights are reserved"), (8, "cc"), (8, "cc"),
]


def test_finds_phrases_and_notices(spark):
    files = spark.createDataFrame([(*f, "mine") for f in FILES], "doc_id long, text string, labels string")
    rows = scan_licenses(files).collect()
    assert len(rows) == len(FILES)
    found = {r["doc_id"]: r for r in rows}
    first = found[1]
    assert (first["n_words"], first["n_base"], first["first_word"], first["last_word"]) == (14, 3, 3, 11)
    assert first["base_labels"] == ["cc-by", "reserved"] and first["labels"] == ["cc-by", "cc-by-nc", "reserved"]
    assert found[2]["labels"] == ["mit"] and found[2]["n_base"] == 0 and 0.5 <= found[2]["score"] <= 1
    assert found[6]["base_labels"] == ["gpl"] and found[6]["first_word"] == 0
    for i in (3, 4, 5, 7, 8):
        assert (found[i]["n_base"], found[i]["first_word"], found[i]["labels"], found[i]["score"]) == (0, None, [], 0.0)
    assert scan_licenses(files.limit(0)).count() == 0


# Notices as the publishers word them, and short forms in use.
GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
PUBLISHED = [
    (GNU.format("General Public License", "3"), ["gpl", "gpl-3.0"]),
    (GNU.format("General Public License", "2"), ["gpl", "gpl-2.0"]),
    (GNU.format("Lesser General Public License", "2.1"), ["gpl", "lgpl-2.1"]),
    (GNU.format("Affero General Public License", "3"), ["agpl-3.0", "gpl"]),
    ("Licensed under the GNU Lesser General Public License version 3", ["gpl", "lgpl-3.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["cc-by"]),
    ("a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", ["cc-by-nc-sa"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", ["isc"]),
    ("made available under the terms of the Eclipse Public License 2.0 which is available at", ["epl-2.0"]),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["cc0-1.0"]),
    ("under the terms of the Creative Commons Attribution License, which permits", ["cc-by"]),
    ("It comes under the MIT license", ["mit"]),
    ("Licensed under the Apache License, Version 1.1", ["apache-1.1"]),
    ("Licensed under the Apache License, Version 2.0 (the License)", ["apache-2.0"]),
    ("see the Apache License for details", ["apache"]),
    ("Apache License\nVersion 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["apache-2.0"]),
    ("This file is subject to the terms of the Mozilla Public License, v. 1.1", ["mpl-1.1"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["mpl-2.0"]),
    ("Licensed under CC BY-NC-ND 4.0", ["cc-by", "cc-by-nc-nd"]),
    ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["apache-2.0", "mit"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
]


def test_finds_the_notices_that_publishers_give(spark):
    files = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(PUBLISHED)], "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["score"] > 0.5) for r in scan_licenses(files).collect()}
    assert found == {i: (labels, True) for i, (_, labels) in enumerate(PUBLISHED)}


def test_base_phrases_match_a_search_through_all_places(spark):
    """Made-up texts of few words, so that phrases stand everywhere, also across each other."""
    pick = random.Random(3)
    vocabulary = ["cc", "by", "General", "public", "license", "ALL", "rights", "reserved", "é", "nc"]
    files = [(i, "".join(pick.choice(vocabulary) + pick.choice([" ", "-", ".\n"]) for _ in range(pick.randrange(60)))) for i in range(200)]
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for i, text in files:
        tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        hits = [(at, label) for at in range(len(tokens)) for phrase, label in phrases.items() if tuple(tokens[at:at + len(phrase)]) == phrase]
        starts = [at for at, _ in hits]
        expected[i] = (len(tokens), len(hits), min(starts, default=None), max(starts, default=None), sorted({label for _, label in hits}))
    rows = scan_licenses(spark.createDataFrame(files, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows} == expected
