"""Tests for licence detection on notices and licence texts. The copyright holders are fictional."""

import random
import re
import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    read_rows,
)
from tests.support import assert_rows_equal, data_dir
from valuelink.llm import licence_rules, licences, queries
from valuelink.llm.licence_terms import category, extract_licence_ids
from valuelink.llm.licences import (
    apply_rules,
    classify_text,
    extract_legal_sentences,
    detect_licences,
)

BSD_GRANT = """Copyright (c) 2020 Drol Works, Inc. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by Drol Works.",
    "Neither the name of Drol Works nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
]
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU
General Public License for more details."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL_OPENING = """GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007

Copyright (C) 2007 Free Software Foundation, Inc.

Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
allowed."""
APACHE_OPENING = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
MOZILLA_OPENING = """Mozilla Public License Version 2.0

1.1. "Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered
Software."""
ECLIPSE_OPENING = """Eclipse Public License - v 2.0

THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT")."""
CC0_OPENING = """CC0 1.0 Universal

CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES."""
CREATIVE_COMMONS_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms
and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License."""
ECLIPSE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License v1.0 which accompanies this distribution."""
OLD_MOZILLA = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License.

Portions are Copyright (C) 2001 Drol Works. All Rights Reserved."""
MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."


def make_bsd_licence(*clause_indices: int) -> str:
    numbered_clauses = (
        f"{number}. {BSD_CLAUSES[index]}"
        for number, index in enumerate(clause_indices, start=1)
    )
    return "\n\n".join([BSD_GRANT, *numbered_clauses, BSD_DISCLAIMER])


def found(text: str) -> tuple[list[str], int]:
    matches, unmatched_count = apply_rules(list(extract_legal_sentences(text)))
    return [licence for licence, *_ in matches], unmatched_count


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        (make_bsd_licence(0, 1), "BSD-2-Clause"),
        (make_bsd_licence(0, 1, 3), "BSD-3-Clause"),
        (make_bsd_licence(0, 1, 2, 3), "BSD-4-Clause"),
        (MIT, "MIT"),
        (GPL, "GPL-2.0-or-later"),
        (
            GPL.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"),
            "LGPL-2.1-or-later",
        ),
        (APACHE, "Apache-2.0"),
        (MOZILLA, "MPL-2.0"),
        (
            GPL.replace("software;", "software:").replace("version 2", "version 3"),
            "GPL-3.0-or-later",
        ),
        (ECLIPSE, "EPL-1.0"),
        (OLD_MOZILLA, "MPL-1.1"),
        (GPL_OPENING, "GPL-3.0-only"),
        (GPL_OPENING.replace("GNU", "GNU AFFERO"), "AGPL-3.0-only"),
        (APACHE_OPENING, "Apache-2.0"),
        (MOZILLA_OPENING, "MPL-2.0"),
        (ECLIPSE_OPENING, "EPL-2.0"),
        (CC0_OPENING, "CC0-1.0"),
        (CREATIVE_COMMONS_OPENING, "CC-BY-NC-4.0"),
    ],
    ids=lambda value: value if len(value) < 20 else "",
)
@pytest.mark.parametrize(
    ("width", "marker"), [(10_000, ""), (76, " * "), (44, "# "), (61, "// ")]
)
def test_detects_licences_regardless_of_wrapping_and_comment_markers(
    text, licence, width, marker
):
    paragraphs = (
        textwrap.fill(paragraph, width, break_on_hyphens=False)
        for paragraph in text.split("\n\n")
    )
    assert found(
        textwrap.indent("\n\n".join(paragraphs), marker, lambda line: True)
    ) == ([licence], 0)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("a heading without a stop\nReleased under the MIT License.\nmore", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0-only"],
        ),
        (
            "Distributed under version 2 of the GNU General Public Licence",
            ["GPL-2.0-only"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; more",
            ["CC-BY-SA-3.0"],
        ),
        (
            "Dual licensed under the MIT or GPLv2+ licenses.",
            ["GPL-2.0-or-later", "MIT"],
        ),
        (
            "// SPDX-License-Identifier: (MIT OR Apache-2.0 WITH LLVM-exception)\nint x;",
            ["Apache-2.0", "MIT"],
        ),
        (
            "By Ann\r\nLicense: AGPLv3\r\n© 2020 Ann, all rights reserved",
            ["AGPL-3.0-only", "All-Rights-Reserved"],
        ),
        ("This file is released into the public domain.", ["Public-Domain"]),
    ],
)
def test_detects_licence_notices(text, names):
    assert found(text) == (names, 0)


@pytest.mark.parametrize(
    "text",
    [
        "This work is not licensed under the MIT License.",
        "No part of it is licensed under the GPL.",
        "We discussed the Apache License, Version 2.0, over lunch.",
        "Licensed under the Mitchell agreement.",
        make_bsd_licence(1, 0).replace("All rights reserved.", ""),
        make_bsd_licence(0, 1)
        .replace("All rights reserved.", "")
        .replace("2. ", "2. A licence fee is due each May. 3. "),
        MIT.replace("\n\n", "\n\n" + "Other words. " * 50),
        "Further reading\n\nGNU General Public License, version 3\n\nApache License, Version 2.0",
    ],
    ids=range(8),
)
def test_mentions_negations_and_modified_licences_are_reported_as_unmatched(text):
    licence_ids, unmatched_count = found(text)
    assert not licence_ids and unmatched_count


def test_detect_licences_reports_offsets_and_categories(spark):
    notice = "Licensed under CC BY-NC 4.0."
    filler = random_text(random.Random(0), 300_000)
    texts = [
        f"{MIT}\n\n{filler}.\n{notice}",
        "See the licence.",
        "SPDX-License-Identifier: Drol-1.0",
        *EDGE_CASE_TEXTS,
    ]
    first_row, *other_rows = collect_sorted_by_id(
        detect_licences(make_documents(texts))
    )
    assert [
        texts[0][match["start"] : match["end"]]
        for match in first_row["licence_matches"]
    ] == [MIT, notice]
    assert (first_row["licences"], first_row["licence_category"]) == (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    )
    assert [row["licence_category"] for row in other_rows] == ["unknown"] * 2 + [
        "none"
    ] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Copyright (c) Drol Works. All rights reserved.\nLicensed under the MIT License.",
            "permissive",
        ),
        (
            "Photo by Jo Doe, licensed under CC BY-NC 4.0.\n\nReleased under the MIT License.",
            "restricted",
        ),
        ("SPDX-License-Identifier: MIT OR GPL-2.0-only", "permissive"),
        ("SPDX-License-Identifier: MIT AND GPL-2.0-only", "copyleft"),
        ("SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND MPL-2.0", "weak-copyleft"),
        ("SPDX-License-Identifier: MIT OR GPL-2.0-only AND MPL-2.0", "permissive"),
        ("SPDX-License-Identifier: MIT AND LicenseRef-Proprietary", "unknown"),
        ("SPDX-License-Identifier: MIT OR Mitchell-1.0", "unknown"),
        ("SPDX-License-Identifier: CC-BY-NC-4.0 AND Drol-1.0", "restricted"),
        (
            "SPDX-License-Identifier: Drol-1.0\n\nReleased under the MIT License.",
            "unknown",
        ),
        ("Licensed under the MIT License and the Drol Commercial License.", "unknown"),
        (
            "The code is released under the MIT License. The art is licensed under the Drol agreement.",
            "unknown",
        ),
        ("Dual licensed under the MIT and GPL licenses.", "permissive"),
        ("Licensed under the MIT, Apache 2.0 and GPL v3 licenses.", "copyleft"),
        ("Licensed under the GPL v3, the MPL 2.0 or the ISC license.", "permissive"),
        (
            "Licensed under the MIT License\nApache and nginx are supported",
            "permissive",
        ),
        ("It isn't licensed under the MIT License.", "unknown"),
    ],
)
def test_classifies_alternative_combined_and_unknown_licences(text, expected):
    assert classify_text(text)[2] == expected


@pytest.mark.parametrize("separator", [" and ", ", ", ",\n"])
def test_parses_every_licence_in_long_list(separator):
    names = [
        f"the Mozilla Public License, Version {major}.{minor}"
        for major in range(1, 10)
        for minor in range(4)
    ]
    text = f"This work is licensed under {separator.join(names)} and the GNU Affero General Public License, version 3."
    matches, unmatched_count, licence_category = classify_text(text)
    assert (len(matches), matches[0].licence, unmatched_count, licence_category) == (
        len(names) + 1,
        "AGPL-3.0-only",
        0,
        "copyleft",
    )


def test_random_spdx_expressions_resolve_to_least_restrictive_category():
    rng = random.Random(1)
    ranks = {
        "CC0-1.0": 0,
        "MIT": 1,
        "MPL-2.0": 2,
        "GPL-2.0+ WITH Font-exception": 3,
        "SSPL-1.0": 5,
    }

    def generate_expression(depth: int) -> tuple[str, list[set[str]]]:
        """Return a random SPDX expression and all licence sets that satisfy it."""
        if not depth:
            return (name := rng.choice(list(ranks))), [{name}]
        (left, left_sets), (right, right_sets) = generate_expression(
            depth - 1
        ), generate_expression(rng.randrange(depth))
        if rng.random() < 0.5:
            return f"({left} OR {right})", left_sets + right_sets
        return f"{left} AND {right}", [
            left_set | right_set for left_set in left_sets for right_set in right_sets
        ]

    for text, licence_sets in (
        generate_expression(rng.randint(0, 4)) for _ in range(500)
    ):
        assert (
            category(text)
            == licence_rules.CATEGORIES[
                min(max(map(ranks.get, names)) for names in licence_sets)
            ]
        )


def test_generated_notices_match_reference_scan_without_prefilter(spark, monkeypatch):
    def find_match_end(
        steps: list[str], sentences: list, pos: int, start: int
    ) -> int | None:
        """Match the steps, consuming optional sentences greedily, and return the end index or None."""
        if not steps:
            return pos
        is_match = (
            pos < len(sentences)
            and sentences[pos]
            and sentences[pos].identifier == steps[0].rstrip("?")
        )
        if is_match and (
            pos == start
            or sentences[pos].start - sentences[pos - 1].end <= licences.MAX_GAP
        ):
            if (
                end := find_match_end(steps[1:], sentences, pos + 1, start)
            ) is not None:
                return end
        return (
            find_match_end(steps[1:], sentences, pos, start)
            if steps[0].endswith("?")
            else None
        )

    def reference_scan(text: str) -> tuple[list[tuple], int]:
        sentences = list(extract_legal_sentences(text))
        matches = []
        for rule in licence_rules.RULES:
            for start in range(len(sentences)):
                if end := find_match_end(
                    rule.sentences.split(), sentences, start, start
                ):
                    matched_sentences, sentences[start:end] = sentences[start:end], [
                        None
                    ] * (end - start)
                    names = extract_licence_ids(
                        rule.licence
                        or " ".join(sentence.terms for sentence in matched_sentences)
                    )
                    matches += [
                        (
                            name,
                            rule.name,
                            matched_sentences[0].start,
                            matched_sentences[-1].end,
                        )
                        for name in names
                    ]
        return sorted(matches), sum(map(bool, sentences))

    rng = random.Random(2)
    licence_texts = [
        make_bsd_licence(0, 1),
        make_bsd_licence(0, 1, 2, 3),
        MIT,
        GPL,
        APACHE,
        OLD_MOZILLA,
        GPL_OPENING,
        ECLIPSE,
        CC0_OPENING,
    ]
    snippets = [
        "All rights reserved.",
        "License: ISC",
        "Use of this source code is governed by the MIT.",
        "No licence.",
    ]
    snippets += [
        "The contents of this file are subject to the MPL 1.1.",
        "Available under CC0.",
        f"{random_text(rng, 90)}.",
    ]
    paragraph_lists = [part.split("\n\n") for part in licence_texts + snippets]
    samples = (
        sum(rng.choices(paragraph_lists, k=rng.randint(1, 5)), []) for _ in range(400)
    )
    texts = [
        "\n\n".join(paragraph for paragraph in paragraphs if rng.random() < 0.85)
        for paragraphs in samples
    ]
    rows = collect_sorted_by_id(detect_licences(make_documents(texts)))
    monkeypatch.setattr(licences, "_LEGAL", re.compile(""))
    for text, row in zip(texts, rows, strict=True):
        matches = sorted(tuple(match.values())[:4] for match in row["licence_matches"])
        assert (matches, row["unmatched_sentences"]) == reference_scan(text)
    assert len({match["rule"] for row in rows for match in row["licence_matches"]}) > 12


def test_detects_thousands_of_notices_without_full_stops():
    assert found("Released under the MIT License\n" * 5_000) == (["MIT"] * 5_000, 0)


def test_handles_column_name_collisions_duplicate_rows_and_empty_input(spark):
    df = make_df(
        [(MOZILLA, 1, 2)] * 2, "text string, licences int, licence_matches int"
    )
    assert_rows_equal(
        detect_licences(df).select("licences", "licence_category"),
        [(["MPL-2.0"], "weak-copyleft")] * 2,
    )
    assert_rows_equal(detect_licences(df.limit(0)), [])


def test_detects_licence_notices_in_sample_documents(spark):
    licence_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            " ".join(
                licence
                for notice, licence in licence_by_notice.items()
                if notice in row["text"].split("\n")
            ),
        )
        for row in read_rows(data_dir("sf0.01"), "documents")
    ]
    assert {names for _, names in expected} >= set(licence_by_notice.values())
    assert_rows_equal(
        queries.document_licences(spark, data_dir("sf0.01")).select(
            "doc_id", "licences"
        ),
        expected,
    )
