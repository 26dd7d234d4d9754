"""Test license detection on realistic notices and on text that only mentions a license."""

from __future__ import annotations

import re
import textwrap

from driftline.llm import queries
from driftline.llm.license_catalog import CATEGORIES, RULES, SENTENCES
from driftline.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.support.compare import assert_same_rows, get_query_plan

MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to use it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted if:"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display a credit."
BSD_ENDORSEMENT_CLAUSE = "4. No name may be used to endorse or promote products derived from this software without permission."
GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation; either version {} of the License, or (at your option) any
    later version."""


def make_block_comment(*sentences: str) -> str:
    return (
        "/*\n"
        + textwrap.indent(textwrap.fill(" ".join(sentences), 37), " * ")
        + "\n */"
    )


NOTICES = {
    make_block_comment(MIT_GRANT, MIT_NOTICE, 'THE SOFTWARE IS PROVIDED "AS IS".'): (
        ["MIT"],
        "permissive",
    ),
    make_block_comment(
        MIT_GRANT, MIT_NOTICE, "The Software shall be used for Good, not Evil."
    ): (["JSON"], "permissive"),
    make_block_comment(MIT_NOTICE, MIT_GRANT): ([], "unknown"),
    make_block_comment(BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    make_block_comment(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ADVERTISING_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
    ): (["BSD-4-Clause"], "permissive"),
    make_block_comment(
        "All rights reserved.",
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
    ): (
        ["BSD-3-Clause", "All-Rights-Reserved"],
        "permissive",
    ),
    make_block_comment(GNU_NOTICE_TEMPLATE.format("General", 2)): (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    make_block_comment(GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1)): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "This Source Code is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "# SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-only\nint main();": (
        ["AGPL-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT\nint main();": (["MIT"], "permissive"),
    "a | b\nReleased under the MIT Licence. Parts are distributed under GPLv3": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "Available under CC BY 3.0. Available under CC BY 3.0.": (
        ["CC-BY-3.0"],
        "permissive",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "Use of this source code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "This file is not licensed under the GPL.": ([], "unknown"),
    "The MIT License is short, and a driving licence is not.": ([], "unknown"),
    "Sie kam mit dem Zug, right under the Apache helicopter.": ([], "none"),
    "filler words " * 200_000
    + "Licensed under the Apache License, Version 2.0": (["Apache-2.0"], "permissive"),
    **dict.fromkeys(corpus.EDGE_CASE_TEXTS, ([], "none")),
}


def test_identifies_licenses_by_sentence_sequence(spark):
    rows = [(None, text) for text in NOTICES] * 2
    result = scan_licenses(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows), "licenses"
        )
    )
    expected = ((text and text[-200:], *NOTICES[text]) for _, text in rows)
    assert_same_rows(
        result.selectExpr("right(text, 200)", "licenses", "license_category"), expected
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_rules_reference_exactly_the_known_sentences_and_categories():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCES)
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(corpus.create_documents_df(spark, [])).collect() == []


def test_query_finds_every_license_line_without_python_udfs(spark, recorded_dir):
    license_by_line = {
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    result = queries.document_licenses(spark, recorded_dir)
    assert not re.search("Python|Arrow|Pandas|Join", get_query_plan(result))
    rows = corpus.read_texts(recorded_dir)
    expected = (
        (
            doc_id,
            " ".join(name for line, name in license_by_line.items() if line in text),
        )
        for doc_id, text in rows
    )
    assert_same_rows(result.select("doc_id", "licenses"), expected)
