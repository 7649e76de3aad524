from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, to_multiset, documents
from visitledger.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from visitledger.llm.license_scan import scan_licenses

# Abridged license texts with fictitious copyright holders.
MIT = [
    "Copyright (c) 2021 Jo Doe",
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    "IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.",
]
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted:\n * - Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Acme nor others may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY ACME "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE VOID.',
    "IN NO EVENT SHALL ACME BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL DAMAGES.",
]


def make_block_comment(sentences):
    return "/*\n * " + "\n *\n * ".join(sentences) + "\n */"


CASES = [
    (make_block_comment(MIT), ["MIT"], "permissive"),
    (make_block_comment([*MIT[:2], *MIT[3:]]), ["MIT-0"], "permissive"),
    (
        make_block_comment(
            [*MIT[:3], "The Software shall be used for Good, not Evil.", *MIT[3:]]
        ),
        ["JSON"],
        "restricted",
    ),
    (
        make_block_comment([*MIT[:3], "Resale needs written permission.", *MIT[3:]]),
        [],
        "unknown",
    ),
    (make_block_comment(MIT[::-1]), [], "unknown"),
    (make_block_comment(BSD), ["BSD-3-Clause"], "permissive"),
    (make_block_comment([*BSD[:2], *BSD[3:]]), ["BSD-2-Clause"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "Licenced under the GNU General Public Licence, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
        "# Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License, or (at your option) any later version.",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("Dual licensed under MIT or GPLv2", ["MIT", "GPL-2.0-only"], "copyleft"),
    ("some words\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Photo licensed under CC BY 2.0.", ["CC-BY-2.0"], "permissive"),
    ("Published under CC BY-NC-SA 2.5", ["CC-BY-NC-SA-2.5"], "restricted"),
    (
        "Map data is available under the Open Database License.",
        ["ODbL-1.0"],
        "copyleft",
    ),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("Licensed under the Business Source License 1.1", ["BUSL-1.1"], "restricted"),
    (
        "You may modify this document under the terms of the GNU Free Documentation License, "
        "Version 1.3 or any later version.",
        ["GFDL-1.3-or-later"],
        "copyleft",
    ),
    ("This isn't licensed under the MIT License.", [], "unknown"),
    ("It may not be distributed under the MIT License.", [], "unknown"),
    ("It has not yet been released under the MIT License.", [], "unknown"),
    ("Released under CC0.", ["CC0-1.0"], "public_domain"),
    (f"{LONG_TEXT}. RELEASED!! UNDER!! THE!! MIT!! LICENSE", ["MIT"], "permissive"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Copyright 2020 Acme. All rights reserved.", [], "reserved"),
    ("Sie kommt mit dem Zug.", [], "none"),
]


def test_detects_license_from_sentence_sequence(spark):
    result_df = scan_licenses(
        documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    assert [row[1:3] for row in sorted(result_df.collect())] == [
        case[1:] for case in CASES
    ]


def test_edge_case_rows_have_no_license(spark):
    result_df = scan_licenses(documents(spark, EDGE_CASE_ROWS))
    assert to_multiset(result_df) == to_multiset(
        (row[0], [], "none", [], []) for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_reference_only_known_sentences_and_categories():
    assert {name for rule in RULES for name in rule.sentences.split()} <= set(
        SENTENCE_PATTERNS
    )
    assert {rule.category for rule in RULES} == set(CATEGORIES)
