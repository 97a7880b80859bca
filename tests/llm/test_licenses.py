"""Tests for license detection on common notice wordings. The copyright holders are fictional."""

from proxylake.llm.licenses import license_findings, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)

BSD_GRANT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_ENDORSEMENT = """ * 3. Neither the name of Example nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.
The above copyright notice and this permission notice shall be included in all copies of the Software."""

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    MIT: (["MIT"], "permissive"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "DISTRIBUTED UNDER THE GPLv2": (["GPL-2.0"], "copyleft"),
    "# you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
    "# Licence as published by the Free Software Foundation; either version 2.1": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Text is available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": (
        ["BSD-3-Clause"],
        "permissive",
    ),
    "This work has been dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_BINARY + BSD_SOURCE + BSD_ENDORSEMENT: ([], "unknown"),
    "All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "Code released under the MIT License. Images: all rights reserved.": (
        ["All-Rights-Reserved", "MIT"],
        "reserved",
    ),
    "Released under the MIT License.\n" * 3000: (["MIT"], "permissive"),
    f"{generate_text(0, 100_000)}\nLicensed under CC BY 3.0.": (
        ["CC-BY-3.0"],
        "permissive",
    ),
    "Licensed under the Example Community License.": ([], "unknown"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "I read about the MIT License and the GPL. Er kam mit dem Zug.": ([], "unlicensed"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "unlicensed")),
}


def test_detects_license_notices_by_sentence_order(spark):
    rows = [(None, text) for text in LICENSE_NOTICE_CASES] * 2
    findings = scan_licenses(
        with_colliding_columns(make_texts_df(spark, rows))
    ).collect()
    assert [(row.licenses, row.usage) for row in findings] == list(
        LICENSE_NOTICE_CASES.values()
    ) * 2
    assert_colliding_columns_preserved(findings)


def test_sample_findings_match_reference_phrase_search(spark, sample_dir):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        "MIT": "mit license",
    }
    expected = {
        doc_id: ",".join(
            license_id
            for license_id, phrase in phrases.items()
            if phrase in text.lower()
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses
        for row in license_findings(spark, sample_dir).collect()
    } == expected


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_texts_df(spark, [])).isEmpty()
