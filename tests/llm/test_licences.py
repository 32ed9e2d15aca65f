"""Licence recognition on notices, whole licences and texts without any."""

from __future__ import annotations

import pytest

from martsmith.llm import licences
from martsmith.llm.licences import SENTENCES, find_licences
from tests.llm.rows import by_id, documents

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


@pytest.mark.parametrize("text, found", [
    (MIT, ["MIT"]),
    ("A title without a stop\nReleased under the MIT License.", ["MIT"]),
    ("Text.  LICENSED under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"]),
    ("Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.", ["MIT", "Apache-2.0"]),
    ("The licence was never mentioned again.", []),
    ("Permission is hereby granted.", []),
    ("", []),
    (None, []),
    ("word " * 50_000 + ". This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
])
def test_texts(spark, text, found):
    docs = documents(spark, [(1, text), (1, text)]).withColumnRenamed("lang", "licences")
    rows = find_licences(docs).collect()
    assert [r.licences for r in rows] == [found, found]


def test_specific_rules_come_before_general_ones(spark):
    bsd = [SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    docs = documents(spark, {1: "\n".join(bsd), 2: "\n".join(bsd[:3]), 3: "\n".join(bsd[1:])})
    found = {k: r.licences for k, r in by_id(find_licences(docs)).items()}
    assert found == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: []}


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of {} nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""

FREE = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""


@pytest.mark.parametrize("text, found", [
    (BSD.format("Example Inc."), "BSD-3-Clause"),
    (BSD.format("the copyright holder"), "BSD-3-Clause"),
    (BSD.split("3. ")[0], "BSD-2-Clause"),
    (FREE.format("program", ":", "", ",", "3"), "GPL-3.0-or-later"),
    (FREE.format("program", ";", "", ";", "2"), "GPL-2.0-or-later"),
    (FREE.format("library", ";", "Lesser ", ";", "2.1"), "LGPL-2.1-or-later"),
    (FREE.format("program", ":", "Lesser ", ",", "3"), "LGPL-3.0-or-later"),
    (FREE.format("program", ":", "Affero ", ",", "3"), "AGPL-3.0-or-later"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", "CC-BY-NC-ND-3.0"),
    ("To the extent possible under law, A. Author has waived all copyright and\nrelated or neighboring rights to this work.", "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "MPL-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
     "provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
])
def test_usual_notices(spark, text, found):
    assert find_licences(documents(spark, {1: text})).first().licences == [found]


def test_every_known_sentence_has_a_sign_and_is_found(spark):
    forms = [(i, s) for i, s in enumerate(s for forms in SENTENCES.values() for s in forms)]
    names = [name for name, forms in SENTENCES.items() for _ in forms]
    found = by_id(find_licences(documents(spark, forms)))
    missing = [s for i, s in forms if names[i] not in found[i].sentence_ids]
    assert missing == []


def test_whole_table_against_the_notices_in_it(spark, sf001):
    from martsmith.llm.text import read_table

    notices = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    rows = by_id(licences.document_licences(spark, sf001))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        expected = {name for notice, name in notices.items() if notice in text}
        assert set(filter(None, rows[i].licences.split(","))) == expected


def test_no_documents(spark):
    assert find_licences(documents(spark, {})).collect() == []
