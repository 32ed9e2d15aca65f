"""Recognise licences by their sentences.

Texts are cut into sentences, sentences are normalised (lower case, letters and
digits only) and looked up in a table of known licence sentences.  The sequence
of identifiers found in a document is then matched against ordered licence
rules: a rule fits where its identifiers follow each other, and what it matched
is no longer there for later rules, so specific licences come first.

A sentence may span lines, and a line may hold a notice without a full stop
before it.  Both readings are looked up: sentences across lines, and each line
by itself.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import read_table

# Known sentences by identifier, as they stand in the licences and notices.
SENTENCES = {
    "mit-release": ["Released under the MIT License.", "Licensed under the MIT License.",
                    "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-endorse": [f"Neither the name of the copyright holder nor the names of {whose} contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission."
                    for whose in ("its", "any")],
    "apache-2": ["Licensed under the Apache License, Version 2.0.",
                 "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-comply": ["you may not use this file except in compliance with the License."],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3.",
              "Licensed under the GNU General Public License, version 3."],
    "gpl-2": ["This work is licensed under the GNU General Public License, version 2.",
              "Licensed under the GNU General Public License, version 2."],
    "gpl-free": ["This program is free software:", "This program is free software;",
                 "This library is free software:", "This library is free software;"],
    "gpl-terms-3": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version."],
    "gpl-terms-2": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation;"],
    **{f"gpl-version-{v}": [f"either version {v} of the License, or (at your option) any later version."] for v in ("2", "2.1", "3")},
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
              "This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "isc": [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."
            for both in ("and", "and/or")],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "Licensed under CC0 1.0.", "This work is licensed under CC0 1.0."],
}
for _family, _name in (("lgpl", "Lesser"), ("agpl", "Affero")):
    _terms = (f"you can redistribute it and/or modify it under the terms of the GNU {_name} General Public License as "
              "published by the Free Software Foundation")
    SENTENCES[f"{_family}-terms"] = [f"{_terms};"]
    SENTENCES[f"{_family}-terms-3"] = [f"{_terms}, either version 3 of the License, or (at your option) any later version."]

# Creative Commons licences: the words for their conditions, and what follows the version in their names.
CC_CONDITIONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
for _kind, _version in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), CC_VERSIONS):
    _full = "-".join(CC_CONDITIONS[c] for c in _kind.split("-"))
    if _version != "4.0":
        _full = _full.replace("NoDerivatives", "NoDerivs")
    _names = [f"CC {_kind} {_version}"] + [
        f"{article} Creative Commons {_full} {_version} {CC_VERSIONS[_version]} License" for article in ("a", "the")
    ]
    SENTENCES[f"cc-{_kind.lower()}-{_version}"] = [
        f"{opening} {name}." for name in _names for opening in ("Licensed under", "This work is licensed under")
    ]

# Ordered: (licence, identifiers that follow each other).
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-release", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-release"]),
    ("Apache-2.0", ["apache-2", "apache-comply"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-terms-3"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms-2", "gpl-version-2"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-terms-2", "gpl-version-3"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl-terms-3"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl-terms", "gpl-version-3"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl-terms", "gpl-version-2.1"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl-terms-3"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl-terms", "gpl-version-3"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("MPL-2.0", ["mpl-2"]),
    ("ISC", ["isc"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-1.0"]),
    *((name.upper(), [name]) for name in SENTENCES if name.startswith("cc-")),
]

# Each known sentence has one of these, so texts without any need no cutting.
_SIGNS = r"(?i)licen[sc]e|permission|redistribut|copyright|free software|public domain"

_END = r"(?<=[.!?:;])\s+|\n\s*\n"
_NOISE = r"[^a-z0-9]+"

# Some sentences begin with the name of whoever uses them, which may hold a full stop; they count from these words on.
_NAMED = r"^.*(?=nor the names of (?:its|any) contributors |has waived all copyright and related )"


def normalised(sentence: str) -> str:
    return re.sub(_NAMED, "", re.sub(_NOISE, " ", sentence.lower()).strip())


def _identifiers(text: Column, cut_at: str) -> Column:
    """Identifiers of the known sentences of ``text``, in order, each between spaces."""
    known = {normalised(s): name for name, forms in SENTENCES.items() for s in forms}
    lookup = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    plain = F.transform(
        F.split(text, cut_at), lambda s: F.regexp_replace(F.trim(F.regexp_replace(F.lower(s), _NOISE, " ")), _NAMED, "")
    )
    found = F.array_compact(F.transform(plain, lambda s: F.element_at(lookup, s)))
    return F.array_join(F.transform(found, lambda s: F.concat(F.lit(" "), s, F.lit(" "))), "")


def _licences(identifiers: Column) -> Column:
    """Names of the rules that fit, in rule order; a rule uses up what it matched."""
    rule = "struct<name:string,ids:string>"
    rules = F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(ids) + " ").alias("ids")) for name, ids in RULES
    )).cast(f"array<{rule}>")
    start = F.struct(identifiers.alias("left"), F.array().cast("array<string>").alias("names"))

    def apply(state: Column, r: Column) -> Column:
        fits = F.contains(state["left"], r["ids"])
        return F.struct(
            F.when(fits, F.replace(state["left"], r["ids"], F.lit(" | "))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["names"], r["name"])).otherwise(state["names"]).alias("names"),
        )

    return F.aggregate(rules, start, apply, lambda state: state["names"])


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids`` and ``licences`` (arrays; empty where none is known).

    Null and empty texts have no licence.  Whole texts are read; equal rows get
    equal answers; columns of ``docs`` with these two names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    signed = F.when(F.regexp_like(body, F.lit(_SIGNS)), body).otherwise("")
    cut = docs.withColumns({"_across": _identifiers(signed, _END), "_lines": _identifiers(signed, r"\n")})
    ids = lambda c: F.array_remove(F.split(F.col(c), " +"), "")
    return cut.withColumns(
        {
            "sentence_ids": F.when(F.length("_across") >= F.length("_lines"), ids("_across")).otherwise(ids("_lines")),
            "licences": F.array_union(_licences(F.col("_across")), _licences(F.col("_lines"))),
        }
    ).drop("_across", "_lines")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence sentences and licences, comma-joined; empty where none is known."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licences(docs).select(
        "doc_id",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        F.array_join("licences", ",").alias("licences"),
        F.size("licences").alias("n_licences"),
    )
