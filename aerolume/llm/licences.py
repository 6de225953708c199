"""Licences recognised from their sentences.

Every sentence of a document is brought to a plain form and looked up among
the known licence sentences; the identifiers found, in order, are then matched
against the licences' own sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentences of well-known licences and licence notices, in plain form.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-header": "licensed under the apache license version 2.0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v. 2.0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# The GNU licences by their names and versions.
GNU = {
    "GPL": ("gnu general public license", ["2.0", "3.0"]),
    "LGPL": ("gnu lesser general public license", ["2.1", "3.0"]),
    "AGPL": ("gnu affero general public license", ["3.0"]),
}
GNU_TERMS = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
GNU_VERSION = "either version {} of the license or at your option any later version"

# Names that one-line notices give to licences.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache 2.0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license 2.0", "mozilla public license version 2.0", "mpl 2.0"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2.0", "gnu gpl v2", "gpl v2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3.0", "gnu gpl v3", "gpl v3", "gplv3"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license v3.0", "gnu lgpl v3", "lgpl v3", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3.0", "gnu agpl v3", "agpl v3", "agplv3"],
    "CC-BY-4.0": ["cc by 4.0", "creative commons attribution 4.0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4.0", "creative commons attribution sharealike 4.0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4.0", "creative commons attribution noncommercial 4.0 international license"],
}
VERBS = ["licensed", "released", "distributed"]
# What may stand around that in the sentence.
NOTICE_START = r"^(?:(?:this|the) [a-z]+ is )?(licensed|released|distributed) under (?:the terms of )?(?:the |an? )?"
NOTICE_END = r" see (?:the )?license[a-z .]*$"

# Identifiers that SPDX lines give.
SPDX = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]

# Each licence's sentences in their order; a document matches if it holds them one after the other.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense"]),
]


def _gnu_notices() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """The notices that the GNU licences ask for, whether a comma or a semicolon stands before the version."""
    sentences, rules = {}, []
    for family, (name, versions) in GNU.items():
        terms = GNU_TERMS.format(name)
        sentences[f"{family}-terms"] = terms
        for version in versions:
            number = GNU_VERSION.format(version.removesuffix(".0"))
            sentences |= {f"version-{version}": number, f"{family}-{version}-terms": f"{terms} {number}"}
            rules += [(f"{family}-{version}-or-later", ids) for ids in ([f"{family}-terms", f"version-{version}"], [f"{family}-{version}-terms"])]
    return sentences, rules


def _one_line_notices() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Notices such as "Released under the MIT License", and SPDX lines; each sentence is its own identifier."""
    stated = {f"{verb} under {name}": licence for licence, names in NAMES.items() for name in names for verb in VERBS}
    stated |= {"spdx license identifier " + licence.lower().replace("-", " "): licence for licence in SPDX}
    return {s: s for s in stated}, [(licence, [s]) for s, licence in stated.items()]


for _sentences, _rules in (_gnu_notices(), _one_line_notices()):
    SENTENCES |= _sentences
    RULES += _rules


_END = "\x01"


def plain_sentences(text: Column, wrapped: bool = False) -> Column:
    """The sentences in lower case, a-z, 0-9 and inner full stops only.

    A sentence ends at a full stop that no letter or digit follows, except in
    ``v. 2``, at a semicolon, colon or question mark, at a bar and at a line's
    end; in ``wrapped`` text it runs on over line ends up to an empty line.  The
    colon of an SPDX line does not end it.
    """
    line_end = r"\n[^\p{L}\p{N}\n]*+(?=\n)" if wrapped else r"\n"
    ended = F.regexp_replace(F.lower(text), rf"(?<!\bv(?=\. ?\d))\.(?![\p{{L}}\d])|[;?|]|(?<!spdx-license-identifier):|{line_end}", _END)
    plain = F.regexp_replace(ended, rf"[^a-z0-9.{_END}]+", " ")
    # The licence names the holder here.
    return F.split(F.regexp_replace(
        plain, rf"neither the name of [^{_END}]{{1,200}}? nor the names of", "neither the name of the copyright holder nor the names of"
    ), _END)


def _core(sentence: Column) -> Column:
    """A one-line notice without the words around it; any other sentence as it is."""
    return F.regexp_replace(F.regexp_replace(F.trim(sentence), NOTICE_START, "$1 under "), NOTICE_END, "")


def _cues(sentences: dict[str, str]) -> list[str]:
    """A few words such that every sentence holds at least one of them."""
    left, cues = [set(s.split()) for s in sentences.values()], []
    while left:
        words = sorted({w for s in left for w in s}, key=lambda w: (-sum(w in s for s in left if len(w) > 5), -len(w), w))
        cues.append(words[0])
        left = [s for s in left if words[0] not in s]
    return cues


def licence_matches(documents: DataFrame, sentences: dict[str, str] | None = None,
                    rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``doc_id, licence, sentences, at``: every licence that a document states.

    ``sentences`` is the number of licence sentences that the longest matching
    rule has and ``at`` the number of the document's sentence where it first
    begins.  Texts are read line by line and as wrapped lines; of the rules that
    fit at one place the longest counts.  Documents without a known licence, NULL texts included, give no
    row.  Only texts with a word of some known sentence are split.  Rows that repeat a ``doc_id`` are read as one document.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    spark = documents.sparkSession
    known = spark.createDataFrame([(v, k) for k, v in sentences.items()], "sentence string, id string").withColumn("sentence", _core(F.col("sentence")))
    ordered = spark.createDataFrame([(name, ids, ids[0]) for name, ids in rules], "licence string, ids array<string>, id string")
    lower = F.lower("text")
    possible = F.lit(False)
    for cue in _cues(sentences):
        possible = possible | lower.contains(cue)
    text = F.col("text")
    read = documents.where(possible).select(
        "doc_id", F.posexplode(F.array(plain_sentences(text), plain_sentences(text, wrapped=True))).alias("reading", "said")
    )
    said = read.select("doc_id", "reading", F.posexplode("said").alias("at", "sentence"))
    named = said.withColumn("sentence", _core(F.col("sentence"))).join(F.broadcast(known), "sentence").select("doc_id", "reading", "at", "id")
    in_order = named.groupBy("doc_id", "reading").agg(F.sort_array(F.collect_set(F.struct("at", "id"))).alias("found"))
    starts = in_order.select("doc_id", "reading", "found", F.posexplode("found").alias("k", "first")).select(
        "doc_id", "reading", "found.id", "k", F.col("first.at").alias("at"), F.col("first.id").alias("first")
    )
    matched = starts.join(F.broadcast(ordered.withColumnRenamed("id", "first")), "first").where(
        F.slice("id", F.col("k") + 1, F.size("ids")) == F.col("ids")
    )
    longest = F.max(F.size("ids")).over(Window.partitionBy("doc_id", "reading", "k"))
    matched = matched.withColumn("longest", longest).where(F.size("ids") == F.col("longest"))
    return matched.groupBy("doc_id", "licence").agg(
        F.max("longest").alias("sentences"), F.min(F.struct("reading", "at"))["at"].alias("at")
    )
