"""Recognising licences by the sentences they are made of.

Texts are cut into sentences, which are normalised and looked up among known
licence sentences. A licence is a rule: an ordered list of sentence ids that
must follow one another in the text, with anything between them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and notices, by id. Case, punctuation and white space don't matter.
SENTENCES = {
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit-grant": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""],
    "mit-notice-kept": ["""The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software"""],
    "isc-grant": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0",
                        """Licensed under the Apache License, Version 2.0 (the "License")"""],
    "apache-2-use": ["you may not use this file except in compliance with the License"],
    "bsd-grant": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met"""],
    "bsd-source": ["""Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer"""],
    "bsd-binary": ["""Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution"""],
    "bsd-names": ["""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission"""],
    "gpl-2-notice": ["This work is licensed under the GNU General Public License, version 2"],
    "gpl-3-notice": ["This work is licensed under the GNU General Public License, version 3"],
    "gpl-free": ["This program is free software"],
    "gpl-2-terms": ["""you can redistribute it and/or modify it under the terms of the GNU General Public License as published
        by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"""],
    "gpl-3-terms": ["""you can redistribute it and/or modify it under the terms of the GNU General Public License as published
        by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"""],
    "mpl-2-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-notice": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0",
                        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "rights-reserved": ["All rights reserved"],
}

# Licences as ordered rules of sentence ids; a licence may have several.
LICENCES = {
    "Apache-2.0": [["apache-2-notice"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "CC-BY-4.0": [["cc-by-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-notice"]],
    "GPL-2.0": [["gpl-2-notice"], ["gpl-free", "gpl-2-terms"]],
    "GPL-3.0": [["gpl-3-notice"], ["gpl-free", "gpl-3-terms"]],
    "ISC": [["isc-grant"]],
    "MIT": [["mit-notice"], ["mit-grant", "mit-notice-kept"]],
    "MPL-2.0": [["mpl-2-terms"]],
    "Unlicense": [["unlicense"]],
    "all-rights-reserved": [["rights-reserved"]],
}
SENTENCE_END = r"(?<=[.;:!?])(?<!\bv\.)\s+"  # "v. 2.0" is one term
# The clause on endorsement names whoever holds the rights; a full stop in that name ("Inc.") may have cut off its beginning.
ENDORSEMENT = r"^(?:(?:neither|nor) the names? of .* may|the names? of .* may not) be used to endorse"
ANY_HOLDER = "names may not be used to endorse"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, with one space for anything between them, and no name in the clause on endorsement."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " ")), ENDORSEMENT, ANY_HOLDER)


def sentence_ids(text: Column, ends: str, known: Column, openings: str) -> Column:
    """Ids of the licence sentences of ``text`` in their order; only sentences with a known first word are normalised."""
    likely = F.filter(F.split(text, ends), lambda s: F.rlike(s, F.lit(openings)))
    return F.filter(F.transform(likely, lambda s: known[normalised(s)]), lambda i: i.isNotNull())


def with_licences(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                  licences: dict[str, list[list[str]]] = LICENCES) -> DataFrame:
    """``docs`` with ``licence_sentences`` (ids in order) and ``licences`` (names, sorted).

    Sentences may stand on lines of their own or run over several lines; both
    readings of a text are matched, and the longer list of ids is returned. A
    licence whose rule is part of another matched one's is left out, as the
    two-clause form is part of the three-clause one. Null and empty texts have
    no licences.
    """
    plain = {i: [" ".join("".join(c if c.isascii() and c.isalnum() else " " for c in s.lower()).split()) for s in texts]
             for i, texts in sentences.items()}
    known = F.create_map(*[F.lit(x) for i, texts in plain.items() for s in texts for x in (re.sub(ENDORSEMENT, ANY_HOLDER, s), i)])
    first_words = {s.split()[0] for texts in plain.values() for s in texts} | {"neither", "nor", "the"}
    openings = r"(?i)^\W*(?:" + "|".join(sorted(first_words)) + r")\b"
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({"_lines": sentence_ids(text, SENTENCE_END + r"|\n\s*", known, openings),
                              "_running": sentence_ids(text, SENTENCE_END + r"|\n\s*\n\s*", known, openings)})
    names = []
    for name, rules in sorted(licences.items()):
        matched = F.lit(False)
        for ids in rules:
            pattern = "%|" + "|%|".join(ids) + "|%"
            for column in ("_lines", "_running"):
                matched = matched | F.concat(F.lit("||"), F.array_join(column, "||"), F.lit("||")).like(pattern)
        wider = [other for other, more in licences.items() if other != name and any(set(a) < set(b) for a in rules for b in more)]
        names.append(F.struct(F.when(matched, F.lit(name)).alias("name"), F.array(*map(F.lit, wider)).cast("array<string>").alias("wider")))
    matches = F.filter(F.array(*names), lambda m: m["name"].isNotNull())
    found = found.withColumn("_matches", F.when((F.size("_lines") > 0) | (F.size("_running") > 0), matches)
                             .otherwise(F.array().cast("array<struct<name:string,wider:array<string>>>")))
    all_names = F.transform("_matches", lambda m: m["name"])
    kept = F.filter("_matches", lambda m: ~F.arrays_overlap(m["wider"], all_names))
    longer = F.when(F.size("_running") > F.size("_lines"), F.col("_running")).otherwise(F.col("_lines"))
    return (found.withColumns({"licence_sentences": longer, "licences": F.transform(kept, lambda m: m["name"])})
            .drop("_lines", "_running", "_matches"))
