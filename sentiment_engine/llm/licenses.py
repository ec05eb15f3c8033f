"""License detection by ordered signature rules, with built-in functions only.

Each known license has several signatures: an SPDX line, a web address, a
grant ("released under the ... license"), a field ("License: ..."), its title,
and for some the words that its own text begins with. A rule's regular
expression only runs on paragraphs that hold the rule's keyword. Rules are
ordered; a match that lies inside a match of an earlier rule is dropped, so
"GNU Lesser General Public License" is not also reported as the GPL.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiment_engine.llm.native import let, match_spans

# Words are runs of letters, digits and all characters beyond ASCII.
WORD = r"[A-Za-z0-9\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, by the words that must follow each other.
PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}

# label, keyword, SPDX identifier, title, part of the license's web address.
# Longer titles come before the shorter ones that they contain.
LICENSES = [
    ("agpl-3", "affero", r"AGPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?Affero General Public Licen[sc]e(?:,? v(?:ersion|\.)? ?3(?:\.0)?)?", r"gnu\.org/licenses/agpl"),
    ("agpl-3", "agpl", r"AGPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?AGPL(?:,? version)? ?-?v?3(?:\.0)?", r"opensource\.org/licenses?/agpl"),
    ("lgpl-3", "lesser", r"LGPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?Lesser General Public Licen[sc]e,? v(?:ersion|\.)? ?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3"),
    ("lgpl-2.1", "lesser", r"LGPL-2\.1(?:-only|-or-later)?", r"(?:GNU )?Lesser General Public Licen[sc]e,? v(?:ersion|\.)? ?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-2", "library general", r"LGPL-2\.0(?:-only|-or-later)?", r"(?:GNU )?Library General Public Licen[sc]e(?:,? v(?:ersion|\.)? ?2(?:\.0)?)?", r"gnu\.org/licenses/old-licenses/lgpl-2\.0"),
    ("lgpl", "lesser", r"LGPL", r"(?:GNU )?Lesser General Public Licen[sc]e", r"gnu\.org/licenses/lgpl"),
    ("lgpl", "lgpl", r"LGPL-[23](?:\.[01])?(?:-only|-or-later)?", r"(?:GNU )?LGPL(?:(?:,? version)? ?-?v?[23](?:\.[01])?)?", r"opensource\.org/licenses?/lgpl"),
    ("gpl-3", "general public", r"GPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?General Public Licen[sc]e,? v(?:ersion|\.)? ?3(?:\.0)?", r"gnu\.org/licenses/gpl-3"),
    ("gpl-2", "general public", r"GPL-2\.0(?:-only|-or-later)?", r"(?:GNU )?General Public Licen[sc]e,? v(?:ersion|\.)? ?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2"),
    ("gpl", "general public", r"GPL", r"(?:GNU )?General Public Licen[sc]e", r"gnu\.org/licenses/gpl"),
    ("gpl-3", "gpl", r"GPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?GPL(?:,? version)? ?-?v?3(?:\.0)?", r"opensource\.org/licenses?/gpl-3"),
    ("gpl-2", "gpl", r"GPL-2\.0(?:-only|-or-later)?", r"(?:GNU )?GPL(?:,? version)? ?-?v?2(?:\.0)?", r"opensource\.org/licenses?/gpl-2"),
    ("gfdl", "free documentation", r"GFDL-1\.[123](?:-only|-or-later)?", r"(?:GNU )?Free Documentation Licen[sc]e", r"gnu\.org/(?:licenses|copyleft)/fdl"),
    ("apache-2", "apache", r"Apache-2\.0", r"Apache(?: Software)? Licen[sc]e,? v(?:ersion|\.)? ?2(?:\.0)?", r"apache\.org/licenses/LICENSE-2\.0"),
    ("apache-1.1", "apache", r"Apache-1\.1", r"Apache(?: Software)? Licen[sc]e,? v(?:ersion|\.)? ?1\.1", r"apache\.org/licenses/LICENSE-1\.1"),
    ("mit-0", "mit", r"MIT-0", r"MIT No Attribution(?: Licen[sc]e)?", r"opensource\.org/licenses?/mit-0"),
    ("mit", "mit", r"MIT", r"MIT(?:/X11)? Licen[sc]e", r"opensource\.org/licenses?/mit"),
    ("x11", "x11", r"X11", r"X11 Licen[sc]e", r"spdx\.org/licenses/X11"),
    ("isc", "isc", r"ISC", r"ISC Licen[sc]e", r"opensource\.org/licenses?/isc"),
    ("0bsd", "bsd", r"0BSD", r"(?:BSD Zero[- ]Clause|Zero[- ]Clause BSD)(?: Licen[sc]e)?", r"opensource\.org/licenses?/0bsd"),
    ("bsd-4", "bsd", r"BSD-4-Clause", r"(?:original|4-clause|four-clause) BSD(?: Licen[sc]e)?", r"spdx\.org/licenses/BSD-4"),
    ("bsd-3", "bsd", r"BSD-3-Clause", r"(?:(?:new|modified|revised|3-clause|three-clause) BSD|BSD[- ]3-clause)(?: Licen[sc]e)?", r"opensource\.org/licenses?/bsd-3"),
    ("bsd-2", "bsd", r"BSD-2-Clause", r"(?:(?:simplified|2-clause|two-clause|FreeBSD) BSD|BSD[- ]2-clause)(?: Licen[sc]e)?", r"opensource\.org/licenses?/bsd-2"),
    ("bsd", "bsd", r"BSD", r"BSD(?:-style)? Licen[sc]e", r"opensource\.org/licenses?/bsd"),
    ("mpl-2", "mozilla", r"MPL-2\.0", r"Mozilla Public Licen[sc]e(?:,? v(?:ersion|\.)? ?2(?:\.0)?)", r"mozilla\.org/(?:en-US/)?MPL/2\.0"),
    ("mpl-1.1", "mozilla", r"MPL-1\.1", r"Mozilla Public Licen[sc]e(?:,? v(?:ersion|\.)? ?1\.1)", r"mozilla\.org/(?:en-US/)?MPL/1\.1"),
    ("mpl", "mozilla", r"MPL", r"Mozilla Public Licen[sc]e", r"mozilla\.org/(?:en-US/)?MPL"),
    ("epl-2", "eclipse", r"EPL-2\.0", r"Eclipse Public Licen[sc]e(?: -)?,? v(?:ersion|\.)? ?2(?:\.0)?", r"eclipse\.org/legal/epl-(?:v20|2\.0)"),
    ("epl-1", "eclipse", r"EPL-1\.0", r"Eclipse Public Licen[sc]e(?: -)?(?:,? v(?:ersion|\.)? ?1(?:\.0)?)?", r"eclipse\.org/legal/epl-v10"),
    ("eupl-1.2", "european union public", r"EUPL-1\.2", r"European Union Public Licen[sc]e(?:,? v(?:ersion|\.)? ?1\.2)?", r"joinup\.ec\.europa\.eu/.{0,60}eupl"),
    ("cddl-1", "common development", r"CDDL-1\.[01]", r"Common Development and Distribution Licen[sc]e", r"opensource\.org/licenses?/cddl"),
    ("cpl-1", "common public", r"CPL-1\.0", r"Common Public Licen[sc]e", r"opensource\.org/licenses?/cpl"),
    ("bsl-1", "boost", r"BSL-1\.0", r"Boost Software Licen[sc]e", r"boost\.org/LICENSE_1_0"),
    ("artistic-2", "artistic", r"Artistic-2\.0", r"Artistic Licen[sc]e,? (?:v(?:ersion|\.)? ?)?2(?:\.0)?", r"opensource\.org/licenses?/artistic-2"),
    ("artistic-1", "artistic", r"Artistic-1\.0(?:-Perl)?", r"Artistic Licen[sc]e", r"opensource\.org/licenses?/artistic"),
    ("zlib", "zlib", r"Zlib", r"zlib(?:/libpng)? Licen[sc]e", r"opensource\.org/licenses?/zlib"),
    ("unlicense", "unlicense", r"Unlicense", r"The Unlicense", r"unlicense\.org"),
    ("wtfpl", "what the", r"WTFPL", r"Do What The F\S{3,4} You Want To Public Licen[sc]e", r"wtfpl\.net"),
    ("psf-2", "python", r"Python-2\.0", r"Python Software Foundation Licen[sc]e", r"python\.org/.{0,40}license"),
    ("psf-2", "psf", r"PSF-2\.0", r"PSF Licen[sc]e", r"spdx\.org/licenses/PSF"),
    ("ofl-1.1", "open font", r"OFL-1\.1", r"(?:SIL )?Open Font Licen[sc]e", r"scripts\.sil\.org/OFL"),
    ("odbl-1", "open database", r"ODbL-1\.0", r"Open Database Licen[sc]e", r"opendatacommons\.org/licenses/odbl"),
    ("ms-pl", "microsoft", r"MS-PL", r"Microsoft Public Licen[sc]e", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", "microsoft", r"MS-RL", r"Microsoft Reciprocal Licen[sc]e", r"opensource\.org/licenses?/ms-rl"),
    ("cc0", "cc0", r"CC0-1\.0", r"(?:Creative Commons )?CC0(?: 1\.0)?(?: Universal)?", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-sa", "cc", r"CC-BY-NC-SA-\d\.\d", r"(?:CC[- ]BY-NC-SA|CC Attribution-Non-?Commercial-Share-?Alike)(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc-nd", "cc", r"CC-BY-NC-ND-\d\.\d", r"(?:CC[- ]BY-NC-ND|CC Attribution-Non-?Commercial-No-?Deriv(?:ative)?s)(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc", "cc", r"CC-BY-NC-\d\.\d", r"CC[- ]BY-NC(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-sa", "cc", r"CC-BY-SA-\d\.\d", r"CC[- ]BY-SA(?: \d\.\d)?", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by-nd", "cc", r"CC-BY-ND-\d\.\d", r"CC[- ]BY-ND(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by", "cc", r"CC-BY-\d\.\d", r"CC[- ]BY(?: \d\.\d)", r"creativecommons\.org/licenses/by/"),
    ("cc-by-nc-sa", "creative commons", r"CC-BY-NC-SA", r"Creative Commons Attribution-Non-?Commercial-Share-?Alike(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "creative commons", r"CC-BY-NC", r"Creative Commons Attribution-Non-?Commercial(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-sa", "creative commons", r"CC-BY-SA", r"Creative Commons Attribution-Share-?Alike(?: \d\.\d)?", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by-nd", "creative commons", r"CC-BY-ND", r"Creative Commons Attribution-No-?Deriv(?:ative)?s(?: \d\.\d)?", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by", "creative commons", r"CC-BY", r"Creative Commons Attribution(?: \d\.\d)?", r"creativecommons\.org/licenses/by/"),
    ("proprietary", "all rights reserved", r"LicenseRef-Proprietary", r"proprietary and confidential.{0,40}all rights reserved", r"spdx\.org/licenses/LicenseRef-Proprietary"),
]

# label, keyword, and what the license's own text begins with or alone has. More special texts come first.
TEXTS = [
    ("bsl-1", "person or organization", r"Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("mit", "any person obtaining", r"Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("isc", "with or without fee", r"Permission to use, copy, modify,? (?:and/or|and) distribute this software for any purpose with or without fee"),
    ("bsd-4", "advertising materials", r"All advertising materials mentioning features or use of this software must display"),
    ("bsd-3", "nor the names of", r"Neither the name.{1,200}nor the names of (?:its|the|their) contributors may be used"),
    ("bsd", "source and binary forms", r"Redistributions? and use in source and binary forms,? with or without modification,? (?:are|is) permitted"),
    ("zlib", "as-is", r"This software is provided 'as-is', without any express or implied warranty"),
    ("unlicense", "unencumbered", r"This is free and unencumbered software released into the public domain"),
    ("cc0", "public domain", r"has dedicated the work to the public domain by waiving all"),
]

# kind of signature, confidence, how the license's own part is framed. Earlier kinds win.
SIGNATURES = [
    ("identifier", 1.0, r"SPDX-License-Identifier:\s*{spdx}"),
    ("address", 0.95, r"https?://(?:www\.)?{address}[^\s<>\"]*"),
    ("grant", 0.95, r"(?:licen[sc]ed|released|distributed|published|available|provided)\s+under\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?{title}"),
    ("field", 0.9, r"licen[sc]es?[\"']?\s*[:=]\s*[\"'(\[]*(?:the\s+)?(?:{spdx}|{title})"),
    ("title", 0.8, r"(?:the\s+)?{title}"),
]

# Every match of a rule holds one of these, so texts and paragraphs without them are skipped.
KEYWORDS = ["licens", "licenc", "spdx", "creative", "cc-by", "cc by", "cc attribution", "cc0", "gpl", "bsd", "wtfpl",
            "attribution", "all rights", "://", *[keyword for _, keyword, _ in TEXTS]]


def spaced(pattern: str) -> str:
    """Let each blank of a pattern stand for any white space, also where it may be missing or one of several characters."""
    return pattern.replace("[- ]", r"[-\s]").replace(" ?", r"\s*").replace(" ", r"\s+")


def rule_table() -> list[tuple[int, str, str, float, str]]:
    """All rules in order: rank, keyword, regular expression, confidence, label. A pattern counts once."""
    rules = [(keyword, spaced(text), 0.95, label) for label, keyword, text in TEXTS]
    for kind, confidence, frame in SIGNATURES:
        for label, keyword, spdx, title, address in LICENSES:
            gate = {"identifier": "spdx", "address": "://", "field": "licen"}.get(kind, keyword)
            rules.append((gate, spaced(frame.format(spdx=spdx, title=title, address=address)), confidence, label))
    first = {pattern: (gate, confidence, label) for gate, pattern, confidence, label in reversed(rules)}
    ordered = [pattern for pattern in dict.fromkeys(pattern for _, pattern, *_ in rules)]
    return [(rank, first[own][0], rf"(?i)(?<!{WORD}){own}(?!{WORD})", *first[own][1:]) for rank, own in enumerate(ordered)]


def folded(text: Column) -> Column:
    """Lower case with single spaces, so that a keyword of several words is found across a line break."""
    return F.regexp_replace(F.lower(text), r"\s\s+|[\t-\r]", " ")


def holds_keyword(text: Column) -> Column:
    return let(folded(text), lambda low: reduce(or_, [F.contains(low, F.lit(word)) for word in KEYWORDS]))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "++")).cast("long")


def phrase_places(text: Column, n_words: Column, words: list[str]) -> Column:
    """Number of places of a phrase, and the first and last of them in words from 0."""
    pattern = rf"(?i)(?<!{WORD})" + GAP.join(words) + rf"(?!{WORD})"
    likely = let(F.lower(text), lambda low: reduce(and_, [F.contains(low, F.lit(word)) for word in sorted(words, key=len, reverse=True)]))
    nowhere = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"),
                       F.lit(None).cast("long").alias("last"))
    places = let(F.split(text, pattern, -1), lambda gaps: F.when(F.size(gaps) < 2, nowhere).otherwise(F.struct(
        (F.size(gaps) - 1).cast("long").alias("n"), count_words(gaps[0]).alias("first"),
        (n_words - count_words(F.element_at(gaps, -1)) - len(words)).alias("last"))))
    return F.when(likely, places).otherwise(nowhere)


def detections(paragraph: Column) -> Column:
    """Matches of all rules in one paragraph that no match of an earlier rule contains."""
    fields = ("rank", "keyword", "pattern", "confidence", "label")
    rules = F.from_json(F.lit(json.dumps([dict(zip(fields, rule, strict=True)) for rule in rule_table()])),
                        "array<struct<rank:int,keyword:string,pattern:string,confidence:double,label:string>>")
    likely = let(folded(paragraph), lambda low: F.filter(rules, lambda rule: F.contains(low, rule["keyword"])))
    found = F.flatten(F.transform(likely, lambda rule: F.transform(
        match_spans(paragraph, rule["pattern"]), lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), rule["rank"].alias("rank"),
            rule["confidence"].alias("confidence"), rule["label"].alias("label")))))
    return let(found, lambda all_: F.filter(all_, lambda one: ~F.exists(all_, lambda other: (
        (other["rank"] < one["rank"]) & (other["start"] <= one["start"]) & (other["end"] >= one["end"])))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in each whole text, one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (smallest and largest of those places,
    else null), ``base_labels``, ``labels`` (the rules' too) and ``score``,
    the highest confidence. Needs ``doc_id`` and ``text``. A null or empty text
    has no words, no labels and score 0.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_words", count_words(F.col("text")))
    phrase = lambda label, words: let(phrase_places(F.col("text"), F.col("n_words"), words), lambda p: F.struct(
        p["n"].alias("n"), p["first"].alias("first"), p["last"].alias("last"), F.lit(label).alias("label")))
    rows = rows.select(
        "doc_id", "n_words", F.array(*[phrase(*item) for item in PHRASES.items()]).alias("phrases"),
        F.when(holds_keyword(F.col("text")), F.flatten(F.transform(
            F.filter(F.split("text", r"\n\s*\n", -1), holds_keyword), detections))).alias("found"))
    base = F.filter("phrases", lambda p: p["n"] > 0)
    found = F.coalesce("found", F.array())
    return rows.select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.transform(base, lambda p: p["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(
            F.transform(base, lambda p: p["label"]), F.transform(found, lambda d: d["label"])))), ",").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.transform(base, lambda p: F.lit(0.9)),
                                        F.transform(found, lambda d: d["confidence"].cast("double")))),
                   F.lit(0.0)).alias("score"))
