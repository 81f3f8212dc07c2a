"""License scans with a positional index of rare words.

The words that few license texts share (those of the highest inverse document
frequency among the texts) are indexed with the texts and places where they stand.
Each such word of a document leads to a text and to where that text would start; the
text is there if at least half of its rare words stand in line with that start, and
its key phrases do too. Which words are rare depends on the license texts alone, so
a document gets the same labels in any table, and a further license costs a document
nothing unless it shares rare words with it.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RARE_WORDS = 6  # indexed words of a license text, at most
LEAST_SHARE = 0.5  # of a text's rare words that must stand in line
SLACK = 4  # words by which they may be off: notices add some, such as (the "License")
SLOTS = 4096  # of the index, found by a word's checksum

PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))


class License(NamedTuple):
    """A license text: its label, a characteristic passage, and the phrases of the
    passage that a document must hold."""

    label: str
    passage: str
    phrases: tuple[str, ...]


PASSAGES = (
    License("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            ("hereby granted free of charge",)),
    License("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted", ("for any purpose with or without fee",)),
    License("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    License("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
            ("gnu general public license", "published by the free software foundation")),
    License("cc0", "has waived all copyright and related or neighboring rights to this work",
            ("neighboring rights to this work",)),
    License("unlicense", "This is free and unencumbered software released into the public domain",
            ("unencumbered software released into the public domain",)),
    License("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
            "authors be held liable for any damages arising from the use of this software",
            ("authors be held liable for any damages arising from the use",)),
    License("bsl-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
            "the software and accompanying documentation covered by this license",
            ("accompanying documentation covered by this license",)),
)

# Label, identifier in license tags, and the names by which notices call the license.
NAMES = (
    ("0bsd", "0BSD", "BSD Zero Clause License", "Zero-Clause BSD"),
    ("afl", "AFL", "Academic Free License"),
    ("agpl", "AGPL", "GNU Affero General Public License"),
    ("apache-2.0", "Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ("apsl", "APSL", "Apple Public Source License"),
    ("artistic", "Artistic", "Perl Artistic License", "Artistic License 1.0", "Artistic License 2.0"),
    ("beerware", "Beerware", "Beer-Ware License"),
    ("blueoak", "BlueOak", "Blue Oak Model License"),
    ("bsd", "BSD", "BSD License", "2-Clause BSD", "3-Clause BSD", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
    ("bsl-1.0", "BSL-1.0", "Boost Software License"),
    ("busl", "BUSL", "Business Source License"),
    ("cc-by", "CC-BY", "Creative Commons Attribution"),
    ("cc-by-nc", "CC-BY-NC", "Creative Commons Attribution-NonCommercial", "CC BY-NC"),
    ("cc-by-nd", "CC-BY-ND", "Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    ("cc-by-sa", "CC-BY-SA", "Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    ("cc0", "CC0", "CC0 1.0 Universal"),
    ("cddl", "CDDL", "Common Development and Distribution License"),
    ("cecill", "CECILL", "CeCILL license"),
    ("cpal", "CPAL", "Common Public Attribution License"),
    ("cpl", "CPL", "Common Public License"),
    ("ecl", "ECL", "Educational Community License"),
    ("elastic", "Elastic", "Elastic License 2.0"),
    ("epl", "EPL", "Eclipse Public License"),
    ("eupl", "EUPL", "European Union Public Licence"),
    ("fdl", "GFDL", "GNU Free Documentation License"),
    ("freetype", "FTL", "FreeType Project License"),
    ("gpl", "GPL", "GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"),
    ("ipl", "IPL", "IBM Public License"),
    ("isc", "ISC", "ISC License"),
    ("lgpl", "LGPL", "GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"),
    ("libpng", "libpng", "PNG Reference Library License", "libpng license"),
    ("lppl", "LPPL", "LaTeX Project Public License"),
    ("mit", "MIT", "MIT License", "MIT licensed"),
    ("mit-0", "MIT-0", "MIT No Attribution"),
    ("mpl", "MPL-1.1", "Mozilla Public License Version 1.1"),
    ("mpl-2.0", "MPL-2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0"),
    ("ms-pl", "MS-PL", "Microsoft Public License"),
    ("ms-rl", "MS-RL", "Microsoft Reciprocal License"),
    ("mulan", "MulanPSL", "Mulan Permissive Software License"),
    ("ncsa", "NCSA", "NCSA Open Source License"),
    ("odbl", "ODbL", "Open Database License", "Open Data Commons Open Database License"),
    ("ofl", "OFL", "SIL Open Font License"),
    ("openldap", "OLDAP", "OpenLDAP Public License"),
    ("openssl", "OpenSSL", "OpenSSL License"),
    ("osl", "OSL", "Open Software License"),
    ("php", "PHP", "PHP License"),
    ("postgresql", "PostgreSQL", "PostgreSQL License"),
    ("python", "PSF", "Python Software Foundation License"),
    ("qpl", "QPL", "Q Public License"),
    ("sleepycat", "Sleepycat", "Sleepycat License"),
    ("sspl", "SSPL", "Server Side Public License"),
    ("unlicense", "Unlicense", "The Unlicense"),
    ("upl", "UPL", "Universal Permissive License"),
    ("vim", "Vim", "Vim License"),
    ("w3c", "W3C", "W3C Software Notice and License"),
    ("wtfpl", "WTFPL", "Do What The Fuck You Want To Public License"),
    ("x11", "X11", "X11 License"),
    ("zlib", "Zlib", "zlib License", "zlib/libpng License"),
    ("zpl", "ZPL", "Zope Public License"),
)

LICENSES = PASSAGES + tuple(License(label, name, (name,)) for label, _, *names in NAMES for name in names) + tuple(
    License(label, f"SPDX-License-Identifier: {tag}", ("SPDX-License-Identifier", tag)) for label, tag, *_ in NAMES)


def words_of(text: str) -> list[str]:
    """Lower-case words of an ASCII text."""
    return re.findall("[0-9a-z]+", text.lower())


def document_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case. Other letters are lowered too, which
    matters to no license word; the Kelvin sign would become a k and is changed before."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("\u212B"))
    return F.transform(F.filter(F.split(plain, BETWEEN_WORDS), lambda w: w != ""), F.lower)


class Index(NamedTuple):
    """Where the rare words stand in the texts, and what each text must hold, as constant columns."""

    vocabulary: list[str]
    slots: Column  # by a word's checksum: array of (word, text, at)
    texts: Column  # by number: (label, slack, rare: array of (word, at), keys: array of (phrase, size, at))


def rare_word_index(licenses: Sequence[License], phrases: Sequence[tuple[str, str]]) -> Index:
    """Indexes the license texts; plain phrases are texts that must stand exactly, led to by their rarest word."""
    given = [(item.label, SLACK, words_of(item.passage), [words_of(p) for p in item.phrases]) for item in licenses]
    given += [(label, 0, words_of(phrase), [words_of(phrase)]) for phrase, label in phrases]
    shared = Counter(word for _, _, words, _ in given for word in set(words))
    slots, texts = [[] for _ in range(SLOTS)], []
    for n, (label, slack, words, keys) in enumerate(given):
        # Of equally rare words, long ones are rarer in other texts.
        by_rarity = sorted(set(words), key=lambda w: (shared[w], -len(w), w))
        rare = by_rarity[:min(RARE_WORDS, (len(by_rarity) + 5) // 6) if slack else 1]
        for word in rare:
            slots[zlib.crc32(word.encode()) % SLOTS].append({"word": word, "text": n, "at": words.index(word)})
        texts.append({"label": label, "slack": slack, "rare": [{"word": w, "at": words.index(w)} for w in rare],
                      "keys": [{"phrase": " ".join(key), "size": len(key), "at": _place(words, key)} for key in keys]})
    return Index(
        sorted({posting["word"] for slot in slots for posting in slot}),
        F.from_json(F.lit(json.dumps(slots)), "array<array<struct<word: string, text: int, at: int>>>"),
        F.from_json(F.lit(json.dumps(texts)), "array<struct<label: string, slack: int, rare: array<struct<word: string, at: int>>, "
                                              "keys: array<struct<phrase: string, size: int, at: int>>>>"))


def scan_licenses(documents: DataFrame, licenses: Sequence[License] = LICENSES,
                  phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """Licenses of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, places (array of the starts, in words, of all
    ``phrases``, ascending), phrase_labels and labels (arrays of labels, sorted) and
    score: of the licenses found, the highest share of a text's rare words that stand
    in line; half for a phrase alone, else 0. A narrow license may come with the label
    of its family, such as cc-by-sa with cc-by.

    A null text counts as empty. Repeated rows are scanned each.
    """
    index = rare_word_index(licenses, phrases)
    words = F.col("words")

    def near(at: Column, size: Column | int, slack: Column) -> Column:
        """The words from ``at`` on, and as many around them as they may be off."""
        first = F.greatest(at - slack, F.lit(0))
        return F.concat(F.lit(" "), F.array_join(F.slice(words, first + 1, F.greatest(at + size + slack - first, F.lit(0))), " "), F.lit(" "))

    def holds(around: Column, phrase: Column) -> Column:
        return F.contains(around, F.concat(F.lit(" "), phrase, F.lit(" ")))

    def starts(mark: Column) -> Column:
        """Texts that hold a rare word, and where each would start in the document."""
        slot = F.get(index.slots, F.pmod(F.crc32(mark["word"]), F.lit(SLOTS)).cast("int"))
        return F.transform(F.filter(slot, lambda p: p["word"] == mark["word"]), lambda p: F.struct(
            (mark["at"] - p["at"]).alias("start"), F.get(index.texts, p["text"]).alias("text")))

    def in_line(lead: Column) -> Column:
        start, text = lead["start"], lead["text"]
        rare = F.filter(text["rare"], lambda r: holds(near(start + r["at"], 1, text["slack"]), r["word"]))
        return F.struct(start.alias("start"), text.alias("text"), (F.size(rare) / F.size(text["rare"])).alias("share"))

    def has_keys(lead: Column) -> Column:
        return F.forall(lead["text"]["keys"], lambda k: holds(
            near(lead["start"] + k["at"], k["size"], lead["text"]["slack"]), k["phrase"]))

    marks = F.filter(F.transform(words, lambda w, at: F.when(
        w.isin(index.vocabulary), F.struct(at.alias("at"), w.alias("word")))), lambda m: m.isNotNull())
    found = documents.select("doc_id", document_words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.filter(F.filter(F.transform(F.flatten(F.transform(marks, starts)), in_line),
                          lambda lead: lead["share"] >= LEAST_SHARE), has_keys).alias("found"))
    exact = F.filter("found", lambda lead: lead["text"]["slack"] == 0)
    return found.select(
        "doc_id", "n_words", F.array_sort(exact["start"]).alias("places"),
        F.array_sort(F.array_distinct(exact["text"]["label"])).alias("phrase_labels"),
        F.array_sort(F.array_distinct(F.col("found.text.label"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda lead: F.when(lead["text"]["slack"] == 0, 0.5).otherwise(
            lead["share"]))), F.lit(0.0)).alias("score"))


def _place(text: Sequence[str], phrase: Sequence[str]) -> int:
    """Where a phrase stands in the text of its license."""
    starts = [k for k in range(len(text)) if text[k:k + len(phrase)] == list(phrase)]
    if not starts:
        raise ValueError(f"the license text lacks its key phrase {' '.join(phrase)!r}")
    return starts[0]
