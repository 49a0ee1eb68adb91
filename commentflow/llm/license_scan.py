"""Licences of files: from their own text, or from the folders above them.

Notices in a file are compared with templates by the cosine of sparse TF-IDF
vectors.  A file without a notice takes the licence of the nearest folder above
it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import text_blocks as tb
from commentflow.session import read_table, ship_package

SIMILARITY = 0.6
# Most that a word can weigh, and the weight of words outside the templates: as
# much as a word in one text of a thousand.  It is fixed, so that a notice scores
# the same in small and large collections.
RAREST = math.log(1000)
# Templates with more words are compared only with texts that can be similar.
LONG = 100
# Runs of words that are compared without first ruling out those that can't be
# similar.
FEW_STARTS = 32
# Tasks that the files of one folder are dealt to when they look for its licence.
DEALS = 64

# Notices as licence authors word them, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "MIT": [
        "Released under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"

_CUE = re.compile(rb"licen[cs]e|permission|redistribut|public\W+domain|spdx", re.IGNORECASE)
_ID = rb"\(*[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?\)*"
_TAG = re.compile(rb"spdx-license-identifier:[ \t]*(" + _ID + rb"(?:[ \t]+(?:and|or|with)[ \t]+" + _ID + rb")*)", re.IGNORECASE)
_GNU_SUFFIX = re.compile(r"\b([AL]?GPL-\d\.\d)(?:-only|-or-later|\+)", re.IGNORECASE)
_CUE_WORD = re.compile("licen|permission|redistribut|domain|spdx")
_TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)*")


def words_of(text: str) -> list[str]:
    """Words and version numbers."""
    return _TERM.findall(text.lower())


@cache
def whole_licences() -> dict[str, list[str]]:
    """Words of the full texts in ``licences``, a file for each identifier."""
    files = (resources.files("commentflow.llm") / "licences").iterdir()
    return {file.name.removesuffix(".txt"): words_of(file.read_text("utf-8")) for file in files if file.name.endswith(".txt")}


def tagged(text: bytes) -> str | None:
    """Licence in the text's first SPDX tag: an identifier, or an expression of
    several.  GNU licences are named without "only" and "or later"."""
    tag = _TAG.search(text)
    if not tag:
        return None
    stated = _GNU_SUFFIX.sub(r"\1", tag[1].decode())
    if stated.count("(") != stated.count(")"):
        stated = stated.strip("()")
    return {name.lower(): name for name in TEMPLATES}.get(stated.strip("()").lower(), stated)


def cues(words: list[str]) -> list[tuple[int, str]]:
    """Place and kind of every word that could belong to a notice."""
    return [(at, cue[0]) for at, word in enumerate(words) if (cue := _CUE_WORD.search(word))]


def notices(text: bytes) -> list[str]:
    """Lines that could state a licence, and all text from the first to the
    last of them when there are several."""
    lines = []
    for cue in _CUE.finditer(text):
        if not lines or cue.start() >= lines[-1][1]:
            end = text.find(b"\n", cue.end())
            lines.append((text.rfind(b"\n", 0, cue.start()) + 1, len(text) if end < 0 else end))
    if len(lines) > 1:
        lines.append((lines[0][0], lines[-1][1]))
    return [text[a:b].decode("utf-8", "replace") for a, b in lines]


@dataclass(frozen=True)
class Template:
    """A notice.  ``marks`` are words that no other licence's notice has."""

    name: str
    size: int
    cues: list[tuple[int, str]]
    marks: set[str]
    vector: dict

    def cosine(self, own: dict) -> float:
        """Zero without any of the marks: "released under the license" names none."""
        if self.marks and self.marks.isdisjoint(own):
            return 0.0
        return round(sum(w * own.get(term, 0.0) for term, w in self.vector.items()), 9)


class Templates:
    """TF-IDF vectors of the templates.  ``rarity`` holds each word's weight."""

    def __init__(self, rarity: dict[str, float]):
        self.rarity = rarity
        licences = Counter(word for texts in TEMPLATES.values() for word in set(words_of(" ".join(texts))))
        self.once = {word for word, n in licences.items() if n == 1}
        notices = [(name, words_of(text)) for name, texts in TEMPLATES.items() for text in texts]
        self.notices = [Template(name, len(words), cues(words), self.once.intersection(words), self.vector(words)) for name, words in notices]
        # The first cue of each kind is enough to lay a whole licence over a text.
        self.wholes = [
            Template(name, len(words), [(at, kind) for kind, at in {kind: at for at, kind in reversed(cues(words))}.items()], set(), self.vector(words))
            for name, words in whole_licences().items()
        ]

    def vector(self, words: list[str]) -> dict:
        """Unit vector of the words and of the pairs of neighbours; a pair
        weighs as much as its two words."""
        weight = {word: min(self.rarity.get(word, RAREST), RAREST) for word in words}
        weights = {word: (1 + math.log(n)) * weight[word] for word, n in Counter(words).items()}
        weights |= {pair: (1 + math.log(n)) * (weight[pair[0]] + weight[pair[1]]) for pair, n in Counter(zip(words, words[1:])).items()}
        size = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {term: w / size for term, w in weights.items()}

    def best(self, text: bytes | None) -> tuple[float, str | None]:
        """Highest cosine between a notice and a template, and its licence.

        Compared are lines with a cue, and all runs of words as long as the
        template in which a cue stands where the template has it.  Of equal
        cosines, the longest template's counts.  An SPDX tag decides alone.
        In a text with many cues, runs below ``SIMILARITY`` are not compared.
        """
        if not _CUE.search(text or b""):
            return 0.0, None
        if stated := tagged(text):
            return 1.0, stated
        found = (0.0, 0, "")
        for notice in dict.fromkeys(notices(text)):
            own = self.vector(words_of(notice))
            found = max(found, *((t.cosine(own), t.size, t.name) for t in self.notices))
        words = words_of(text.decode("utf-8", "replace"))
        places, held = cues(words), {*words, *zip(words, words[1:])}
        # No run of words comes nearer to a template than all words together.
        reach = [(math.sqrt(sum(w * w for term, w in t.vector.items() if term in held)) + 1e-9, t) for t in self.notices + self.wholes]
        terms = None
        for most, template in sorted(reach, key=lambda entry: (entry[0], entry[1].size), reverse=True):
            if most < found[0]:
                break
            if template.size > LONG and most < SIMILARITY or (min(most, 1.0), template.size, template.name) <= found:
                continue
            starts = np.array(sorted({max(at - place, 0) for at, kind in places for place, same in template.cues if kind == same}), int)
            nearest = np.full(len(starts), most)
            if len(starts) > FEW_STARTS:
                terms = self.numbered(words) if terms is None else terms
                nearest = np.minimum(self.nearest(template, terms, starts), most)
                order = np.argsort(-nearest, kind="stable")[: np.count_nonzero(nearest >= SIMILARITY)]
                starts, nearest = starts[order], nearest[order]
            for start, near in zip(starts.tolist(), nearest.tolist()):
                if near < found[0] or (min(near, 1.0), template.size, template.name) <= found:
                    break
                own = self.vector(words[start : start + template.size])
                found = max(found, (template.cosine(own), template.size, template.name))
        return found[0], found[2] or None

    @cached_property
    def numbers(self) -> dict:
        """A number above zero for each word and pair of the templates."""
        terms = dict.fromkeys(term for template in self.notices + self.wholes for term in template.vector)
        return {term: i for i, term in enumerate(terms, 1)}

    def numbered(self, words: list[str]) -> np.ndarray:
        """The numbers of all words, and of the pairs that they begin."""
        get = self.numbers.get
        return np.array([[get(word, 0) for word in words], [*(get(pair, 0) for pair in zip(words, words[1:])), 0]])

    def nearest(self, template: Template, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What the cosine of the run at each start can't exceed: the length of
        the template's vector over the terms in it.  Running sums give it for
        all runs at once, so long texts are compared in few places."""
        square = np.zeros(len(self.numbers) + 1)
        for term, weight in template.vector.items():
            square[self.numbers[term]] = weight * weight
        sums = np.append(0.0, np.cumsum(square[terms].sum(axis=0)))
        return np.sqrt(sums[np.minimum(starts + template.size, terms.shape[1])] - sums[starts]) + 1e-6


def word_rarity(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency, over all texts, of the templates' words."""
    words = sorted({word for known in [*(words_of(" ".join(texts)) for texts in TEMPLATES.values()), *whole_licences().values()] for word in known if word.isalpha()})
    wanted = tb.blocks(pa.array([" ".join(words)]))
    block = next(wanted)
    hashes = tb.words(block, block.data, tb.IS_LETTER).hashes()
    order = np.argsort(hashes)
    known = hashes[order]

    def count(batches):
        for batch in batches:
            held = np.zeros(len(words), np.int64)
            for block in tb.blocks(batch.column("text")):
                found = tb.words(block, tb.lower(block.data), tb.IS_LETTER)
                value = found.hashes()
                place = np.minimum(np.searchsorted(known, value), len(known) - 1)
                hit = known[place] == value
                held += np.bincount(np.unique(found.doc[hit] * len(words) + place[hit]) % len(words), minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(words))), pa.array(np.append(batch.num_rows, held))], ["word", "texts"])

    counts = {row["word"]: row["n"] for row in files.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("n")).collect()}
    total = counts.get(-1, 0)
    return {words[order[i]]: math.log((total + 2) / (counts.get(i, 0) + 1)) for i in range(len(words))}


def with_licence(files: DataFrame) -> DataFrame:
    """Add the licence of every file, from ``path`` and ``text``.

    ``license`` is an SPDX identifier (an expression where a tag in the file
    states one) or null, ``similarity`` the cosine (0 to
    1) of the file's best notice, and ``inherited_from`` the folder whose
    licence file decided, or null when the file's own notice did.  A file with
    a null path inherits nothing.  Where a folder has several licence files,
    the first by path counts.  Old columns of these names are replaced.
    """
    templates = Templates(word_rarity(files))

    def best(texts: pa.Array) -> pa.Array:
        found = [templates.best(text) for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array([{"similarity": min(s, 1.0), "license": name if s >= SIMILARITY else None} for s, name in found], pa.struct([("similarity", pa.float64()), ("license", pa.string())]))

    scan = F.arrow_udf(best, "similarity double, license string").asNondeterministic()
    own = files.drop("license", "similarity", "inherited_from").withColumn("_own", scan("text")).withColumn("_folder", _folder(F.col("path")))
    # Licence files are few and short, and are scanned apart from the rest.
    named = files.select("path", "text").where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
    holders = (
        named.select("path", _folder(F.col("path")).alias("holder"), scan("text").alias("own"))
        .where(F.col("own.license").isNotNull())
        .groupBy("holder")
        .agg(F.min_by("own.license", "path").alias("_given"))
    )
    parts = F.split("_folder", "/")
    folders = files.select(_folder(F.col("path")).alias("_folder")).where(F.col("_folder").isNotNull()).distinct()
    above = folders.select("_folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("holder"))
    nearest = above.join(holders, "holder").groupBy("_folder").agg(F.max_by(F.struct("holder", "_given"), F.length("holder")).alias("_near"))
    # A folder may hold a large share of all files, so each is dealt to many tasks.
    own = own.withColumn("_deal", F.pmod(F.xxhash64("path", "text"), F.lit(DEALS)))
    dealt = nearest.withColumn("_deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))))
    found = own.join(dealt, ["_folder", "_deal"], "left")
    return found.withColumns(
        {
            "license": F.coalesce("_own.license", "_near._given"),
            "similarity": F.col("_own.similarity"),
            "inherited_from": F.when(F.col("_own.license").isNull(), F.col("_near.holder")),
        }
    ).drop("_own", "_folder", "_near", "_deal")


def _folder(path):
    """The folder of a path; the top folder is the empty text."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document, each source being a folder.

    Columns: doc_id, license, similarity, inherited_from.
    """
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents")
    files = documents.select("doc_id", F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path"), "text")
    return with_licence(files).select("doc_id", "license", "similarity", "inherited_from")
