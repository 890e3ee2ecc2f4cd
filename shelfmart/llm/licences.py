"""Licences of files: from their own headers or texts, or else from the nearest directory that declares one.

The words of a file are compared with those of known licence texts, headers, short notices and SPDX tags. For
each of these, a window of as many words slides over the whole file, whatever its line breaks, and the window's
TF-IDF vector is compared with the template's by their cosine. How much a word weighs follows from how many
files have it. Only words of the templates are ever looked up, so vectors stay sparse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfmart.llm.storage import saved
from shelfmart.llm.words import slices, word_hashes, word_spans

#: What files say by SPDX identifier: beginnings of licence texts, standard headers and usual notices.
TEMPLATES = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        'http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must "
        "retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Released under the BSD 3-Clause License"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "GPL-2.0": [
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "Licensed under the GNU General Public License, version 2"],
    "GPL-3.0": [
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "Licensed under the GNU General Public License, version 3"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies.", "Released under the ISC License"],
    "MIT": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
        "the Software is furnished to do so, subject to the following conditions",
        "Released under the MIT License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/."],
}
LEAST_COSINE = 0.8
#: Words of windows that are compared at once.
CELLS = 1_000_000
LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)([-.].*)?$"
#: Words are runs of letters and digits; bytes beyond ASCII count as letters.
WORDLY = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


class Template(NamedTuple):
    licence: str
    size: int
    #: Of each word of all templates, its weight here.
    weights: np.ndarray
    norm: float


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of many texts, and how many come before each text."""
    data = np.where(WORDLY[data], data, 32).astype(np.uint8)
    starts, ends, begins = word_spans(data, offsets)
    return word_hashes(data, starts, ends), begins


def _template_terms(templates: dict[str, list[str]]) -> list[tuple[str, np.ndarray]]:
    texts = [(licence, text) for licence, some in templates.items() for text in (*some, f"SPDX-License-Identifier: {licence}")]
    read = lambda text: _terms(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))[0]
    return [(licence, read(text)) for licence, text in texts]


def _places(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted vocabulary, or the place after its end."""
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return np.where(vocabulary[place] == terms, place, len(vocabulary))


def word_weights(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each word of ``vocabulary`` over all ``texts``; last, that of a word no template has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, total = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch.column("text")):
                terms, begins = _terms(part.data, part.offsets)
                text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
                found = np.unique(text * (len(vocabulary) + 1) + _places(vocabulary, terms))
                files += np.bincount(found % (len(vocabulary) + 1), minlength=len(files))
                total += len(begins) - 1
        files[-1] = total
        yield pa.record_batch({"place": np.arange(len(files)), "files": files})

    found = texts.select("text").mapInArrow(count, "place long, files long").groupBy("place").agg(F.sum("files").alias("files")).toPandas()
    files = np.zeros(len(vocabulary) + 1)
    files[found["place"]] = found["files"]
    # Other words weigh like those that a single file has.
    return np.log((1 + files[-1]) / (1 + np.append(files[:-1], 1))) + 1


def _norms(weights: np.ndarray, places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The lengths of the TF-IDF vectors of windows of words. Words that no template has count as all different."""
    size, other = int((ends - starts).max()), len(weights) - 1
    norms = []
    for first in range(0, len(starts), max(CELLS // size, 1)):
        begin, end = (x[first:first + max(CELLS // size, 1), None] for x in (starts, ends))
        cells = begin + np.arange(size)
        words = np.sort(np.where(cells < end, places[np.minimum(cells, len(places) - 1)], -1), axis=1)
        new = np.ones(words.shape, bool)
        new[:, 1:] = (words[:, 1:] != words[:, :-1]) | (words[:, 1:] == other)
        at = np.arange(size)
        # The k-th of equal words adds k^2 - (k-1)^2 = 2k - 1 squares of its weight.
        nth = at - np.maximum.accumulate(np.where(new, at, 0), axis=1) + 1
        norms.append(np.sqrt(np.where(words < 0, 0, weights[words] ** 2 * (2 * nth - 1)).sum(axis=1)))
    return np.concatenate(norms)


def best_notices(templates: list[Template], weights: np.ndarray, places: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the number of its best template (-1 if none comes near) and the cosine with it."""
    best, chosen = np.zeros(len(begins) - 1), np.full(len(begins) - 1, -1)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    squares = np.append(0, np.cumsum(weights[places] ** 2))
    for number, template in enumerate(templates):
        ends = np.minimum(np.arange(len(places)) + template.size, begins[1:][text])
        dots = np.append(0, np.cumsum(weights[places] * template.weights[places]))
        dots = dots[ends] - dots[:-1]
        # A repeated word makes the window's vector longer than this, so no cosine is larger.
        near = np.flatnonzero(dots >= (LEAST_COSINE - 1e-9) * template.norm * np.sqrt(squares[ends] - squares[:-1]))
        if len(near):
            cosine = np.zeros(len(best))
            np.maximum.at(cosine, text[near], dots[near] / _norms(weights, places, near, ends[near]) / template.norm)
            better = cosine >= np.maximum(best, LEAST_COSINE)
            best[better], chosen[better] = cosine[better], number
    return chosen, best


def match_notices(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The rows of ``files`` (key, text) whose text has a notice: key, licence and cosine."""
    known = _template_terms(templates)
    vocabulary = np.unique(np.concatenate([terms for _, terms in known]))
    weights = word_weights(files, vocabulary)
    ready = []
    for licence, terms in known:
        own = np.bincount(_places(vocabulary, terms), minlength=len(weights)) * weights
        ready.append(Template(licence, len(terms), own, float(np.sqrt((own ** 2).sum()))))
    kind = to_arrow_type(files.schema["key"].dataType)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                terms, begins = _terms(part.data, part.offsets)
                chosen, cosine = best_notices(ready, weights, _places(vocabulary, terms), begins)
                rows = np.flatnonzero(chosen >= 0)
                yield pa.record_batch({"key": batch.column("key").take(pa.array(rows + part.first)).cast(kind),
                                       "licence": pa.array([ready[k].licence for k in chosen[rows]], pa.string()), "cosine": cosine[rows]})

    return files.select("key", "text").mapInArrow(match, f"key {dict(files.dtypes)['key']}, licence string, cosine double")


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files`` (doc_id, path, text).

    Returns doc_id, path, licence, ``cosine`` and ``origin``: ``notice`` (in the file itself),
    ``directory`` (of the nearest directory above with a licence file; ``from_directory`` names it)
    or null. Where several notices fit equally well, the last of ``TEMPLATES`` counts. A null or empty
    text has no notice, and a null path no directory. Rows that share a path share their best notice.
    An empty table gives an empty result.
    """
    key = F.coalesce("path", F.concat(F.lit("\0"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    matched = match_notices(files.select(key.alias("key"), "text"))
    found = saved(matched.groupBy("key").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("key", "best.*"), "licences")
    directory = F.regexp_replace("key", "/?[^/]*$", "")
    declared = found.where(F.element_at(F.split("key", "/"), -1).rlike(LICENCE_FILE)).groupBy(directory.alias("directory")).agg(
        F.max(F.struct("cosine", "licence")).alias("of"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("directory")).distinct()
    nearest = above.join(declared, "directory").groupBy("folder").agg(
        F.max(F.struct(F.length("directory").alias("depth"), "directory", "of")).alias("near"))
    rows = files.select("doc_id", "path", folder.alias("folder"), key.alias("key"))
    return rows.join(found, "key", "left").join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("licence", "near.of.licence").alias("licence"), F.coalesce("cosine", "near.of.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory").alias("origin"),
        F.when(F.col("licence").isNull(), F.col("near.directory")).alias("from_directory"))
