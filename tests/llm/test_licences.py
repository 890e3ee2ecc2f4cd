"""Licence headers, texts and tags in made-up files, also inside longer lines."""

from __future__ import annotations

import numpy as np
import pytest

from shelfmart.llm.licences import LEAST_COSINE, TEMPLATES, Template, best_notices, scan_licences

GPL_HEADER = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */
int main() { return 0; }"""
MPL_HEADER = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/."""
PROSE = "the old mill by the river was closed for years and people in town had many plans for it "
FILES = {
    "gpl.c": (GPL_HEADER, "GPL-3.0"), "gpl2.c": (GPL_HEADER.replace("version 3", "version 2"), "GPL-2.0"), "mpl.py": (MPL_HEADER, "MPL-2.0"),
    "LICENSE.md": ("MIT License\n\nCopyright (c) 2020 Somebody\n\n" + TEMPLATES["MIT"][0].replace(", ", ",\n") + ":\n\nThe above copyright notice shall be included.", "MIT"),
    "apache.go": ("// " + TEMPLATES["Apache-2.0"][1].replace(" you", "\n// you") + "\npackage main", "Apache-2.0"),
    "tag.rs": ("// SPDX-License-Identifier: BSD-3-Clause\nfn main() {}", "BSD-3-Clause"),
    "line.txt": (PROSE * 3 + "Released under the MIT License " + PROSE * 3, "MIT"), "nc.txt": (PROSE + "licensed under CC BY-NC 4.0. " + PROSE, "CC-BY-NC-4.0"),
    "plain.txt": (PROSE * 20, None), "talk.txt": ("A license to sell fish is granted under the terms of the town. " * 3, None), "none.txt": (None, None), "empty.txt": ("", None),
}


def test_headers_texts_and_tags_are_found(spark):
    rows = [(i, f"{i}/{name}", text, "clash") for i, (name, (text, _)) in enumerate(FILES.items())]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows * 2, "doc_id long, path string, text string, licence string")).collect()}
    assert {name: found[i].licence for i, name in enumerate(FILES)} == {name: licence for name, (_, licence) in FILES.items()}


def test_windows_equal_a_plain_cosine():
    pick = np.random.default_rng(3)
    weights = pick.uniform(1, 5, 9)
    own = np.bincount([0, 1, 2, 2, 3], minlength=9) * weights
    template = Template("X", 5, own, float(np.sqrt((own ** 2).sum())))
    texts = [pick.integers(0, 9, n) for n in (0, 3, 40, 200)] + [np.array([8, 8, 2, 1, 0, 2, 3, 8])]
    begins = np.append(0, np.cumsum([len(t) for t in texts]))
    chosen, cosine = best_notices([template], weights, np.concatenate(texts), begins)
    for text, number, value in zip(texts, chosen, cosine):
        # Words beyond the vocabulary (the last number) are all different.
        plain = []
        for start in range(len(text)):
            window = text[start:start + 5]
            vector = np.bincount(window, minlength=9) * weights
            plain.append(vector[:8] @ own[:8] / np.sqrt((vector[:8] ** 2).sum() + (window == 8).sum() * weights[8] ** 2) / template.norm)
        assert number == (0 if max(plain, default=0) >= LEAST_COSINE else -1) and (number < 0 or value == pytest.approx(max(plain)))
