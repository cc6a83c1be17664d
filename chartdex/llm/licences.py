"""Licence notices in texts, by paragraph.

A multinomial logistic regression over single words and word pairs, sparse by
a lasso penalty, tells licence families from each other and from ordinary
text, the unknown class. Its scores are scaled on held-out paragraphs so that
the probability of the unknown class can be trusted. A prediction counts as
confirmed when the paragraph and a notice of that family share most word pairs of the shorter one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartdex.llm.sparse_fit import fit_lasso, probabilities

#: Notices as they are commonly written into files and pages, by family.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL, version 3.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS.",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "Distributed under the 2-clause BSD license.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution License, CC BY 3.0.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Released under the Creative Commons BY-NC license; commercial use is not permitted.",
    ),
    "cc-by-sa": (
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Content is released under the Creative Commons BY-SA 3.0 license.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Licensed under the Eclipse Public License, version 1.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GPL, version 2 or later.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "Licensed under the ISC license.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL, version 2.1 or later.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
    "reserved": (
        "Copyright 2020 Example Inc. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}
#: Ordinary sentences with words that notices use too.
OTHER_TEXT = (
    "She showed her driving license to the officer at the gate.",
    "The version of the file was released in the public library.",
    "The general was granted permission to use the old source of water.",
    "Their software is distributed to the public free of charge in most cities.",
    "The commons voted to modify the law under the following conditions.",
    "A copy of the work was found at the foundation of the tower.",
    "The university of Massachusetts and MIT share a library.",
    "All the seats were reserved and the rights of the owner were respected.",
    "The Apache helicopter landed without notice.",
    "He obtained a fishing license, version two of the form.",
)
UNKNOWN = "unknown"
#: Bounds of the fitted sample: ordinary paragraphs, and pieces cut from each notice.
SAMPLE_PARAGRAPHS, PIECES = 2_000, 12
#: Words and pairs found in more than this share of ordinary paragraphs are no features, nor are pairs of such words.
COMMON_SHARE = 0.01
PENALTY = 0.0005
CONFIRMED_SHARE = 0.6
BREAK = r"[^\p{L}\p{N}]+"
#: A wrapped line: it has 40 characters or more and ends within a sentence. The next one may begin with a comment sign.
WRAP = r"(?<=[^\n]{39}[^\s.!?:])[ \t\r]*\n[ \t]*(?:[#*;%]+|//+|--+)?[ \t]*(?=[^\s])"


def _tokens(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def _grams(tokens: list[str]) -> set[str]:
    return {*tokens, *(f"{a} {b}" for a, b in zip(tokens, tokens[1:], strict=False))}


@dataclass(frozen=True)
class NoticeModel:
    """``weights`` maps a word or pair to a score per class; the last class is the unknown one."""

    classes: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    intercepts: tuple[float, ...]
    markers: tuple[str, ...]


def fit_notices(ordinary: list[str], seed: int = 6) -> NoticeModel:
    """Fit on the notices, pieces of them and ordinary paragraphs; a third is held out to scale the scores."""
    rng = np.random.default_rng(seed)
    classes = (*NOTICES, UNKNOWN)
    rows = [(_grams(_tokens(t)), len(classes) - 1) for t in (*ordinary, *OTHER_TEXT * 5)]
    seen: dict[str, int] = {}
    for grams, _ in rows[:len(ordinary)]:
        for g in grams:
            seen[g] = seen.get(g, 0) + 1
    for k, texts in enumerate(NOTICES.values()):
        for text in texts:
            tokens = _tokens(text)
            for piece in range(PIECES):
                size = len(tokens) if piece < PIECES // 2 else int(rng.integers(max(3, len(tokens) * 2 // 3), len(tokens) + 1))
                at = int(rng.integers(len(tokens) - size + 1)) if size < len(tokens) else 0
                rows.append((_grams(tokens[at:at + size]), k))
    most = COMMON_SHARE * max(len(ordinary), 100)
    rare = {g for grams, k in rows if k < len(classes) - 1 for g in grams if seen.get(g, 0) <= most}
    features = sorted(g for g in rare if rare.intersection(g.split()))
    index = {g: i for i, g in enumerate(features)}
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, (grams, _) in enumerate(rows):
        x[i, [index[g] for g in grams if g in index]] = 1
    y, held = np.array([k for _, k in rows]), rng.random(len(rows)) < 1 / 3
    part, start = fit_lasso(x[~held], y[~held], len(classes), PENALTY)
    losses = {s: -np.log(probabilities(s * (x[held] @ part + start))[np.arange(held.sum()), y[held]] + 1e-12).mean()
              for s in (0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)}
    scale = min(losses, key=lambda s: losses[s])
    weights, intercepts = (scale * v for v in fit_lasso(x, y, len(classes), PENALTY))
    useful = [g for g in features if np.abs(weights[index[g]]).max() > 1e-6]
    raising = [g for g in useful if (weights[index[g]][:-1] > weights[index[g]][-1]).any()]
    # A text without any raising word is unknown, as no family starts above the unknown class.
    markers = sorted({min(g.split(), key=lambda w: (seen.get(w, 0), w)) for g in raising})
    intercepts[:-1] = np.minimum(intercepts[:-1], intercepts[-1])
    return NoticeModel(classes, {g: tuple(map(float, weights[index[g]])) for g in useful}, tuple(map(float, intercepts)), tuple(markers))


def train_notices(docs: DataFrame, text: str = "text") -> NoticeModel:
    """Take the ordinary paragraphs from a bounded sample of texts, without those that mention a licence."""
    share = min(1.0, SAMPLE_PARAGRAPHS / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000)).select(text).distinct()
    lines = F.split(F.col(text), "\n")
    line = F.element_at(lines, (F.pmod(F.hash(text), F.size(lines)) + 1).cast("int"))
    rows = some.where(F.col(text).isNotNull()).select(F.substring(line, 1, 2000).alias("line")).limit(2 * SAMPLE_PARAGRAPHS).collect()
    return fit_notices(sorted(r["line"] for r in rows if not re.search(r"licen[cs]e|copyright|rights reserved", r["line"], re.I)))


def licence_notices(docs: DataFrame, model: NoticeModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per paragraph that is a notice: its place, family, probability, and likeness to a notice of the family.

    A paragraph is a line together with the lines that it was wrapped into, as notices in source files are.
    Texts without such a paragraph, null and empty ones included, give no rows.
    Keys name one text each; repeated rows count once.
    """
    spark, families = docs.sparkSession, len(NOTICES)

    def tokens(value: Column) -> Column:
        return F.array_remove(F.split(F.lower(value), BREAK), "")

    known = [(family, {g for g in _grams(_tokens(t)) if " " in g}) for family, texts in NOTICES.items() for t in texts]
    none = (0.0,) * (families + 1)
    table = [(g, list(model.weights.get(g, none)), [int(g in pairs) for _, pairs in known])
             for g in sorted(set(model.weights).union(*(pairs for _, pairs in known)))]
    weights = spark.createDataFrame(table, "gram string, w array<double>, known array<int>")
    markers = F.array(*[F.lit(m) for m in model.markers]).cast("array<string>")

    near = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where(F.arrays_overlap(tokens(F.col("text")), markers))
    lines = near.select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAP, " "), "\n")).alias("paragraph", "line"))
    lines = lines.where(F.arrays_overlap(tokens(F.col("line")), markers)).withColumn("t", tokens(F.col("line")))
    pairs = F.transform(F.slice("t", F.lit(2), F.size("t")), lambda w, i: F.concat_ws(" ", F.get("t", i), w))
    grams = lines.select("doc_id", "paragraph", F.explode(F.array_distinct(F.concat("t", pairs))).alias("gram")).distinct()
    is_pair = F.contains("gram", F.lit(" ")).cast("int")
    # The weights come from the notices above, so their number is fixed.
    sums = grams.join(F.broadcast(weights), "gram", "left").groupBy("doc_id", "paragraph").agg(
        F.sum(is_pair).alias("pairs"),
        *[F.sum(F.coalesce(F.get("w", F.lit(k)), F.lit(0.0))).alias(f"s{k}") for k in range(families + 1)],
        *[F.sum(F.coalesce(F.get("known", F.lit(k)), F.lit(0)) * is_pair).alias(f"m{k}") for k in range(len(known))])
    like = {f: F.greatest(F.lit(0.0), *[F.col(f"m{k}") / F.greatest(F.least("pairs", F.lit(len(pairs))), F.lit(1))
                                        for k, (g, pairs) in enumerate(known) if g == f]) for f in NOTICES}
    scores = [F.exp(F.col(f"s{k}") + model.intercepts[k]) for k in range(families + 1)]
    options = [F.struct(scores[k].alias("e"), F.lit(c).alias("family"), like.get(c, F.lit(0.0)).alias("like"))
               for k, c in enumerate(model.classes)]
    total = sum(scores[1:], scores[0])
    best = sums.select("doc_id", "paragraph", F.greatest(*options).alias("best"), total.alias("total"))
    return best.where(F.col("best.family") != UNKNOWN).select(
        "doc_id", "paragraph", F.col("best.family").alias("family"), (F.col("best.e") / F.col("total")).alias("probability"),
        F.col("best.like").alias("likeness"), (F.col("best.like") >= CONFIRMED_SHARE).alias("confirmed"))
