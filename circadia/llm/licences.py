"""Licence statements in text: a word n-gram classifier proposes a family, a template confirms it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import text_table
from circadia.llm.words import sequence_hashes, word_hashes

#: Usual notices of each licence family. The first family stands for licences that none of the others are.
TEMPLATES = {
    "unknown": (
        "All rights reserved. No part of this work may be reproduced without permission of the owner.",
        "This text is licensed under the terms of the publisher.",
        "Use of this material is subject to a separate license agreement.",
        "Released under a custom license, see the license file for details.",
        "Licensed under the Community License, Version 1.0",
        "Copyright by the authors, distributed under their own license.",
    ),
    "mit": (
        "Released under the MIT License",
        "This project is licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
        "This project is released under the Apache License 2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "Released under the GNU Affero General Public License, either version 3 of the License, or any later version",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ),
    "creative commons": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Available under the Creative Commons Attribution-ShareAlike license",
        "Released under CC BY 4.0",
    ),
    "public domain": (
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
        "Dedicated to the public domain under CC0 1.0 Universal",
    ),
}
FAMILIES = (*TEMPLATES, "none")
FEATURES = 1 << 15
#: Lines of corpus text that a fit reads as examples of text without a licence.
FIT_LINES = 4000
#: Head start of "no licence", so that words never seen in training are no evidence of one.
PLAIN_BIAS = 4.0
#: Share of a template's words that a line must hold, in order, to confirm a family.
CONFIRMED = 0.6
_SOFT = str.maketrans({c: " " for c in ".,;:!?()[]\"'*|#$%&"})


def line_features(lines: list[str]) -> list[np.ndarray]:
    """Feature numbers of each line: its words and pairs of neighbouring words."""
    words = word_hashes(line.translate(_SOFT) for line in lines)
    return [(np.concatenate([w, sequence_hashes(w, 2)]) % np.uint64(FEATURES)).astype(np.int64) for w in words]


@dataclass(frozen=True)
class LicenceClassifier:
    """Softmax weights over hashed n-grams, and the temperature that calibrates its chances."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def chances(self, features: list[np.ndarray]) -> np.ndarray:
        filled = np.array([max(1, len(f)) for f in features])
        joined = np.concatenate([f if len(f) else np.zeros(1, dtype=np.int64) for f in features])
        sums = np.add.reduceat(self.weights[joined], np.cumsum([0, *filled[:-1]]), axis=0)
        sums[[not len(f) for f in features]] = 0
        return _softmax((sums / np.sqrt(filled)[:, None] + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def _examples(plain: list[str], rng: np.random.Generator, each: int = 400) -> tuple[list[str], np.ndarray]:
    """Template notices with words left out or framed by corpus words; plain corpus lines and random words."""
    noise = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(rng.integers(1, 20))) for _ in range(4 * each)]
    lines = [*plain, *noise]
    labels = [len(FAMILIES) - 1] * len(lines)
    for label, family in enumerate(TEMPLATES):
        for _ in range(each):
            words = np.array(str(rng.choice(TEMPLATES[family])).split())
            words = words[rng.random(len(words)) > 0.05].tolist()
            around = lines[rng.integers(0, len(plain) + len(noise))].split()
            cut = rng.integers(0, 6)
            lines.append(" ".join([*around[:cut], *words, *around[cut : cut + int(rng.integers(0, 6))]]))
            labels.append(label)
    return lines, np.array(labels)


def fit_licences(docs: DataFrame, seed: int = 3) -> LicenceClassifier:
    """Train on the templates and a seeded sample of FIT_LINES corpus lines, a fifth of it for calibration.

    Corpus lines that resemble a template are no examples of plain text and are left out.
    """
    line = F.expr("get(split(text, '\\n', -1), cast(pmod(xxhash64(text), size(split(text, '\\n', -1))) as int))")
    drawn = docs.where("length(text) > 0").select(F.xxhash64(F.lit(seed), "text").alias("o"), F.substring(line, 1, 2000).alias("line")).orderBy("o", "line").limit(FIT_LINES)
    plain = [r["line"] for r in drawn.collect() if r["line"].strip()]
    plain = [text for text, (_, share) in zip(plain, best_templates(plain)) if share < CONFIRMED / 2]
    rng = np.random.default_rng(seed)
    lines, labels = _examples(plain, rng)
    order = rng.permutation(len(lines))
    features = line_features([lines[k] for k in order])
    truth = np.eye(len(FAMILIES))[labels[order]]
    cut = len(order) * 4 // 5
    weights, bias = np.zeros((FEATURES, len(FAMILIES))), np.zeros(len(FAMILIES))
    bias[-1] = PLAIN_BIAS
    sizes = np.array([max(1, len(f)) for f in features])
    for _ in range(6):
        for at in range(0, cut, 64):
            batch = slice(at, min(at + 64, cut))
            model = LicenceClassifier(weights, bias, 1.0)
            error = model.chances(features[batch]) - truth[batch]
            spread = np.repeat(error / np.sqrt(sizes[batch])[:, None], [len(f) for f in features[batch]], axis=0)
            np.subtract.at(weights, np.concatenate(features[batch]), 0.5 * spread)
            bias -= 0.02 * error.sum(axis=0)
    model = LicenceClassifier(weights, bias, 1.0)
    logits = np.log(model.chances(features[cut:]) + 1e-12)
    temperatures = np.geomspace(0.25, 8, 31)
    loss = [-(np.log(_softmax(logits / t) + 1e-12) * truth[cut:]).sum() for t in temperatures]
    return LicenceClassifier(weights.astype(np.float32), bias.astype(np.float32), float(temperatures[int(np.argmin(loss))]))


def best_templates(lines: list[str]) -> list[tuple[str, float]]:
    """The known family whose template a line holds most of, and that share of its word pairs."""
    known = [(family, set(sequence_hashes(w, 2).tolist())) for family, texts in TEMPLATES.items() if family != "unknown" for w in word_hashes(t.translate(_SOFT) for t in texts)]
    out = []
    for words in word_hashes(line.translate(_SOFT) for line in lines):
        held = set(sequence_hashes(words, 2).tolist())
        share, family = max((len(held & pairs) / len(pairs), family) for family, pairs in known)
        out.append((family, share))
    return out


def find_licences(docs: DataFrame, model: LicenceClassifier) -> DataFrame:
    """(doc_id, line, family, chance, template_share) for every line, from 0, that states a licence.

    A family stands only if one of its templates confirms it; other licence statements are ``unknown``.
    Every line of every text is classified. Missing and empty texts state none.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held: list[tuple] = []
            size = 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                for number, line in enumerate(text.split("\n") if isinstance(text, str) else ()):
                    held.append((doc_id, number, line))
                    size += len(line)
                    if size > 1 << 19:
                        yield _stated(held, model)
                        held, size = [], 0
            if held:
                yield _stated(held, model)

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, line int, family string, chance double, template_share double")


def _stated(held: list[tuple], model: LicenceClassifier) -> pd.DataFrame:
    features = line_features([line for *_, line in held])
    chances = model.chances(features)
    at = np.array([k for k in np.flatnonzero(chances[:, -1] < 0.5) if len(features[k])], dtype=np.int64)
    if len(at):  # a word repeated many times is no more evidence than the word itself
        chances[at] = model.chances([np.unique(features[k]) for k in at])
        at = at[chances[at, -1] < 0.5]
    rows = []
    for k, (confirmed, share) in zip(at, best_templates([held[k][2] for k in at]) if len(at) else ()):
        family = FAMILIES[int(chances[k, :-1].argmax())]
        stands = family == confirmed and share >= CONFIRMED
        chance = chances[k, FAMILIES.index(family)] if stands else 1 - chances[k, -1]
        rows.append((held[k][0], held[k][1], family if stands else "unknown", float(chance), share))
    return pd.DataFrame(rows, columns=["doc_id", "line", "family", "chance", "template_share"])


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All licence statements in the documents, by family."""
    docs = text_table(spark, tables, "documents")
    return find_licences(docs, fit_licences(docs))
