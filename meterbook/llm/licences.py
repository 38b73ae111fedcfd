"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.workspace import Workspace

#: Customary notices by licence family; numbers stand for any version or year.
NOTICES = {
    "AGPL": ["This program is licensed under the GNU Affero General Public License, version 3"],
    "Apache": ["Licensed under the Apache License, Version 2.0", "You may not use this file except in compliance with the License. You may obtain a copy at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Released under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "Boost": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "EPL": ["This program is made available under the terms of the Eclipse Public License 2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
}
FAMILIES = sorted(NOTICES)
#: How texts grant a licence, and licences of no family above: together they teach the class of unknown licences.
GRANTS = ["Licensed under the", "Released under the", "Distributed under the terms of the", "This work is made available under the", "Use is subject to the terms of the"]
UNLISTED = ["Academic Free License", "Artistic License 2.0", "Common Development and Distribution License", "European Union Public Licence", "Microsoft Public License", "Open Font License", "PostgreSQL License", "Python Software Foundation License", "Q Public License", "Sleepycat License"]
#: Legal words that are no notice.
PLAIN = ["the license", "see the license for details", "under the version", "driving license number 0", "this work is", "lost the license to sell", "asked for permission to enter", "in terms of the price", "released under the name", "available under the counter"]
#: Words of which a notice of an unknown licence holds one, and word pairs that grant it.
LEGAL = {"licence", "license", "licensed", "permission"}
GRANTING = ["available under", "distributed under", "hereby granted", "licensed under", "permission is", "permission to", "released under", "terms of"]
#: Words too common to tell where a notice may be.
COMMON = {"0", "a", "and", "any", "are", "as", "at", "by", "file", "for", "in", "is", "it", "may", "not", "obtain", "of", "or", "person", "that", "the", "this", "to", "under", "use", "with", "without", "work", "you"}
UNKNOWN = "unknown"
#: Long paragraphs are read in windows of twice this many words, one beginning at every such step: each run of up to ``STEP + 1`` words, as every notice is, lies whole in a window.
STEP = 25


@dataclass(frozen=True)
class LicenceModel:
    """Class probabilities of a window, and the line that turns their log odds of a notice into a calibrated probability."""

    classes: PipelineModel
    slope: float
    intercept: float


def _words(text: Column) -> Column:
    """Lower-case words; every number is the same word."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\d+(\.\d+)*", "0"), r"[^\p{L}0]+"), lambda w: w != "")


def _terms(words: Column) -> Column:
    """Words and pairs of neighbouring words; the last word stands alone twice."""
    return F.concat(words, F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)))


def _windows(rows: DataFrame, *keep: Column | str, holding: set[str] | None = None) -> DataFrame:
    """The ``words`` of each paragraph of ``text`` in overlapping windows, with ``paragraph`` and ``first_word`` from 0.

    A line without letters and digits ends a paragraph.  With ``holding``, only
    windows that hold one of these words are returned.
    """
    texts = F.transform(F.split("text", r"\n[^\p{L}\p{N}]*\n"), lambda text, k: F.struct(k.alias("paragraph"), text.alias("text")))
    if holding:
        pattern = rf"(?<!\p{{L}})({'|'.join(sorted(holding))})(?!\p{{L}})"
        texts = F.filter(texts, lambda t: F.lower(t["text"]).rlike(pattern))
    # Generated columns are computed once; filters and projections would repeat a plain expression.
    found = rows.select(*keep, F.inline(F.transform(texts, lambda t: F.struct(t["paragraph"].alias("paragraph"), _words(t["text"]).alias("all")))))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - STEP - 1, F.lit(0)), F.lit(STEP))
    cut = F.transform(starts, lambda s: F.struct(s.alias("first_word"), F.slice("all", s + 1, 2 * STEP).alias("words")))
    if holding:
        cut = F.filter(cut, lambda w: F.arrays_overlap(w["words"], F.lit(sorted(holding))))
    return found.select("*", F.inline(cut)).drop("all").where(F.size("words") > 0)


def _notice_terms(notice: str) -> list[str]:
    """The distinct terms of a notice, as :func:`_terms` gives them."""
    words = re.findall(r"[^\W\d_]+|0", re.sub(r"\d+(\.\d+)*", "0", notice.lower()))
    return sorted({*words, *map(" ".join, pairwise(words))})


def _telling_words(notice: str) -> set[str]:
    """Words of which every text with half of the notice's terms holds at least one.

    They are taken in the order of how many terms they are part of, until those
    without any of them are fewer than half.
    """
    terms = _notice_terms(notice)
    left, taken = terms, set()
    while 2 * len(left) >= len(terms):
        held = Counter(word for term in left for word in set(term.split(" ")))
        taken.add(max(held, key=lambda word: (word not in COMMON, held[word], len(word), word)))
        left = [term for term in left if taken.isdisjoint(term.split(" "))]
    return taken


def _examples(docs: DataFrame, names: list[str], ordinary: DataFrame) -> DataFrame:
    """Labelled ``terms``: notices and plain legal words, alone and set in ordinary windows, and these windows as they are.

    Label 0 is ordinary text, then come the families, then licences called ``names``.
    """
    rows = [(float(label), notice) for label, family in enumerate(FAMILIES, 1) for notice in NOTICES[family]]
    rows += [(len(FAMILIES) + 1.0, f"{grant} {name}") for name in names for grant in GRANTS] + [(0.0, text) for text in PLAIN]
    phrases = docs.sparkSession.createDataFrame([(k, *row) for k, row in enumerate(rows)], "phrase int, label double, text string")
    phrases = phrases.select("phrase", "label", _words(F.col("text")).alias("said"))
    at = F.pmod(F.xxhash64("words", F.lit("place")), F.lit(STEP)).cast("int")
    inside = F.slice(F.concat(F.slice("words", 1, at), "said", F.slice("words", at + 1, 2 * STEP)), 1, 2 * STEP)
    # The phrases are the constants above.
    placed = ordinary.withColumn("phrase", F.pmod(F.xxhash64("words"), F.lit(len(rows))).cast("int")).join(F.broadcast(phrases), "phrase")
    found = phrases.select("label", F.lit(10.0).alias("weight"), F.col("said").alias("words"))
    found = found.unionByName(placed.select("label", F.lit(2.0).alias("weight"), inside.alias("words")))
    found = found.unionByName(ordinary.select(F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"), "words"))
    return found.select("label", "weight", _terms(F.col("words")).alias("terms"))


def _log_odds(probability: Column) -> Column:
    """The log odds of a notice, of which ``probability`` holds the classes."""
    ordinary = F.greatest(F.least(vector_to_array(probability)[0], F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log((1 - ordinary) / ordinary)


def fit_licences(docs: DataFrame, background_documents: int = 500, features: int = 1 << 13) -> LicenceModel:
    """Train a sparse logistic regression on notices, alone and set in other text, against ordinary text.

    Ordinary text comes from ``background_documents`` documents chosen by a hash
    of their id, without windows that hold legal words.  A quarter of them is
    held out: there the probability of a notice is calibrated, with unknown
    licences whose names the classifier has not seen.
    """
    chosen = docs.where("doc_id is not null and text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(background_documents)
    # The limit above bounds the broadcast side.
    ordinary = _windows(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0).alias("held_out"))
    work = Workspace(docs.sparkSession, "licences")
    ordinary = work.save(ordinary.where(~F.arrays_overlap("words", F.lit(sorted({*LEGAL, "copyright"})))).select("held_out", "words"), "ordinary")
    counts = HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True)
    regression = LogisticRegression(family="multinomial", weightCol="weight", maxIter=20, regParam=1e-3, elasticNetParam=0.3, standardization=False)
    classes = Pipeline(stages=[counts, regression]).fit(_examples(docs, UNLISTED[::2], ordinary.where("not held_out")).coalesce(4))

    unseen = classes.transform(_examples(docs, UNLISTED[1::2], ordinary.where("held_out")))
    unseen = unseen.select((F.col("label") > 0).cast("double").alias("label"), "weight", _log_odds(F.col("probability")).alias("odds"))
    line = LogisticRegression(weightCol="weight", regParam=1e-3).fit(VectorAssembler(inputCols=["odds"], outputCol="features").transform(unseen).coalesce(4))
    work.drop("ordinary")
    return LicenceModel(classes, float(line.coefficients[0]), float(line.intercept))


def _matches() -> Column:
    """For each notice its family and the share of its terms found, 0 without half of those that no other family uses."""
    terms = {family: [_notice_terms(notice) for notice in notices] for family, notices in NOTICES.items()}
    found = []
    for family, notices in terms.items():
        others = {term for other, lists in terms.items() if other != family for held in lists for term in held}
        for notice in notices:
            own = sorted({*notice} - others)
            share = F.size(F.array_intersect("terms", F.lit(notice))) / len(notice)
            told = 2 * F.size(F.array_intersect("terms", F.lit(own))) >= len(own)
            found.append(F.struct(F.when(told, share).otherwise(0.0).alias("match"), F.lit(family).alias("family")))
    return F.array(*found)


def licence_notices(docs: DataFrame, model: LicenceModel, least_probability: float = 0.5, least_match: float = 0.6) -> DataFrame:
    """Find the licence notices in all paragraphs, however their lines are wrapped.

    Returns ``doc_id``, ``paragraph`` (from 0), ``first_word`` (where in the
    paragraph the window with the notice begins), ``family``, ``probability``
    (calibrated, of any notice) and ``match`` (the largest share of a notice's
    terms found).  A window belongs to the likeliest family if one of the
    family's notices confirms it.  If none does, but words grant a licence, it
    is ``unknown``, unless a window that overlaps it names the family.

    Very long paragraphs are read whole, in overlapping windows; a notice in two
    of them is reported once.  Null and empty texts have none; repeated rows
    repeat.  The classifier sees every window that could be reported; the others
    lack words without which no notice can be confirmed.
    """
    telling = {word for notices in NOTICES.values() for notice in notices for word in _telling_words(notice)}
    windows = _windows(docs, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), holding=telling | LEGAL)
    scored = model.classes.transform(windows.withColumn("terms", _terms(F.col("words"))).drop("words"))
    chance = 1 / (1 + F.exp(-(model.slope * _log_odds(F.col("probability")) + model.intercept)))
    place = ["doc_id", "text_hash", "paragraph"]
    likely = scored.select(*place, "first_word", "terms", F.slice(vector_to_array("probability"), 2, len(FAMILIES)).alias("p"), chance.alias("probability")).where(F.col("probability") >= least_probability)
    best = F.get(F.lit(FAMILIES), F.array_position("p", F.array_max("p")).cast("int") - 1)
    match = F.array_max(F.transform(F.filter(_matches(), lambda m: m["family"] == F.col("family")), lambda m: m["match"]))
    found = likely.withColumn("family", best).withColumn("match", match)
    granted = F.arrays_overlap("terms", F.lit(GRANTING)) & F.arrays_overlap("terms", F.lit(sorted(LEGAL)))
    found = found.where((F.col("match") >= least_match) | granted).withColumn("family", F.when(F.col("match") >= least_match, F.col("family")).otherwise(UNKNOWN))

    around = Window.partitionBy(*place).orderBy("first_word").rangeBetween(-STEP, STEP)
    found = found.withColumn("named", F.max(F.col("family") != UNKNOWN).over(around)).where((F.col("family") != UNKNOWN) | ~F.col("named"))
    same = Window.partitionBy(*place, "family").orderBy("first_word")
    found = found.select(
        "doc_id", "paragraph", "first_word", "family",
        F.max("probability").over(same.rangeBetween(0, STEP)).alias("probability"), F.max("match").over(same.rangeBetween(0, STEP)).alias("match"),
        F.count("*").over(same.rangeBetween(-STEP, -1)).alias("before"),
    )
    return found.where("before = 0").drop("before")
