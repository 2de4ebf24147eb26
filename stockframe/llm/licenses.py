"""Licence notices in texts: a trained paragraph classifier, confirmed by templates."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table
from stockframe.operators.tables import write_table

#: Names of each licence family in notices; the last ones are SPDX identifiers.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL license", "GPL version 3", "GPL-2.0", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL license", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL license", "AGPL-3.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "3-clause BSD license", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License", "CC BY 4.0", "CC BY 3.0", "CC-BY-4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0", "CC BY-SA 3.0", "CC-BY-SA-4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial License", "CC BY-NC 4.0", "CC BY-NC 3.0", "CC-BY-NC-4.0"],
    "CC0": ["CC0 1.0 Universal", "CC0 1.0", "CC0-1.0"],
}
#: How a notice grants the licence that it names.
GRANTS = [
    "Licensed under the {}.", "Released under the {}.", "This work is licensed under a {}.", "Distributed under the terms of the {}.",
    "This software is available under the {}; see the file LICENSE.", "You may use, copy and share this under {}.", "License: {}", "SPDX-License-Identifier: {}",
]
#: Standard notices that grant the rights in their own words.
NOTICES = {
    "Apache-2.0": ["You may not use this file except in compliance with the License.", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "Dedicated to the public domain under CC0 1.0."],
}
#: Sentences that speak of licences and rights but grant none; they teach the unknown class.
MENTIONS = [
    "A driving license is required for this job.", "The license fee is due at the end of each year.", "She lost her license after the accident.",
    "The city issued a new license to the restaurant.", "Copyright law protects the work of authors.", "The general public was not allowed to enter.",
    "The software is distributed to all schools free of charge.", "Students at MIT built the first version.", "The Apache helicopter landed near the village.",
    "Permission to build was granted by the council.", "The terms of the contract were not published.", "The new version 2.0 of the software was released in May.",
    "The creative commons of the town is a public domain.", "The foundation published a report on free software.", "Which license should I choose for my project?",
    "The company changed the license of its database last year.",
]
UNKNOWN = "unknown"
#: Texts whose paragraphs teach the unknown class, and about how many of these paragraphs are used.
BACKGROUND_TEXTS, BACKGROUND_ROWS = 1_000, 4_000
SEED = 11
#: Share of a template's word pairs that a paragraph must hold to confirm a prediction.
CONFIRMED = 0.8
#: A line ends its paragraph after a closing mark or before an empty line; other lines are wrapped.
PARAGRAPH_END = r"(?<=[.!?:;…。！？])[ \t\r]*\n|\n[ \t\r]*\n"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def paragraphs(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every paragraph of every text with its wrapped lines joined: doc_id, paragraph (from 0), words."""
    parts = documents.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, PARAGRAPH_END)).alias("paragraph", "line"))
    return parts.select("doc_id", "paragraph", _words(F.col("line")).alias("words"))


def ordinary_paragraphs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """A bounded sample of paragraphs unlike any notice, written as a table: words."""
    texts = documents.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    texts = texts.sample(min(1.0, BACKGROUND_TEXTS / max(1, documents.count())), seed=SEED)
    rows = write_table(paragraphs(texts, "id", "text").where(F.size("words") > 0).select("words"), None, "paragraphs")
    rows = rows.sample(min(1.0, BACKGROUND_ROWS / max(1, rows.count())), seed=SEED)
    return write_table(rows.where(template_similarity(F.col("words")) < 0.5), None, "ordinary-paragraphs")


def training_notices() -> list[tuple[str, str, int]]:
    """(text, family, fold) of every grant of every name and every standard notice.

    Fold 1 holds every third wording, so that the calibration sees notices whose
    wording the classifier has not learned.
    """
    rows = []
    for family, names in NAMES.items():
        texts = [grant.format(name) for name, grant in product(names, GRANTS)]
        rows += [(text, family, int(at % 3 == 2)) for at, text in enumerate(texts)]
        rows += [(text, family, 0) for text in NOTICES.get(family, [])]
    return rows


class LicenseModel:
    """Word and word-pair features, a sparse multinomial regression, and the calibration of its margin."""

    def __init__(self, features: PipelineModel, classifier: LogisticRegressionModel, families: list[str]) -> None:
        self.features, self.classifier, self.families = features, classifier, families
        self.slope, self.base = 1.0, 0.0

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``best`` (index of the likeliest family) and ``margin`` (its log odds against unknown)."""
        scored = self.classifier.transform(self.features.transform(rows)).withColumn("raw", vector_to_array("rawPrediction"))
        top = F.array_max(F.slice("raw", 2, len(self.families) - 1))
        scored = scored.withColumn("margin", top - F.col("raw")[0]).withColumn("best", F.array_position(F.slice("raw", 2, len(self.families) - 1), top))
        return scored.drop("raw", "rawPrediction", "probability", "prediction", "features", "pairs", "terms")

    def probability(self) -> Column:
        """Calibrated probability that the best family is right."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("margin") * self.slope + self.base)))

    def cue_words(self, usage: dict[str, int]) -> list[str] | None:
        """Words of which every paragraph with a probability of 0.5 or more holds at least one.

        A margin is the intercept plus the weights of the terms that occur. Words
        are taken, rare ones in ``usage`` first, until the positive weights of all
        terms without such a word can no longer lift any family to that
        probability. None if no choice of words can ensure this.
        """
        weights, intercepts = self.classifier.coefficientMatrix.toArray(), self.classifier.interceptVector.toArray()
        gains = np.maximum(weights[1:] - weights[0], 0.0)
        limits = -self.base / self.slope - (intercepts[1:] - intercepts[0]) - 1e-6
        if self.slope <= 0 or (limits <= 0).any():
            return None
        terms = [term.split(" ") for term in self.features.stages[-1].vocabulary]
        holding: dict[str, list[int]] = {}
        for at, words in enumerate(terms):
            for word in words:
                holding.setdefault(word, []).append(at)
        left, cues = gains.copy(), []
        while (over := left.sum(1) >= limits).any():
            worth = {word: left[over][:, at].sum() / (1 + usage.get(word, 0)) for word, at in holding.items()}
            cues.append(max(worth, key=worth.get))
            left[:, holding.pop(cues[-1])] = 0.0
        return sorted(cues)


def train(ordinary: DataFrame) -> LicenseModel:
    """Learn families from notices, and the unknown class from mentions and ``ordinary`` paragraphs (column words).

    A first classifier without the fold of held-out wordings gives the margins
    that calibrate; the classifier that is returned has learned from all rows.
    """
    spark = ordinary.sparkSession
    families = [UNKNOWN, *NAMES]
    texts = [(text, float(families.index(family)), fold) for text, family, fold in training_notices()]
    texts += [(text, 0.0, at % 2) for at, text in enumerate(MENTIONS)]
    known = spark.createDataFrame(texts, "line string, label double, fold int").select(_words(F.col("line")).alias("words"), "label", "fold")
    others = ordinary.select("words", F.lit(0.0), F.pmod(F.xxhash64("words"), F.lit(2)).cast("int"))
    rows = write_table(known.union(others).coalesce(4), None, "license-training")
    terms = [NGram(n=2, inputCol="words", outputCol="pairs"), SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")]
    # Only terms of notices and mentions count; all other words leave a margin unchanged.
    features = Pipeline(stages=[*terms, CountVectorizer(binary=True, inputCol="terms", outputCol="features")]).fit(known)
    regression = LogisticRegression(family="multinomial", regParam=1e-4, elasticNetParam=0.9, standardization=False, maxIter=60)
    learned = features.transform(rows).select("words", "features", "label", "fold").coalesce(1).cache()
    judged = LicenseModel(features, regression.fit(learned.where("fold = 0")), families).score(rows.where("fold = 1"))
    judged = judged.withColumn("right", (F.col("label") == F.col("best")).cast("double"))
    margins = VectorAssembler(inputCols=["margin"], outputCol="x").transform(judged.select("margin", "right"))
    model = LicenseModel(features, regression.fit(learned), families)
    calibration = LogisticRegression(featuresCol="x", labelCol="right", regParam=1e-3, family="binomial").fit(margins)
    model.slope, model.base = float(calibration.coefficients[0]), float(calibration.intercept)
    learned.unpersist()
    return model


def template_similarity(words: Column, family: Column | None = None) -> Column:
    """Largest share of the word pairs of a template that ``words`` holds, over the templates of one family or all.

    Templates are the standard notices and the names of licences; a name of one word counts as that word.
    """
    marks = {name: [_marks(text) for text in [*names, *NOTICES.get(name, [])]] for name, names in NAMES.items()}
    literal = lambda sets: F.array(*[F.array(*map(F.lit, one)) for one in sets])
    if family is None:
        templates = literal([one for sets in marks.values() for one in sets])
    else:
        templates = F.create_map(*[x for name, sets in marks.items() for x in (F.lit(name), literal(sets))])[family]
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    own = F.concat(words, pairs)
    return F.array_max(F.transform(templates, lambda one: F.size(F.array_intersect(one, own)) / F.size(one)))


def _marks(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return sorted({" ".join(pair) for pair in zip(words, words[1:])}) or words


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence paragraphs: doc_id, paragraph, license, probability, similarity.

    Lines that end without a closing mark go on in the next line, so wrapped
    notices are judged whole. Paragraphs less likely a notice than not, by the
    calibrated probability, are left out; predictions that no template of the
    family confirms are reported as ``unknown``. Paragraphs without a cue word
    are not scored, as none of them can reach that probability. Null and empty
    texts have no paragraph. Repeated rows are each reported; other columns are
    ignored.
    """
    ordinary = ordinary_paragraphs(documents, text_col)
    model = train(ordinary)
    known = sorted({word for term in model.features.stages[-1].vocabulary for word in term.split(" ")})
    used = ordinary.select(F.explode("words").alias("word")).where(F.col("word").isin(known)).groupBy("word").count()
    cues = model.cue_words({row.word: row["count"] for row in used.collect()})  # words of the notices at most
    rows = paragraphs(documents, id_col, text_col)
    if cues is not None:
        rows = rows.where(F.exists("words", lambda w: w.isin(*cues)))
    names = F.array(*map(F.lit, model.families))
    likely = model.score(rows).withColumn("probability", model.probability()).where("probability >= 0.5")
    likely = likely.withColumn("family", names[F.col("best").cast("int")])
    likely = likely.withColumn("similarity", template_similarity(F.col("words"), F.col("family")))
    license_ = F.when(F.col("similarity") >= CONFIRMED, F.col("family")).otherwise(UNKNOWN).alias("license")
    return likely.select("doc_id", "paragraph", license_, "probability", "similarity")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
