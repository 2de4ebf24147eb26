"""Licence notices in ordinary wordings, wrapped over lines, and mentions that grant nothing."""

import random

import pytest

from stockframe.llm import licenses

RNG = random.Random(5)
WORDS = "the of and to in a is this that with stone river cloud amber quiet lantern meadow copper violet harbor software work terms free public".split()
FOUND = {
    "Licensed under the MIT license.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "Licensed under the Apache License, Version 2.0 (the \"License\").": "Apache-2.0",
    "This project is released under the BSD 3-Clause License.": "BSD",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:": "BSD",
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License.": "GPL",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction.": "MIT",
    "This work is licensed under a Creative Commons Attribution 4.0 International Licence.": "CC-BY",
    "This article is distributed under CC BY-SA 4.0.": "CC-BY-SA",
    "This library is distributed under the GNU Lesser General Public License, version 3.": "LGPL",
}
CLEAN = ["You need a fishing license to fish in this river.", "The license of the shop was not renewed.", None, "", "  \n\n", "MIT is a university."]


def sentence() -> str:
    return " ".join(RNG.choices(WORDS, k=RNG.randint(4, 20))) + "."


@pytest.fixture(scope="module")
def scanned(spark):
    """Made-up documents: each notice between two sentences, clean ones, a repeated row and a column named like a result."""
    texts = [f"{sentence()}\n{notice}\n{sentence()}" for notice in FOUND] + CLEAN + ["\n".join(sentence() for _ in range(5)) for _ in range(200)]
    rows = [(at, text, "mine") for at, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, probability string")
    return licenses.scan_licenses(documents).collect()


def test_common_notices_are_named(scanned):
    named = sorted((r.doc_id, r.license) for r in scanned if r.license != "unknown")
    assert named == sorted([(0, "MIT"), *enumerate(FOUND.values())])


def test_texts_without_a_notice_are_left_alone(scanned):
    assert {r.doc_id for r in scanned} == set(range(len(FOUND)))


def test_cue_words_lose_no_notice(spark, monkeypatch):
    """Scoring only paragraphs with a cue word gives the same rows as scoring all."""
    texts = [f"{sentence()}\n{notice}" for notice in FOUND] + licenses.MENTIONS + [sentence() for _ in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lambda: sorted((r.doc_id, r.paragraph, r.license, round(r.probability, 4)) for r in licenses.scan_licenses(documents).collect())
    fast = found()
    monkeypatch.setattr(licenses.LicenseModel, "cue_words", lambda self, usage: None)
    assert found() == fast
