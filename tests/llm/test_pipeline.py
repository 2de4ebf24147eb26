"""The corpus pipeline, stage by stage, on made-up documents; the credential is made up too."""

import os
import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the stone river cloud amber quiet lantern meadow copper violet harbor winter garden window silver".split(),
    "de": "der Stein Fluss Wolke Bernstein leise Laterne Wiese Kupfer Veilchen Hafen Winter Garten Fenster Silber".split(),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(4)

    def text(lang, size=80):
        return " ".join(rng.choice(WORDS[lang]) for _ in range(size))

    item = text("en", 40)
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, rows[0][1], "en"), (51, "12 34 --", None), (52, f"{text('en', 20)} {item} {text('en', 20)}", "en")]
    rows += [(53, f"{text('en')} token = 0a1b2c3d4e5f60718293a4b5c6d7e8f9", None), (54, None, "en")]
    root = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, t, lang, "made-up", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_and_a_restart(spark, corpus, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:4], (stages[4][0], fail)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    kept = {name: spark.read.parquet(f"{tmp_path}/{n}-{name}").collect() for n, (name, _) in enumerate(stages[:4], 1)}
    ids = {name: {row.doc_id for row in rows} for name, rows in kept.items()}
    assert ids["language"] == {*range(40), 50, 52, 53}
    assert ids["near_duplicates"] == ids["language"] - {50}
    assert ids["decontamination"] == ids["secrets"] == ids["near_duplicates"] - {52}
    assert "0a1b2c3d" not in next(row.text for row in kept["secrets"] if row.doc_id == 53)
    # The finished stages are not run again.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, fail) for name, _ in stages[:4]), stages[4]])
    packed = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == ids["secrets"]
    assert os.path.exists(f"{tmp_path}/5-packing/_SUCCESS")


def test_documents_without_any_label_stay(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet").selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert corpus_pipeline.keep_known_languages(spark, documents, corpus).count() == documents.count()
