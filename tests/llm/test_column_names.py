"""Columns named like those the operators add come back as they were, and letterless texts have no language."""

from stockframe.llm import html_text, language, secret_scan

# The credential is made up for the test.
ROWS = [(1, 'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"', "mine", "own", "kept"), (2, "½ ² ٣ 12", None, "", "x"), (3, None, "", "", "")]
SCHEMA = "doc_id long, text string, spans string, base_spans string, guess string"


def test_masking_leaves_other_columns_alone(spark):
    rows = {row.doc_id: tuple(row) for row in secret_scan.redact(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert rows[1][2:] == ROWS[0][2:] and "0a1b" not in rows[1][1]
    assert rows[2] == ROWS[1] and rows[3] == ROWS[2]
    found = secret_scan.find_secrets(spark.createDataFrame(ROWS, SCHEMA))
    assert {row.base_spans for row in found.collect()} == {"own", ""}


def test_language_of_letterless_texts(spark):
    labelled = spark.createDataFrame([("the river and the stone " * 5, "en"), ("der Fluss und der Stein " * 5, "de")], "text string, lang string")
    found = {row.doc_id: row for row in language.identify(spark.createDataFrame(ROWS, SCHEMA), language.train(labelled)).collect()}
    assert (found[2].lang_pred, found[2].score) == ("und", 0.0)
    assert found[1].guess == "kept" and found[1].lang_pred != "und"


def test_headings_with_telling_ids_stay():
    page = '<article><h2 id="Related_work">Related work</h2><h2 id="menu">Menu</h2><section class="social-history"><p>Towns</p></section>'
    page += '<div class="social">Share</div></article>'
    assert [text for _, text in html_text.blocks(page)] == ["Related work", "Menu", "Towns"]
