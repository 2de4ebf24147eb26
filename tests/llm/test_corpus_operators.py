"""Text operators on small made-up rows, against plain re-computations.

All texts, keys and credentials here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockframe.llm import chats, decontamination, html_text, language, licenses
from stockframe.llm import neighbours, packing, secret_scan, simhash, token_store, tokens
from stockframe.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, fingerprint string, spans string"
RNG = random.Random(3)
WORDS = ["stone", "river", "cloud", "amber", "quiet", "lantern", "meadow", "copper", "violet", "harbor"]


def sentence(count: int) -> str:
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "s", "ing", "ly"]) for _ in range(count))


TEXTS = [None, "", "   \n", sentence(300), sentence(40), "one", "İstanbul ÇA VA, don't stop.\x1cHere <|endoftext|>", sentence(9_000)]
TEXTS += [TEXTS[3], TEXTS[3].upper(), TEXTS[3] + " end"]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a repeated row, and columns named like those the operators add."""
    rows = [(i, text, "en", "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_ids(end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for i, text in enumerate(TEXTS)}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_near_duplicates_match_all_pairs(documents, no_documents):
    found = {row.doc_id: row for row in simhash.near_duplicates(documents).collect()}
    marks = {i: simhash.fingerprint(text, 3) for i, text in enumerate(TEXTS)}
    near = {i: {j for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2} for i in marks}
    for i in marks:
        reached, todo = set(), [i]
        while todo:
            if (one := todo.pop()) not in reached:
                reached.add(one)
                todo += near[one]
        assert found[i].component_id == min(reached)
        assert int(found[i].fingerprint, 16) == marks[i] % 2**64
    assert found[0].component_id == found[1].component_id == 0
    assert simhash.near_duplicates(no_documents).count() == 0


def classes(nodes: set[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest node that each node reaches over ``pairs``."""
    root = {node: node for node in nodes}
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_divided_trees_lose_no_link(spark):
    """A dense ball of fingerprints, with trees so small that shards are divided again."""
    marks = {RNG.getrandbits(6) | RNG.getrandbits(4) << 40 for _ in range(200)}
    rows = spark.createDataFrame([(mark,) for mark in marks], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(rows, 2, tree_size=20).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    every = [(a, b) for a in marks for b in marks if (a ^ b).bit_count() <= 2]
    assert classes(marks, links) == classes(marks, every)


def test_token_store_round_trip(spark, documents, no_documents):
    path = scratch_path(spark, "test-tokens")
    token_store.write_token_blocks(documents, path, tokens.default_tokenizer())
    ids, start = expected_ids(1), 0
    for row in token_store.read_token_blocks(spark, path).orderBy("start").collect():
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids[row.doc_id]), crc(ids[row.doc_id]))
        start += row.n_tokens
    empty = scratch_path(spark, "test-tokens")
    token_store.write_token_blocks(no_documents, empty, tokens.default_tokenizer())
    assert token_store.read_token_blocks(spark, empty).count() == 0


def test_code_lengths_are_limited_and_complete():
    lengths = token_store.code_lengths(np.array([0, *(2**i for i in range(30))]), limit=8)
    assert lengths[0] == 0 and lengths.max() <= 8
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1.0


def test_packing_keeps_every_id(documents, no_documents):
    ids = expected_ids(0)
    rows = packing.pack_documents(documents, tokens.default_tokenizer()).collect()
    bins: dict[int, list] = {}
    for row in rows:
        assert row.ids_crc32 == crc(ids[row.doc_id][row.start : row.start + row.length])
        bins.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(map(len, ids.values())) + len(ids[4])
    assert sum(row.length for row in rows) == total
    assert len(bins) <= -(-total // 2048) + 1
    assert packing.pack_documents(no_documents, tokens.default_tokenizer()).count() == 0


def test_language_of_words_and_unseen_words(spark, documents, no_documents):
    taught = [("the house and the garden are old", "en"), ("das haus und der garten sind alt", "de")] * 3
    model = language.train(spark.createDataFrame([*taught, (None, "en"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([("the gardens",), ("die gärten und häuser",), (None,), ("12 %",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["en", "de", "und", "und"]
    untaught = language.train(no_documents)
    assert {r.lang_pred for r in language.identify(documents, untaught).collect()} == {"und"}


def test_rare_language_is_learned(spark):
    taught = [("the house and the garden are old", "en")] * 5_000 + [("das haus und der garten sind alt", "de")] * 2
    model = language.train(spark.createDataFrame(taught, "text string, lang string"), rows=20)
    assert model.languages == ["de", "en"]


def test_language_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    judged = language.document_languages(spark, root).where("held_out").join(truth, "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count()


def test_benchmark_leaks(spark, no_documents):
    item = sentence(30)
    changed = " ".join(["other", *item.split()[1:]])
    rows = [(1, f"{sentence(50)} {item.upper()}! {sentence(9)}"), (2, sentence(80)), (3, None), (4, changed), (5, item[:90])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()} == {(1, 7), (4, 7)}
    assert decontamination.benchmark_leaks(no_documents, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_benchmark_item_longer_than_the_document(spark):
    words = [f"{word}{i}" for i, word in enumerate(sentence(59).split())]
    texts = [words[:-1], words[:30] + words[31:], words[:40]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {0: pytest.approx(54 / 55), 1: pytest.approx(50 / 59)}


def test_secrets_and_redaction(spark, no_documents):
    noise = "q7Zx2LmV9tRb4KpW8sYc3NfH"  # made up
    texts = ['é😀 API_KEY: "ab12cd" x', "AKIA" + "A1" * 8 + " token=abc", "f0" * 12, f"id {noise} end", "a-very-long-heading-2-of-the-text", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert found[0] == [("assign", 3, 19)]
    assert found[1] == [("access", 0, 20)]
    assert found[2] == [("hex", 0, 24)]
    assert found[3] == [("random", 3, 27)]
    assert found[5] == found[6] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[3] == "id [SECRET] end" and clean[0].startswith("é😀 [SECRET]") and clean[5] is None
    assert secret_scan.find_secrets(no_documents).count() == 0


def test_licenses(spark, no_documents):
    lines = [sentence(12) + "." for _ in range(300)]
    rows = [(1, "\n".join([lines[0], "Released under the MIT License.", lines[1]])), (2, lines[2]), (3, None), *((9 + i, x) for i, x in enumerate(lines))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.paragraph, r.license) for r in found if r.license != "unknown"] == [(1, 1, "MIT")]
    assert licenses.scan_licenses(no_documents).count() == 0


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, None, None), (2, None, "ann", "é")]
    rows = chats.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.chat_id, r.assistant): [r.text[s.start : s.end] for s in r["mask"]] for r in rows}
    assert views == {(1, "ann"): ["Hi<|end|>\n"], (1, "bob"): ["Yo<|end|>\n"], (1, "unknown"): ["<|end|>\n"], (2, "ann"): ["é<|end|>\n"]}
    assert all("<|user name=ann|>Hi" in r.text for r in rows if r.assistant == "bob")


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(np.float32(x)) for x in row] for row in rng.normal(size=(300, 8))]
    vectors[20:60] = [vectors[0]] * 40
    rows = [*enumerate(vectors), (900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect()
    exact = np.array(vectors)
    for query in (0, 100, 200):
        gaps = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        gaps[query] = np.inf
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert [i for _, i in own] == np.lexsort((np.arange(300), gaps))[:10].tolist()
    assert {r.query_id for r in found} == {0, 100, 200}
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_in_a_large_table(spark):
    count, rng = 200_000, np.random.default_rng(6)
    exact = rng.normal(size=(count, 64)).astype(np.float32)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": pa.array(list(exact))}))
    found = neighbours.nearest(table, table.where("vec_id % 10000 = 0")).collect()
    for query in range(0, count, 10_000):
        gaps = ((exact.astype(np.float64) - exact[query]) ** 2).sum(1)
        gaps[query] = np.inf
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == np.argsort(gaps)[:10].tolist()


def test_main_text_of_pages(spark):
    shell = '<nav>Menu</nav><div class="ad">Buy</div>{}<div>Same on all pages</div><form>Search</form><footer>&copy; us</footer>'
    pages = [(i, "http://a.example/x", shell.format(f"<div class=text><p>Own&nbsp;text\n {i}<p>Next <b>bold</b> &lt;{i}</div>"), "x") for i in range(12)]
    pages += [(50, "http://b.example/", "<article><h1>T</h1><p>One<br>two<div class='comments'>Nice</div></article>", "x"), (51, None, None, "x"), (52, "u", "", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in html_text.main_text(table).collect()}
    assert texts[3] == "Own text 3\nNext bold <3"
    assert texts[50] == "T\nOne two" and texts[51] == texts[52] == ""
    assert html_text.main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "comments-open"])
def test_layout_classes_keep_the_page(name):
    article = "<article class='post {0}'><p>Text</p><div class=comments><article class=comment>Nice</article></div></article>".format(name)
    for page in (f"<body class='{name}'><div><p>Text</p></div></body>", f"<body><div class='{name}'>{article}</div><div class=sidebar>Links</div></body>"):
        assert [text for _, text in html_text.blocks(page)] == ["Text"]


def test_copied_pages_keep_their_text(spark):
    paragraphs = [f"Paragraph {i}" for i in range(10)]
    pages = ["<p>Only one</p>"] * 20 + ["<div>" + "".join(f"<p>{text}</p>" for text in paragraphs) + "</div>"] * 1_000
    rows = [(i, f"http://{'a' if i < 20 else 'b'}.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {"Only one", "\n".join(paragraphs)}


def test_repeated_blocks_inside_articles_go(spark):
    article = "<article><h1>Title {0}</h1><p>Own text {0}</p><div class=box>Read us every day</div></article>"
    rows = [(i, f"http://a.example/{i}", article.format(i)) for i in range(12)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Title {i}\nOwn text {i}" for i in range(12)}


@pytest.mark.parametrize("seed", [0, 3])
def test_evolved_packing_beats_best_fit(seed):
    rng = random.Random(seed)
    sizes, population = [rng.randint(200, 1100) for _ in range(400)], []
    for epoch in (1, 2):
        population = packing.evolve(sizes, population, 2048, epoch)
    assert sorted(item for one in population[0] for item in one) == list(range(400))
    assert all(sum(sizes[item] for item in one) <= 2048 for one in population[0])
    assert len(population[0]) < len(packing.best_fit(sizes, range(400), 2048, []))
