"""Language of a text by known words, with character n-grams for unseen ones."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import free_name, read_table, slices

#: Rows of each language that the model learns from at most, and the terms it keeps (the most frequent ones).
TRAINING_ROWS, TERMS = 1_000, 100_000
#: Longest character n-gram for words that are not known, and words remembered while scoring.
LONGEST, REMEMBERED = 4, 400_000
UNKNOWN = "und"
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
_MARKS = string.punctuation + string.digits


def clean_word(chunk: str) -> str:
    """Lower-case word without digits and marks at its ends; empty if it has no letter."""
    word = chunk.lower().strip(_MARKS)
    return word if word.isalpha() else _EDGES.sub("", word)


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies per language of words (terms that begin with ``w``) and n-grams (with their length)."""

    def __init__(self, terms: list[str], languages: list[str], counts: np.ndarray) -> None:
        """``terms`` begin with their kind; ``counts`` has a row per term and a column per language."""
        self.languages = languages
        self.rows = {term: row for row, term in enumerate(terms)}
        kinds = np.array([term[0] for term in terms], dtype="U1")
        self.scores = np.zeros(counts.shape, np.float32)
        for kind in set(kinds.tolist()):
            own = counts[kinds == kind] + 0.5
            self.scores[kinds == kind] = np.log(own / own.sum(axis=0))

    def known_terms(self, word: str) -> list[int]:
        """Rows that score a word: its own if known, else those of its longest known n-grams."""
        if (known := self.rows.get(f"w{word}")) is not None:
            return [known]
        for size in range(LONGEST, 0, -1):
            found = [row for gram in grams(word, size) if (row := self.rows.get(f"{size}{gram}")) is not None]
            if found:
                return found
        return []

    def score(self, words: list[str]) -> np.ndarray:
        """Log score per word and language; a word of which nothing is known scores 0 for all."""
        found = [self.known_terms(word) if word else [] for word in words]
        sizes = np.array([len(rows) for rows in found], np.int64)
        out = np.zeros((len(words), len(self.languages)), np.float32)
        if sizes.any():
            rows = np.fromiter((row for rows in found for row in rows), np.int64, int(sizes.sum()))
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            out[some] = np.add.reduceat(self.scores[rows], starts) / sizes[some, None]
        return out


def _sampled(rows: DataFrame, limit: int) -> DataFrame:
    """At most about ``limit`` rows of each language, chosen one by one, so that many copies of a text count no more than other rows."""
    shares = {lang: min(1.0, limit / n) for lang, n in rows.groupBy("lang").count().collect()}
    return rows.sampleBy("lang", shares, seed=5) if shares else rows


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` labelled texts of each language (a documented bound; all of them if there are fewer).

    Rows without text or language are skipped. The result holds at most
    ``TERMS`` terms, so it can be sent to every task.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for part in slices([batch]):
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words.update((lang, chunk) for chunk in text.split())
            terms = Counter()
            for (lang, chunk), n in words.items():
                if word := clean_word(chunk):
                    terms[lang, f"w{word}"] += n
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            terms[lang, f"{size}{gram}"] += n
            columns = [*zip(*terms)] or [()] * 2
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.string()) for column in columns), pa.array(terms.values(), pa.int64())],
                ["lang", "term", "n"],
            )

    counted = _sampled(known, rows).mapInArrow(count, "lang string, term string, n long")
    terms = counted.groupBy("term", "lang").agg(F.sum("n").alias("n"))
    terms = terms.groupBy("term").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by"))
    kept = terms.where("total > 1").orderBy(F.desc("total"), "term").limit(TERMS)
    found = kept.select("term", F.inline("by")).toArrow()
    index, languages = (found[name].combine_chunks().dictionary_encode() for name in ("term", "lang"))
    names = sorted(languages.dictionary.to_pylist())
    place = np.array([names.index(name) for name in languages.dictionary.to_pylist()], np.int64)
    counts = np.zeros((len(index.dictionary), len(names)))
    counts[index.indices.to_numpy(), place[languages.indices.to_numpy()]] = found["n"].to_numpy()
    return LanguageModel(index.dictionary.to_pylist(), names, counts)


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the probability given to that language.

    Every word of the whole text counts. A null text and one without a letter
    get ``und`` and 0, as does any text if the model has learned no language.
    Columns of these two names are replaced, others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    @F.arrow_udf("lang_pred string, score double")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known, table = shared.value, {}, None
        for texts in batches:
            out = []
            for at in range(0, len(texts), 512):
                part = texts.slice(at, 512).to_pylist()
                split = [text.split() if model.languages and any(map(str.isalpha, text or "")) else [] for text in part]
                new = list({chunk for chunks in split for chunk in chunks if chunk not in known})
                if table is None or len(known) + len(new) > len(table):
                    known = {}
                    new = list({chunk for chunks in split for chunk in chunks})
                    table = np.zeros((max(REMEMBERED, len(new)), len(model.languages)), np.float32)
                table[len(known) : len(known) + len(new)] = model.score([clean_word(chunk) for chunk in new])
                known.update(zip(new, range(len(known), len(known) + len(new))))
                for chunks in split:
                    if not chunks:
                        out.append((UNKNOWN, 0.0))
                        continue
                    uses = np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))
                    total = table[uses].sum(0, dtype=np.float64) / math.sqrt(len(chunks))  # words are not independent
                    odds = np.exp(total - total.max())
                    best = int(odds.argmax())
                    out.append((model.languages[best], float(odds[best] / odds.sum())))
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in out], pa.string()), pa.array([y for _, y in out], pa.float64())], ["lang_pred", "score"]
            )

    kept = documents.drop("lang_pred", "score")
    found = free_name(kept, "guess")
    marked = kept.withColumn(found, guess(text_col))
    return marked.select(*kept.columns, f"{found}.lang_pred", f"{found}.score")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, root, "documents")
    model = train(documents.where(~held_out()))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
