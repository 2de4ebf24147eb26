"""Secrets in texts: key patterns, and strings that pass a battery of randomness tests.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stockframe.llm.corpus import free_name, read_table

#: Kinds in the order that breaks ties, each with its pattern and the pattern a whole match must meet.
PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
        r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6,}$",
    ),
    "access": (r"AKIA[A-Z0-9]+", r"^.{20,}$"),
    "hex": (r"[0-9a-f]+", r"^.{24,}$"),
}
#: Strings that the tests look at: long enough for the tests to tell text from noise.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest to the widest, by the characters they use.
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]
#: Share of truly random strings among those dismissed as text, at most.
DISMISSED_RANDOM = 0.1


def matches(text: Column, pattern: str, gate: str | None = None) -> Column:
    """Leftmost non-overlapping matches with code-point positions: array of (start, end, value)."""
    step = "struct<at:int,found:array<struct<start:int,end:int,value:string>>>"
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        found = F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(one)))
        return F.struct(end.alias("at"), found.alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(step)
    walked = F.aggregate(parts, empty, lambda s, p: add(s, p).cast(step), lambda s: s["found"])
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(gate or pattern), walked).otherwise(none)


def _tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, to about 1e-4."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(z * 1.5976 + z * z * z * 0.07056))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column, one) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda done, x: done + one(x))


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _coded(value: Column) -> Column:
    """Encoding of a string, with each character as its place in the alphabet, centred on its middle."""
    letters = F.coalesce(*[F.when(F.translate(value, each, "") == "", F.lit(each)) for each in ENCODINGS])

    def codes(alphabet: Column) -> Column:
        places = F.transform(_characters(value), lambda c: F.instr(alphabet, c) - (F.length(alphabet) + 1) / 2.0)
        uses = F.transform(_characters(alphabet), lambda c: F.length(value) - F.length(F.replace(value, c, F.lit(""))))
        squares = _total(uses, lambda u: u * u)
        return F.struct(F.length(value).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"), squares.alias("squares"), places.alias("codes"))

    return _let(letters, codes)


def _measured(s: Column) -> Column:
    """What the tests need: sums over the codes and over neighbouring codes."""
    codes = s["codes"]
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * b)
    return F.struct(
        s["n"].alias("n"),
        s["k"].alias("k"),
        s["squares"].alias("squares"),
        _total(codes, lambda x: F.when(x > 0, 1.0).otherwise(0.0)).alias("above"),
        (_total(pairs, lambda x: F.when(x < 0, 1.0).otherwise(0.0)) + 1.0).alias("runs"),
        _total(pairs, lambda x: x).alias("moved"),
        _total(codes, lambda x: x * x).alias("around"),
    )


def _tails(s: Column) -> Column:
    """Minus the summed logarithms of the three tests' tail probabilities."""
    n, k = s["n"], s["k"]
    chi = F.greatest(s["squares"] * k / n - n, F.lit(0.0)) / (k - 1)
    spread = F.lit(2 / 9) / (k - 1)
    uneven = (F.pow(chi, F.lit(1 / 3)) - 1.0 + spread) / F.sqrt(spread)
    mixed = s["above"] * (n - s["above"]) * 2.0
    wide = F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9))
    strayed = F.abs(s["runs"] - 1.0 - mixed / n) / F.sqrt(wide)
    serial = F.abs(s["moved"] / F.greatest(s["around"], F.lit(1e-9))) * F.sqrt(n)
    return -F.log(_tail(uneven)) - F.log(_tail(strayed) * 2.0) - F.log(_tail(serial) * 2.0)


def randomness(value: Column) -> Column:
    """How likely a random string of the same encoding looks at most this random; null without an encoding.

    The narrowest alphabet that holds all characters is taken as the
    encoding; a string needs a letter and a digit to have one. Tests for even
    use of the alphabet (chi-squared), runs above and below its middle, and
    correlation of neighbours are combined by Fisher's method.
    """
    core = F.regexp_replace(value, "=+$", "")
    half = _let(_let(_let(core, _coded), _measured), _tails)
    fisher = _let(F.greatest(half, F.lit(0.0)), lambda h: F.exp(-h) * (h * h / 2.0 + h + 1.0))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.translate(core, ENCODINGS[-1] + "+/", "") == "")
    return F.when(mixed & ~(core.rlike("[+/]") & core.rlike("[_-]")), fisher)


def _meets(pattern: str):
    """Test of a match against the pattern for whole matches."""
    return lambda match: match["value"].rlike(pattern)


def _band(start: Column, end: Column) -> Column:
    """Lengths that are judged together: powers of two."""
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def _grade(p: Column) -> Column:
    """Quarter powers of ten below 1, which bound the table that thresholds come from."""
    return F.when(p.isNotNull(), F.least(F.floor(F.log10(F.greatest(p, F.lit(1e-15))) * -4.0), F.lit(60))).cast("int")


def dismissal_grades(texts: DataFrame, text_col: str = "text") -> dict[int, int]:
    """Per length band, the grade from which strings count as text (Benjamini-Hochberg over all strings).

    The counts cover all rows; at most 61 grades for each of about 30 bands exist.
    """
    found = texts.select(F.explode(matches(F.coalesce(F.col(text_col), F.lit("")), CANDIDATE)).alias("m"))
    found = found.select(_band(F.col("m.start"), F.col("m.end")).alias("band"), randomness(F.col("m.value")).alias("p")).where("p IS NOT NULL")
    graded = found.groupBy("band", _grade(F.col("p")).alias("grade")).count()
    band = Window.partitionBy("band")
    rank = F.sum("count").over(band.orderBy(F.desc("grade")))
    allowed = F.lit(DISMISSED_RANDOM) * rank / F.sum("count").over(band)
    ranked = graded.select("band", "grade", allowed.alias("allowed"))
    rows = ranked.where(F.pow(F.lit(10.0), F.col("grade") / -4.0) <= F.col("allowed")).groupBy("band").agg(F.min("grade").alias("grade"))
    return {row.band: row.grade for row in rows.collect()}


def find_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``spans``: array of (start, end, kind, value), by start and then kind.

    Kinds are ``assign``, ``access``, ``hex`` and, outside those, ``random``
    for strings that the randomness tests do not dismiss. Positions count code
    points from 0, ends are exclusive. Null and empty texts have no spans. A
    column named ``spans`` is replaced.
    """
    grades = dismissal_grades(documents, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def labelled(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["value"].alias("value")))

    base = []
    for rank, (kind, (pattern, whole)) in enumerate(PATTERNS.items()):
        # Hex runs below the least length end no other run, so only long ones need to be found.
        pattern = r"(?<![0-9a-f])[0-9a-f]{24,}" if kind == "hex" else pattern
        base.append(labelled(F.filter(matches(text, pattern), _meets(whole)), rank, kind))
    own = free_name(documents, "base_spans")
    limit = F.create_map(*[F.lit(x) for pair in grades.items() for x in pair]) if grades else None

    def secret(m: Column) -> Column:
        apart = ~F.exists(own, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        below = F.coalesce(limit[_band(m["start"], m["end"])], F.lit(99)) if limit is not None else F.lit(99)
        return apart & F.coalesce(_let(randomness(m["value"]), _grade) < below, F.lit(False))

    added = labelled(F.filter(matches(text, CANDIDATE), secret), len(PATTERNS), "random")
    marked = documents.drop("spans").withColumn(own, F.concat(*base))
    spans = F.transform(F.array_sort(F.concat(own, added)), lambda s: s.dropFields("rank"))
    return marked.withColumn("spans", spans).drop(own)


def redact(documents: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text_col`` replaced by ``mark``; all rows and columns stay."""
    text, state = F.col("text"), "struct<at:int,out:array<string>>"

    def cut(done: Column, span: Column) -> Column:
        more = F.array(F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0))), F.lit(mark))
        fresh = F.struct(span["end"].alias("at"), F.concat(done["out"], more).alias("out"))
        longer = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], fresh.cast(state)).otherwise(longer.cast(state))

    start = F.struct(F.lit(0).alias("at"), F.array().alias("out")).cast(state)
    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    # The other columns travel in one of their own, so that none of them meets the found secrets.
    found = find_secrets(documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, rest)).otherwise(text)
    return found.select(*[(clean if name == text_col else F.col("row")[name]).alias(name) for name in documents.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind and digests of their positions."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
