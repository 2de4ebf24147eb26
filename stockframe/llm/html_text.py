"""Main text of web pages by a style tree that all pages of a site share."""

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table, slices
from stockframe.operators.tables import write_table

#: Share of the greatest possible entropy below which a branch of the tree is boilerplate,
#: and the texts a branch needs before its entropy means anything.
LEAST_IMPORTANCE, LEAST_TEXTS = 0.3, 8

#: Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: Presentation that marks a branch as outside the main text, by element and by whole name:
#: 'social' alone rules a branch out, 'social-history' may be a section of the article.
OUTSIDE = set("head nav footer aside form button select textarea dialog menu iframe object".split())
OUTSIDE_NAMES = re.compile(
    r"(?i)(?:^|\s)(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsored|sponsor|subscribe|widget|"
    r"(?:main|site|top)-(?:footer|header|menu|nav)|cookie-(?:banner|consent|notice)|related-(?:articles|posts)|share-buttons|social-(?:links|share)|"
    r"comment-(?:form|list)|comments-(?:area|section)|ad-(?:banner|container|slot))(?:$|\s)"
)
#: Elements that are text themselves: a heading's id names its topic, not a part of the page.
TEXT = set("h1 h2 h3 h4 h5 h6 p li td th blockquote pre".split())
#: Elements that hold a page or its main text, whatever their names say.
WHOLE = {"html", "body", "main", "article"}
#: Presentation that marks a branch as the main text.
INSIDE = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>", re.S | re.I
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")


def blocks(page: str | None) -> list[tuple[str, str]]:
    """(branch, text) of each block in page order, without branches that presentation rules out.

    A branch is the path of elements and classes from the root. Unclosed
    elements end with the element around them, a paragraph with the next one.
    Names do not rule out the page as a whole, an article, or what contains
    one: there they describe the layout. An article inside another is a comment
    or a related piece, so its names count.
    """
    # Of each open element: name, branch, ruled out, and the numbers of the elements around it that names rule out.
    found, line, stack, at = [], [], [("", "", False, ())], 0
    layout, page = set(), page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text and not stack[-1][2]:
            found.append((stack[-1][1], text, stack[-1][3]))
        line.clear()

    for tag in _TAG.finditer(page):
        line.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                line.append(" ")
            continue
        close()
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] == name == "li":
                stack.pop()
            names = " ".join(next(filter(None, n[1:]), "") for n in _NAMES.findall(tag[4])) if tag[4] else ""
            outside, named = name in OUTSIDE or bool(tag[4] and _HIDDEN.search(tag[4])), stack[-1][3]
            whole = name in WHOLE and not (name == "article" and any(around[0] == "article" for around in stack))
            if whole:
                layout.update(named)
            elif names and name not in TEXT and OUTSIDE_NAMES.search(names):
                named = (*named, tag.start())
            if name == "header" and not INSIDE.search(stack[-1][1]):
                outside = True
            label = f"{name}.{names.split()[0]}" if names.strip() else name
            stack.append((name, f"{stack[-1][1]}/{label}", stack[-1][2] or outside, named))
    line.append(page[at:])
    close()
    return [(branch, text) for branch, text, named in found if layout.issuperset(named)]


def _branch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = set()
        for part in slices([batch], 128):
            seen = set()
            for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                copy = host, xxhash.xxh64_intdigest(page or "") >> 1
                if copy not in known:
                    known.add(copy)
                    seen.update((*copy, branch, xxhash.xxh64_intdigest(text) >> 1) for branch, text in blocks(page))
            columns = [*zip(*seen)] or [()] * 4
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], ["host", "page", "branch", "text"])


def style_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``branch`` and ``importance`` for branches that presentation does not rule out, also those inside articles.

    ``pages`` has ``host`` and ``html``. Importance is the entropy of a
    branch's texts over all different pages of the host, as a share of the
    greatest possible: near 0 where every page says the same, 1 where each says
    its own. Copies of a page count once, as they repeat its main text too.
    """
    texts = pages.select("host", "html").mapInArrow(_branch_texts, "host string, page long, branch string, text long").distinct()
    counts = texts.groupBy("host", "branch", "text").agg(F.count("*").cast("double").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    return counts.groupBy("host", "branch").agg(total.alias("texts"), (entropy / F.log(F.greatest(total, F.lit(2.0)))).alias("importance"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the blocks of the main text, one per line.

    Branches that are named as navigation, notices, adverts, forms or comments
    go first; of the rest, also inside an article, those of low importance on
    their site. Null and empty pages have an empty text; pages without a host are
    one site. A column named ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    hosted = pages.select(host.alias("host"), F.col(html_col).alias("html"))
    low = style_tree(hosted).where((F.col("texts") >= LEAST_TEXTS) & (F.col("importance") < LEAST_IMPORTANCE))
    # One row per site; written first, so that Spark knows its size when it plans the join.
    removed = write_table(low.groupBy(F.col("host").alias("_host")).agg(F.collect_list("branch").alias("_removed")), None, "style-tree")

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, removals in batches:
            texts = []
            for at in range(0, len(htmls), 128):
                for page, branches in zip(htmls.slice(at, 128).to_pylist(), removals.slice(at, 128).to_pylist()):
                    gone = tuple(f"{branch}/" for branch in branches or ())
                    texts.append("\n".join(t for branch, t in blocks(page) if not gone or not f"{branch}/".startswith(gone)))
            yield pa.array(texts, pa.string())

    kept = [name for name in pages.columns if name != "text"]
    joined = pages.withColumn("_host", host).join(removed, "_host", "left")
    return joined.select(*kept, text(F.col(html_col), F.col("_removed")).alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = main_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
