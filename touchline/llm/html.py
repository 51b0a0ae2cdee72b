"""Main text of web pages: the contiguous region with the best balance of words against tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table

# A comment, an element whose content is no markup, a tag, or text.
PIECES = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:"[^"]*"|'[^']*'|[^"'>])*)>|<[a-z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
# Elements, and words in class, id and role, whose content is never part of an article.
NO_CONTENT_TAGS = frozenset("aside dialog footer form menu nav".split())
NO_CONTENT_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
                             "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo "
                             "promoted recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe "
                             "toolbar widget".split())
# Words that only say what kind of box an element is: comments-area and ad-slot are what comments and ad are, comment-syntax isn't.
BOX_WORDS = frozenset("area bar block body bottom box button buttons card column container content footer form global group header inner item items "
                      "left link links list main outer page panel post posts right row section site slot top unit wrap wrapper".split())
READER_WORDS = frozenset("comment comments replies reply".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def marks(more: str) -> tuple[str, ...]:
    """The words in a tag's class, id and role."""
    return tuple(w for m in MARKS.finditer(more) for w in re.split(r"[\s_-]+", (m[2] or m[3] or m[4] or "").lower()) if w)


def names_box_of(more: str, words: frozenset[str]) -> bool:
    """Whether a whole class or role of a tag means one of these words, alone or with words for boxes."""
    for m in MARKS.finditer(more):
        for name in (m[2] or m[3] or m[4] or "").lower().split() if m[1].lower() != "id" else ():
            parts = {w for w in re.split(r"[_-]+", name) if w}
            if not parts.isdisjoint(words) and parts <= words | BOX_WORDS | NO_CONTENT_WORDS:
                return True
    return False


@dataclass
class Block:
    """A piece of a page between two tags that end a line: what the tags before it cost, its raw text, and the
    innermost article or main element it lies in, by number, or None."""

    cost: float
    raw: str
    article: int | None


@dataclass
class PageModel:
    """costs: what an opening tag takes from the region's score, by tag and by tag and class word. A word gives `word`."""

    costs: dict[str, float] = field(default_factory=dict)
    skipped: frozenset[str] = frozenset()
    word: float = 1.0

    def keys(self, tag: str, more: str) -> list[str]:
        return [tag, *(f"{tag}.{w}" for w in marks(more))]

    def no_content(self, tag: str, more: str, around: str = "") -> bool:
        """Whether an element is left out with all it holds.

        around: where it stands, "article", "main", "code" or "". In an article, ids and parts of names tell of its
        subject, so only whole names count. In code, comments are part of the text, as they are in a line of text.
        An article's own header has its heading, others have the site's.
        """
        if tag in NO_CONTENT_TAGS or (tag == "header" and not around):
            return True
        if tag in ("html", "body", "main"):
            return False
        if tag == "article":
            return around == "article" and names_box_of(more, READER_WORDS)
        if around == "code" or (around == "article" and tag in INLINE):
            return names_box_of(more, NO_CONTENT_WORDS - READER_WORDS - {"notice"})
        if around == "article" or tag in HEADINGS:
            return names_box_of(more, NO_CONTENT_WORDS)
        return any(k in self.skipped or k.partition(".")[2] in NO_CONTENT_WORDS for k in self.keys(tag, more)[1:])

    def blocks(self, page: str) -> list[Block]:
        """Every block in page order, without left-out elements."""
        found, text, cost, skipping, depth = [], [], 0.0, "", 0
        around, n_articles, in_code = [], 0, False  # name and number of the article and main elements that are open
        for m in PIECES.finditer(page):
            tag, opens = (m["tag"] or "").lower(), not m["close"]
            if m["text"]:
                if not skipping:
                    text.append(m["text"])
                continue
            if not tag:
                if m["raw"] and not skipping:
                    text.append(" ")
                continue
            first = tag in ARTICLE and opens and not n_articles and not names_box_of(m["more"], READER_WORDS)
            if skipping and not first:  # a menu that was never closed ends at the article
                if tag == skipping:
                    depth += 1 if opens else -1
                    skipping = skipping if depth else ""
                continue
            skipping, article = "", around[-1][1] if around else None
            place = "code" if in_code else "article" if any(name == "article" for name, _ in around) else "main" if around else ""
            if opens and tag not in VOID and self.no_content(tag, m["more"], place):
                skipping, depth = tag, 1
            elif tag in ARTICLE and opens:
                around.append((tag, n_articles))
                n_articles += 1
            elif tag in ARTICLE and around:
                around.pop()
            elif tag == "pre":
                in_code = opens
            if tag in INLINE and not skipping:
                text.append(" " if tag == "br" else "")
            else:
                found.append(Block(cost, "".join(text), article))
                text, cost = [], 0.0
            if opens and not skipping:
                cost -= max(self.costs.get(k, 0.0) for k in self.keys(tag, m["more"]))
        found.append(Block(cost, "".join(text), around[-1][1] if around else None))
        return found

    def main_text(self, page: str | None) -> str:
        """Text of the run of blocks with the largest sum of word scores less tag costs.

        A run that begins or ends within an article or main element is extended to all of it.
        """
        best, start, end, total, first, lines, articles = 0.0, 0, 0, 0.0, 0, [], []
        for k, block in enumerate(self.blocks(page or "")):
            line = " ".join(html.unescape(block.raw).split())
            lines.append(line)
            articles.append(block.article)
            total += block.cost
            if total <= 0:
                total, first = 0.0, k
            total += self.word * (line.count(" ") + 1 if line else 0)
            if total > best:
                best, start, end = total, first, k + 1
        if end:
            start = next(k for k in range(start, end) if lines[k])
            if articles[start] is not None:
                start = articles.index(articles[start])
            if articles[end - 1] is not None:
                end = len(articles) - articles[::-1].index(articles[end - 1])
        return "\n".join(line for line in lines[start:end] if line)


def tag_counts(page: str) -> Counter:
    """How often each tag, and tag with class word, opens inside and outside the page's article element.

    What stands in elements that are left out anyway doesn't count: links in menus say nothing about links in a text.
    """
    found, inside, rest, skipping, depth = Counter(), 0, PageModel(), "", 0
    first = re.search(r"<article\b", page, re.IGNORECASE)
    for m in PIECES.finditer(page):
        tag = (m["tag"] or "").lower()
        if tag == "article":
            inside, skipping = max(0, inside + (-1 if m["close"] else 1)), ""
        elif skipping:
            if tag == skipping:
                depth += -1 if m["close"] else 1
                skipping = skipping if depth else ""
        elif tag and not m["close"] and tag not in ("html", "head", "body", "main", "meta", "link"):
            closed = first is None or inside or m.start() > first.start() or re.search(rf"</{re.escape(tag)}\s*>", page[m.end():first.start()], re.IGNORECASE)
            if closed:  # else it may hold the article
                found.update((k, inside > 0) for k in rest.keys(tag, m["more"]))
                if not inside and tag not in VOID and rest.no_content(tag, m["more"]):
                    skipping, depth = tag, 1
    return found


def fit_page_model(pages: DataFrame, most_pages: int = 2000, least_count: int = 20) -> PageModel:
    """Learn tag costs from pages that mark their article with an article element.

    At most `most_pages` of them are read, chosen by a hash of page_id. A tag costs the
    log odds of standing outside the article. A class word that stands at least
    `least_count` times outside and never inside marks elements to leave out. Without such
    pages only the fixed lists of names apply.
    """
    marked = pages.where(F.col("html").rlike("(?i)<article[ >]")).select("page_id", "html")
    chosen = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages)
    marked = marked.join(F.broadcast(chosen), "page_id", "left_semi").select("html")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for page in batch["html"]:
                total.update(tag_counts(page))
        yield pd.DataFrame([(k, inside, n) for (k, inside), n in total.items()], columns=["name", "inside", "n"])

    counts = marked.mapInPandas(counted, "name string, inside boolean, n bigint").groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"),
        F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside")).where(F.col("within") + F.col("outside") >= least_count).collect()
    costs = {r["name"]: max(0.0, math.log((r["outside"] + 1) / (r["within"] + 1))) for r in counts}
    skipped = frozenset(r["name"] for r in counts if "." in r["name"] and not r["within"])
    return PageModel(costs, skipped)


def main_text(page: Column, model: PageModel) -> Column:
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(model.main_text)

    return extracted(F.coalesce(page, F.lit("")))


def extracted_pages(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page.

    text holds the article's blocks in page order, one per line, with character references
    decoded and white space made one space; br counts as white space. Null and empty
    pages, and pages without words, give an empty text. Repeated rows give equal texts.
    """
    model = model or fit_page_model(pages)
    found = pages.select("page_id", "url", main_text(F.col("html"), model).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted_pages(table(spark, folder, "pages"))
