"""Extract the main text of web pages.

A page is read into a tree of its block elements. Boosted trees score each element by
its share of the page's text, link density, depth, siblings and the words in its tag,
class and id. Decoding then labels the whole tree at once: the main text begins at some
elements and ends at some inside them, and nothing below a rejected element comes back.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.boosting import BoostedTrees

#: Pages that the element classifier is trained on, about this many at most.
TRAINING_PAGES = 400
#: Other layouts in which each training article is shown.
LAYOUTS = 3

#: Comments, elements whose content is skipped, and single tags. A self-closed svg has no
#: content, whereas browsers ignore the slash in the other skipped elements.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|template|noscript|iframe|svg)(?=[\s/>])"""
    r"""(?:(?<=svg)(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

#: Elements that begin a block of text of their own.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr"}
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}}
ENDS |= {"td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
#: Words in tags, classes and ids, by what they often name. None decides on its own.
NAMES = {
    "main": set("article articlebody body content entry main post prose story text".split()),
    "comments": set("comment comments discussion disqus reply replies respond".split()),
    "notices": set(
        "ad ads advert advertisement banner consent cookie cookies dialog footer login modal newsletter notice popup "
        "promo signup sponsor sponsored subscribe".split()
    ),
    "lists": set(
        "aside breadcrumb breadcrumbs button form header menu nav navbar navigation option pagination related search "
        "select share sharing sidebar social toolbar widget".split()
    ),
}
#: Elements that hold no main text even inside an article.
NEVER_MAIN = set("aside button dialog footer form menu nav option select".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Page:
    """The block elements of a page, parents first, and its blocks of text in order."""

    def __init__(self, source: str):
        self.parents, self.tags, self.words = [-1], ["html"], [set()]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        self._open, self._pending, self._link = [0], [], False
        self._number_open = Counter(["html"])
        at = 0
        for found in TOKEN.finditer(source):
            self._text(source[at : found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag in BLOCKS:
                self._end_block()
                if found["close"]:
                    self._close({tag})
                else:
                    self._begin(tag, found["more"])
            elif tag == "a":
                self._link = not found["close"]
            elif tag == "br" or found["raw"]:
                self._pending.append(" ")
        self._text(source[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text:
            self._pending.append(text)
            if self._link:
                self.linked[self._open[-1]] += len(text)

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._pending)).split())
        self._pending = []
        if text:
            self.blocks.append((self._open[-1], text))

    def _close(self, tags: set[str]) -> None:
        if not any(self._number_open[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                self._number_open.subtract(self.tags[element] for element in self._open[depth:])
                del self._open[depth:]
                return
            if tag in ("table", "ul", "ol", "article", "section", "div") and "p" in tags:
                return

    def _begin(self, tag: str, more: str) -> None:
        self._link = False
        self._close(ENDS.get(tag, {"p"}))
        if tag in VOID:
            return
        words = {tag}
        for values in NAMED.findall(more) if more else ():
            words.update(WORD.findall("".join(values).lower()))
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.words.append(words)
        self.linked.append(0)
        self._open.append(len(self.tags) - 1)
        self._number_open[tag] += 1

    def features(self) -> np.ndarray:
        """One row of numbers per element."""
        number = len(self.tags)
        own, blocks, place = np.zeros(number), np.zeros(number), np.full(number, np.nan)
        for at, (element, text) in enumerate(self.blocks):
            own[element] += len(text)
            blocks[element] += 1
            if np.isnan(place[element]):
                place[element] = at / len(self.blocks)
        parents = np.maximum(self.parents, 0)
        links = np.array(self.linked, dtype=float)
        # Plain text right below an element: the most of it is usually where the article is.
        plain = np.bincount(parents, np.maximum(own - links, 0) * (own > 80), number)
        whole, below, depth = own.copy(), np.ones(number), np.zeros(number)
        for element in range(number - 1, 0, -1):
            parent = parents[element]
            whole[parent] += whole[element]
            links[parent] += links[element]
            below[parent] += below[element]
            place[parent] = np.fmin(place[parent], place[element])
        named = np.array([[not words.isdisjoint(names) for names in NAMES.values()] for words in self.words], dtype=float)
        named[[tag == "body" for tag in self.tags], 0] = 0
        above = np.column_stack([named, plain / max(1, plain.max())])
        for element in range(1, number):
            depth[element] = depth[parents[element]] + 1
            above[element] = np.maximum(above[element], above[parents[element]])
        siblings = np.bincount(parents, minlength=number)[parents]
        headings = np.array([tag in HEADINGS for tag in self.tags], dtype=float)
        never = np.array([tag in NEVER_MAIN for tag in self.tags], dtype=float)
        return np.column_stack(
            [
                own, whole, whole / max(1, whole[0]), links / np.maximum(1, whole), whole / below, depth, below, siblings,
                whole / np.maximum(1, whole[parents]), links[parents] / np.maximum(1, whole[parents]),
                whole[parents] / max(1, whole[0]), np.nan_to_num(place), headings, never, blocks, named, above,
                plain[parents] / max(1, plain.max()),
            ]
        )

    def main_text(self, scores: np.ndarray) -> str:
        """The blocks that the best consistent labelling keeps, one to a line.

        Going down the tree, elements are first outside the main text, then in it, then
        rejected, never the other way.
        """
        weight = np.zeros(len(self.tags))
        for element, text in self.blocks:
            weight[element] += len(text)
        own = (weight * scores).tolist()
        best = [[-x, x, -x] for x in own]
        for element in range(len(own) - 1, 0, -1):
            outside, inside, rejected = best[element]
            above = best[self.parents[element]]
            above[0] += max(outside, inside)
            above[1] += max(inside, rejected)
            above[2] += rejected
        state = [int(best[0][1] > best[0][0])]
        for element in range(1, len(own)):
            before = state[self.parents[element]]
            after = min(before + 1, 2)
            state.append(after if best[element][after] > best[element][before] else before)
        return "\n".join(text for element, text in self.blocks if state[element] == 1)


def _marked_main(page: Page) -> set[str]:
    """The blocks that lie in the article by the page's own markup."""
    found = [False]
    for element in range(1, len(page.tags)):
        inside = found[page.parents[element]] or page.tags[element] in ("article", "main")
        found.append(inside and page.tags[element] not in NEVER_MAIN and page.words[element].isdisjoint(NAMES["comments"]))
    return {text for element, text in page.blocks if found[element]}


def _labels(page: Page, main: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per element whether most of the text below it is main text, and whether it has any."""
    sums = np.zeros((len(page.tags), 2))
    for element, text in page.blocks:
        sums[element] += (len(text) * (text in main), len(text))
    for element in range(len(sums) - 1, 0, -1):
        sums[page.parents[element]] += sums[element]
    return (sums[:, 0] > sums[:, 1] / 2).astype(float), sums[:, 1] > 0


def _retold(article: str, others: list[str], draw: random.Random) -> str:
    """The page of a site with another layout around the same article.

    Its parts have telling names, meaningless ones or none. ``others`` are texts of other
    pages, from which menus, notices and reader comments are made.
    """

    def part(kinds: str, content: str, hidden: float = 0.5) -> str:
        tag, name = draw.choice(["div", "section"]), f"{draw.choice('abcx')}{draw.randrange(99)}"
        if draw.random() >= hidden:
            name = draw.choice(sorted(NAMES[kinds])) + draw.choice(["", "-box", " wide", f"-{name}"])
        return draw.choice([f'<{tag} class="{name}">', f'<{tag} id="{name}">', f"<{tag}>"] if hidden else [f'<{tag} class="{name}">']) + f"{content}</{tag}>"

    def words(most: int) -> str:
        return " ".join(draw.choice(others).split()[: draw.randint(2, most)])

    def links(most: int) -> str:
        items = [f"<a href='/{i}'>{words(6)}</a>" for i in range(draw.randint(2, most))]
        return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if draw.random() < 0.6 else " ".join(items)

    paragraphs = re.split(r"(?=<p[ >])", article)
    for i in range(1, len(paragraphs)):
        if draw.random() < 0.15:
            paragraphs[i] = part("lists", paragraphs[i])
        elif draw.random() < 0.05:
            paragraphs[i] += draw.choice([part("lists", links(5)), part("notices", words(12), 0), f"<form>{words(8)}</form>"])
    body = "".join(paragraphs)
    comments = part("comments", "".join(f"<p>{words(60)}</p>" for _ in range(draw.randint(1, 6))), 0)
    if draw.random() < 0.3:
        body += comments
        comments = ""
    for _ in range(draw.randint(0, 3)):
        body = part("main", body, 0.7)
    before = [part("lists", links(12)), part("notices", words(15)), f"<header>{words(8)}</header>", f"<nav>{links(9)}</nav>"]
    after = [part("lists", links(9)), part("notices", words(25)), f"<footer>&copy; {words(20)}</footer>", f"<aside>{words(30)}</aside>", comments]
    before, after = ([x for x in parts if draw.random() < 0.6] for parts in (before, after))
    return f"<html><body>{''.join(before)}{body}{''.join(after)}</body></html>"


def train_extractor(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> BoostedTrees | None:
    """Learn from pages whose markup names their article, and from the same articles in
    other layouts. An element's label depends on where its text comes from, not on names.
    None if no page marks an article."""
    marked = pages.select(F.col("html").cast("string").alias("html")).filter(F.col("html").rlike("(?i)<(article|main)\\b"))
    part = min(1.0, training_pages / max(1, marked.count()))
    sample = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) <= int(part * (1 << 20)))
    sources = [row["html"] for row in sample.limit(2 * training_pages).collect()]
    draw, rows, labels = random.Random(1), [], []
    read = [Page(source) for source in sources]
    texts = [text for page in read for _, text in page.blocks] or [""]
    for source, page in zip(sources, read, strict=True):
        main = _marked_main(page)
        article = re.search(r"<(article|main)\b[^>]*>(.*)</\1\s*>", source, re.IGNORECASE | re.DOTALL)
        others = [text for text in draw.choices(texts, k=40) if text not in main] or [""]
        retold = [Page(_retold(article[2], others, draw)) for _ in range(LAYOUTS)] if article else []
        for laid_out in (page, *retold):
            label, known = _labels(laid_out, main)
            rows.append(laid_out.features()[known])
            labels.append(label[known])
    return BoostedTrees(trees=60, depth=4).fit(np.concatenate(rows), np.concatenate(labels)) if rows else None


def extract_main_text(pages: DataFrame, extractor: BoostedTrees | None) -> DataFrame:
    """page_id, url and the main text of each whole page.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by line feeds in page order. Missing and empty pages and pages
    without main text give an empty text. Without an extractor every block is kept.
    Rows may repeat or lack any value; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                read = [Page(source.as_py()) for source in part.column(2)]
                rows = np.concatenate([page.features() for page in read])
                scores = extractor.predict(rows) if extractor else np.ones(len(rows))
                ends = np.cumsum([len(page.tags) for page in read])
                texts = [page.main_text(own) for page, own in zip(read, np.split(scores, ends[:-1]), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    sources = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    kinds = ", ".join(f"{name} {sources.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    return sources.mapInArrow(extract, f"{kinds}, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each row of ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return extract_main_text(pages, train_extractor(pages)).withColumn("n_chars", F.length("text").cast("long"))
