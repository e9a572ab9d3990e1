import time

import pytest

from fleetpulse.llm import html_text

# Made up for the test: one article in the markup of different sites.
SENTENCE = "A long paragraph about the matter of the day tells the reader what happened, where and why, with commas. "
BLOCKS = ["The title of it", *[f"{i} {SENTENCE * (1 + i % 3)}".strip() for i in range(8)]]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = '<ul class="x1"><li><a href=/a>Home</a></li><li><a href=/b>News today</a></li><li><a href=/c>Sport</a></li></ul>'
FOOTER = '<div class="x9">&copy; 2020 Somebody Inc. All rights reserved.</div>'
COMMENTS = '<div class="comments"><h3>2 comments</h3><p>I liked this story a lot, thank you for writing it.</p><p>Me too.</p></div>'


@pytest.fixture(scope="module")
def extractor(spark, sf01):
    return html_text.train_extractor(spark.read.parquet(f"{sf01}/pages.parquet"))


@pytest.mark.parametrize(
    "layout",
    [
        f'{MENU}<div class="c2">{ARTICLE}</div>{COMMENTS}{FOOTER}',
        f'{MENU}<div class="prose">{ARTICLE}</div>{COMMENTS}{FOOTER}',
        f"{MENU}{ARTICLE}{COMMENTS}{FOOTER}",
        f"<div><div>{MENU}</div><div><div><div>{ARTICLE}</div></div></div><div>{COMMENTS}</div></div>{FOOTER}",
        f"<table><tr><td>{MENU}</td><td>{ARTICLE}</td></tr></table>{FOOTER}",
        f"{MENU}<article>{ARTICLE}{COMMENTS}</article>{FOOTER}",
        MENU + "<article>" + ARTICLE.replace("<p>3", '<div class="related-work"><p>3').replace("<p>5", "</div><p>5") + "</article>",
        MENU + "<article>" + ARTICLE.replace("<p>3", '<div class="select-list"><p>3').replace("<p>4", "</div><p>4") + "</article>",
    ],
)
def test_articles_are_found_whatever_their_markup(extractor, layout):
    page = html_text.Page(f"<html><body>{layout}</body></html>")
    assert page.main_text(extractor.predict(page.features())).split("\n") == BLOCKS


def test_marked_articles_of_whole_table_come_out_exactly(spark, sf01, extractor):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    found = {row.page_id: row.text for row in html_text.extract_main_text(pages, extractor).collect()}
    for row in pages.collect():
        page, inside = html_text.Page(row.html or ""), [False]
        for element in range(1, len(page.tags)):
            inside.append(inside[page.parents[element]] or page.tags[element] == "article")
        assert found[row.page_id] == "\n".join(text for element, text in page.blocks if inside[element])


def test_no_pages_and_deeply_nested_ones(spark, extractor):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.train_extractor(empty) is None
    assert html_text.extract_main_text(empty, extractor).count() == 0
    began = time.process_time()
    html_text.Page("<form>" * 20_000 + "x").features()
    assert time.process_time() - began < 3
