import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import html_text, language_id, unigram
from fleetpulse.llm.common import with_row_key
from fleetpulse.llm.vector_search import nearest_vectors

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return unigram.UnigramModel(MODEL)


def test_languages_of_held_out_documents(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language_id.document_languages(spark, sf01).filter("held_out").join(documents, "doc_id")
    assert found.count() > 200
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()


def test_texts_without_letters_have_no_language(documents, no_documents, rows):
    filters = language_id.learn_filters(documents)
    found = language_id.identify_languages(with_row_key(documents), filters)
    assert found.count() == len(rows)
    expected = sum(not any(c.isalpha() for c in row[1] or "") for row in rows)
    assert found.filter("lang_pred = 'und'").count() == expected
    untaught = language_id.identify_languages(with_row_key(documents), language_id.learn_filters(no_documents))
    assert untaught.filter("lang_pred <> 'und'").count() == 0


def own_alphabet(i):
    """A made-up text in letters that no other number's text has."""
    letters = [chr(0x4E00 + 20 * i + k) for k in range(20)]
    return " ".join("".join(letters[k:] + letters[:k]) for k in range(20))


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(i, f"the common words of document {i}", "en") for i in range(400)] + [(400, own_alphabet(0), "rare")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.learn_filters(frame, training_documents=4).languages == ["en", "rare"]


def test_any_number_of_languages_is_told_apart(spark):
    rows = [(i, own_alphabet(i), f"language {i}") for i in range(150)]
    frame = with_row_key(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language_id.identify_languages(frame, language_id.learn_filters(frame)).collect()
    assert {row.doc_id: row.lang_pred for row in found} == {i: lang for i, _, lang in rows}


@pytest.mark.parametrize("labelled", [True, False])
def test_documents_in_single_or_unlabelled_languages_stay(spark, labelled):
    rows = [(i, own_alphabet(i), f"language {i}" if labelled else None) for i in range(30)]
    rows += [(30, "12 34", None), (31, None, None), (32, "", None)]
    kept = language_id.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(row.doc_id for row in kept.collect()) == list(range(30))


def test_languages_need_no_labels_or_sources_to_be_told(documents):
    filters = language_id.learn_filters(documents)
    keyed = with_row_key(documents)
    blank = keyed.withColumn("lang", F.lit("xx")).withColumn("source", F.lit(None))
    columns = ["doc_id", "lang_pred", "score"]
    before, after = (language_id.identify_languages(x, filters).select(columns) for x in (keyed, blank))
    assert before.exceptAll(after).count() == 0


def best_split(word, scores, least):
    """Highest score over all ways to split a word into pieces or single characters."""
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            score = scores.get(word[start:end], least if end - start == 1 else -np.inf)
            best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_encoding_finds_the_best_split(model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    scores = {library.id_to_piece(i): library.get_score(i) for i in range(3, len(library)) if not library.is_byte(i)}
    for word in ["▁the", "▁international", "▁thinghed.", "▁ononenen", "▁x!", "abcdefgh"]:
        ids = np.frombuffer(model._encode_word(word), dtype=np.int32).tolist()
        assert "".join(map(library.id_to_piece, ids)) == word
        assert sum(map(library.get_score, ids)) == best_split(word, scores, -1e12)


def test_encoding_round_trip_and_counts(documents, rows):
    encoded = unigram.encode_documents(documents, MODEL)
    decoded = unigram.decode_documents(encoded, MODEL)
    texts = sorted((row[0] if row[0] is not None else -1, row[1] or "") for row in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in decoded.collect()) == texts
    counts = unigram.count_tokens(documents, MODEL)
    made = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"))
    assert counts.exceptAll(made).count() == 0 and counts.count() == len(rows)


# Made up for the test: a page in the style of a blog.
PAGE = """<html><head><title>no</title></head><body><div class="menu"><a href=x>Home</a></div>
<div class="entry"><h1>Title &amp; more</h1><p>A long paragraph that tells a part of the story, with many words in it.
<p>Another   long paragraph&nbsp;of the story,<br>with a break and enough words to look like text.<script>"</p>"</script>
<div class="comments"><p>Nice story! I liked it so much that I write this long comment.</p></div></div>
<div id="cookie-notice">We use cookies.</div><footer>&copy; somebody</footer></body>"""


def test_main_text_of_pages(spark, sf01):
    extractor = html_text.train_extractor(spark.read.parquet(f"{sf01}/pages.parquet"))
    pages = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", ""), (3, "w", "plain"), (4, "x", "<p"), (5, "y", "<!-- ")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = html_text.extract_main_text(frame, extractor).collect()
    assert len(found) == len(pages)
    expected = (
        "Title & more\nA long paragraph that tells a part of the story, with many words in it.\n"
        "Another long paragraph of the story, with a break and enough words to look like text."
    )
    assert [row.text for row in found if row.page_id == 1] == [expected] * 2
    assert all(row.text == "" for row in found if row.page_id in (2, 4, 5))


def test_pages_without_an_example_keep_every_block(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a<p>b")], "page_id long, url string, html string")
    assert html_text.train_extractor(pages) is None
    assert html_text.extract_main_text(pages, None).first().text == "a\nb"


@pytest.mark.parametrize(
    "icon",
    [
        "<svg-icon></svg-icon>", "<svg-icon name='x'/>", "<title-bar></title-bar>", "<svg/>", '<svg class="a>b" />',
        "<SVG\nviewBox='0 0 1 1'/>", "<svg><path d='M0'/><text>no</text></svg>", "<svg width='1'><g/>no</svg >",
    ],
)
def test_text_behind_an_icon_stays(icon):
    page = html_text.Page(f"<p>before {icon} beside<p>behind<svg>no</svg><p>last")
    assert [text for _, text in page.blocks] == ["before beside", "behind", "last"]


def test_nearest_vectors_match_comparing_all(spark):
    draw = np.random.default_rng(3)
    vectors = {i: np.round(draw.normal(0, 0.3, 8), 1).tolist() for i in range(300)}
    vectors |= {i: vectors[i - 1] for i in range(50, 300, 25)}
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame([*vectors.items(), *odd, (7, vectors[7])], "vec_id long, embedding array<double>")
    frame = frame.withColumn("score", F.lit("clash"))
    found = nearest_vectors(frame, F.col("vec_id") % 10 == 0).collect()
    whole = {i: np.floor(np.array(vector) * 256).astype(int) for i, vector in vectors.items()}
    expected = set()
    for query in range(0, 300, 10):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in whole if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0]), (10, [0.5, 2.0])], schema)
    assert {tuple(r) for r in nearest_vectors(two, F.col("vec_id") == 0).collect()} == {(0, 1, 10, 256 * 128)}
    assert nearest_vectors(two.limit(0), F.col("vec_id") == 0).count() == 0
