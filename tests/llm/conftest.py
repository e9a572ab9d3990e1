import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, file string"


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, repeats, missing values, a
    very long text, and column names that the jobs use themselves."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]

    def prose(number: int) -> str:
        return " ".join(draw.choices(words, k=number))

    passage = prose(70)
    texts = [prose(draw.randint(0, 160)) for _ in range(40)]
    texts += [f"{prose(30)} {passage} {prose(20)}" for _ in range(6)]
    texts += [f"{passage[5:]}\n{prose(9)}", passage, passage.replace(" ", "\t", 3), f" {passage} "]
    texts += [texts[3], texts[3], texts[4] + " x", texts[5].upper(), prose(6000), "la la " * 90, "a" * 400, "ab" * 150]
    texts += [None, None, "", " ", "\n\n", "é ß 漢字 🙂", "123 456", "one", "two words", passage * 2]
    rows = [(i, text, "en", "src", len(text or ""), i, "f") for i, text in enumerate(texts)]
    rows += [rows[3], rows[44], (None, passage, None, None, None, None, None), (None, texts[7], None, None, None, 1, None)]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def documents(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("made-up") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
