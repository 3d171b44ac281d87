"""Stages of the corpus pipeline. All texts are made up for the tests."""

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_missing_languages_are_filled_in(spark):
    english, german = "the cat sat on the mat with the other cats", "der Hund und die Katze liegen auf dem Sofa"
    rows = [(i, f"{(english, german)[i % 2]} {i}", ("en", "de")[i % 2], "a", 1) for i in range(200)]
    rows += [(900, english, None, "a", 1), (901, german, None, "a", 1), (902, "12 !", None, "a", 1), (903, german, "en", "a", 1)]
    out = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = {r.doc_id: r.lang for r in out.collect()}
    assert len(found) == 203 and [found.get(i) for i in range(900, 904)] == ["en", "de", None, "en"]


def test_one_row_of_each_document_stays(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    rows = [(i, text(i), "en", "a", 1) for i in range(6)]
    rows += rows[:3] + [(3, text(30), "en", "a", 1), (7, text(5), "en", "a", 1), (7, text(5), "en", "a", 1)]
    out = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        [*rows[:3], min(rows[3], (3, text(30), "en", "a", 1)), *rows[4:6]])
