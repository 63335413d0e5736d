import tracemalloc

import numpy as np
import pytest

from cartlens.llm import language
from cartlens.llm.language import GramEncoder, document_languages, identify_language, learn_profiles
from cartlens.llm.toxicity import fit_cumulative_link, learn_severity, score_severity

# Made-up sentences for the tests.
SAMPLES = {"en": ["the weather is nice this morning and we walk along the river", "she thinks that nothing was there when they came home"],
           "de": ["das wetter ist heute schön und wir gehen am fluss entlang", "sie denkt dass nichts da war als sie nach hause kamen"],
           "fr": ["le temps est beau ce matin et nous marchons le long de la rivière", "elle pense que rien n'était là quand ils sont rentrés"]}


def test_languages_of_new_sentences(spark):
    rows = [(text, lang) for lang, texts in SAMPLES.items() for text in texts] + [(None, "en"), ("123", "de"), ("no label", None)]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ["de", "en", "fr"]
    new = [("They walk home in the morning when the weather was nice", "en"), ("Wir denken dass heute das Wetter schön war", "de"),
           ("Nous pensons que le temps était beau", "fr"), (None, "und"), ("", "und"), ("12 34 !?", "und")]
    got = identify_language(spark.createDataFrame(new, "text string, want string"), profiles).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got]
    assert all(0 <= r.score <= 1 for r in got)


def test_blocks_of_trigrams_give_the_same_vectors(monkeypatch):
    draw = np.random.default_rng(1)
    texts = ["".join(map(chr, draw.integers(0x4E00, 0x9FA0, 300))), "plain words here", "", "一二 三"]

    def vectors():
        total, parts = GramEncoder(64).counts(texts)
        return total.tolist(), sum(table @ bound for table, bound in parts).tolist()

    whole = vectors()
    monkeypatch.setattr(language, "_AT_ONCE", 7)
    assert vectors() == whole and whole[0] == [300, 14, 0, 3]


def test_a_long_chinese_text_takes_little_memory():
    draw = np.random.default_rng(3)
    text = "".join(map(chr, draw.integers(0x4E00, 0x9FA0, 1_000_000)))
    tracemalloc.start()
    total, parts = GramEncoder().counts([text])
    assert sum(int(table.sum()) for table, _ in parts) == total[0] == 1_000_000
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()


def test_held_out_documents_get_their_language(spark, tables):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, tables).collect() if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.95


def test_language_of_odd_rows(spark, odd_docs):
    nothing = learn_profiles(odd_docs.limit(0))
    assert nothing.languages == []
    assert {r.lang_pred for r in identify_language(odd_docs, nothing).collect()} == {"und"}
    got = identify_language(odd_docs, learn_profiles(odd_docs), score_col="score")
    assert got.count() == odd_docs.count() and dict(got.dtypes)["score"] == "double"
    assert identify_language(odd_docs.limit(0), nothing).count() == 0


def test_thresholds_share_weights_and_stay_in_order():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(3000, 4)).astype(np.float32)
    truth, bounds = np.array([2.0, -1.0, 0.5, 0.0]), np.array([-1.0, 0.5, 2.5])
    grades = (x @ truth + draw.logistic(size=3000) > bounds[:, None]).sum(axis=0)
    weights, thresholds = fit_cumulative_link(x, grades, penalty=0)
    assert np.allclose(weights, truth, atol=0.25) and np.allclose(thresholds, bounds, atol=0.25)


def test_severity_rises_with_insults(spark):
    clean = [(f"a calm page number {i} about rivers and trees", 0) for i in range(40)]
    toxic = [("what a calm page about " + "rotten " * (i % 4 + 1) + "people", 1) for i in range(40)]
    model = learn_severity(spark.createDataFrame(clean + toxic, "text string, toxic int"))
    assert (np.diff(model.thresholds) > 0).all()
    docs = spark.createDataFrame([(1, "a calm new page about trees"), (2, "some rotten page about trees and rivers"), (3, "rotten rotten rotten rotten"),
                                  (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_severity(docs, model).collect()}
    assert [got[i].toxic for i in range(1, 6)] == [False, True, True, False, False]
    assert got[1].severity < got[2].severity < got[3].severity and got[4].severity == got[5].severity == 0


def test_severity_without_labels(spark, odd_docs):
    assert learn_severity(spark.createDataFrame([("a", 0)], "text string, toxic int")) is None
    rows = score_severity(odd_docs, None).collect()
    assert len(rows) == odd_docs.count() and not any(r.toxic for r in rows)
