"""Tests for language identification: features, training, calibration and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from siftmill.llm import language_id, queries
from siftmill.llm.ftrl import Ftrl, fit_temperature, softmax
from tests.llm.building import documents, generate_text

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "ωω": "αβγδεζηθ"}
LABELLED_ROWS = [
    (n, generate_text(n, 30, alphabet), lang)
    for n, (lang, alphabet) in enumerate(list(ALPHABETS.items()) * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (200, None, "xx"),
        (201, "123", "xx"),
        (202, "abc", None),
        LABELLED_ROWS[0],
    ]
    return language_id.train(documents(spark, LABELLED_ROWS + edge_cases))


def test_held_out_accuracy(spark, corpus_folder, corpus):
    predictions = queries.predicted_languages(spark, corpus_folder).collect()
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == corpus[row.doc_id]["lang"] for row in held_out]
    )
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, LABELLED_ROWS)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled = docs.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    results = []
    for name, df in (("plain", docs), ("spoiled", mislabelled.repartition(3))):
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append(
            sorted(queries.predicted_languages(spark, f"{tmp_path}/{name}").collect())
        )
    assert results[0] == results[1]


def test_term_frequencies_match_ngram_counts_per_text():
    texts = ["Banana\tband", "", "añ 日本"]
    _, counts, offsets = language_id.term_frequencies(texts)
    for i, text in enumerate(texts):
        padded = f"  {' '.join(text.lower().split())}   "
        ngrams = Counter(
            padded[pos : pos + n] for n in (1, 2, 3) for pos in range(len(text) + 3)
        )
        assert sorted(counts[offsets[i] : offsets[i + 1]]) == sorted(ngrams.values())


def test_idf_uses_all_texts_and_l1_penalty_gives_sparse_weights(spark, model):
    docs = documents(spark, [*LABELLED_ROWS, LABELLED_ROWS[0]])
    sparse_model = language_id.train(
        docs, examples_per_language=20, learner=Ftrl(l1=0.2)
    )
    assert np.array_equal(sparse_model.idf, model.idf)
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) / 10
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_edge_case_rows_get_documented_predictions(spark, model):
    long_text = f"{generate_text(1, 500, ALPHABETS['aa'])} {generate_text(2, 80_000, ALPHABETS['ωω'])}"
    short_row = (5, generate_text(3, 6, ALPHABETS["bb"]))
    docs = documents(
        spark,
        [(1, None), (2, ""), (3, "12 _ ½!"), (None, long_text), short_row, short_row],
    )
    predictions = [row[0] for row in docs.select(language_id.predict(model)).collect()]
    assert model.languages == list(ALPHABETS)
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [prediction.lang for prediction in predictions[3:]] == ["ωω", "bb", "bb"]
    assert language_id.filter_by_confidence(docs, model).collect() == docs.collect()[3:]


def test_unknown_language_is_rejected(spark, model):
    docs = documents(spark, [(1, generate_text(1, 200, "абвгдежзиклмнопрстуф"))])
    assert language_id.filter_by_confidence(docs, model).collect() == []


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = language_id.train(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "123")])
    assert [
        row[0] for row in docs.select(language_id.predict(empty_model)).collect()
    ] == [("und", 0)] * 2
    assert [
        row.doc_id
        for row in language_id.filter_by_confidence(docs, empty_model).collect()
    ] == [1]
