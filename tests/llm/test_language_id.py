import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from forgelake.llm import jobs
from forgelake.llm.language_id import (
    fit_language_model,
    filter_by_language,
    detect_language,
)
from forgelake.llm.viterbi import viterbi_decode
from forgelake.sources.inputs import input_path
from tests.llm.corpus import random_text, stored, table
from tests.support import assert_rows, get_physical_plan, collect_rows

# Synthetic languages: two in Latin script with overlapping alphabets, and one in Cyrillic.
ALPHABETS = {"aa": "aeioulmnrs", "bb": "aeiouktpzé", "cc": "абвгдежзик"}


def said(language, num_words, seed=0):
    return random_text(seed, num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, said(language, 100, seed=n + 1), language)
        for n, language in enumerate([*ALPHABETS, "aa"] * 30)
    ]
    return fit_language_model(
        table(
            spark, [*rows, (900, None, "dd"), (901, "123", "ee"), (None, "αβγ", None)]
        ),
        20,
    )


def predict_languages(spark, model, texts):
    predictions_df = table(spark, enumerate(texts)).select(
        "doc_id", detect_language("text", model)
    )
    return [prediction for _, prediction in sorted(collect_rows(predictions_df))]


@pytest.mark.parametrize(("spread", "penalty"), [(20, 0), (20, 30), (2, 400), (1, 5)])
def test_vectorized_viterbi_matches_sequential_path_score(spread, penalty):
    rng = np.random.default_rng(spread)
    scores = -rng.integers(spread, size=(3, 3000), dtype=np.int32)
    start_mask = np.isin(np.arange(3000), [0, 1, 128, 700, 2999])
    labels = viterbi_decode(scores, start_mask, penalty)

    best_scores = np.zeros(3)
    for step_scores, is_start in zip(scores.T, start_mask):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - (0 if is_start else penalty))
            + step_scores
        )
    num_switches = ((labels != np.roll(labels, 1)) & ~start_mask).sum()
    assert (
        scores[labels, np.arange(3000)].sum() - penalty * num_switches
        == best_scores.max()
    )


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    documents_df = spark.read.parquet(input_path(sample_dir, "documents"))
    mislabelled_df = documents_df.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(input_path(tmp_path, "documents"))

    result_df = jobs.language_id(spark, str(tmp_path))
    assert get_physical_plan(result_df).count(
        "identify("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    predictions = {row.doc_id: row for row in result_df.collect()}
    assert [
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    ] == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_language_switch_requires_passage_or_script_change(spark, model):
    prefix = said("aa", 40)
    quote = said("bb", 20)
    suffix = said("aa", 30, seed=1000)
    mixed, loanword, script_change = predict_languages(
        spark,
        model,
        [f"😀 {prefix}: {quote}. {suffix}", f"{prefix} kéztop {suffix}", f"{prefix}вг"],
    )
    assert (mixed["lang"], [span["lang"] for span in mixed["spans"]]) == (
        "aa",
        ["aa", "bb", "aa"],
    )
    assert (mixed["spans"][1]["start"], mixed["spans"][1]["end"]) == (
        len(prefix) + 4,
        len(prefix) + 4 + len(quote),
    )
    assert 0.7 < mixed["score"] < 0.85
    assert [span["lang"] for span in loanword["spans"]] == ["aa"]
    assert [span["lang"] for span in script_change["spans"]] == ["aa", "cc"]


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ½ _ 😀",
        "αβγ δεζ",
        said("bb", 9).upper(),
        f"{said('aa', 100_000)} {said('bb', 200_000)}",
    ]
    actual = [
        (prediction["lang"], round(prediction["score"], 1))
        for prediction in predict_languages(spark, model, texts)
    ]
    assert model.languages == ["aa", "bb", "cc"]
    assert actual == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 0),
        ("bb", 1),
        ("bb", 0.7),
    ]


def test_filter_returns_full_rows(spark, model):
    documents_df = table(
        spark,
        [
            (1, said("aa", 9)),
            (1, said("aa", 9)),
            (None, said("cc", 9)),
            (3, "αβγ"),
            (4, None),
        ],
    )
    assert_rows(filter_by_language(documents_df, model), collect_rows(documents_df)[:3])
    assert_rows(
        filter_by_language(documents_df, model, languages=["cc"]),
        collect_rows(documents_df)[2:3],
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(table(spark, []))
    assert [
        (prediction["lang"], prediction["score"])
        for prediction in predict_languages(spark, empty_model, ["word", None])
    ] == [("und", 0)] * 2
    assert_rows(
        filter_by_language(table(spark, [(1, "word"), (2, "?")]), empty_model).select(
            "doc_id"
        ),
        [(1,)],
    )
