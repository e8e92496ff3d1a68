"""Language identification tests. Each language is synthetic, built from its own set of syllables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import queries
from shiftledger.llm.languages import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    build_language_codewords,
    with_language,
)
from shiftledger.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    assert_columns_untouched,
    make_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {f"l{i}": "abcdefghijklmnop" for i in range(7)}
ALPHABETS |= {"cy": "абвгдеж", "zh": "梦想中文字"}


def generate_text(language, seed, num_words=30):
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language], k=2)) for _ in range(15)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(lang, doc_id), lang)
        for doc_id, lang in enumerate(list(ALPHABETS) * 40)
    ]
    rows += [(None, None, "l0"), (1, "unlabelled", None), (2, "x", "und"), rows[0]]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA)), 25
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (doc_id, generate_text(lang, -doc_id).upper(), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 9, 999)
    ]
    predictions = with_language(
        create_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.ambiguous for row in predictions)


def test_edge_case_rows(spark, model):
    rows = [*edge_case_rows(0), (50, "12 + 3 = 15 😀 ́")]
    predictions = with_language(
        with_conflicting_columns(make_docs_df(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_drops_texts_without_letters_or_known_features(spark, model):
    rows = [
        (1, generate_text("l3", 77)),
        (2, "123"),
        (3, None),
        (4, "ω"),
        (None, generate_text("zh", 78)),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    identified_docs = drop_unidentified(docs, model)
    assert {row.doc_id for row in identified_docs.collect()} == {1, None}
    assert_columns_untouched(identified_docs, docs)
    assert collect_tuples(drop_unidentified(make_docs_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 14), (100, 20)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = build_language_codewords(count)
    assert (np.abs(codewords.sum(axis=0)) < count).all()
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= distance


def test_decode_corrects_single_bit_errors_and_gives_ties_low_confidence():
    codewords = build_language_codewords(4)
    decoder = LanguageModel(
        tuple("abcd"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    flipped = codewords[2] * (1 - 2 * np.eye(7))
    nearest, scores = decoder.decode(
        20 * np.vstack([flipped, codewords[1] + codewords[3]])
    )
    assert nearest[:7].tolist() == [2] * 7
    assert scores[:7].min() > 0.99
    assert scores[7] == pytest.approx(0.5, abs=0.001)


def test_decode_downweights_unreliable_bits():
    codewords = build_language_codewords(3)
    margins = np.array([[3.0, -0.5, -3.5]])
    uniform_model = LanguageModel(
        tuple("abc"), codewords, np.zeros(0), np.full((3, 3), 1 / 3)
    )
    skewed_reliability = np.vstack([[0.49, 0.49, 0.02], uniform_model.reliability[1:]])
    assert uniform_model.decode(margins)[0] == [2]
    assert LanguageModel(
        uniform_model.languages, codewords, uniform_model.weights, skewed_reliability
    ).decode(margins)[0] == [0]


@pytest.mark.parametrize(
    ("label", "answer"), [(None, ("und", 0.0)), ("l0", ("l0", 1.0))]
)
def test_fewer_than_two_languages(spark, label, answer):
    docs = create_df(
        spark, [(1, "some words", label), (2, "42", label)], LABELLED_SCHEMA
    )
    trivial_model = fit_language_model(docs)
    assert collect_tuples(
        with_language(docs, trivial_model).select("lang_pred", "score")
    ) == [answer, ("und", 0.0)]
    assert collect_tuples(drop_unidentified(docs, trivial_model).select("doc_id")) == [
        (1,)
    ]


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    docs = DOCUMENTS.read(spark, medium_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled_docs = docs.withColumn(
        "lang", F.when(is_held_out, "wrong").otherwise(F.col("lang"))
    )
    mislabelled_docs.write.parquet(DOCUMENTS.path(tmp_path))
    predictions = (
        queries.predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert len(predictions) == docs.count()
    assert "wrong" not in {row.lang_pred for row in predictions}
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )
