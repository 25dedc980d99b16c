import numpy as np
import pyarrow as pa
import pytest

from hopline.llm import queries
from hopline.llm.toxicity import SparseExamples, fit_non_negative_risk, train_toxicity
from hopline.sources.tables import table
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import collect_by_key, collect_sorted_rows


def test_classifies_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(table(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        scored_pdf.doc_id.is_unique
        and len(scored_pdf) == table(spark, data_dir, "documents").count()
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].dropna()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01


def test_detects_unlabelled_and_inflected_toxic_terms_at_any_position(frame, cluttered):
    # The toxic terms are nonsense words made up for the test.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 30, 200)
            + (f" Grublo{'aeiou'[doc_id % 5]}!" if doc_id % 4 == 0 else ""),
        )
        for doc_id in range(400)
    ]
    rows += [(None, "grubloa"), (400, None), (401, ""), rows[0], rows[1]]
    positive_ids_df = frame(
        [(doc_id,) for doc_id in [*range(0, 400, 12), 0, None, 9999]], "doc_id bigint"
    )
    model = train_toxicity(
        cluttered(frame(rows, DOCUMENTS_SCHEMA)),
        cluttered(positive_ids_df),
        prior=0.25,
        max_unlabelled=300,
    )

    long_text = generate_text(1, 200_000, 200)
    eval_df = frame(
        [
            *rows[:400],
            *enumerate([None, "", long_text, f"{long_text} GRUBLOXY"], start=500),
        ],
        DOCUMENTS_SCHEMA,
    )
    scores = collect_by_key(
        eval_df.withColumn("score", model.score()), "doc_id", "score"
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == {
        *range(0, 400, 4),
        503,
    }
    assert scores[500] == scores[501] == min(scores.values())


def test_feature_counts_use_all_labelled_positives(frame, as_if_huge):
    # Twenty made-up toxic terms, each in five documents and too short to produce stem features.
    rows = [
        (
            doc_id,
            (
                f"plain text zq{chr(ord('a') + doc_id % 20)}"
                if doc_id < 100
                else "plain text"
            ),
        )
        for doc_id in range(1000)
    ]
    documents_df = frame(rows, DOCUMENTS_SCHEMA)
    model = train_toxicity(
        documents_df, documents_df.where("doc_id < 100"), prior=0.1, max_confirmed=10
    )
    assert len(model.features) == 20


def test_negative_class_risk_stays_near_zero():
    # Each positive has a unique feature absent from the unlabelled data. Overfitting to them would give a risk of -0.3.
    positives = SparseExamples.of(
        pa.array([[feature] for feature in range(20)]), np.ones(20)
    )
    unlabelled = SparseExamples.of(pa.array([[]], pa.list_(pa.int32())), np.ones(1))
    parameters = np.append(*fit_non_negative_risk(positives, unlabelled, 0.3, 20))
    negative_class_risk = (
        unlabelled.loss_if_clean(parameters)[0]
        - 0.3 * positives.loss_if_clean(parameters)[0]
    )
    assert negative_class_risk == pytest.approx(0, abs=0.03)


@pytest.mark.parametrize(
    "rows", [[], [(1, "text")]], ids=["no_documents", "none_confirmed"]
)
def test_score_is_zero_without_labelled_positives(frame, rows):
    model = train_toxicity(
        frame(rows, DOCUMENTS_SCHEMA), frame([(2,)], "doc_id bigint"), prior=0.1
    )
    assert collect_sorted_rows(
        frame([(1, "text")], DOCUMENTS_SCHEMA).select(model.score())
    ) == [(0.0,)]


def test_scores_stay_low_when_labelled_positives_have_no_words(frame):
    documents_df = frame([(1, None), (2, "")], DOCUMENTS_SCHEMA)
    model = train_toxicity(documents_df, documents_df, prior=0.1)
    assert (
        collect_sorted_rows(documents_df.select(model.score() < 0.1)) == [(True,)] * 2
    )
