"""Tests for the toxicity and quality classifiers. The toxic words and low-quality texts defined here are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.made_up import (
    index_by_id,
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
)
from tests.support import assert_same_rows, column, physical_plan
from tillwatch.llm.labels import Holdout, logistic
from tillwatch.llm.quality import QualityClassifier, score_quality
from tillwatch.llm.queries import quality_scores, toxicity_scores
from tillwatch.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from tillwatch.llm.text_cnn import CnnSettings, TextCnn
from tillwatch.llm.toxicity import (
    ToxicityClassifier,
    fit_language_thresholds,
    score_toxicity,
)
from tillwatch.runtime import create_local_df

TOXIC_WORDS = ["grumbleworm", "Snarflepox", "blightnose"]
FAST_CNN_SETTINGS = CnnSettings(steps=120, batch_size=16)


def rude(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def junk(text: str, seed: int) -> str:
    return [text.upper(), text.replace(" ", "### "), text[:25] * 20][seed // 5 % 3]


def make_corpus(corrupt_fn) -> list[str]:
    """Generate random texts, applying ``corrupt_fn`` to every fifth one."""
    return [
        corrupt_fn(random_text(60, i), i) if i % 5 == 0 else random_text(20 + i % 90, i)
        for i in range(400)
    ]


def make_labels(spark, labels_by_id: dict):
    return create_local_df(spark, labels_by_id.items(), "doc_id bigint, label int")


def test_training_labels_exclude_invalid_and_holdout_rows(spark):
    rows = [
        *[(doc_id, 0) for doc_id in range(20)],
        (1, 1),
        (None, 1),
        (30, None),
        (31, 7),
    ]
    train_df = Holdout(4, 2).training_labels(
        create_local_df(spark, rows, "doc_id bigint, toxic int"), "toxic"
    )
    assert_same_rows(
        train_df,
        [
            (doc_id, int(doc_id == 1))
            for doc_id in range(20)
            if zlib.crc32(b"%d" % doc_id) % 4 != 2
        ],
    )


class TestToxicity:
    def test_flags_unseen_documents_and_word_variants_at_end_of_long_text(self, spark):
        texts = [
            *make_corpus(rude),
            f"{random_text(30_000, 0)} Grumbleworms! snarflepoxes, BLIGHTNOSED.",
            random_text(30_000, 0),
        ]
        labels_df = make_labels(spark, {i: int(i % 5 == 0) for i in range(300)})
        results = index_by_id(
            score_toxicity(
                make_documents(spark, texts),
                labels_df,
                sample_bytes=200_000,
                settings=FAST_CNN_SETTINGS,
            )
        )
        assert [
            doc_id for doc_id in range(300, 402) if results[doc_id].flagged
        ] == list(range(300, 402, 5))

    @pytest.mark.parametrize("labelled", [300, 0])
    def test_save_and_load_preserve_scores(self, spark, tmp_path, labelled):
        docs_df = make_documents(spark, make_corpus(rude))
        labels_df = make_labels(spark, {i: int(i % 5 == 0) for i in range(labelled)})
        labels_df = labels_df.withColumns(
            {name: lit("clash") for name in ("size", "score", "lang")}
        )
        model = ToxicityClassifier.fit(docs_df, labels_df, settings=FAST_CNN_SETTINGS)
        model.save(spark, str(tmp_path))
        loaded_model = ToxicityClassifier.load(spark, str(tmp_path))
        assert loaded_model.network.settings == FAST_CNN_SETTINGS
        assert_same_rows(loaded_model.thresholds, model.thresholds)
        assert_same_rows(
            loaded_model.score(docs_df),
            score_toxicity(docs_df, labels_df, settings=FAST_CNN_SETTINGS),
        )

    def test_wide_filters_distinguish_phrase_from_individual_words(self):
        def make_text(seed: int) -> bytes:
            phrase = "go away" if seed % 2 else f"away {random_text(3, seed)} go"
            return f"{random_text(3, -seed)} {phrase} {random_text(3, seed + 0.5)}".encode()

        texts = [make_text(i) for i in range(1200)]
        labels = np.arange(1200) % 2
        network = TextCnn.fit(texts[:1000], labels[:1000].tolist(), 0.5)
        assert ((network.scores(texts[1000:]) >= 0.5) == labels[1000:]).mean() > 0.95

    def test_per_language_thresholds_separate_classes(self, spark):
        scores_by_lang = {"low": (0.1, 0.3), "usual": (0.1, 0.9), "high": (0.7, 1.0)}
        rows = [
            (lang, scores[label], label)
            for lang, scores in scores_by_lang.items()
            for label in (0, 1)
        ] * 10
        rows.append(("rare", 0.2, 1))
        thresholds_df = fit_language_thresholds(
            create_local_df(spark, rows, "lang string, score double, label int")
        )
        assert_same_rows(thresholds_df, [("low", 0.3), ("usual", 0.5), ("high", 0.705)])


class TestQuality:
    def test_lasso_converges_and_drops_irrelevant_features(self):
        rng = np.random.default_rng(0)
        features = rng.random((2000, 12)) < 0.4
        labels = (
            rng.random(2000) < logistic(2.0 * features[:, 0] - 3.0 * features[:, 1])
        ).astype(int)
        intercept, weights = fit_lasso_logistic(features, labels, penalty=0.02)
        gradient = (labels - logistic(intercept + features @ weights)) @ features / 2000
        assert (
            np.flatnonzero(weights).tolist() == [0, 1]
            and np.abs(gradient[2:]).max() < 0.02
        )
        assert gradient[:2] == pytest.approx([0.02, -0.02], rel=0.02)

    def test_rule_ensemble_learns_conjunction_and_compiles_to_native_expression(
        self, spark, capsys
    ):
        features = np.random.default_rng(1).random((1500, 3))
        labels = ((features[:, 0] > 0.3) & (features[:, 1] <= 0.6)).astype(int)
        ensemble = RuleEnsemble.fit(dict(zip("xyz", features[:1000].T)), labels[:1000])
        assert len(ensemble.weights) <= 5 and "x > 0." in str(ensemble)
        test_df = create_local_df(
            spark, features[1000:].tolist(), "x double, y double, z double"
        )
        scored_df = test_df.select(ensemble.score().alias("p"))
        assert (
            (np.array(column(scored_df, "p")) >= 0.7) == labels[1000:]
        ).mean() > 0.99
        assert "Python" not in physical_plan(scored_df, capsys)

    def test_detects_unseen_low_quality_documents_regardless_of_partitioning(
        self, spark
    ):
        docs_df = make_documents(spark, make_corpus(junk))
        labels_df = make_labels(spark, {i: int(i % 5 > 0) for i in range(300)})
        scored_df = score_quality(docs_df, labels_df, sample_rows=200)
        assert sorted(column(scored_df.filter("score < 0.7"), "doc_id")) == list(
            range(0, 400, 5)
        )
        assert_same_rows(
            score_quality(docs_df.repartition(3), labels_df, sample_rows=200), scored_df
        )

    def test_save_and_load_preserve_scores(self, spark, tmp_path):
        docs_df = make_documents(spark, make_corpus(junk))
        labels_df = make_labels(spark, {i: int(i % 5 > 0) for i in range(300)})
        model = QualityClassifier.fit(docs_df, labels_df)
        model.save(spark, str(tmp_path))
        loaded_model = QualityClassifier.load(spark, str(tmp_path))
        assert loaded_model == model and loaded_model.rules.weights
        assert_same_rows(loaded_model.score(docs_df), score_quality(docs_df, labels_df))


@pytest.mark.parametrize(
    "score",
    [score_quality, lambda *dfs: score_toxicity(*dfs, settings=FAST_CNN_SETTINGS)],
)
@pytest.mark.parametrize("known", [{}, {3: 1, 999: 0}, {i: i % 2 for i in range(28)}])
def test_scores_all_edge_case_documents_by_text_only(spark, score, known):
    results = index_by_id(score(edge_case_documents(spark), make_labels(spark, known)))
    assert results.keys() == edge_case_texts().keys() and all(
        0 <= row.score <= 1 for row in results.values()
    )
    assert (
        results[0].score == results[1].score
        and results[12].score == results[13].score == results[2**63 - 1].score
    )


@pytest.mark.parametrize(
    ("query", "name"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_queries_predict_holdout_labels(spark, shop_dir, query, name):
    data_dir = shop_dir.replace("sf0.001", "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    holdout_df = query(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    recall_df = holdout_df.groupBy(name).agg(
        avg((col("predicted") == col(name)).cast("int")).alias("recall")
    )
    assert len(recalls := column(recall_df, "recall")) == 2 and min(recalls) >= 0.8
