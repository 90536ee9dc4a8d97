import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from tests import brute_force as brute
from tests.made_up import (
    HIGHER_CODE_POINT,
    LOWER_CODE_POINT,
    make_customer,
    generate_customers,
)
from tests.support import (
    as_pandas,
    assert_same_rows,
    column,
    make_dataframe,
    physical_plan,
)
from tillwatch.models.categories import CategoryEncoder
from tillwatch.models.clusters import CustomerClusters, WeightedCustomerPoints
from tillwatch.models.components import PrincipalComponents
from tillwatch.models.detector import AnomalyDetector
from tillwatch.models.features import FeatureModel
from tillwatch.models.forest import ForestSettings
from tillwatch.models.satisfaction import LABEL, SatisfactionClassifier
from tillwatch.models.trees import LEAF, LeafBounds, grow_tree
from tillwatch.operators.evaluation import accuracy, with_silhouettes
from tillwatch.runtime import create_local_df

SMALL_FOREST = ForestSettings(trees=30, rows_per_tree=64)
OUTLIER_FIELDS = dict(
    age=120, total_spend=20_000.0, items_purchased=300, days_since_last_purchase=400
)


def make_cities(spark, *names):
    return create_local_df(spark, [(name,) for name in names], "city string")


class TestCodesAndScales:
    def test_encoder_indexes_by_descending_frequency_with_unseen_values_last(
        self, spark
    ):
        encoder = CategoryEncoder.fit(
            make_cities(spark, "b", "a", "c", "c", HIGHER_CODE_POINT, LOWER_CODE_POINT),
            ["city"],
        )
        expected = {
            "c": 0,
            "a": 1,
            "b": 2,
            LOWER_CODE_POINT: 3,
            HIGHER_CODE_POINT: 4,
            "q": 5,
            None: 5,
        }
        assert_same_rows(
            encoder.encode(make_cities(spark, *expected)), expected.items()
        )

    @pytest.mark.parametrize("broadcast_bytes", [0, 300, 3000])
    def test_encoding_is_independent_of_broadcast_limit(self, spark, broadcast_bytes):
        train_df = make_cities(
            spark, *["hot"] * 100, *[f"city {i % 90}" for i in range(200)]
        )
        df = train_df.union(make_cities(spark, "unseen", None))
        limited_encoder = CategoryEncoder.fit(train_df, ["city"], broadcast_bytes)
        default_encoder = CategoryEncoder.fit(train_df, ["city"])
        assert_same_rows(limited_encoder.encode(df), default_encoder.encode(df))
        assert_same_rows(limited_encoder.table(), default_encoder.table())

    def test_broadcast_limit_uses_actual_size_of_each_category(self, spark):
        names = [f"city {i:03}" for i in range(200)]
        encoder = CategoryEncoder.fit(
            make_cities(spark, *["long " * 1000] * 2, *names),
            ["city"],
            broadcast_bytes=12_300,
        )
        assert encoder._first_rare == {"city": 101}

    def test_encoder_join_scans_once_and_avoids_skew_on_unseen_hot_key(
        self, spark, capsys
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", False)
        encoder = CategoryEncoder.fit(
            make_cities(session, "a", "a", "b"), ["city"], broadcast_bytes=100
        )
        df = session.range(9000).selectExpr(
            "id", "array('a', 'b', 'unseen')[id % 3] AS city"
        )
        encoded_df = encoder.encode(df)
        assert physical_plan(encoded_df, capsys).count(") Range") == 1
        partition_ids = (
            as_pandas(encoded_df.withColumn("task", spark_partition_id()))
            .groupby(["city", "city_index"])
            .task
        )
        assert list(partition_ids.groups) == [("a", 0), ("b", 1), ("unseen", 2)]
        assert partition_ids.value_counts().max() < 1000

    def test_features_match_spark_ml_pipeline(self, spark):
        df = make_dataframe(spark, generate_customers(200))
        index_cols = [f"{name}_code" for name in brute.CATEGORICAL_FEATURES]
        stages = [
            StringIndexer(inputCols=brute.CATEGORICAL_FEATURES, outputCols=index_cols),
            VectorAssembler(
                inputCols=brute.NUMERIC_FEATURES + index_cols, outputCol="raw"
            ),
            StandardScaler(inputCol="raw", outputCol="vector"),
        ]
        expected_df = (
            Pipeline(stages=stages)
            .fit(df)
            .transform(df)
            .select("customer_id", vector_to_array("vector"))
        )
        model = FeatureModel.fit(df)
        scaled_df = model.transform(df).select("customer_id", *model.scaled_names)
        assert_same_rows(
            scaled_df,
            [(customer_id, *vector) for customer_id, vector in expected_df.collect()],
        )

    def test_save_overwrites_model_and_constant_features_scale_to_zero(
        self, spark, tmp_path
    ):
        for ages in ([10, 30], [1, 2, 3, 4]):
            FeatureModel.fit(
                make_dataframe(spark, [make_customer(age=age) for age in ages])
            ).save(spark, str(tmp_path))
        scaled_row = (
            FeatureModel.load(spark, str(tmp_path))
            .transform(make_dataframe(spark, [make_customer(age=1, city="New")]))
            .first()
        )
        assert scaled_row.scaled_age == pytest.approx(0.7746, abs=1e-4)
        assert scaled_row.scaled_total_spend == scaled_row.scaled_city == 0.0

    def test_pca_projects_collinear_points_onto_first_component(self, spark):
        df = create_local_df(spark, [(10, 10), (11, 11), (12, 12)], "x int, y int")
        preprocessor = FeatureModel.fit(df, ["x", "y"])
        projected_df = PrincipalComponents.fit(df, preprocessor).project(
            preprocessor.transform(df)
        )
        assert column(projected_df, "pc1") == pytest.approx(
            [-math.sqrt(2), 0, math.sqrt(2)]
        )


class TestClusters:
    GROUPS = [
        ("Bronze", 400, 8),
        ("Silver", 750, 12),
        ("Gold", 1150, 15),
        ("Gold", 1500, 21),
    ]

    def test_recovers_known_clusters_after_repartition_and_reload(
        self, spark, tmp_path
    ):
        customers = [
            make_customer(
                customer_id=group,
                membership_type=tier,
                total_spend=spend + jitter * 0.7,
                items_purchased=items,
            )
            for group, (tier, spend, items) in enumerate(self.GROUPS)
            for jitter in range(40)
        ]
        model = CustomerClusters.fit(make_dataframe(spark, customers).coalesce(1))
        shuffled_model = CustomerClusters.fit(
            make_dataframe(spark, customers[::-1]).repartition(5)
        )
        np.testing.assert_allclose(model.centers, shuffled_model.centers)

        model.save(spark, str(tmp_path))
        assigned_df = CustomerClusters.load(spark, str(tmp_path)).assign(
            make_dataframe(spark, customers)
        )
        assert column(assigned_df, "cluster") == column(assigned_df, "customer_id")

    def test_cluster_count_is_min_of_k_and_distinct_points(self, spark):
        spends = [1.0] * 50 + [1.001, 1.002, 1.003, 9000.0]
        df = make_dataframe(
            spark, [make_customer(total_spend=spend) for spend in spends]
        )
        for k, (model, *_) in (
            WeightedCustomerPoints.of(df).cluster_each([4, 5, 8]).items()
        ):
            assert sorted(set(column(model.assign(df), "cluster"))) == list(
                range(min(k, 5))
            )

    def test_distinct_outliers_do_not_outweigh_frequent_points(self, spark):
        is_outlier = col("id") < 200
        df = spark.range(2_000_000).select(
            lit("Gold").alias("membership_type"),
            when(is_outlier, 1000.0 + 5 * col("id"))
            .otherwise(100.0 * (col("id") % 4))
            .alias("total_spend"),
            lit(5).alias("items_purchased"),
        )
        assert WeightedCustomerPoints.of(df).cluster(4).sizes == {
            0: 499_950,
            1: 499_950,
            2: 499_950,
            3: 500_150,
        }

    def test_outlier_dominating_cost_forms_singleton_cluster(self, spark):
        quantity = when(col("id") == 0, 10**9).otherwise(col("id") % 500).cast("int")
        df = spark.range(2_000_000).select(
            lit("Gold").alias("membership_type"),
            (quantity * 2.5).alias("total_spend"),
            quantity.alias("items_purchased"),
        )
        assert WeightedCustomerPoints.of(df).cluster(4).sizes[3] == 1

    def test_centroids_match_full_dataset_means_regardless_of_partitioning(self, spark):
        group = col("id") % 4
        noise = pmod(xxhash64("id"), lit(50_000)) / 100
        df = spark.range(120_000).select(
            lit([tier for tier, _, _ in self.GROUPS])[group].alias("membership_type"),
            (400 * group + noise).alias("total_spend"),
            (4 * group + col("id") % 7).cast("int").alias("items_purchased"),
        )
        fit = WeightedCustomerPoints.of(df).cluster(4)
        points = brute.segment_points(as_pandas(df))
        scaled = points / points.std(axis=0, ddof=1)
        assignments = brute.squared_distances(
            scaled, np.array(fit.model.centers)
        ).argmin(axis=1)
        means = [scaled[assignments == cluster].mean(axis=0) for cluster in range(4)]
        np.testing.assert_allclose(fit.model.centers, means, atol=1e-4, rtol=0)
        assert 1 <= fit.iterations <= 20 and fit.sizes == dict(
            enumerate(np.bincount(assignments))
        )

        fits_by_k = WeightedCustomerPoints.of(df.repartition(3)).cluster_each([2, 4, 9])
        np.testing.assert_allclose(fits_by_k[4].model.centers, fit.model.centers)
        assert all(result.iterations <= 20 for result in fits_by_k.values())

    def test_silhouette_matches_spark_ml_and_is_zero_for_singleton_cluster(self, spark):
        points = [
            (0, 1.0, 2.0),
            (0, 2.0, 2.5),
            (0, 6.0, 1.0),
            (1, 7.0, 1.0),
            (1, 7.0, 3.0),
            (2, 4.0, 9.0),
        ]
        df = create_local_df(spark, points, "prediction int, x double, y double")
        silhouettes = column(with_silhouettes(df, "prediction", {"s": ["x", "y"]}), "s")
        features_df = VectorAssembler(
            inputCols=["x", "y"], outputCol="features"
        ).transform(df)
        assert np.mean(silhouettes) == pytest.approx(
            ClusteringEvaluator().evaluate(features_df)
        )
        assert silhouettes[-1] == 0

    def test_silhouette_rejects_high_cardinality_label(self, spark):
        with pytest.raises(ValueError, match="cluster label"):
            with_silhouettes(
                spark.range(1000).withColumn("x", col("id")), "id", {"s": ["x"]}
            )


class TestClassifier:
    def test_predict_excludes_unseen_class_and_ignores_label_column(self, spark):
        train_rows = [
            row for row in generate_customers(300) if row[LABEL] != "Unsatisfied"
        ]
        classifier = SatisfactionClassifier.fit(make_dataframe(spark, train_rows))
        test_rows = [
            make_customer(satisfaction_level=level)
            for level in ("Neutral", "Unsatisfied", None)
        ]
        (prediction,) = (
            classifier.predict(make_dataframe(spark, test_rows))
            .drop(LABEL)
            .distinct()
            .collect()
        )
        (expected,) = brute.max_likelihood_probabilities(
            pd.DataFrame(train_rows), pd.DataFrame(test_rows[:1])
        )
        assert prediction[-4:-1] == pytest.approx(expected, abs=1e-3)
        assert (
            prediction.predicted_level == brute.SATISFACTION_LEVELS[expected.argmax()]
            and prediction.p_unsatisfied < 1e-3
        )

        outlier_prediction = classifier.predict(
            make_dataframe(spark, [make_customer(average_rating=1e9)])
        ).first()
        assert (outlier_prediction.p_satisfied, outlier_prediction.p_neutral) == (
            1.0,
            0.0,
        )

    def test_accuracy_skips_null_labels_and_predictions(self, spark):
        df = create_local_df(
            spark,
            [("a", "a"), ("a", "b"), (None, "a"), ("b", None)],
            "truth string, guess string",
        )
        assert tuple(accuracy(df, "truth", "guess").first()) == (2, 1, 0.5)


class TestForest:
    def test_node_is_leaf_iff_single_distinct_row_or_max_depth(self):
        rng = np.random.default_rng(3)
        sample = np.vstack(
            [rng.integers(0, 3, (90, 3)), [[1.0, math.nextafter(1, 2), 5.0]] * 10]
        )
        rows_by_node = {1: sample}
        for node, feature, split, size in sorted(grow_tree(sample, rng)):
            rows = rows_by_node.pop(node)
            assert size == len(rows) > 0
            assert (feature == LEAF) == (
                node >= 2**7 or len(np.unique(rows, axis=0)) == 1
            )
            if feature != LEAF:
                rows_by_node |= {
                    2 * node: rows[rows[:, feature] <= split],
                    2 * node + 1: rows[rows[:, feature] > split],
                }
        assert not rows_by_node

    @pytest.mark.parametrize("words_per_index", [256, 3])
    def test_leaf_lookup_matches_tree_traversal_including_split_boundaries(
        self, monkeypatch, words_per_index
    ):
        monkeypatch.setattr("tillwatch.models.trees.WORDS_PER_INDEX", words_per_index)
        rng = np.random.default_rng(5)
        nodes = sorted(
            (tree, *node)
            for tree in range(7)
            for node in grow_tree(rng.normal(size=(256, 10)), rng)
        )
        boundary_points = [
            np.full(10, split)
            for _, _, feature, split, _ in nodes[:40]
            if feature != LEAF
        ]
        points = np.vstack(
            [rng.normal(scale=2, size=(600, 10)), np.zeros(10), boundary_points]
        )

        node_table = pd.DataFrame(
            nodes, columns=["tree_id", "node_id", "feature", "split_value", "node_size"]
        )
        node_table["feature"] = [
            None if feature == LEAF else brute.FEATURES[feature]
            for feature in node_table.feature
        ]
        path_lengths = sum(
            index.summed_lengths(points.T)
            for index in LeafBounds.of(nodes, 10).indexes()
        )
        np.testing.assert_allclose(
            2 ** (-path_lengths / 7 / brute.average_path_length(256)),
            brute.score_from_node_table(node_table, points),
        )

    def test_outliers_score_highest_after_repartition_and_reload(self, spark, tmp_path):
        rows = generate_customers(600) + [
            make_customer(customer_id=customer_id, **OUTLIER_FIELDS)
            for customer_id in (1, 2, None)
        ]
        detector = AnomalyDetector.fit(
            make_dataframe(spark, rows).coalesce(1), SMALL_FOREST, contamination=0.1
        )
        scored = as_pandas(detector.score(make_dataframe(spark, rows)))
        assert set(scored.nlargest(3, "anomaly_score").age) == {120}
        assert (scored.anomaly == -1).sum() == pytest.approx(60, abs=1)

        shuffled_df = make_dataframe(spark, rows[::-1]).repartition(8)
        AnomalyDetector.fit(shuffled_df, SMALL_FOREST, contamination=0.1).save(
            spark, str(tmp_path)
        )
        reloaded = AnomalyDetector.load(spark, str(tmp_path))
        assert_same_rows(
            reloaded.score(shuffled_df), detector.score(make_dataframe(spark, rows))
        )
        assert (
            detector.score(make_dataframe(spark, rows[:1])).first().anomaly_score
            == scored.anomaly_score[0]
        )

    @pytest.mark.parametrize(("trees", "rows"), [(0, 256), (100, 0), (10_000, 10_000)])
    def test_settings_reject_empty_or_oversized_forest(self, trees, rows):
        with pytest.raises(ValueError):
            ForestSettings(trees, rows)


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_models_fit_on_empty_or_constant_input(spark, copies):
    df = make_dataframe(spark, [make_customer()] * copies)
    assert column(CustomerClusters.fit(df).assign(df), "cluster") == [0] * copies
    assert (
        column(SatisfactionClassifier.fit(df).predict(df), "p_satisfied")
        == [1.0] * copies
    )
    assert_same_rows(
        AnomalyDetector.fit(df).score(df).select("anomaly_score", "anomaly"),
        [(0.5, 1)] * copies,
    )
