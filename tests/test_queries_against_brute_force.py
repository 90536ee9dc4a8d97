"""Test queries with no SQL equivalent against single-process reference implementations, bounds and each other."""

import json
from functools import cache

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force as brute
from tests.support import as_pandas, assert_same_rows, connect_duckdb
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.catalog import discover_queries
from tillwatch.schema import RECORD_FIELDS

FIELDS = list(RECORD_FIELDS)
POSITION_COLUMNS = ["msg_partition", "msg_offset"]
CENTER_COLUMNS = ["center_rank", "center_spend", "center_items"]
PROBABILITY_COLUMNS = ["p_satisfied", "p_neutral", "p_unsatisfied"]


@pytest.fixture(scope="module")
def data_dir(request, odd_dir):
    """Return the synthetic edge-case data directory, unless ``--models-on`` overrides it."""
    return request.config.getoption("--models-on", default=None) or odd_dir


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Return a function that runs a query by name, caching results per data directory."""
    return cache(lambda name: as_pandas(discover_queries()[name](spark, data_dir)))


@pytest.fixture(scope="module")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="module")
def customers(duck):
    return duck.sql("FROM customer_records").to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def exported(duck):
    return (
        duck.sql(f"WITH {sql.EXPORT_RECORDS_CTES} FROM exported")
        .to_arrow_table()
        .to_pandas()[FIELDS]
    )


@pytest.fixture(scope="module")
def messages(duck):
    return (
        duck.sql(f"WITH {sql.MESSAGES_CTES} FROM messages ORDER BY 1, 2")
        .to_arrow_table()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def points(customers):
    unscaled = brute.segment_points(customers)
    return unscaled / unscaled.std(axis=0, ddof=1)


@pytest.fixture(scope="module")
def centers(result):
    return (
        result("kmeans_elbow")
        .query("k == 4")
        .sort_values("cluster")[CENTER_COLUMNS]
        .to_numpy()
    )


def filter_labelled(df):
    valid_df = brute.filter_valid_rows(df)
    return valid_df[valid_df.satisfaction_level.isin(brute.SATISFACTION_LEVELS)]


def is_at_risk(df):
    return (df.days_since_last_purchase > 30) & (df.satisfaction_level == "Unsatisfied")


def sort_by_offset(df):
    return df.sort_values(POSITION_COLUMNS, ignore_index=True)


def assert_same_records(actual, expected, columns=FIELDS):
    left, right = (
        df[columns].sort_values(columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(left, right, check_dtype=False, check_exact=True)


def assert_split_ratio(df):
    assert abs((df.split == "train").mean() - 0.8) <= 0.01 + 4 * np.sqrt(0.16 / len(df))


def assert_correlates_with_reference_forest(scores, train_df, df):
    reference_scores = pd.Series(
        brute.forest_scores(
            brute.scale_features(train_df, train_df), brute.scale_features(train_df, df)
        )
    )
    assert ((scores > 0) & (scores <= 1)).all()
    assert np.abs(scores - reference_scores).mean() < 0.025
    assert np.corrcoef(scores.rank(), reference_scores.rank())[0, 1] > 0.8


def assert_flags_five_percent(scores, threshold):
    assert (scores > threshold).sum() <= 0.052 * len(scores) + 1
    assert (scores >= threshold).sum() >= 0.048 * len(scores) - 1


class TestRecords:
    def test_published_messages_encode_export_as_strict_json(
        self, spark, data_dir, duck
    ):
        def reject_constant(constant):
            raise AssertionError(f"{constant} is not JSON")

        published = discover_queries()["publish_customer_export"](
            spark, data_dir
        ).collect()
        for message, *fields in published:
            assert json.loads(message, parse_constant=reject_constant) == dict(
                zip(FIELDS, fields)
            )
        records = duck.sql(
            f"WITH {sql.EXPORT_RECORDS_CTES} SELECT * EXCLUDE (file_id, fields) FROM exported"
        ).fetchall()
        without_nan = [
            [None if value != value else value for value in record]
            for record in records
        ]
        assert_same_rows([row[1:] for row in published], without_nan)

    def test_rounding_changes_only_measures_within_half_a_unit(self, result, customers):
        rounded_df = result("round_measures")
        for name, decimals in (("total_spend", 2), ("average_rating", 1)):
            assert_allclose(
                rounded_df[name],
                customers[name],
                rtol=0,
                atol=0.5 * 10**-decimals + 1e-9,
            )
            assert_allclose(
                rounded_df[name], rounded_df[name].round(decimals), rtol=1e-15
            )
        assert_same_records(
            rounded_df,
            customers,
            [n for n in FIELDS if n not in ("total_spend", "average_rating")],
        )

    def test_row_ids_are_unique_and_records_are_unchanged(self, result, customers):
        df = result("assign_row_ids")
        assert df.row_id.is_unique and (df.row_id >= 0).all()
        assert_same_records(df, customers)

    def test_split_preserves_valid_rows_and_ratio_across_subsets(
        self, result, customers
    ):
        df = result("train_test_split")
        assert_same_records(df, brute.filter_valid_rows(customers))
        assert_array_equal(df.split_rows, df.groupby("split").split.transform("size"))
        assert_array_equal(
            result("split_counts"), [df.split.value_counts()[["train", "test"]]]
        )
        sorted_df = df.sort_values("customer_id")
        tier_dfs = [df[df.membership_type == tier] for tier in brute.TIER_RANKS]
        for subset_df in [
            df,
            sorted_df[: len(df) // 2],
            sorted_df[len(df) // 2 :],
            *tier_dfs,
        ]:
            assert_split_ratio(subset_df)

    def test_approximate_profile_is_close_to_exact_statistics(self, result, customers):
        for profile in result("column_profile_approx").itertuples():
            values = customers[profile.column_name].dropna()
            if values.dtype == object:
                assert np.isnan([profile.q1, profile.median, profile.q3]).all()
            else:
                values = np.sort(values[np.isfinite(values)])
                for quantile, estimate in (
                    (0.25, profile.q1),
                    (0.5, profile.median),
                    (0.75, profile.q3),
                ):
                    low = int((quantile - 0.001) * len(values)) - 2
                    high = int((quantile + 0.001) * len(values)) + 1
                    assert values[low] <= estimate <= values[high]
            assert profile.value_count == len(values)
            assert profile.distinct_estimate == len(set(values))

    def test_reach_customer_count_is_exact_at_low_cardinality(
        self, spark, data_dir, duck
    ):
        exact_sql = f"WITH {sql.MESSAGES_CTES} SELECT city, count(*), count(DISTINCT customer_id) FROM messages"
        reach_df = discover_queries()["stream_at_risk_reach"](spark, data_dir)
        assert_same_rows(
            reach_df,
            duck.sql(f"{exact_sql} WHERE {sql.AT_RISK} GROUP BY city").fetchall(),
        )


class TestFeatures:
    def test_encoding_and_scaling_are_fitted_on_training_rows_only(self, result):
        df = result("preprocess_train_test")
        assert_same_records(df, result("train_test_split"), [*FIELDS, "split"])
        expected = brute.scale_features(df[df.split == "train"], df)
        assert_allclose(
            df[[f"scaled_{name}" for name in brute.FEATURES]], expected, rtol=1e-9
        )

    def test_pca_components_match_svd(self, result, customers):
        points = brute.scale_features(
            brute.filter_valid_rows(customers), brute.filter_valid_rows(customers)
        )
        axes = brute.principal_axes(points)
        components_df = result("pca_components")
        variances = (points @ axes.T).var(axis=0, ddof=1).repeat(10)
        assert list(components_df.feature) == brute.FEATURES * 2
        assert_allclose(components_df.loading, axes.ravel(), atol=1e-9)
        assert_allclose(components_df.explained_variance, variances)
        assert_allclose(
            components_df.explained_share, variances / points.var(axis=0, ddof=1).sum()
        )

    def test_pca_projection_is_centered(self, result, customers):
        df = brute.filter_valid_rows(customers)
        points = brute.scale_features(df, df)
        df[["pc1", "pc2"]] = (points - points.mean(axis=0)) @ brute.principal_axes(
            points
        ).T
        projected_df = result("pca_project")
        columns = list(projected_df.columns)
        assert_allclose(
            projected_df.sort_values(columns),
            df[columns].sort_values(columns),
            rtol=0,
            atol=1e-8,
        )


class TestClusters:
    def test_every_elbow_fit_is_near_a_local_optimum_and_reports_its_cost(
        self, result, points
    ):
        elbow_df = result("kmeans_elbow").sort_values(["k", "cluster"])
        assert list(elbow_df.k.unique()) == list(range(2, 11))
        for k, fit_df in elbow_df.groupby("k"):
            distances = brute.squared_distances(
                points, fit_df[CENTER_COLUMNS].to_numpy()
            )
            labels = distances.argmin(axis=1)
            assert (
                list(fit_df.cluster) == list(range(k))
                and fit_df.center_spend.is_monotonic_increasing
            )
            assert_array_equal(fit_df.row_count, np.bincount(labels))
            assert_allclose(fit_df.cost, distances.min(axis=1).sum())
            updated_cost = sum(
                points[labels == c].var(axis=0).sum() * (labels == c).sum()
                for c in range(k)
            )
            assert updated_cost > 0.95 * fit_df.cost.iloc[0]

    @pytest.mark.parametrize("name", ["kmeans_segments", "stream_cluster_assignment"])
    def test_rows_and_messages_are_assigned_to_nearest_center(
        self, result, customers, messages, centers, name
    ):
        df = result(name)
        source_df = customers if name == "kmeans_segments" else messages
        stddevs = brute.segment_points(customers).std(axis=0, ddof=1)
        distances = brute.squared_distances(brute.segment_points(df) / stddevs, centers)
        assert len(df) == len(brute.segment_points(source_df))
        assert_array_equal(df.cluster, distances.argmin(axis=1))
        assert_allclose(df.squared_distance, distances.min(axis=1), atol=1e-9)

    def test_four_cluster_fit_converges_and_reduces_variance(
        self, result, points, centers
    ):
        labels = brute.squared_distances(points, centers).argmin(axis=1)
        means = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        assert (
            brute.squared_distances(points, means).argmin(axis=1) == labels
        ).mean() >= 0.97
        assert (
            result("kmeans_segments").squared_distance.mean()
            < 0.6 * points.var(axis=0).sum()
        )

    def test_silhouettes_match_pairwise_reference(self, result, customers, points):
        fits_df = result("kmeans_silhouette").sort_values(["k", "cluster"])
        assert list(fits_df.k) == [3] * 3 + [4] * 4
        for _, fit_df in fits_df.groupby("k"):
            labels = brute.squared_distances(
                points, fit_df[CENTER_COLUMNS].to_numpy()
            ).argmin(axis=1)
            assert_array_equal(fit_df.row_count, np.bincount(labels))
            assert_allclose(fit_df.silhouette, brute.silhouettes(points, labels).mean())
            assert_allclose(
                fit_df.silhouette_unscaled,
                brute.silhouettes(brute.segment_points(customers), labels).mean(),
            )

    def test_tier_silhouettes_match_pairwise_reference(self, result, customers, points):
        ranks = brute.segment_points(customers)[:, 0]
        scores = brute.silhouettes(points, ranks)
        for tier in result("tier_silhouette").itertuples():
            assert tier.tier_silhouette == pytest.approx(
                scores[ranks == brute.TIER_RANKS[tier.membership_type]].mean()
            )
            assert tier.silhouette == pytest.approx(scores.mean())

    def test_distribution_matches_cluster_assignments(self, result):
        sizes = np.bincount(result("kmeans_segments").cluster)
        distribution_df = result("cluster_distribution")
        assert list(distribution_df.cluster_name) == [
            "Cluster A",
            "Cluster B",
            "Cluster C",
            "Cluster D",
        ]
        assert_array_equal(distribution_df.row_count, sizes)
        assert_array_equal(distribution_df.total_rows, sizes.sum())
        assert_allclose(distribution_df.percent, (100 * sizes / sizes.sum()).round(1))

    def test_profile_matches_per_cluster_statistics(self, result):
        df = result("kmeans_segments").assign(
            membership_rank=lambda r: r.membership_type.map(brute.TIER_RANKS)
        )
        assert len(result("cluster_profile")) == 12
        for cluster, feature, *stats in result("cluster_profile").itertuples(
            index=False
        ):
            values = df[df.cluster == cluster][feature]
            assert_allclose(
                stats, values.agg(["count", "mean", "std", "min", "max"]), atol=1e-9
            )

    def test_samples_belong_to_their_cluster(self, result):
        samples_df = result("cluster_samples")
        segments_df = result("kmeans_segments").drop(columns="squared_distance")
        for cluster, group_df in samples_df.groupby("cluster"):
            assert sorted(group_df.sample_no) == list(
                range(1, min(5, (segments_df.cluster == cluster).sum()) + 1)
            )
        sample_counts, source_counts = (
            df[segments_df.columns].fillna(-1).value_counts()
            for df in (samples_df, segments_df)
        )
        assert (
            samples_df.cluster.nunique() == 4
            and (sample_counts <= source_counts[sample_counts.index]).all()
        )

    def test_churn_risk_is_aggregated_per_cluster(
        self, result, customers, points, centers
    ):
        has_tier_and_items = (
            customers.membership_type.isin(brute.TIER_RANKS)
            & customers.items_purchased.notna()
        )
        df = customers[has_tier_and_items & np.isfinite(customers.total_spend)]
        labels = brute.squared_distances(points, centers).argmin(axis=1)
        for cluster, *stats in result("cluster_churn_risk").itertuples(index=False):
            cluster_df = df[labels == cluster]
            at_risk_df = cluster_df[is_at_risk(cluster_df)]
            rate = len(at_risk_df) / len(cluster_df)
            assert_allclose(
                stats,
                [
                    len(cluster_df),
                    len(at_risk_df),
                    rate,
                    at_risk_df.total_spend.sum(),
                    is_at_risk(df).sum(),
                ],
            )


class TestSatisfaction:
    def assert_likeliest(self, predictions_df, train_df, df):
        assert_allclose(
            predictions_df[PROBABILITY_COLUMNS],
            brute.max_likelihood_probabilities(train_df, df),
            atol=0.002,
        )
        assert_allclose(predictions_df[PROBABILITY_COLUMNS].sum(axis=1), 1)
        class_indices = predictions_df[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
        assert_array_equal(
            predictions_df.predicted_level,
            np.take(brute.SATISFACTION_LEVELS, class_indices),
        )

    def test_reported_coefficients_minimize_log_loss(self, result, customers):
        df = filter_labelled(customers)
        fit_df = result("satisfaction_fit")
        coefficients = fit_df.pivot(
            index="satisfaction_level", columns="term", values="coefficient"
        )
        coefficients = coefficients.loc[
            brute.SATISFACTION_LEVELS, [*brute.FEATURES[:-1], "intercept"]
        ].to_numpy()
        label_indices = np.arange(len(df)), df.satisfaction_level.map(
            brute.SATISFACTION_LEVELS.index
        )
        probabilities = brute.softmax(
            brute.scale_features(df, df, brute.FEATURES[:-1]), coefficients
        )
        assert_array_equal(fit_df.training_rows, len(df))
        assert_allclose(fit_df.log_loss, -np.log(probabilities[label_indices]).mean())
        assert_allclose(
            fit_df.log_loss,
            -np.log(brute.max_likelihood_probabilities(df, df)[label_indices]).mean(),
            rtol=1e-6,
        )

    def test_both_splits_use_model_fitted_on_training_rows(self, result, customers):
        df = result("satisfaction_predict")
        assert_same_records(df, filter_labelled(customers))
        assert_split_ratio(df)
        self.assert_likeliest(df, df[df.split == "train"], df)

    def test_accuracy_uses_test_split_and_is_inflated_by_label_leakage(self, result):
        df = result("satisfaction_predict")
        test_df = df[df.split == "test"]
        correct_count = (test_df.predicted_level == test_df.satisfaction_level).sum()
        accuracy_df = result("satisfaction_accuracy").set_index("feature_set")
        sizes = [len(df), len(df) - len(test_df), len(test_df)]
        assert_allclose(
            accuracy_df.loc["without_label"],
            [*sizes, correct_count, correct_count / len(test_df)],
        )
        assert (
            0.55
            < accuracy_df.accuracy["without_label"]
            < 0.98
            <= accuracy_df.accuracy["with_label"]
        )

    def test_confusion_matrix_matches_held_out_predictions(self, result):
        df = result("satisfaction_predict")
        confusion_df = result("satisfaction_confusion")
        assert len(confusion_df.groupby(["satisfaction_level", "predicted_level"])) == 9
        for true_level, predicted_level, *stats in confusion_df.itertuples(index=False):
            matches = (
                df[
                    (df.split == "test") & (df.satisfaction_level == true_level)
                ].predicted_level
                == predicted_level
            )
            assert_allclose(stats, [matches.sum(), matches.mean(), len(df)])

    def test_class_metrics_match_held_out_predictions(self, result):
        test_df = result("satisfaction_predict").query("split == 'test'")
        metrics_df = result("satisfaction_class_metrics")
        assert list(metrics_df.satisfaction_level) == brute.SATISFACTION_LEVELS
        for level, *stats in metrics_df.itertuples(index=False):
            is_true = test_df.satisfaction_level == level
            is_predicted = test_df.predicted_level == level
            precision = is_true[is_predicted].mean()
            recall = is_predicted[is_true].mean()
            f1 = 2 * precision * recall / (precision + recall)
            assert_allclose(
                stats, [is_true.sum(), is_predicted.sum(), precision, recall, f1]
            )

    def test_only_missing_labels_are_imputed(self, result, customers):
        imputed_df = result("fill_missing_satisfaction")
        unlabelled_df = brute.filter_valid_rows(
            customers[customers.satisfaction_level.isna()], brute.FEATURES[:-1]
        )
        assert_same_records(imputed_df, unlabelled_df, FIELDS[:-1])
        self.assert_likeliest(imputed_df, filter_labelled(customers), imputed_df)
        labelled_df = imputed_df.assign(satisfaction_level=imputed_df.predicted_level)
        assert_array_equal(imputed_df.predicted_at_risk, is_at_risk(labelled_df))

    def test_messages_are_predicted_with_or_without_a_label(
        self, result, customers, messages
    ):
        predictions_df = sort_by_offset(result("stream_satisfaction_predict"))
        valid_df = brute.filter_valid_rows(messages, brute.FEATURES[:-1])
        assert_same_records(
            predictions_df,
            valid_df,
            [*POSITION_COLUMNS, "customer_id", "satisfaction_level"],
        )
        self.assert_likeliest(predictions_df, filter_labelled(customers), valid_df)


class TestAnomalies:
    def test_forest_has_100_well_formed_trees(self, result):
        nodes_df = result("forest_fit")
        sizes = nodes_df.set_index(["tree_id", "node_id"]).node_size.to_dict()
        assert [sizes[tree_id, 1] for tree_id in range(100)] == [256] * 100
        assert nodes_df.node_id.max() < 512 and nodes_df.node_size.min() == 1
        assert set(nodes_df.feature.dropna()) == set(brute.FEATURES)
        assert_array_equal(nodes_df.feature.isna(), nodes_df.split_value.isna())
        for tree_id, node_id, feature, _, size in nodes_df.itertuples(index=False):
            child_sizes = [
                sizes.get((tree_id, 2 * node_id + side), 0) for side in (0, 1)
            ]
            assert (
                sum(child_sizes) == size and all(child_sizes)
                if feature
                else not any(child_sizes)
            )

    def test_scores_are_reproducible_from_node_table(self, result):
        df = result("anomaly_scores")
        sample_df = pd.concat([df[:40], df.nlargest(10, "anomaly_score")])
        assert_allclose(
            sample_df.anomaly_score,
            brute.score_from_node_table(
                result("forest_fit"), brute.scale_features(df, sample_df)
            ),
        )

    def test_scores_correlate_with_reference_forest_and_flag_five_percent(
        self, result, customers
    ):
        df = result("anomaly_scores")
        assert_same_records(df, brute.filter_valid_rows(customers))
        assert_correlates_with_reference_forest(df.anomaly_score, df, df)
        assert_flags_five_percent(df.anomaly_score, df.threshold)
        assert_array_equal(df.anomaly, np.where(df.anomaly_score > df.threshold, -1, 1))
        assert df.groupby(brute.FEATURES).anomaly_score.nunique().max() == 1

    def test_threshold_report_matches_anomaly_scores(self, result):
        scores = result("anomaly_scores").anomaly_score
        threshold = result("anomaly_scores").threshold[0]
        expected = [
            0.05,
            len(scores),
            threshold,
            (scores > threshold).sum(),
            (scores == threshold).sum(),
        ]
        assert_array_equal(result("anomaly_threshold"), [expected])

    def test_segment_rates_match_anomaly_scores(self, result, duck):
        duck.register("scored", result("anomaly_scores"))
        expected = duck.sql(
            f"""SELECT membership_type, {sql.AGE_GROUP}, city, count(*), count(*) FILTER (anomaly = -1),
                       avg((anomaly = -1)::INTEGER), avg(anomaly_score)
                FROM scored GROUP BY ALL"""
        )
        assert_same_rows(
            result("anomaly_rate_by_segment").itertuples(index=False),
            expected.fetchall(),
        )

    def test_profile_matches_statistics_of_anomalous_and_normal_rows(self, result):
        df = result("anomaly_scores")
        assert sorted(result("anomaly_profile").feature) == sorted(
            brute.NUMERIC_FEATURES * 2
        )
        for flag, feature, *stats in result("anomaly_profile").itertuples(index=False):
            values = df[df.anomaly == flag][feature].astype(float)
            assert_allclose(stats, values.agg(["count", "mean", "std", "min", "max"]))

    def test_anomaly_map_is_fitted_on_training_rows_only(self, result):
        df = result("anomaly_map")
        train_df = df[df.split == "train"]
        train_features = brute.scale_features(train_df, train_df)
        assert_same_records(df, result("train_test_split"), [*FIELDS, "split"])
        expected = (
            brute.scale_features(train_df, df) - train_features.mean(axis=0)
        ) @ brute.principal_axes(train_features).T
        assert_allclose(df[["pc1", "pc2"]], expected, atol=1e-8)
        assert_correlates_with_reference_forest(df.anomaly_score, train_df, df)
        max_normal_score = df[df.label == "Normal"].anomaly_score.max()
        assert_array_equal(df.label == "Anomaly", df.anomaly_score > max_normal_score)
        assert_flags_five_percent(train_df.anomaly_score, max_normal_score)

    def test_detector_is_trained_on_exported_records(self, result, exported):
        df = result("train_anomaly_detector")
        train_df = df[df.split == "train"]
        assert_same_records(df, brute.filter_valid_rows(exported))
        assert_split_ratio(df)
        assert_correlates_with_reference_forest(df.anomaly_score, train_df, df)
        assert_flags_five_percent(train_df.anomaly_score, train_df.threshold)

    def test_flagged_customers_score_high_in_reference_forest(
        self, result, customers, exported
    ):
        flagged_df = result("anomalous_customers")
        train_df = brute.filter_valid_rows(customers)
        valid_df = brute.filter_valid_rows(exported)
        combined_features = brute.scale_features(
            train_df, pd.concat([valid_df, flagged_df])
        )
        reference_scores = brute.forest_scores(
            brute.scale_features(train_df, train_df), combined_features
        )
        assert (flagged_df.anomaly_score > result("anomaly_scores").threshold[0]).all()
        assert set(flagged_df.scored_count) == {len(valid_df)} and set(
            flagged_df.anomaly_count
        ) == {len(flagged_df)}
        assert (
            reference_scores[len(valid_df) :]
            >= np.quantile(reference_scores[: len(valid_df)], 0.8)
        ).mean() >= 0.8
        assert_same_records(
            flagged_df, valid_df.merge(flagged_df[brute.FEATURES].drop_duplicates())
        )

    def test_stream_and_backfill_scores_match(self, result, customers, messages):
        stream_df = sort_by_offset(result("stream_anomaly_alerts"))
        backfill_df = sort_by_offset(result("anomaly_backfill"))
        assert_same_records(
            backfill_df, brute.filter_valid_rows(messages), [*POSITION_COLUMNS, *FIELDS]
        )
        assert_same_records(
            stream_df,
            backfill_df,
            [*POSITION_COLUMNS, "customer_id", "anomaly_score", "anomaly"],
        )
        assert set(stream_df.threshold) == set(result("anomaly_scores").threshold)
        assert_correlates_with_reference_forest(
            backfill_df.anomaly_score, brute.filter_valid_rows(customers), backfill_df
        )


def test_segmentation_selects_elbow_fit_with_best_silhouette(result, customers):
    segments_df = result("choose_customer_segments")
    scaled = brute.segment_points(segments_df) / brute.segment_points(customers).std(
        axis=0, ddof=1
    )
    labels_by_k = {
        k: brute.squared_distances(
            scaled, fit_df.sort_values("cluster")[CENTER_COLUMNS].to_numpy()
        ).argmin(axis=1)
        for k, fit_df in result("kmeans_elbow").groupby("k")
    }
    silhouettes = {
        k: brute.silhouettes(scaled, labels).mean() for k, labels in labels_by_k.items()
    }
    best_k = max(silhouettes, key=silhouettes.get)
    assert len(segments_df) == len(brute.segment_points(customers)) and set(
        segments_df.k
    ) == {best_k}
    assert_array_equal(segments_df.cluster, labels_by_k[best_k])
    assert_allclose(segments_df.silhouette, silhouettes[best_k], rtol=1e-6)


def test_each_model_scores_exactly_the_exported_records_with_valid_features(
    result, customers, exported, centers
):
    scored_df = result("score_customer_export")
    assert_same_rows(
        scored_df[FIELDS].itertuples(index=False), exported.itertuples(index=False)
    )

    clustered_df = scored_df.dropna(subset="cluster")
    scaled = brute.segment_points(clustered_df) / brute.segment_points(customers).std(
        axis=0, ddof=1
    )
    assert len(clustered_df) == len(brute.segment_points(exported))
    assert_array_equal(
        clustered_df.cluster, brute.squared_distances(scaled, centers).argmin(axis=1)
    )

    classified_df = scored_df.dropna(subset="predicted_level")
    exp_logits = np.exp(
        classified_df[["raw_satisfied", "raw_neutral", "raw_unsatisfied"]].to_numpy()
    )
    assert list(classified_df.index) == list(
        brute.filter_valid_rows(
            scored_df.assign(satisfaction_level="", row=scored_df.index)
        ).row
    )
    assert_allclose(
        classified_df[PROBABILITY_COLUMNS],
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
    )
    expected_probabilities = brute.max_likelihood_probabilities(
        filter_labelled(customers), classified_df
    )
    assert_allclose(
        classified_df[PROBABILITY_COLUMNS], expected_probabilities, atol=0.01
    )

    anomaly_scored_df = scored_df.dropna(subset="scaled_features")
    assert list(anomaly_scored_df.index) == list(
        brute.filter_valid_rows(scored_df.assign(row=scored_df.index)).row
    )
    assert (
        len(anomaly_scored_df)
        == scored_df.anomaly.count()
        == scored_df.anomaly_score.count()
    )
    assert_allclose(
        anomaly_scored_df.anomaly_score,
        brute.score_from_node_table(
            result("forest_fit"), np.stack(anomaly_scored_df.scaled_features)
        ),
    )
    assert (anomaly_scored_df.anomaly == -1).sum() == len(result("anomalous_customers"))
