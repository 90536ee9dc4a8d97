"""Integration tests for the batch jobs on real CSV files, mostly run through the CLI."""

import logging

import pytest
from pyspark.ml.feature import MaxAbsScaler
from pyspark.sql.functions import col, desc

from tests import made_up
from tests.made_up import (
    make_customer,
    make_at_risk_customer,
    generate_customers,
    write_csv,
)
from tests.support import (
    MicroBatchSource,
    as_pandas,
    assert_same_rows,
    column,
    make_dataframe,
)
from tillwatch.cli import main
from tillwatch.jobs.anomalies import backfill_scores, read_scores
from tillwatch.jobs.dashboard import read_chart, refresh_dashboard
from tillwatch.jobs.ingest import ingest_export
from tillwatch.jobs.repair import deduplicate_logs
from tillwatch.jobs.report import read_report
from tillwatch.jobs.scoring import ModelPaths
from tillwatch.jobs.watchlist import merge_alerts
from tillwatch.models.clusters import CustomerClusters
from tillwatch.models.detector import AnomalyDetector
from tillwatch.models.forest import ForestSettings
from tillwatch.operators.headers import unpivot_values
from tillwatch.plans.profiles import preview_records
from tillwatch.runtime import create_local_df
from tillwatch.schema import AT_RISK_LOG_SCHEMA
from tillwatch.sources.collections import (
    AT_RISK_CUSTOMERS,
    CITY_SEGMENTS,
    COLLECTIONS,
    ParquetStore,
)
from tillwatch.sources.storage import BatchLog, SnapshotTable
from tillwatch.sources.tables import read_table

# Synthetic CSV line that does not match the record schema.
MALFORMED_LINE = "9,Male,n/a"


def tillwatch(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


def fail(*_):
    raise OSError("made-up fault")


def test_ingest_loads_each_file_once(spark, tmp_path):
    export = tmp_path / "export"
    table = str(tmp_path / "table")
    write_csv(export / "monday.csv", [make_customer(), make_customer()], MALFORMED_LINE)
    tillwatch("ingest", export=export, output=table)
    tillwatch("ingest", export=export, output=table)
    write_csv(export / "tuesday.csv", [make_customer(customer_id=2)])

    records_df, malformed_df = ingest_export(spark, str(export), table)
    assert_same_rows(
        records_df.select("customer_id", "malformed"),
        [(1, False), (1, False), (9, True), (2, False)],
    )
    assert column(malformed_df, "line_text") == [MALFORMED_LINE]


@pytest.mark.parametrize("archived", [False, True])
def test_ingest_handles_appended_and_overwritten_files(spark, tmp_path, archived):
    def ingest_ids(*ids):
        records = [make_customer(customer_id=customer_id) for customer_id in ids]
        lines = made_up.export_lines([made_up.csv_line(record) for record in records])
        table = made_up.write_table(tmp_path / "lines.parquet", "export_lines", lines)
        export = table if archived else write_csv(tmp_path / "a.csv", records)
        return tuple(
            sorted(
                column(
                    ingest_export(spark, export, str(tmp_path / "table")).records,
                    "customer_id",
                )
            )
        )

    for ids in [(1, 2), (1, 2, 3, 3, 5), (1, 2, 4, 4, 5), (1, 2, 4, 4, 5), (1, 2)]:
        assert ingest_ids(*ids) == ids
    assert BatchLog(spark, str(tmp_path / "table" / "records")).numbers() == [
        0,
        1,
        2,
        3,
    ]


def test_ingest_recovers_from_failed_malformed_lines_write(
    spark, tmp_path, monkeypatch
):
    export = write_csv(tmp_path / "a.csv", [], MALFORMED_LINE)
    table = str(tmp_path / "table")
    append = BatchLog.append
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            BatchLog,
            "append",
            lambda log, *a: (
                fail() if log.root.uri.endswith("lines") else append(log, *a)
            ),
        )
        ingest_export(spark, export, table)
    assert [df.count() for df in ingest_export(spark, export, table)] == [1, 1]


def test_dashboard_accumulates_across_exports(spark, tmp_path):
    paths = {
        name: tmp_path / name
        for name in ("topic", "collections", "checkpoint", "output")
    }
    tillwatch(
        "workflow",
        export=write_csv(
            tmp_path / "a.csv", [make_at_risk_customer(total_spend=10.0)] * 2
        ),
        **paths,
    )
    tillwatch(
        "workflow",
        export=write_csv(
            tmp_path / "b.csv", [make_customer(city="Brill", total_spend=70.0)]
        ),
        **paths,
    )

    def load_chart(name):
        return read_chart(spark, str(tmp_path / "output"), name)

    assert_same_rows(
        load_chart("spend_by_membership_age"), [("Gold", "Under 35", 30.0)]
    )
    assert_same_rows(load_chart("items_by_city"), [("Ashby", 10.0), ("Brill", 5.0)])
    assert_same_rows(load_chart("at_risk_points"), [("Ashby", 1, 45, 10.0)] * 2)


def test_dashboard_refresh_is_incremental_and_prunes_old_versions(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    output = tmp_path / "charts"
    collections = [CITY_SEGMENTS, AT_RISK_CUSTOMERS]
    for batch_id, city in enumerate(["Ashby", "Brill", "Brill", None, "Brill"]):
        row = make_at_risk_customer(
            city=city, customer_id=batch_id, total_items_purchased=batch_id
        )
        for collection in collections:
            store.append(
                collection,
                make_dataframe(spark, [row], collection.schema).drop("batch_id"),
                batch_id,
            )
        refresh_dashboard(store, str(output), collections)
        # Corrupt the processed batches so that any attempt to reread them fails.
        for processed_file in (tmp_path / "store").rglob("*.parquet"):
            processed_file.write_bytes(b"unreadable")

    charts = refresh_dashboard(store, str(output), collections)
    assert_same_rows(
        charts["items_by_city"], [("Ashby", 0.0), ("Brill", 4.0), (None, 3.0)]
    )
    assert sorted(column(charts["at_risk_points"], "customer_id")) == [0, 1, 2, 3, 4]
    assert SnapshotTable(spark, str(output / "items_by_city")).numbers() == [3, 4, 5]


def test_dashboard_refreshes_single_chart_by_collection_name(spark, odd_dir, tmp_path):
    tillwatch(
        "dashboard",
        "--log-tables",
        collections=odd_dir,
        output=tmp_path,
        only="city_segments",
    )
    assert [path.name for path in tmp_path.iterdir()] == ["items_by_city"]
    with pytest.raises(ValueError, match="new output"):
        tillwatch(
            "dashboard",
            collections=tmp_path / "another-source",
            output=tmp_path,
            only="city_segments",
        )


def test_log_deduplication_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = deduplicate_logs(spark, odd_dir, str(tmp_path / "once"))
    for name in [collection.log_table for collection in COLLECTIONS]:
        deduplicated_df = SnapshotTable(spark, str(tmp_path / "once" / name)).read()
        assert deduplicated_df.schema == read_table(spark, odd_dir, name).schema
        deduplicated_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    second_run_df = deduplicate_logs(spark, str(tmp_path), str(tmp_path / "twice"))
    assert sum(column(first_run_df, "removed_rows")) > 0 and set(
        column(second_run_df, "removed_rows")
    ) == {0}


def test_watchlist_merge_tolerates_reordering_duplicates_and_failures(
    spark, tmp_path, monkeypatch
):
    alerts = made_up.edge_case_tables()["at_risk_log"]
    path = str(tmp_path / "in-pieces")
    merge_alerts(make_dataframe(spark, alerts[150:], AT_RISK_LOG_SCHEMA), path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tillwatch.jobs.watchlist.merge_watchlist", fail)
        merge_alerts(make_dataframe(spark, alerts[:180], AT_RISK_LOG_SCHEMA), path)
    incremental_df = merge_alerts(
        make_dataframe(spark, alerts[100:200], AT_RISK_LOG_SCHEMA), path
    )
    assert_same_rows(
        incremental_df,
        merge_alerts(
            make_dataframe(spark, alerts, AT_RISK_LOG_SCHEMA), str(tmp_path / "at-once")
        ),
    )


def test_watchlist_merge_writes_only_customers_with_new_alerts(spark, tmp_path):
    for batch_id, ids in enumerate([range(50), [7]]):
        alerts_df = make_dataframe(
            spark,
            [make_at_risk_customer(batch_id=batch_id, customer_id=i) for i in ids],
            AT_RISK_LOG_SCHEMA,
        )
        merged_df = merge_alerts(alerts_df, str(tmp_path))
    assert sorted(column(merged_df, "alert_count")) == [1] * 49 + [2]
    assert column(
        spark.read.parquet(str(tmp_path / "watchlist" / "batch_id=1")), "customer_id"
    ) == [7]


def test_trained_detector_screens_exports_and_backfills_scores(spark, tmp_path, caplog):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    with caplog.at_level(logging.INFO, "tillwatch"):
        tillwatch(
            "train",
            export=write_csv(tmp_path / "training.csv", generate_customers(500)),
            model=model_path,
        )
    chart = as_pandas(SnapshotTable(spark, f"{model_path}/held_out_map").read())
    assert (
        f"Flagged {(chart.label == 'Anomaly').sum()} of {len(chart)} held-out"
        in caplog.text
    )

    outlier = make_customer(
        customer_id=66, age=120, total_spend=9e4, items_purchased=900
    )
    tillwatch(
        "screen",
        export=write_csv(tmp_path / "new.csv", [outlier]),
        model=model_path,
        output=tmp_path / "flagged",
    )
    assert column(
        SnapshotTable(spark, str(tmp_path / "flagged")).read(), "customer_id"
    ) == [66]

    existing_scores = [(0, 0, 0.01, 1), (5, 5, 0.02, 1)]
    schema = (
        "msg_partition bigint, msg_offset bigint, anomaly_score double, anomaly int"
    )
    BatchLog(spark, scores_path).append(
        create_local_df(spark, existing_scores, schema), 0
    )
    source = MicroBatchSource(spark, tmp_path / "topic")
    source.send(outlier, outlier, make_customer(age=None))
    assert_same_rows(
        backfill_scores(source.topic, model_path, scores_path).select(
            "msg_offset", "anomaly"
        ),
        [(0, -1), (1, -1)],
    )
    assert_same_rows(
        read_scores(spark, scores_path).select("msg_offset", "anomaly"),
        [(0, -1), (1, -1), (5, 1)],
    )
    assert spark.read.parquet(f"{scores_path}/batch_id=1").count() == 2


def test_train_saves_no_detector_without_valid_records(spark, tmp_path, caplog):
    tillwatch(
        "train",
        export=write_csv(tmp_path / "broken.csv", [], MALFORMED_LINE),
        model=tmp_path / "model",
    )
    assert "no usable training records" in caplog.text
    with pytest.raises(FileNotFoundError):
        AnomalyDetector.load(spark, str(tmp_path / "model"))


def test_report_replaces_previous_version_and_summary_matches_tables(spark, tmp_path):
    output = str(tmp_path / "report")
    records = generate_customers(600) + made_up.edge_case_customers()
    spark.range(1).write.parquet(f"{output}/version=0/summary")
    tillwatch(
        "report",
        export=write_csv(tmp_path / "export.csv", records),
        output=output,
        clusters=3,
        trees=20,
    )

    def load_table(name):
        return as_pandas(read_report(spark, output, name))

    summary = load_table("summary").iloc[0]
    anomaly_map = load_table("anomaly_map")
    predictions = load_table("satisfaction_predict")
    held_out = anomaly_map[anomaly_map.split == "test"]
    test_predictions = predictions[predictions.split == "test"]
    assert (
        summary.record_count
        == len(records)
        == load_table("distinct_values").row_count.sum() / 4
    )
    assert summary.segment_count == len(load_table("customer_segments"))
    assert (
        summary.city_count
        == len(load_table("city_segments"))
        == len({row["city"] or None for row in records})
    )
    assert summary.at_risk_count == len(load_table("at_risk_customers"))
    assert summary.clustered_count == load_table("cluster_distribution").row_count.sum()
    assert (summary.complete_count, summary.test_count) == (
        len(anomaly_map),
        len(held_out),
    )
    assert summary.anomaly_count == (held_out.label == "Anomaly").sum()
    assert summary.accuracy == pytest.approx(
        (test_predictions.predicted_level == test_predictions.satisfaction_level).mean()
    )
    assert 0.5 < summary.silhouette <= 1
    expected_counts = dict(
        column_profile=11, null_counts=11, kmeans_elbow=54, cluster_profile=9
    )
    assert {name: len(load_table(name)) for name in expected_counts} == expected_counts
    assert load_table("cluster_samples").cluster.nunique() == 3 and len(
        load_table("items_by_city_membership")
    )
    detector = AnomalyDetector.load(spark, output)
    assert detector.forest.settings.trees == 20
    assert (
        (anomaly_map.anomaly_score > detector.threshold)
        == (anomaly_map.label == "Anomaly")
    ).all()


def test_named_query_prints_and_saves_results(spark, odd_dir, tmp_path, capsys):
    tillwatch("query", "null_counts", data=odd_dir, output=tmp_path)
    stdout = capsys.readouterr().out
    assert "missing_count: long" in stdout and "days_since_last_purchase" in stdout
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 11


def test_stream_applies_fitted_model_to_published_export(spark, odd_dir, tmp_path):
    topic, model_path, output = (
        tmp_path / name for name in ("topic", "model", "assigned")
    )
    tillwatch(
        "fit",
        "clusters",
        customers=f"{odd_dir}/customer_records.parquet",
        model=model_path,
        clusters=3,
        seed=5,
    )
    cluster_model = CustomerClusters.load(spark, str(model_path))
    assert (len(cluster_model.centers), cluster_model.seed) == (3, 5)
    tillwatch(
        "publish",
        export=write_csv(tmp_path / "export.csv", generate_customers(30)),
        topic=topic,
    )
    tillwatch(
        "stream-apply",
        "clusters",
        "--drain",
        topic=topic,
        model=model_path,
        output=output,
        checkpoint=tmp_path / "c",
    )
    assert (
        spark.read.parquet(str(output)).filter(col("cluster").between(0, 2)).count()
        == 30
    )


def test_preview_prints_schema_and_ten_untruncated_rows(spark, tmp_path, capsys):
    city = "A name too long for a truncated cell"
    data_dir = made_up.write_tables(
        tmp_path,
        customer_records=[make_customer(customer_id=i, city=city) for i in range(12)],
    )
    preview_records(spark, data_dir)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert " |-- total_spend: double (nullable = true)" in stdout_lines
    assert [int(line.split("|")[1]) for line in stdout_lines if city in line] == list(
        range(10)
    )


def test_train_options_apply_to_saved_detector_and_train_test_split(spark, tmp_path):
    export = write_csv(tmp_path / "training.csv", generate_customers(1000))
    model_path = str(tmp_path / "model")
    tillwatch(
        "train",
        export=export,
        model=model_path,
        trees=7,
        contamination=0.3,
        train_share=0.5,
        seed=3,
    )
    detector = AnomalyDetector.load(spark, model_path)
    held_out_df = SnapshotTable(spark, f"{model_path}/held_out_map").read()
    assert (detector.forest.settings, detector.contamination) == (
        ForestSettings(trees=7, seed=3),
        0.3,
    )
    labels = column(held_out_df, "label")
    assert (len(labels), labels.count("Anomaly")) == pytest.approx((500, 150), abs=60)


def test_segment_selects_best_k_and_score_outputs_ml_ready_features(
    spark, odd_dir, tmp_path
):
    customers_path = f"{odd_dir}/customer_records.parquet"
    model_paths = {name: str(tmp_path / name) for name in ModelPaths._fields}
    tillwatch(
        "segment",
        "--counts",
        "5",
        "6",
        customers=customers_path,
        output=model_paths["clusters"],
        seed=7,
    )
    tillwatch(
        "fit", "classifier", customers=customers_path, model=model_paths["classifier"]
    )
    tillwatch(
        "fit",
        "detector",
        customers=customers_path,
        model=model_paths["detector"],
        trees=5,
    )
    cluster_model = CustomerClusters.load(spark, model_paths["clusters"])
    candidates_df = read_report(spark, model_paths["clusters"], "tried")
    assert (cluster_model.count, cluster_model.seed) == (
        candidates_df.orderBy(desc("silhouette")).first().k,
        7,
    )
    assert sorted(column(candidates_df, "k")) == [5, 6]

    sink_options = dict(
        output=tmp_path / "scored", collections=tmp_path, database="shop"
    )
    for count in (9, 4):
        tillwatch(
            "score",
            export=write_csv(tmp_path / "new.csv", generate_customers(count)),
            **model_paths,
            **sink_options,
        )
    scored_df = SnapshotTable(spark, str(tmp_path / "scored")).read()
    assert (
        len(
            MaxAbsScaler(inputCol="scaled_features", outputCol="rescaled")
            .fit(scored_df)
            .maxAbs
        )
        == 10
    )
    assert (
        scored_df.count()
        == SnapshotTable(spark, str(tmp_path / "shop" / "scored_customers"))
        .read()
        .count()
        == 4
    )


@pytest.mark.parametrize("broadcast_positions", [0, 100])
def test_files_with_different_headers_load_into_one_table(
    spark, tmp_path, monkeypatch, broadcast_positions
):
    monkeypatch.setattr(
        "tillwatch.operators.headers.BROADCAST_POSITIONS", broadcast_positions
    )
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.csv").write_text(
        'id,"a.b, c",,id,line_no\n1,"x, ""y""",lost,lost,true,lost\n\n2\n'
    )
    (tmp_path / "export" / "b.csv").write_text(
        f"ID,line_no,id\r\n1e3,FALSE,{2**31}\r\n"
    )
    tillwatch("load", export=tmp_path / "export", output=tmp_path / "table")
    loaded_df = SnapshotTable(spark, str(tmp_path / "table")).read()
    assert loaded_df.dtypes[2:] == [
        ("ID", "double"),
        ("id_", "bigint"),
        ("a.b, c", "string"),
        ("line_no_", "boolean"),
    ]
    unpivoted_rows = (
        unpivot_values(loaded_df).drop("file_id", "inferred_type").collect()
    )
    actual = [[value for value in row if value is not None] for row in unpivoted_rows]
    first_file_rows = [
        (2, "id", 1),
        (2, "a.b, c", 'x, "y"'),
        (2, "line_no", True),
        (4, "id", 2),
    ]
    assert_same_rows(
        actual,
        [*first_file_rows, (2, "ID", 1000.0), (2, "line_no", False), (2, "id", 2**31)],
    )
