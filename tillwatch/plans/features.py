"""Feature engineering queries: category encoding, scaling, drift monitoring and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models.categories import CategoryEncoder
from tillwatch.models.components import PrincipalComponents
from tillwatch.models.features import (
    MODEL_FEATURES,
    FeatureModel,
    numeric_feature_names,
    with_feature_vector,
)
from tillwatch.operators.profiling import string_columns
from tillwatch.operators.sampling import training_rows, with_split
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.inputs import message_topic, read_valid_customers
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import ID_FIELD
from tillwatch.sources.storage import SnapshotTable
from tillwatch.streaming.drift import start_drift_monitor
from tillwatch.streaming.running import StreamRun, await_queries
from tillwatch.streaming.scoring import start_preprocessing


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category indices of the four string columns, assigned by descending frequency."""
    customers_df = read_valid_customers(spark, data_dir)
    return CategoryEncoder.fit(customers_df, string_columns(customers_df)).table()


INDEX_CATEGORIES_SQL = f"""
WITH {sql.CATEGORY_CODES_CTES}
SELECT column_name, category, code, row_count FROM codes
UNION ALL
SELECT column_name, NULL, count(code)::INTEGER, 0
FROM (SELECT unnest({sql.STRING_COLUMNS}) AS column_name) LEFT JOIN codes USING (column_name) GROUP BY column_name
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the ten-element feature vector of each valid customer row and expand it into columns."""
    customers_df = read_valid_customers(spark, data_dir)
    encoder = CategoryEncoder.fit(customers_df, string_columns(customers_df))
    feature_cols = [
        col("features")[i].alias(name)
        for i, name in enumerate(numeric_feature_names(MODEL_FEATURES, encoder))
    ]
    return with_feature_vector(customers_df, encoder).select(ID_FIELD, *feature_cols)


ASSEMBLE_FEATURES_SQL = f"""
WITH {sql.CATEGORY_CODES_CTES}
SELECT customer_id, {", ".join(sql.MEASURE_COLUMNS + [f"{name} AS {name}_index" for name in sql.STRING_COLUMNS])}
FROM ({sql.select_encoded_features("training")})
"""


def fit_feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the preprocessor, then return its scaling statistics for the customer table."""
    customers_df = read_valid_customers(spark, data_dir)
    model_path = new_scratch_path(spark, "features")
    FeatureModel.fit(customers_df).save(spark, model_path)
    return FeatureModel.load(spark, model_path).describe(customers_df)


FIT_FEATURE_SCALES_SQL = (
    f"WITH {sql.CATEGORY_CODES_CTES}, numbers AS ({sql.select_encoded_features('training')}) "
    + sql.union_all(
        [
            f"""SELECT {position} AS position, '{name}' AS feature, count(*) AS row_count,
               coalesce(any_value(deviation), 0) AS std,
               min(coalesce(value / deviation, 0)) AS scaled_min, max(coalesce(value / deviation, 0)) AS scaled_max
        FROM (SELECT {name} AS value, {sql.stddev_or_null(name, "numbers")} AS deviation FROM numbers)"""
            for position, name in enumerate(sql.MEASURE_COLUMNS + sql.STRING_COLUMNS, 1)
        ]
    )
)


def preprocess_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the training split only, save it, and transform both splits."""
    split_df = with_split(read_valid_customers(spark, data_dir))
    preprocessor = FeatureModel.fit(training_rows(split_df))
    preprocessor.save(spark, new_scratch_path(spark, "features"))
    return preprocessor.transform(split_df)


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the customer table, save it, and apply it to the message stream."""
    work_dir = new_scratch_path(spark, "preprocess")
    model_path = f"{work_dir}/model"
    output_path = f"{work_dir}/scaled"
    FeatureModel.fit(read_valid_customers(spark, data_dir)).save(spark, model_path)
    await_queries(
        start_preprocessing(
            message_topic(spark, data_dir),
            model_path,
            output_path,
            StreamRun.once_in(work_dir),
        )
    )
    return spark.read.parquet(output_path)


_SCALED_COLUMNS = ", ".join(
    f"coalesce({name} / {sql.stddev_or_null(name, 'numbers')}, 0) AS scaled_{name}"
    for name in sql.MEASURE_COLUMNS + sql.STRING_COLUMNS
)
STREAM_PREPROCESS_SQL = f"""
WITH {sql.MESSAGES_CTES}, {sql.CATEGORY_CODES_CTES},
numbers AS ({sql.select_encoded_features("training")}),
usable AS (SELECT * FROM messages WHERE {sql.IS_VALID_ROW})
SELECT msg_partition, msg_offset, customer_id, {_SCALED_COLUMNS} FROM ({sql.select_encoded_features("usable")})
"""


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift in the message stream, using the customer table as the baseline."""
    work_dir = new_scratch_path(spark, "drift")
    model_path = f"{work_dir}/model"
    table_path = f"{work_dir}/drift"
    FeatureModel.fit(read_valid_customers(spark, data_dir)).save(spark, model_path)
    await_queries(
        start_drift_monitor(
            message_topic(spark, data_dir),
            model_path,
            table_path,
            StreamRun.once_in(work_dir),
        )
    )
    return SnapshotTable(spark, table_path).read()


_NUMERIC_DRIFT_SELECTS = [f"""SELECT '{name}' AS feature, count(*) AS message_count,
           count(*) FILTER (
               {name} < (SELECT min({name}) FROM training) OR {name} > (SELECT max({name}) FROM training)
           ) AS outside_count,
           (SELECT avg({name}::DOUBLE) FROM training) AS training_mean,
           (SELECT stddev_samp({name}::DOUBLE) FROM training) AS training_std,
           avg({name}::DOUBLE) AS stream_mean
    FROM usable""" for name in sql.MEASURE_COLUMNS]
_CATEGORICAL_DRIFT_SELECTS = [f"""SELECT '{name}' AS feature, count(*) AS message_count,
           count(*) FILTER ({name} NOT IN (SELECT {name} FROM training)) AS outside_count
    FROM usable""" for name in sql.STRING_COLUMNS]
STREAM_FEATURE_DRIFT_SQL = f"""
WITH {sql.MESSAGES_CTES},
training AS (SELECT * FROM customer_records WHERE {sql.IS_VALID_ROW}),
usable AS (SELECT * FROM messages WHERE {sql.IS_VALID_ROW})
{sql.union_all(_NUMERIC_DRIFT_SELECTS + _CATEGORICAL_DRIFT_SELECTS)}
"""


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two principal components of the scaled features and their explained variance."""
    customers_df = read_valid_customers(spark, data_dir)
    return PrincipalComponents.fit(customers_df, FeatureModel.fit(customers_df)).table(
        spark
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid customer row onto the two principal components."""
    customers_df = read_valid_customers(spark, data_dir)
    preprocessor = FeatureModel.fit(customers_df)
    projected_df = PrincipalComponents.fit(customers_df, preprocessor).project(
        preprocessor.transform(customers_df)
    )
    return projected_df.select(ID_FIELD, "pc1", "pc2")
