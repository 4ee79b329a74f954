"""Predict the probability that a delivered order line is returned."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.functions.products import line_product_id, line_product_table
from haberdash.functions.values import is_true
from haberdash.operators.joins import union_all
from haberdash.operators.running import sum_before, with_running_aggregates
from haberdash.sources.shop import Shop
from haberdash.sources.storage import (
    materialize,
    new_scratch_path,
    generate_unique_name,
)
from haberdash.vocabulary import PRODUCT_KEY

DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
RETURN_STATUSES = ("requested", "approved", "rejected")

CATEGORICAL_FEATURES = ("source_table", "category_id", "brand_id", "size", "guest")
NUMERIC_FEATURES = ("log_price", "log_quantity")
HASH_BUCKETS = 1 << 14
# Strong enough to prevent extreme coefficients for rare brands and sizes.
REGULARIZATION = 1e-3
MAX_ITERATIONS = 25


def build_line_features(
    orders_df: DataFrame, lines_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build the `returned` label and the features known at sale time for delivered order lines.

    Orders with a null `created_at` are excluded.
    """
    delivered_df = orders_df.filter(col("status") == "delivered").select(
        col("id").alias("order_id"),
        "created_at",
        col("user_id").isNull().alias("guest"),
    )
    line_features_df = lines_df.select(
        col("id").alias("order_item_id"),
        "order_id",
        is_true(col("return_status").isin(*RETURN_STATUSES)).alias("returned"),
        line_product_table().alias("source_table"),
        line_product_id().alias("product_id"),
        "variant_info.size",
        # Bucketing in steps of about 10% loses little signal and lets equal rows be aggregated.
        F.round(log1p(greatest("price", lit(0))), 1).alias("log_price"),
        F.round(log(greatest("quantity", lit(1))), 1).alias("log_quantity"),
    )
    return (
        line_features_df.join(delivered_df.dropna(subset="created_at"), "order_id")
        .join(
            select_with_product_key(products_df, "category_id", "brand_id"),
            PRODUCT_KEY,
            "left",
        )
        .select(
            "order_item_id",
            "created_at",
            "returned",
            *(col(name).cast("string") for name in CATEGORICAL_FEATURES),
            *NUMERIC_FEATURES,
        )
    )


def train(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the distinct feature combinations, weighted by their counts."""
    weighted_df = features_df.groupBy(
        *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "returned"
    ).agg(count("*").alias("weight"))
    # Add one dummy row with null features per class, so the fit is defined even if a class is empty.
    dummy_df = features_df.sparkSession.range(0, 2, numPartitions=1).select(
        (col("id") == 1).alias("returned"), lit(1).alias("weight")
    )
    train_df = union_all([weighted_df, dummy_df]).withColumn(
        "label", col("returned").cast("int")
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    )
    return Pipeline(stages=[hasher, classifier]).fit(materialize(train_df))


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(features_df).select("order_item_id", "returned", risk)


def quality(scores_df: DataFrame) -> DataFrame:
    """Compute evaluation metrics: line count, return rate, mean predicted risk and ROC AUC."""
    counts_by_risk_df = scores_df.groupBy("risk").agg(
        count_if("returned").alias("returned"), count_if(~col("returned")).alias("kept")
    )
    cumulative_df = with_running_aggregates(
        counts_by_risk_df, ["risk"], kept_below=sum_before("kept")
    )
    positives = col("returned").cast("double")
    negatives = col("kept")
    line_count = F.sum(col("returned") + negatives)
    u_statistic = F.sum(positives * (col("kept_below") + negatives / 2))
    return cumulative_df.agg(
        line_count.alias("lines"),
        try_divide(F.sum(positives), line_count).alias("share_returned"),
        try_divide(F.sum(col("risk") * (positives + negatives)), line_count).alias(
            "mean_risk"
        ),
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a return risk model on lines ordered before `cutoff` and score the later lines.

    The model is saved under the output directory, and its path is recorded in the
    `return_risk_model` entry of the published `marks`.
    """
    shop = Shop.open(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    features_df = build_line_features(shop.orders, shop.lines, shop.products)
    before_cutoff = col("created_at") < cutoff

    model_dir = f"{output_dir}/return_risk_model/{generate_unique_name()}"
    train(features_df.filter(before_cutoff)).save(model_dir)
    scores_df = materialize(
        score(PipelineModel.load(model_dir), features_df.filter(~before_cutoff))
    )
    tables = {"return_risk": scores_df, "return_risk_summary": quality(scores_df)}
    marks = {"return_risk_model": model_dir}
    return shop.publish(output_dir, tables, marks=marks).table("return_risk")
