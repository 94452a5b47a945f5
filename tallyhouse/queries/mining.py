"""Customer mining queries: features, segmentation, spend regression and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sampling, segments, spend
from tallyhouse.operators.features import (
    build_new_customer_features,
    with_calendar_features,
    with_recency,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.outlook import forecast_revenue
from tallyhouse.operators.sales import select_sales
from tallyhouse.operators.scaling import Scaler
from tallyhouse.operators.segments import SPEND_AND_COUNT, SPEND_FREQUENCY_RECENCY
from tallyhouse.plans.mining import (
    load_segment_model,
    mine,
    save_segment_model,
    build_warehouse_features,
)
from tallyhouse.queries.inputs import make_output_path, staged_lines, read_star_schema
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.tables import publish_table
from tallyhouse.sources.warehouse import Warehouse


def run_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the elbow curve, segments, predictions and forecast, and return the summary report."""
    return mine(Warehouse.open(spark, data_dir), make_output_path(spark, "mining"))[
        "report"
    ]


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend, purchase count, first/last purchase, lifetime and frequency."""
    return build_warehouse_features(Warehouse.open(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of spend and transaction count, and save the scaler statistics for reuse."""
    customers = _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    scaler = Scaler.fit(customers, SPEND_AND_COUNT)
    publish_table(scaler.to_table(spark), make_output_path(spark, "scaling"))
    return scaler.transform(customers)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means inertia for one to nine segments."""
    curve = segments.inertia_by_size(
        _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    )
    return segments.build_elbow_curve_table(spark, curve)


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elbow curve with elbow scores. ``is_chosen`` flags the best segment count."""
    curve = segments.inertia_by_size(
        _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    )
    return segments.build_elbow_score_table(spark, curve)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments by spend and transaction count."""
    customers = _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    return (
        segments.fit_segments(customers)
        .assign(customers)
        .select(*customers.columns, "segment")
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment assignments, and return each segment's size and customer profile."""
    customers = _materialize_customer_features(
        spark, data_dir, *SPEND_AND_COUNT, "purchase_frequency"
    )
    segmented = segments.fit_segments(customers).assign(customers)
    return segments.describe_segments(
        publish_table(segmented, make_output_path(spark, "segments"))
    )


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment assignments, and return scatter plot points of spend and purchase count."""
    segmented = publish_table(
        segment_customers(spark, data_dir), make_output_path(spark, "segments")
    )
    return segments.scatter_points(segmented)


def segment_customers_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment and its centroid, using deterministic initialization."""
    customers = _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    model = segments.fit_segments_from_fixed_start(customers)
    return model.assign(customers).drop(*SPEND_AND_COUNT)


def segment_with_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by spend, purchase frequency and days since the last purchase."""
    base_features = _materialize_customer_features(
        spark, data_dir, "total_price", "purchase_frequency", "last_purchase"
    )
    customers = checkpoint(with_recency(base_features).drop("last_purchase"))
    model = segments.fit_segments(customers, SPEND_FREQUENCY_RECENCY)
    return model.assign(customers).select(*customers.columns, "segment")


def assign_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the segment model, then reload it to assign new customers from staged lines."""
    model_path = make_output_path(spark, "model")
    model = segments.fit_segments(
        _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    )
    save_segment_model(spark, model, model_path)
    new_customers = build_new_customer_features(
        staged_lines(spark, data_dir), read_star_schema(spark, data_dir).facts
    )
    return load_segment_model(spark, model_path).assign(new_customers)


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend model's target and six features for each customer."""
    customers = with_calendar_features(customer_features(spark, data_dir))
    return customers.select("customer_id", spend.TARGET, *spend.MODEL_FEATURES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exactly 30% of customers as the spend model's test set."""
    return _build_train_test_split(spark, data_dir).select("customer_id", "is_test")


def fit_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spend model and return its coefficients."""
    return spend.train(_build_train_test_split(spark, data_dir)).to_table(spark)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted spend for each customer in the test set."""
    customers = _build_train_test_split(spark, data_dir)
    return spend.predict_test_set(customers, spend.train(customers))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend model's mean squared error and R squared on the test set."""
    customers = _build_train_test_split(spark, data_dir)
    return spend.evaluate_test_set(customers, spend.train(customers))


def cross_validate_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression metrics for each of five folds, to show sensitivity to the split."""
    return spend.cross_validate(customer_features(spark, data_dir))


def forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast baseline: the start month and average customer features."""
    return spend.compute_baseline(customer_features(spark, data_dir))


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the total spend of an average customer acquired in each of twelve months."""
    customers = _build_train_test_split(spark, data_dir)
    return spend.forecast(customers, spend.train(customers))


def forecast_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend with a separate model for each home country with ten or more customers."""
    tables = read_star_schema(spark, data_dir)
    home_countries = lookup(tables.customers, tables.countries, ["country_id"])
    customers = customer_features(spark, data_dir).join(home_countries, "customer_id")
    return spend.forecast_per_group(customers, by="country")


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the next twelve months: overall, by country and by product."""
    return forecast_revenue(select_sales(read_star_schema(spark, data_dir)))


def sample_customers_for_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of customers that is small enough for a scatter plot."""
    customers = _materialize_customer_features(spark, data_dir, *SPEND_AND_COUNT)
    return sampling.draw_sample(customers, "customer_id", sampling.PLOT_SAMPLE_SIZE)


def _materialize_customer_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    """Select and checkpoint the given features, because downstream steps read them repeatedly."""
    return checkpoint(
        customer_features(spark, data_dir).select("customer_id", *features)
    )


def _build_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.split_customers(customer_features(spark, data_dir))
