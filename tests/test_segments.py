"""Tests for customer segmentation against an in-memory k-means reference with random restarts."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators import seeding, segments
from tallyhouse.operators.scaling import Scaler
from tallyhouse.operators.segments import SPEND_AND_COUNT, SPEND_FREQUENCY_RECENCY
from tallyhouse.plans.mining import load_segment_model, mine
from tallyhouse.queries import mining
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_same_rows, rows_of
from tests.customers import load_customer_features, write_customer_spend_data

FEATURES = list(SPEND_AND_COUNT)


def standardise(pdf: pd.DataFrame) -> np.ndarray:
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).fillna(0).to_numpy()


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def run_lloyd_kmeans(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = None
    while not np.array_equal(labels, labels := nearest(points, centroids)):
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def find_min_inertia(points: np.ndarray, k: int, tries: int = 60) -> float:
    rng, inertias = np.random.default_rng(1), []
    for _ in range(tries):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = ((points - centroids[nearest(points, centroids)]) ** 2).sum(
                axis=1
            )
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        inertias.append(inertia(points, run_lloyd_kmeans(points, centroids)))
    return min(inertias)


def assert_near_optimal_segments(
    features: pd.DataFrame, labels: np.ndarray, tries: int = 60
) -> None:
    points = standardise(features)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    assert set(labels) == {0, 1, 2} and list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.mean(nearest(points, centroids) == labels) >= 0.999
    assert inertia(points, labels) <= 1.05 * find_min_inertia(points, 3, tries)


def get_segmented_customers(
    spark, data_dir: str, query=mining.segment_customers
) -> pd.DataFrame:
    segment_by_customer = dict(
        rows_of(query(spark, data_dir), "customer_id", "segment")
    )
    customers = load_customer_features(data_dir)
    assert len(segment_by_customer) == len(customers)
    return customers.assign(segment=customers.index.map(segment_by_customer))


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (mining.segment_customers, SPEND_AND_COUNT),
        (mining.segment_with_recency, SPEND_FREQUENCY_RECENCY),
    ],
)
def test_segments_are_converged_and_near_optimal(spark, data_dir, query, features):
    customers = get_segmented_customers(spark, data_dir, query)
    assert_near_optimal_segments(
        customers[list(features)], customers.segment.to_numpy()
    )


def test_elbow_curve_is_near_optimal(spark, data_dir):
    points = standardise(load_customer_features(data_dir)[FEATURES])
    curve = dict(rows_of(mining.elbow_curve(spark, data_dir)))
    assert list(curve) == list(range(1, 10)) and curve[1] == 2 * len(points)
    assert list(curve.values()) == sorted(curve.values(), reverse=True)
    assert curve == pytest.approx(
        {k: find_min_inertia(points, k) for k in curve}, rel=0.1
    )


@pytest.mark.parametrize("largest_share", [0.0, 1 / 3])
def test_large_input_is_seeded_from_bounded_grid(spark, largest_share):
    rng = np.random.default_rng(5)
    counts = np.ceil(rng.lognormal(3, 1.2, 12_000))
    counts[0] += counts.sum() * largest_share / (1 - largest_share)
    spend = np.round(counts * rng.lognormal(3, 0.5, len(counts)))
    pdf = pd.DataFrame({"total_price": spend, "transaction_count": counts}).astype(
        "int64"
    )
    customers = checkpoint(spark.createDataFrame(pdf.reset_index()).repartition(5))

    cells, weights = seeding.build_grid_summary(
        customers, Scaler.fit(customers, FEATURES)
    )
    assert len(cells) <= 1.1 * seeding.MAX_CELLS and weights.sum() == len(pdf)

    assignments = rows_of(
        segments.fit_segments(customers).assign(customers), "index", "segment"
    )
    assert_near_optimal_segments(pdf, np.array(assignments)[:, 1], tries=8)
    curve = segments.inertia_by_size(customers, sizes=[9])
    assert curve[9] <= 1.1 * find_min_inertia(standardise(pdf), 9, tries=8)
    assert segments.inertia_by_size(
        customers.repartition(3), sizes=[9]
    ) == pytest.approx(curve)


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ((), []),
        ((7,), [0]),
        ((7, 7, 7), [0, 0, 0]),
        ((9, 1, 9), [1, 0, 1]),
        ((5, 9, 1), [1, 2, 0]),
    ],
)
def test_segment_count_does_not_exceed_distinct_points(
    spark, tmp_path, amounts, expected
):
    data_dir = write_customer_spend_data(tmp_path, *amounts)
    assignments = rows_of(
        mining.segment_customers(spark, data_dir), "customer_id", "segment"
    )
    assert assignments == list(enumerate(expected))
    curve = rows_of(mining.elbow_curve(spark, data_dir))
    assert len(curve) == 9 and all(
        sse == 0 for k, sse in curve if k >= len(set(amounts))
    )


def test_fixed_initialisation_matches_lloyds_algorithm(spark, data_dir):
    customers = load_customer_features(data_dir).sort_values(
        ["total_price", "customer_id"]
    )[FEATURES]
    points = standardise(customers)
    labels = run_lloyd_kmeans(points, points[[0, len(points) // 2, -1]])
    centroids = customers.groupby(labels).transform("mean")
    expected = list(
        zip(customers.index, labels, centroids.total_price, centroids.transaction_count)
    )
    assert_same_rows(
        rows_of(mining.segment_customers_fixed_start(spark, data_dir)), expected
    )


def test_duplicate_initial_centroid_leaves_empty_cluster(spark, tmp_path):
    assignments = rows_of(
        mining.segment_customers_fixed_start(
            spark, write_customer_spend_data(tmp_path, 1, 1, 9)
        )
    )
    assert assignments == [(0, 0, 1.0, 1.0), (1, 0, 1.0, 1.0), (2, 2, 9.0, 1.0)]


def test_elbow_method_finds_well_separated_clusters(spark, tmp_path):
    amounts = [
        centre + offset
        for centre in (100, 5_000, 10_000)
        for offset in range(0, 80, 10)
    ]
    candidates = mining.choose_segment_count(
        spark, write_customer_spend_data(tmp_path, *amounts)
    )
    assert rows_of(candidates.where("is_chosen"), "k") == [(3,)]


def test_fit_segments_rejects_zero_k(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least one centre"):
        segments.fit_segments(mining.customer_features(spark, awkward_dir), k=0)


def test_find_elbow_returns_one_for_flat_curve():
    assert segments.find_elbow(dict.fromkeys(range(1, 10), 0.0)) == 1


def test_cluster_summary_matches_segment_assignments(spark, data_dir):
    groups = get_segmented_customers(spark, data_dir).groupby("segment")
    expected = groups[[*FEATURES, "purchase_frequency"]].mean()
    expected.insert(0, "customers", groups.size())
    expected["size_place"] = (
        groups.size().rank(method="first", ascending=False).astype(int)
    )
    assert_same_rows(
        rows_of(mining.cluster_summary(spark, data_dir)), list(expected.itertuples())
    )


def test_new_customers_are_assigned_to_nearest_saved_centroid(spark, data_dir):
    customers = get_segmented_customers(spark, data_dir)
    centroids = customers.groupby("segment")[FEATURES].mean().to_numpy()
    scale = customers[FEATURES].std(ddof=0).to_numpy()
    existing_ids = {fact[0] for fact in tables.read(data_dir, "sales_fact")}
    cents_by_customer = {}
    for _, invoice, _, _, quantity, _, price, customer_id, _ in tables.read(
        data_dir, "staged_lines"
    ):
        if invoice and customer_id not in existing_ids:
            cents_by_customer.setdefault(customer_id, []).append(
                round(quantity * price * 100)
            )

    expected = []
    for customer_id, line_cents in cents_by_customer.items():
        (segment,) = nearest(
            np.array([[sum(line_cents) / 100, len(line_cents)]]) / scale,
            centroids / scale,
        )
        total_spend = Decimal(sum(line_cents)) / 100
        expected.append(
            (customer_id, total_spend, len(line_cents), segment, *centroids[segment])
        )
    assert expected
    assert_same_rows(rows_of(mining.assign_new_customers(spark, data_dir)), expected)


def test_mining_job_outputs_are_consistent(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "mining")
    outputs = mine(Warehouse.open(spark, data_dir), output_dir)
    standalone_queries = {
        "segments": mining.segment_customers,
        "scatter": mining.segment_scatter,
        "elbow_curve": mining.choose_segment_count,
        "predictions": mining.actual_vs_predicted,
        "forecast": mining.forecast_sales,
        "report": mining.run_mining,
    }
    for name, query in standalone_queries.items():
        assert_same_rows(
            rows_of(outputs[name]), rows_of(query(spark, data_dir)), tolerance=1e-7
        )

    plot_sample = rows_of(outputs["plot_sample"].drop("population"))
    assert plot_sample and set(plot_sample) <= set(rows_of(outputs["segments"]))

    ((_, _, mse, r2),) = rows_of(mining.regression_metrics(spark, data_dir))
    expected = [("segmentation", None, "total_clusters", 3.0)]
    expected += [("prediction", None, "mse", mse), ("prediction", None, "r2", r2)]
    for segment, *metric_values, _ in rows_of(mining.cluster_summary(spark, data_dir)):
        metrics = zip(["count", *FEATURES, "purchase_frequency"], metric_values)
        expected += [
            ("cluster_summary", segment, name, float(value)) for name, value in metrics
        ]
    assert_same_rows(rows_of(outputs["report"]), expected, tolerance=1e-7)

    reassigned = load_segment_model(spark, output_dir).assign(
        outputs["segments"].drop("segment")
    )
    assert rows_of(reassigned, *outputs["segments"].columns) == rows_of(
        outputs["segments"]
    )


def test_mining_without_customers_reports_no_segments(spark, empty_dir):
    report = rows_of(mining.run_mining(spark, empty_dir), "metric", "value")
    assert report == [("mse", None), ("r2", None), ("total_clusters", 0.0)]
    for query in (
        mining.cluster_summary,
        mining.segment_scatter,
        mining.segment_customers_fixed_start,
        mining.segment_with_recency,
        mining.assign_new_customers,
        mining.sample_customers_for_plot,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_scatter_counts_each_customer_in_correct_bin(spark, data_dir):
    def assign_bins(values: tuple, num_bins: int) -> list[int]:
        low, high = min(values), max(values)
        return [
            min(int(num_bins * (value - low) // (high - low)), num_bins - 1)
            for value in values
        ]

    _, totals, counts, labels = zip(*rows_of(mining.segment_customers(spark, data_dir)))
    points_by_bin = defaultdict(list)
    for *bin_key, total, count in zip(
        labels, assign_bins(totals, 1000), assign_bins(counts, 600), totals, counts
    ):
        points_by_bin[tuple(bin_key)].append((float(total), count))
    expected = [
        (*bin_key, len(points), *np.mean(points, axis=0))
        for bin_key, points in points_by_bin.items()
    ]
    assert_same_rows(rows_of(mining.segment_scatter(spark, data_dir)), expected)


def test_plot_sample_is_representative_and_deterministic(spark, data_dir):
    customers = load_customer_features(data_dir)
    sample = rows_of(mining.sample_customers_for_plot(spark, data_dir))
    assert sample == rows_of(mining.sample_customers_for_plot(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample) == min(200, len(customers))
    for customer_id, total_spend, count, population in sample:
        assert [float(total_spend), count] == list(customers.loc[customer_id, FEATURES])
        assert population == len(customers)
    sample_spend = np.array([float(row[1]) for row in sample])
    all_spend = customers.total_price.to_numpy()
    assert (
        max(
            abs(np.mean(sample_spend <= x) - np.mean(all_spend <= x)) for x in all_spend
        )
        <= 0.15
    )
