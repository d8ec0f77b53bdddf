"""Test that models beat their baselines on held-out data without leaking it into training."""

import math
import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from blotter.functions.records import area, occurrence_year
from blotter.operators.kmeans import cluster_vectors
from blotter.plans.models.closure import closure_prediction
from blotter.plans.models.forecasts import area_monthly_forecast, hotspot_forecast
from blotter.plans.models.offence_mix import community_offence_clusters
from blotter.plans.models.regression import TERMS, block_case_regression, fit_poisson
from blotter.plans.models.territories import area_from_location
from blotter.sources.tables import load, load_incidents
from tests import brute_force
from tests.building import make_df, incident, format_timestamp, write_tables
from tests.comparing import assert_same_rows, collect_rows, select
from tests.towns import make_tiny_town


def source_without_future_rows(spark, tables):
    train_df = load_incidents(spark, tables).filter(occurrence_year() <= 2022)
    return {"incidents_a": train_df, "incidents_b": train_df.limit(0)}


def test_monthly_forecast_beats_seasonal_naive_baseline(spark, tables, sample, figures):
    query = (
        "SELECT area, year, month(day), count(*) FROM {cases} "
        "WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL"
    )
    counts = {tuple(key): n for *key, n in select(tables, query)}
    areas = {area for area, year, _ in counts if year <= 2022}
    forecast = collect_rows(area_monthly_forecast(spark, tables))
    expected = [
        (a, 2023, m, counts.get((a, 2023, m), 0)) for a in areas for m in range(1, 13)
    ]
    assert_same_rows(
        [(a, day.year, day.month, n) for a, day, n, _ in forecast], expected
    )
    assert all(0 <= predicted < math.inf for *_, predicted in forecast)

    forecast_mae = fmean(abs(predicted - n) for _, _, n, predicted in forecast)
    baseline_mae = fmean(
        abs(counts.get((a, 2022, day.month), 0) - n) for a, day, n, _ in forecast
    )
    assert figures() == pytest.approx(
        {"forecast_mae": forecast_mae, "baseline_mae": baseline_mae}
    )
    assert forecast_mae < baseline_mae or tables != sample

    train_only_df = area_monthly_forecast(
        spark, source_without_future_rows(spark, tables)
    ).drop("actual")
    assert_same_rows(
        train_only_df, [(area, day, predicted) for area, day, _, predicted in forecast]
    )


def test_monthly_forecast_follows_trend_despite_spike_and_outage(spark, tmp_path):
    counts = {(2019 + t // 12, t % 12 + 1): 20 + t for t in range(48)}
    counts |= {(2020, 6): 3000, (2022, 10): 0, (2022, 11): 0}
    rows = [
        incident(i, date_occ=format_timestamp(*month))
        for month, n in counts.items()
        for i in range(n)
    ]
    forecast = sorted(
        collect_rows(
            area_monthly_forecast(spark, write_tables(tmp_path, incidents_a=rows))
        )
    )
    assert [row[3] for row in forecast] == pytest.approx(range(68, 80), rel=0.25)
    assert sum(row[3] for row in forecast) == pytest.approx(
        sum(range(68, 80)), rel=0.03
    )


@pytest.mark.parametrize(
    "history", ["whole", "newer extract alone", "half the areas open in 2020"]
)
def test_monthly_forecast_beats_baseline_for_any_history_length(
    spark, samples, figures, history
):
    older_df, newer_df = (
        load(spark, samples / "sf0.1", name) for name in ("incidents_a", "incidents_b")
    )
    if history == "newer extract alone":
        older_df = older_df.limit(0)
    elif history != "whole":
        is_area_active = (crc32(area()) % 2 == 0) | (occurrence_year() >= 2020)
        older_df = older_df.filter(is_area_active)
        newer_df = newer_df.filter(is_area_active)
    area_monthly_forecast(spark, {"incidents_a": older_df, "incidents_b": newer_df})
    assert figures()["forecast_mae"] < figures()["baseline_mae"]


def test_monthly_forecast_includes_oldest_months_in_training(spark, tmp_path):
    def forecast_total(oldest_month_count):
        counts = {
            (year, month): 5 for year in range(2008, 2023) for month in range(1, 13)
        }
        counts[2008, 1] = oldest_month_count
        rows = [
            incident(i, date_occ=format_timestamp(*period))
            for period, n in counts.items()
            for i in range(n)
        ]
        data_dir = write_tables(tmp_path / str(oldest_month_count), incidents_a=rows)
        return sum(
            row.predicted for row in area_monthly_forecast(spark, data_dir).collect()
        )

    baseline_total = forecast_total(5)
    assert baseline_total == pytest.approx(60) and forecast_total(12) != pytest.approx(
        baseline_total, rel=1e-9
    )


def test_hotspot_forecast_beats_three_year_mean_baseline(spark, tables, figures):
    cells = select(
        tables,
        "SELECT floor(x * 256)::INT, floor(y * 256)::INT, "
        "count(*) FILTER (assault AND year = 2023), "
        "count(*) FILTER (assault AND year BETWEEN 2020 AND 2022) / 3 "
        "FROM {cases} WHERE located GROUP BY ALL HAVING min(year) <= 2022",
    )
    forecast = collect_rows(hotspot_forecast(spark, tables))
    assert_same_rows([row[:3] for row in forecast], [cell[:3] for cell in cells])
    forecast_mse, baseline_mse = (
        fmean((predicted - n) ** 2 for *_, n, predicted in rows)
        for rows in (forecast, cells)
    )
    assert figures() == pytest.approx(
        {"forecast_mse": forecast_mse, "baseline_mse": baseline_mse}
    )
    assert forecast_mse < baseline_mse

    train_only_df = hotspot_forecast(
        spark, source_without_future_rows(spark, tables)
    ).drop("actual")
    assert_same_rows(
        train_only_df, [(x, y, predicted) for x, y, _, predicted in forecast]
    )


def test_closure_model_beats_per_offence_closure_rate_baseline(
    spark, sample, tmp_path, figures
):
    predictions = collect_rows(closure_prediction(spark, sample, out=tmp_path))
    baseline_predictions = select(
        sample,
        "SELECT dr_no, closed, (count(*) FILTER (closed AND year <= 2021) OVER offence + 1) "
        "/ (count(*) FILTER (year <= 2021) OVER offence + 2) "
        "FROM {cases} WINDOW offence AS (PARTITION BY crm_cd_desc) QUALIFY year >= 2022",
    )
    assert_same_rows(
        [row[:2] for row in predictions], [row[:2] for row in baseline_predictions]
    )
    model_loss, baseline_loss = (
        -fmean(math.log(p if closed else 1 - p) for _, closed, p in rows)
        for rows in (predictions, baseline_predictions)
    )
    assert figures() == pytest.approx(
        {"model_log_loss": model_loss, "baseline_log_loss": baseline_loss}
    )
    assert model_loss < baseline_loss
    assert (tmp_path / "closure_model" / "metadata").is_dir()


def test_closure_model_ignores_status_and_handles_single_class_training(
    spark, tmp_path
):
    unseen_values = {
        "date_occ": format_timestamp(2023),
        "crm_cd_desc": None,
        "area_name": "New",
        "date_rptd": "x",
    }
    holdout_rows = [
        incident(2, **unseen_values),
        incident(3, status_desc="Arrest", **unseen_values),
    ]
    data_dir = write_tables(
        tmp_path, incidents_a=[incident(1)], incidents_b=holdout_rows
    )
    (_, _, p_open), (_, _, p_closed) = sorted(
        collect_rows(closure_prediction(spark, data_dir))
    )
    assert 0 < p_open == p_closed < 1


def test_area_classifier_beats_nearest_centroid_baseline(
    spark, tables, sample, figures
):
    query = "SELECT x, y, area FROM {delivered} WHERE located AND source = "
    train_rows = select(tables, query + "'a' AND area IS NOT NULL")
    test_rows = select(tables, query + "'b'")
    result = collect_rows(area_from_location(spark, tables))
    areas_by_location = brute_force.group_by_key((row[:2], row[2]) for row in test_rows)
    expected = [
        (*location, len(areas), areas.count(None))
        for location, areas in areas_by_location.items()
    ]
    assert_same_rows([row[:4] for row in result], expected)

    predictions = {row[:2]: row[4] for row in result}
    points_by_area = brute_force.group_by_key((row[2], row[:2]) for row in train_rows)
    centres = {
        area: np.median(points, axis=0) for area, points in points_by_area.items()
    }
    assert set(predictions.values()) <= points_by_area.keys()
    labelled_points = [(row[:2], row[2]) for row in test_rows if row[2] is not None]
    accuracy = fmean(
        predictions[location] == area for location, area in labelled_points
    )
    baseline_accuracy = fmean(
        min(centres, key=lambda c: math.dist(centres[c], p)) == area
        for p, area in labelled_points
    )
    assert figures() == pytest.approx({"accuracy": accuracy})
    # Area names in the `awkward` dataset are random, so there is no signal to learn.
    assert accuracy > baseline_accuracy or tables != sample

    relabelled_df = load(spark, tables, "incidents_b").withColumn(
        "area_name", lit("Other")
    )
    source = {
        "incidents_a": tables / "incidents_a.parquet",
        "incidents_b": relabelled_df,
    }
    assert {
        row[:2]: row[4] for row in collect_rows(area_from_location(spark, source))
    } == predictions


def test_poisson_fit_converges_to_maximum_likelihood(spark, tables):
    blocks = select(
        tables,
        "SELECT 1, ln(pop_2010), ln(avg(median_income)), n_cases "
        "FROM census_blocks JOIN {incomes} USING (zcta10) JOIN {block_case_rates} USING (block_id) "
        "WHERE geom IS NOT NULL AND pop_2010 > 0 "
        "GROUP BY block_id, pop_2010, n_cases HAVING avg(median_income) > 0",
    )
    terms, coefficients, sample_sizes = zip(
        *collect_rows(block_case_regression(spark, tables))
    )
    assert (terms, set(sample_sizes)) == (TERMS, {len(blocks)})
    design = np.array(blocks, float)[:, :3]
    counts = np.array(blocks, float)[:, 3]
    means = np.exp(design @ coefficients)
    newton_step = np.linalg.solve(
        design.T * means @ design, design.T @ (counts - means)
    )
    assert np.abs(newton_step).max() < 1e-7


@pytest.mark.parametrize(
    ("points", "has_fit"),
    [
        pytest.param([(0, 0, 0), (1, 0, 0), (0, 1, 0)], False, id="no cases"),
        pytest.param([(0, 1, 2), (1, 1, 3), (2, 1, 1)], False, id="constant predictor"),
        pytest.param([(0, 0, 2), (1, 0, 3), (0, 1, 0)], False, id="empty side"),
        pytest.param(
            [(0, 0, 2), (1, 0, 3), (0, 1, 0), (0, -1, 0)], True, id="both sides"
        ),
        pytest.param(
            [(0, 0, 2), (1, 0, 0), (-1, 0, 0), (0, 1, 0)], False, id="point on the rim"
        ),
        pytest.param(
            [(0, 0, 2), (1, 0, 0), (-1, 1, 0), (-1, -1, 0)], True, id="point surrounded"
        ),
        pytest.param([(0, 0, 2), (1, 0, 2), (0, 1, 2)], True, id="constant count"),
    ],
)
def test_poisson_fit_exists_only_without_separation(spark, points, has_fit):
    observations_df = make_df(spark, "u double, v double, label double", points)
    assert (
        fit_poisson(observations_df.withColumn("weight", lit(1))) is not None
    ) == has_fit


def test_each_profile_is_assigned_to_its_nearest_centroid(spark, sample, tmp_path):
    counts = select(
        sample,
        "SELECT comm, crm_cd_desc, count(*) FROM {cases} JOIN {spot_communities} USING (x, y) "
        "WHERE crm_cd_desc IS NOT NULL GROUP BY 1, 2 "
        "QUALIFY sum(count(*)) OVER (PARTITION BY comm) >= 30",
    )
    communities, offences = (
        sorted({row[column] for row in counts}) for column in (0, 1)
    )
    count_matrix = np.zeros((len(communities), len(offences)))
    for comm, offence, n in counts:
        count_matrix[communities.index(comm), offences.index(offence)] = n
    profiles = count_matrix / count_matrix.sum(1, keepdims=True)

    result = sorted(
        collect_rows(community_offence_clusters(spark, sample, out=tmp_path))
    )
    assert [row[:2] for row in result] == list(zip(communities, count_matrix.sum(1)))
    cluster_ids = np.array([row[2] for row in result])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(0) for cluster_id in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[3] for row in result] == pytest.approx(distances.min(1))
    expected_centroids = [
        (k + 1, offence, centroids[k, i])
        for k in range(4)
        for i, offence in enumerate(offences)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "offence_mix_centres")), expected_centroids
    )


def test_identical_profiles_share_a_cluster_when_fewer_than_k(spark, tmp_path):
    offences_by_lon = {
        1.5: ["X", "Y"] * 15,
        3.2: ["X"] * 30 + [None],
        5.5: ["X", "Y"] * 20,
    }
    rows = [
        (lon, offence)
        for lon, offences in offences_by_lon.items()
        for offence in offences
    ]
    random.Random(1).shuffle(rows)
    incidents = [
        incident(i, lon=lon, crm_cd_desc=offence)
        for i, (lon, offence) in enumerate(rows)
    ]
    data_dir = write_tables(
        tmp_path, incidents_a=incidents, census_blocks=make_tiny_town()["census_blocks"]
    )
    expected = [("A", 30, 1, 0), ("B", 30, 2, 0), ("D", 40, 1, 0)]
    assert_same_rows(community_offence_clusters(spark, data_dir), expected)


def test_kmeans_handles_high_dimensional_vectors_without_empty_clusters(spark):
    entries_df = spark.range(120_000).select(
        (col("id") % 6).alias("id"),
        col("id").alias("feature"),
        lit(0.01).alias("value"),
    )
    assignments = cluster_vectors(entries_df, k=6).members.collect()
    assert sorted((row.cluster, row.distance) for row in assignments) == [
        (n, 0) for n in range(6)
    ]
