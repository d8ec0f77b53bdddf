"""Forecasts for the year after `last_year`, evaluated against the actual values.

No data after `last_year` leaks into a forecast. Each job reports its error and that of a simple
baseline. Duplicate rows are counted once.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    make_date,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from blotter.figures import report
from blotter.functions.ratios import weighted_mean
from blotter.functions.records import (
    AGGRAVATED_ASSAULT,
    occurrence_year,
    offence_contains,
)
from blotter.operators.totals import with_group_totals
from blotter.plans.incidents.trends import monthly_area_counts
from blotter.plans.places import (
    CELLS_PER_DEGREE,
    grid_cell,
    select_distinct_located_rows,
)
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import materialize, materialize_measured

# A month's local level is the rolling median over this many months before and after it.
LEVEL_WINDOW_RADIUS = 6
# A month's weight is halved when it deviates from that level by this many Poisson standard
# deviations, plus this fraction of the level to allow for seasonality.
NOISE_DEVIATIONS = 3
SEASONAL_SWING = 0.25
# Candidate models, as (half-life of the observation weights in months, whether to fit a slope).
MODEL_CONFIGS = (
    (4, False),
    (8, False),
    (24, False),
    (12, True),
    (24, True),
    (60, True),
)
# Ridge penalty that shrinks the slope towards 0, in squared months.
SLOPE_PRIOR = 50
# A model's ensemble weight is inversely proportional to its backtest error raised to this power.
BACKTEST_WEIGHT_EXPONENT = 8
# Pseudo-counts, in cases, that shrink the citywide seasonal factor towards 1 and each area's factor
# towards the citywide one.
CITY_SEASON_PRIOR = 100
AREA_SEASON_PRIOR = 2500

# Exponential decay factor per year, applied to past cases in a cell's expected volume.
YEARLY_DECAY = 0.9
# Pseudo-count, in cases, that shrinks a cell's share of assaults towards the citywide share.
SHARE_PRIOR_CASES = 200
BASELINE_YEARS = 3


def area_monthly_forecast(
    spark: SparkSession, source: Source, *, last_year: int = 2022
) -> DataFrame:
    """Forecast each area's monthly case counts one year ahead, and evaluate on that year.

    Training uses every month since an area's first case, with recent months weighted most. Spikes
    and outages are damped towards their local level. Level and trend models are ensembled by their
    backtest error on `last_year`, then multiplied by a monthly seasonal factor that is shrunk
    towards the citywide one for small areas. The seasonal naive baseline repeats the same month of
    `last_year`.
    """
    year = F.year("month_start")
    month = F.month("month_start")
    is_train = year <= last_year
    counts = materialize(monthly_area_counts(load_incidents(spark, source)))
    first_months = (
        counts.filter(is_train)
        .groupBy("area")
        .agg(F.min("month_start").alias("opened"))
    )
    last_month = make_date(lit(last_year + 1), lit(12), lit(1))
    date_spine = explode(sequence("opened", last_month, expr("INTERVAL 1 MONTH")))
    months = (
        first_months.select("area", date_spine.alias("month_start"))
        .join(counts, ["area", "month_start"], "left")
        .withColumns({"n": zeroifnull("n"), "month": month})
        .withColumn("t", (year - last_year - 1) * 12 + month)
    )
    history = materialize(_dampen_outliers(months.filter(is_train)))
    seasonality = materialize(
        _estimate_seasonal_factors(history, months.filter(~is_train))
    )
    deseasonalized = history.join(seasonality, ["area", "month"]).withColumn(
        "y", col("y") / col("season")
    )
    trend = greatest(col("start") + col("slope") * col("t"), lit(0.0))
    months = months.join(seasonality, ["area", "month"]).join(
        _ensemble_trends(deseasonalized), "area"
    )
    months = months.withColumn("predicted", trend * col("season"))
    months = months.withColumn(
        "baseline", lag("n", 12, 0).over(_area_window().orderBy("t"))
    )

    forecast, errors = materialize_measured(
        months.filter(~is_train).withColumnRenamed("n", "actual"),
        forecast_mae=avg(F.abs(col("predicted") - col("actual"))),
        baseline_mae=avg(F.abs(col("baseline") - col("actual"))),
    )
    report(**errors)
    return forecast.select("area", "month_start", "actual", "predicted")


def hotspot_forecast(
    spark: SparkSession,
    source: Source,
    *,
    last_year: int = 2022,
    phrase: str = AGGRAVATED_ASSAULT,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Forecast next year's aggravated assaults per grid cell, and evaluate on that year.

    Assault counts are too sparse to forecast directly. The model multiplies the cell's recent
    volume of all offences by its share of assaults, shrunk towards the citywide share. The baseline
    is the cell's mean over the last three years.
    """
    year, is_assault = col("year"), col("assault")
    is_train = year <= last_year
    cases = select_distinct_located_rows(
        load_incidents(spark, source),
        year=occurrence_year(),
        assault=offence_contains(phrase),
    )
    cell_stats = cases.groupBy(*grid_cell(cells_per_degree)).agg(
        count_if(is_train).alias("n_cases"),
        count_if(is_train & is_assault).alias("n_assaults"),
        count_if(year == last_year).alias("n_latest"),
        F.sum(when(is_train, F.pow(YEARLY_DECAY, last_year - year))).alias("volume"),
        count_if(is_train & is_assault & (year > last_year - BASELINE_YEARS)).alias(
            "n_recent"
        ),
        count_if(is_assault & (year == last_year + 1)).alias("actual"),
    )
    cells, totals = materialize_measured(
        cell_stats.filter(col("n_cases") > 0),
        **{
            name: F.sum(name)
            for name in ("n_cases", "n_assaults", "n_latest", "volume")
        },
    )

    city_totals = {name: lit(total) for name, total in totals.items()}
    expected_cases = (
        zeroifnull(try_divide("volume", city_totals["volume"]))
        * city_totals["n_latest"]
    )
    prior_assaults = SHARE_PRIOR_CASES * try_divide(
        city_totals["n_assaults"], city_totals["n_cases"]
    )
    assault_share = (col("n_assaults") + prior_assaults) / (
        col("n_cases") + SHARE_PRIOR_CASES
    )
    forecast = cells.withColumn("predicted", expected_cases * assault_share)

    predictions = {
        "forecast_mse": col("predicted"),
        "baseline_mse": col("n_recent") / BASELINE_YEARS,
    }
    errors = [
        avg(F.pow(pred - col("actual"), 2)).alias(name)
        for name, pred in predictions.items()
    ]
    report(**forecast.agg(*errors).first().asDict())
    return forecast.select("cell_x", "cell_y", "actual", "predicted")


def _area_window() -> WindowSpec:
    return Window.partitionBy("area")


def _dampen_outliers(history: DataFrame) -> DataFrame:
    """Add each month's rolling median `level`, its count `y` damped towards it, and its `weight`.

    A month is downweighted the more it deviates from its level, and the further that level falls
    below half of the latest level, as happens before an area starts reporting fully.
    """
    n = col("n")
    level = col("level")
    window = _area_window().orderBy("t")
    sorted_counts = sort_array(
        collect_list(n).over(
            window.rowsBetween(-LEVEL_WINDOW_RADIUS, LEVEL_WINDOW_RADIUS)
        )
    )
    residual_scale = NOISE_DEVIATIONS * sqrt(level + 1) + SEASONAL_SWING * level
    robust_weight = 1 / (1 + F.pow((n - level) / residual_scale, 4))
    latest_level = max_by(level, "t").over(_area_window())
    level_weight = F.pow(least(2 * (level + 1) / (latest_level + 1), lit(1.0)), 4)
    with_level = history.withColumn(
        "level", get(sorted_counts, shiftright(size(sorted_counts), 1))
    )
    return with_level.withColumns(
        {
            "y": level + robust_weight * (n - level),
            "weight": robust_weight * level_weight,
        }
    )


def _estimate_seasonal_factors(
    history: DataFrame, forecast_months: DataFrame
) -> DataFrame:
    """Estimate the `season` factor for each area and calendar month in `forecast_months`."""
    weight = col("weight")
    sums = history.groupBy("area", "month").agg(
        F.sum(weight * col("y")).alias("seen"),
        F.sum(weight * col("level")).alias("expected"),
    )
    sums = (
        forecast_months.select("area", "month")
        .join(sums, ["area", "month"], "left")
        .fillna(0)
    )
    city_factor = (F.sum("seen") + CITY_SEASON_PRIOR) / (
        F.sum("expected") + CITY_SEASON_PRIOR
    )
    smoothed_count = col("seen") + AREA_SEASON_PRIOR * col("city")
    area_factor = smoothed_count / (col("expected") + AREA_SEASON_PRIOR)
    sums = with_group_totals(sums, ["month"], city=city_factor)
    return sums.select("area", "month", area_factor.alias("season"))


def _ensemble_trends(history: DataFrame) -> DataFrame:
    """Average the models' trends as `area, start, slope`, weighted by last-year backtest error."""
    t, model_keys = col("t"), ["area", "model"]
    abs_error = F.abs(col("y") - col("start") - col("slope") * t)
    backtest = history.filter(t > -12).join(
        _fit_linear_trends(history.filter(t <= -12)), "area"
    )
    errors = backtest.groupBy(*model_keys).agg(
        weighted_mean(abs_error, "weight").alias("error")
    )
    model_weight = F.pow(zeroifnull("error") + 0.01, -BACKTEST_WEIGHT_EXPONENT)
    trends = (
        _fit_linear_trends(history)
        .join(errors, model_keys, "left")
        .withColumn("say", model_weight)
    )
    coefficients = [
        weighted_mean(name, "say").alias(name) for name in ("start", "slope")
    ]
    return trends.groupBy("area").agg(*coefficients)


def _fit_linear_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line for each area and `model`."""
    models = [
        struct(lit(h).alias("half_life"), lit(s).alias("sloped"))
        for h, s in MODEL_CONFIGS
    ]
    t, y = col("t"), col("y")
    weight = col("weight") * F.pow(2.0, t / col("model.half_life"))
    weighted = history.withColumn("model", explode(array(*models))).withColumn(
        "weight", weight
    )
    total_weight = F.sum("weight")
    mean_t, mean_y, mean_tt, mean_ty = (
        weighted_mean(x, "weight") for x in (t, y, t * t, t * y)
    )
    slope = (
        total_weight
        * (mean_ty - mean_t * mean_y)
        / (total_weight * (mean_tt - mean_t**2) + SLOPE_PRIOR)
    )
    slope = when(col("model.sloped"), slope).otherwise(0.0)
    return weighted.groupBy("area", "model").agg(
        (mean_y - slope * mean_t).alias("start"), slope.alias("slope")
    )
