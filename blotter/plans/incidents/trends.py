"""Incident time trends and reporting delays. All jobs count duplicate rows once.

Window functions run over daily, monthly or hourly counts, so partition size is bounded by the
number of time periods regardless of incident volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from blotter.functions.parsing import parse_minute_of_day
from blotter.functions.ratios import percent
from blotter.functions.records import (
    area,
    occurrence_day,
    occurrence_month,
    occurrence_year,
    reporting_delay_days,
)
from blotter.operators.rows import project_distinct
from blotter.operators.totals import count_by
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import materialize_measured


def monthly_area_counts(incidents_df: DataFrame) -> DataFrame:
    """Count dated cases as `area, month_start, n`, omitting months with no cases."""
    cases_df = project_distinct(
        incidents_df, area=area(), month_start=occurrence_month()
    ).dropna()
    return count_by(cases_df, "area", "month_start")


def fill_missing_months(
    counts_df: DataFrame, areas_df: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    """Expand `monthly_area_counts` to every given area and month in the range, filling gaps with 0."""
    months = sequence(
        first_month.cast("date"), last_month.cast("date"), expr("INTERVAL 1 MONTH")
    )
    calendar_df = (
        areas_df.select("area").distinct().withColumn("month_start", explode(months))
    )
    return calendar_df.join(counts_df, ["area", "month_start"], "left").fillna({"n": 0})


def area_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly counts, trailing 12-month totals and year-over-year change for each area.

    Each area has a row for every month from the earliest to the latest in the data. Metrics are
    null where there is insufficient history.
    """
    counts_df, date_range = materialize_measured(
        monthly_area_counts(load_incidents(spark, source)),
        first=F.min("month_start").cast("string"),
        last=F.max("month_start").cast("string"),
    )
    monthly_df = fill_missing_months(
        counts_df, counts_df, lit(date_range["first"]), lit(date_range["last"])
    )
    area_window = Window.partitionBy("area").orderBy("month_start")
    trailing_total = F.sum("n").over(area_window.rowsBetween(-11, 0))
    prior_year_count = lag("n", 12).over(area_window)
    return monthly_df.withColumns(
        {
            "trailing_12": when(row_number().over(area_window) >= 12, trailing_total),
            "yoy_pct": percent(col("n") - prior_year_count, prior_year_count),
        }
    )


def area_daily_surges(
    spark: SparkSession,
    source: Source,
    *,
    baseline_days: int = 28,
    n_deviations: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Flag days on which an area's incident count is far above its rolling baseline.

    A surge has at least `min_count` incidents and is more than `n_deviations` standard deviations
    above the mean of the preceding `baseline_days` days. Days with no incidents count as 0. Days
    without a full baseline period are excluded.
    """
    cases_df = project_distinct(
        load_incidents(spark, source), area=area(), occ_date=occurrence_day()
    )
    epoch_day = unix_date("occ_date")
    counts_df, metrics = materialize_measured(
        count_by(cases_df.dropna(), "area", "occ_date"), first_day=F.min(epoch_day)
    )

    # Scale both sides of the comparison to integers to avoid floating-point error at the
    # threshold.
    n = col("n").cast("decimal(14,0)")
    baseline_window = (
        Window.partitionBy("area").orderBy(epoch_day).rangeBetween(-baseline_days, -1)
    )
    total, sum_of_squares = (
        zeroifnull(F.sum(value).over(baseline_window)) for value in (n, n * n)
    )
    scaled_variance = sum_of_squares * baseline_days - total * total
    scaled_excess = n * baseline_days - total
    exceeds_threshold = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > scaled_variance * n_deviations**2
    )
    return counts_df.withColumns(
        {
            "baseline_mean": total.cast("double") / baseline_days,
            "baseline_sd": sqrt(scaled_variance) / baseline_days,
            "surge": (n >= min_count) & exceeds_threshold,
        }
    ).filter(epoch_day - baseline_days >= lit(metrics["first_day"]))


def weekday_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of each offence by weekday and hour. Monday is weekday 1."""
    cases_df = project_distinct(
        load_incidents(spark, source),
        "crm_cd_desc",
        weekday=weekday(occurrence_day()) + 1,
        occ_hour=floor(parse_minute_of_day("time_occ") / 60).cast("int"),
    ).dropna(subset=["weekday", "occ_hour"])
    counts_df = count_by(cases_df, "crm_cd_desc", "weekday", "occ_hour")
    offence_window = Window.partitionBy("crm_cd_desc")
    return counts_df.withColumn("share", col("n") / F.sum("n").over(offence_window))


def reporting_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quantiles of the reporting delay in days, by year and offence.

    Quantiles are derived from a histogram of whole days, which avoids sorting individual cases.
    Reports dated before their offence are excluded.
    """
    cases_df = project_distinct(
        load_incidents(spark, source),
        "crm_cd_desc",
        year=occurrence_year(),
        days=reporting_delay_days(),
    )
    group_cols = ["year", "crm_cd_desc"]
    histogram_df = count_by(cases_df.filter(col("days") >= 0), *group_cols, "days")
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "n_so_far": F.sum("n").over(group_window.orderBy("days")),
            "n_all": F.sum("n").over(group_window),
        }
    )

    def quantile(percentile: int) -> Column:
        reaches_percentile = col("n_so_far") * 100 >= col("n_all") * percentile
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{percentile}_days")

    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        (F.sum(col("days") * col("n")) / F.sum("n")).alias("mean_days"),
        *map(quantile, (50, 90, 99)),
        F.max("days").alias("max_days"),
    )
