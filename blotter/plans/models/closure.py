"""Predict the probability that a case is closed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, least, lit, log, log2, when

from blotter.figures import report
from blotter.functions.records import (
    area,
    is_closed,
    occurrence_year,
    reporting_delay_days,
)
from blotter.operators.joins import join_null_safe
from blotter.operators.rows import project_distinct
from blotter.operators.totals import count_by
from blotter.sources.files import Location
from blotter.sources.tables import Source, load_incidents
from blotter.workspace import materialize_measured, resolve_output_dir

# All features are categorical. Feature hashing needs no vocabulary and handles unseen values.
FEATURES = ("crm_cd_desc", "area", "premis_desc", "armed", "delay_band", "recency")
N_HASHED_FEATURES = 2**15
# The last few training years each get their own `recency` level. Later cases use the last year's.
RECENT_YEARS = 2
# Probabilities are clipped to stay at least this far from 0 and 1.
MIN_PROBABILITY = 1e-6


def closure_prediction(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    last_year: int = 2021
) -> DataFrame:
    """Train a case closure classifier on the cases up to `last_year`, and score later cases.

    The logistic regression model is saved to `out/closure_model` and reloaded for scoring. Reports
    its log loss and that of a baseline that predicts each offence's historical closure rate.
    """
    incidents = load_incidents(spark, source)
    year = occurrence_year()
    model_cols = {"closed": is_closed(), **case_features(last_year)}
    train_cases = project_distinct(incidents.filter(year <= last_year), **model_cols)
    feature_counts, metrics = materialize_measured(
        count_by(train_cases, *FEATURES, "closed"), n=F.sum("n")
    )
    model_path = resolve_output_dir(spark, out, "closure_model")
    _train_model(feature_counts, metrics["n"] or 0).write().overwrite().save(model_path)

    test_cases = project_distinct(
        incidents.filter(year > last_year), "dr_no", **model_cols
    )
    n_closed = F.sum(col("n") * col("closed").cast("int"))
    baseline = feature_counts.groupBy("crm_cd_desc").agg(
        ((n_closed + 1) / (F.sum("n") + 2)).alias("p_usual")
    )
    predictions = join_null_safe(
        score_cases(test_cases, model_path), baseline, ["crm_cd_desc"], "left"
    )
    scored, losses = materialize_measured(
        predictions.select("dr_no", "closed", "p_closed", "p_usual").fillna(
            {"p_usual": 0.5}
        ),
        model_log_loss=_log_loss("p_closed"),
        baseline_log_loss=_log_loss("p_usual"),
    )
    report(**losses)
    return scored.drop("p_usual")


def case_features(last_year: int) -> dict[str, Column]:
    """Derive `FEATURES` from the raw columns, without using the status or the record number."""
    return {
        "crm_cd_desc": col("crm_cd_desc"),
        "area": area(),
        "premis_desc": col("premis_desc"),
        "armed": col("weapon_desc").isNotNull(),
        "delay_band": floor(log2(reporting_delay_days() + 1)).cast("string"),
        "recency": least(
            greatest(last_year - occurrence_year(), lit(0)), lit(RECENT_YEARS)
        ).cast("string"),
    }


def score_cases(cases: DataFrame, model_path: str) -> DataFrame:
    """Add `p_closed` using a saved model. The input must have the `case_features` columns."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    scored = PipelineModel.load(model_path).transform(cases)
    return scored.select(*cases.columns, clipped.alias("p_closed"))


def _train_model(feature_counts: DataFrame, n_cases: int) -> PipelineModel:
    """Fit on distinct feature combinations weighted by count, which keeps the training set small."""
    # One null-feature example per class keeps the fit finite when the data lacks either or both.
    prior = feature_counts.sparkSession.range(0, 2, 1, 1).select(
        (col("id") == 1).alias("closed"), lit(1).alias("n")
    )
    examples = feature_counts.unionByName(prior, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=N_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="n",
            regParam=4 / (n_cases + 2),
            standardization=False,
            maxIter=40,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", col("closed").cast("double"))
    )


def _log_loss(probability_col: str) -> Column:
    p = col(probability_col)
    return -avg(log(when(col("closed"), p).otherwise(1 - p)))
