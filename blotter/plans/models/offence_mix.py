"""Cluster communities by their mix of offences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from blotter.operators.joins import join_null_safe
from blotter.operators.kmeans import cluster_vectors
from blotter.operators.ranking import top
from blotter.operators.totals import sum_counts, count_by
from blotter.plans.places import CITY, build_community_index, select_distinct_point_rows
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize, resolve_output_dir


def community_offence_clusters(
    spark: SparkSession,
    source: Source,
    *,
    out: Location | None = None,
    k: int = 4,
    min_cases: int = 30,
    city: str = CITY,
) -> DataFrame:
    """Group communities with at least `min_cases` cases into `k` clusters by their offence mix.

    A community's feature vector holds each offence's share of its cases. K-means runs to
    convergence, so every vector is assigned to its nearest centroid. Clusters are numbered in order
    of their first community by name. Overwrites `out/offence_mix_centres` with the centroids.
    """
    cases = select_distinct_point_rows(
        load_incidents(spark, source), "crm_cd_desc"
    ).dropna()
    community_cases = build_community_index(
        load(spark, source, "census_blocks"), city
    ).join(cases)
    counts = materialize(count_by(community_cases, "comm", "crm_cd_desc"))
    totals = sum_counts(counts, "comm", name="n_cases").filter(
        col("n_cases") >= min_cases
    )
    share = col("n") / col("n_cases")
    shares = join_null_safe(counts, totals, ["comm"]).select(
        "comm", "crm_cd_desc", share
    )
    assignments, centroids = cluster_vectors(shares.toDF("id", "feature", "value"), k)

    first_communities = assignments.groupBy("cluster").agg(
        F.min("id").alias("first_comm")
    )
    cluster_numbers = top(first_communities, ["first_comm"], k, "cluster_no")
    centroid_shares = centroids.select(
        col("feature").alias("crm_cd_desc"),
        posexplode("means").alias("cluster", "share"),
    )
    write_table(
        centroid_shares.join(cluster_numbers, "cluster").select(
            "cluster_no", "crm_cd_desc", "share"
        ),
        resolve_output_dir(spark, out, "offence_mix_centres"),
    )
    clustered = assignments.toDF("comm", "cluster", "centre_distance").join(
        cluster_numbers, "cluster"
    )
    return totals.join(clustered, "comm").select(
        "comm", "n_cases", "cluster_no", "centre_distance"
    )
