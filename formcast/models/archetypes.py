"""Player archetypes from k-means clustering of season profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.models.split import SEED
from formcast.models.vectors import with_vector
from formcast.operators.keyed import join_lookup
from formcast.operators.profiles import PROFILE, distance

N_ARCHETYPES = 8
# K-means has converged once the centroids move less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def with_archetypes(profiles: DataFrame, n_clusters: int = N_ARCHETYPES) -> DataFrame:
    """Cluster the profiles and add ``archetype``, a zero-based cluster ID."""
    # MLlib needs at least two distinct points. Identical profiles are all zero once standardised.
    if profiles.filter(" OR ".join(f"{name} != 0" for name in PROFILE)).isEmpty():
        return profiles.withColumn("archetype", F.lit(0))
    features_df = with_vector(profiles, PROFILE)
    estimator = KMeans(
        k=n_clusters,
        maxIter=200,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="archetype",
        seed=SEED,
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def archetype_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid (mean profile)."""
    means = [F.avg(name).alias(name) for name in PROFILE]
    return clustered_df.groupBy("archetype").agg(
        F.count("*").alias("n_players"), *means
    )


def distances_to_centre(
    clustered_df: DataFrame, centroids_df: DataFrame, n_clusters: int
) -> DataFrame:
    """Return each player's cluster and distance to its centroid, given ``n_clusters`` centroids."""
    profile = F.struct(*PROFILE)
    return join_lookup(
        clustered_df.select("player_id", "archetype", profile.alias("point")),
        centroids_df.select("archetype", profile.alias("centre")),
        "archetype",
        table_rows=n_clusters,
    ).selectExpr("player_id", "archetype", f"{distance('point', 'centre')} AS distance")
