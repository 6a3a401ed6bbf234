"""Customer segmentation by recency, frequency and monetary value (RFM), as an alternative to fixed spend bands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, greatest, lit, log1p

from tillhouse.operators.customers import rfm_measures
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_clusters(star: Star, num_clusters: int = 4, seed: int = 7) -> DataFrame:
    """Run k-means on log-transformed, standardized RFM features. Cluster ids are ordered by ascending mean spend."""
    rfm_df = materialize(rfm_measures(star), "rfm-measures")
    log_features = array(
        *[log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS]
    )
    num_clusters = rfm_df.select(log_features).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return rfm_df.withColumn("cluster_id", lit(0))

    features = rfm_df.withColumn("logarithms", array_to_vector(log_features))
    features = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    predictions = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01)
        .fit(features)
        .transform(features)
    )

    mean_spend = dict(predictions.groupBy("prediction").agg(avg("monetary")).collect())
    clusters_by_spend = sorted(
        mean_spend, key=lambda cluster: (mean_spend[cluster], cluster)
    )
    cluster_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return predictions.select(
        *rfm_df.columns, cluster_id.cast("int").alias("cluster_id")
    )
