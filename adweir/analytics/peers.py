"""Cluster campaigns into peer groups with similar click, conversion and return rates."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from adweir.functions.measures import RATES, rate_columns, summed_measures
from adweir.operators.metrics import get_latest_versions
from adweir.schemas import CAMPAIGN_KEY, MEASURES
from adweir.session import run_concurrently
from adweir.sources.workspace import materialize


def cluster_campaigns(
    daily_metrics: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each campaign's all-time rates and k-means ``segment``, fitted on standardised rates.

    K-means only finds a local optimum, so the lowest-cost model of ``num_runs`` runs is used. Fewer
    than ``num_clusters`` clusters are produced if there are not enough distinct points.
    """
    totals = (
        get_latest_versions(daily_metrics, *MEASURES)
        .groupBy(*CAMPAIGN_KEY)
        .agg(*summed_measures())
    )
    campaigns = materialize(
        totals.withColumns(rate_columns()).select(*CAMPAIGN_KEY, *RATES)
    )
    if campaigns.isEmpty():
        return campaigns.selectExpr("*", "0 AS segment")

    vectors = VectorAssembler(inputCols=list(RATES), outputCol="rates").transform(
        campaigns
    )
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    # An outlier can dominate a whole k-means|| initialisation step, so use one step per cluster.
    estimators = [
        KMeans(k=num_clusters, initSteps=num_clusters, seed=seed, tol=1e-6, maxIter=200)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        daily_metrics.sparkSession,
        [partial(kmeans.fit, scaled) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).selectExpr(
        *campaigns.columns, "prediction AS segment"
    )
