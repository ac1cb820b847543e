"""Publish model outputs with their evaluation metrics. Estimates are never written to the core warehouse tables."""

from pyspark.sql import DataFrame

from saltwedge.jobs.publishing import publish
from saltwedge.operators import predict, water_types
from saltwedge.storage.store import Store


def write_estimates(
    measurements: DataFrame, location: str, variable: str = "npoc_ppm"
) -> Store:
    """Publish ``estimates`` of a variable from field readings, and their ``held_out_error``."""
    estimates = predict.predict_missing_values(measurements, variable)
    return publish(
        location,
        estimates=estimates,
        held_out_error=predict.prediction_error(estimates, variable),
    )


def write_injection_scores(injections: DataFrame, location: str) -> Store:
    """Publish ``injection_scores`` (each injection's probability of exclusion) and their ``held_out_auc``."""
    scores = predict.score_injections(injections)
    return publish(
        location, injection_scores=scores, held_out_auc=predict.area_under_roc(scores)
    )


def write_water_types(measurements: DataFrame, location: str, k: int = 4) -> Store:
    """Publish ``station_clusters`` and ``cluster_centres``, which holds each cluster's size and centroid."""
    station_clusters = water_types.cluster_stations(measurements, k=k)
    return publish(
        location,
        station_clusters=station_clusters,
        cluster_centres=water_types.cluster_centres(station_clusters),
    )
