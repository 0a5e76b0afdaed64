"""Zone segmentation using k-means clustering on the scoring criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.operators.clustering import k_means
from kerbwatt.operators.scaling import standardize
from kerbwatt.plans.gold.facts import ZONE
from kerbwatt.plans.gold.scoring import CRITERIA

PROFILE_FEATURES = tuple(criterion.yearly for criterion in CRITERIA)


def segment_zones(scorecard_df: DataFrame, num_segments: int) -> DataFrame:
    """Return each zone's segment and its distance to the centroid in standardized feature space."""
    clustered_df = k_means(
        standardize(scorecard_df, PROFILE_FEATURES),
        ZONE,
        PROFILE_FEATURES,
        num_segments,
    )
    return clustered_df.selectExpr(ZONE, "cluster AS segmento", "distance AS distancia")
