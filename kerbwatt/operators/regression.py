"""Out-of-fold linear regression predictions that avoid target leakage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbwatt.runtime import create_local_dataframe

NUM_FOLDS = 64

# Ridge penalties, expressed in pseudo-observations. They keep the fit defined when a feature is
# constant or a season has no labels.
_SLOPE_PENALTY = 1.0
_SEASON_PENALTY = 0.01


def _cross_products(row: Row, seasons: Sequence[int], n_terms: int) -> np.ndarray:
    """Build one fold and season's Gram matrix over (1, features, label, season indicators)."""
    gram = np.zeros((n_terms, n_terms))
    gram[np.triu_indices(n_terms)] = row["products"]
    gram += np.triu(gram, 1).T
    # Within a single season, that season's indicator equals the constant term.
    expansion = np.eye(n_terms + len(seasons), n_terms)
    expansion[n_terms + seasons.index(row["_season"]), 0] = 1
    return expansion @ gram @ expansion.T


def _fit_out_of_fold_models(fold_stats: Sequence[Row], n_features: int) -> list[tuple]:
    """Fit each fold's model on all other folds; return (fold, season, intercept, slopes) tuples."""
    seasons = sorted({row["_season"] for row in fold_stats})
    n_terms = n_features + 2
    label_idx = n_features + 1
    gram_by_fold: dict[int, np.ndarray] = {}
    for row in sorted(fold_stats):
        gram_by_fold[row["_fold"]] = gram_by_fold.get(
            row["_fold"], 0
        ) + _cross_products(row, seasons, n_terms)

    predictor_idx = [i for i in range(n_terms + len(seasons)) if i != label_idx]
    penalty = np.diag(
        [0.0] + [_SLOPE_PENALTY] * n_features + [_SEASON_PENALTY] * len(seasons)
    )
    models = []
    for fold, fold_gram in gram_by_fold.items():
        train_gram = sum(
            (gram for other, gram in gram_by_fold.items() if other != fold),
            np.zeros_like(fold_gram),
        )
        if train_gram[0, 0] > 0:
            coefs = np.linalg.solve(
                train_gram[np.ix_(predictor_idx, predictor_idx)] + penalty,
                train_gram[predictor_idx, label_idx],
            )
            slopes = coefs[1:label_idx].tolist()
            offsets = coefs[label_idx:]
            for season, offset in zip(seasons, offsets):
                models.append((fold, season, float(coefs[0] + offset), slopes))
    return models


def with_out_of_fold_predictions(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    group_col: str,
    output_col: str,
    season: str | None = None,
) -> DataFrame:
    """Add ``output_col``, an out-of-fold linear prediction of ``label_col``.

    Rows are hashed into folds by ``group_col`` and each fold is predicted by a model trained on
    the others, so no prediction uses labels from its own group. One aggregation computes fixed-size
    sufficient statistics per fold and season; only those are collected and only coefficients are
    broadcast. Features must be non-null and on a common scale. ``season`` names a low-cardinality
    integer column, such as the month, with one intercept per value. The prediction is null if no
    other fold has a label. ``df`` should be materialized.
    """
    folds_df = df.withColumns(
        {
            "_fold": F.pmod(F.xxhash64(group_col), F.lit(NUM_FOLDS)),
            "_season": F.col(season) if season else F.lit(0),
        }
    )
    terms = ["1D", *(f"`{term}`" for term in (*feature_cols, label_col))]
    products = [
        F.expr(f"sum(if(`{label_col}` IS NULL, 0, {left} * {right}))")
        for left, right in combinations_with_replacement(terms, 2)
    ]
    fold_stats = (
        folds_df.groupBy("_fold", "_season")
        .agg(F.array(*products).alias("products"))
        .collect()
    )
    models_df = create_local_dataframe(
        df.sparkSession,
        _fit_out_of_fold_models(fold_stats, len(feature_cols)),
        "_fold bigint, _season int, _intercept double, _slopes array<double>",
    )
    effects = (f"_slopes[{i}] * `{feature}`" for i, feature in enumerate(feature_cols))
    return folds_df.join(F.broadcast(models_df), ["_fold", "_season"], "left").select(
        *df.columns, F.expr(" + ".join(["_intercept", *effects])).alias(output_col)
    )
