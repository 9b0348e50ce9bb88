"""Models that impute missing genres and ratings, so films appear in genre filters and rating sorts.

Both models are DataFrames built with joins and aggregations, so neither their training data nor
their parameters have to fit in one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions import text
from docviews.operators.nesting import attach_children, collect_children
from docviews.operators.sizing import measured, spread
from docviews.operators.skew import lookup, filter_links_by_keys
from docviews.sources import Tables
from docviews.storage import stage

# Holdout set: films excluded from training so their known values can be used for evaluation.
HOLDOUT_CONDITION = "right(id, 1) IN ('0', '1', '2')"


def predict_genres(
    tables: Tables, smoothing: float = 10, min_z: float = 3
) -> DataFrame:
    """Predict a genre for films that are held out or have none, returning ``(id, held_out, genre_id)``.

    Uses Naive Bayes over title and description tokens: a genre's score is its log prior plus the
    log lift of each token. Only lifts more than ``min_z`` standard errors above chance are kept,
    which removes noise and keeps common tokens out of the scoring join. Scores are integers, so
    identical texts get identical predictions regardless of summation order.
    """
    tokens_expr = text.tokens("concat_ws(' ', title, description)")
    films = stage(
        attach_children(
            spread(tables["film_work"]), _collect_genre_ids(tables)
        ).selectExpr(
            "id",
            f"{HOLDOUT_CONDITION} AS held_out",
            "genre_ids",
            f"array_distinct({tokens_expr}) AS words",
        )
    )
    # A null word means "any word" and a null genre "any genre", so the same pass computes the marginal counts.
    counts = stage(
        films.filter("NOT held_out AND size(genre_ids) > 0")
        .selectExpr("genre_ids", "explode(array_append(words, string(NULL))) AS word")
        .selectExpr(
            "word", "explode(array_append(genre_ids, string(NULL))) AS genre_id"
        )
        .groupBy("word", "genre_id")
        .count()
        .selectExpr("*", "max(count) OVER (PARTITION BY word) AS n_films")
        .filter("genre_id IS NOT NULL")
    )
    priors = counts.filter("word IS NULL").selectExpr(
        "genre_id", "count / n_films AS share"
    )
    lift_expr = f"(count + {smoothing} * share) / (n_films + {smoothing}) / share"
    lifts = stage(
        lookup(counts.filter("word IS NOT NULL"), measured(priors), "genre_id")
        .filter(
            f"count - n_films * share > {min_z} * sqrt(n_films * share * (1 - share))"
        )
        .selectExpr(
            "word",
            "genre_id",
            f"{_scaled_log('share')} AS prior",
            f"{_scaled_log(lift_expr)} AS lift",
        )
    )

    films_to_score = films.filter("held_out OR size(genre_ids) = 0")
    top_scores = (
        lookup(films_to_score.selectExpr("id", "explode(words) AS word"), lifts, "word")
        .groupBy("id", "genre_id")
        .agg(F.expr("max(prior) + sum(lift) AS score"))
        .groupBy("id")
        .agg(F.expr("max(struct(score, genre_id)) AS best"))
    )
    top_prior = priors.selectExpr(
        f"max(struct({_scaled_log('share')} AS score, genre_id))"
    ).scalar()
    return films_to_score.join(top_scores, "id", "left").select(
        "id", "held_out", F.greatest("best", top_prior)["genre_id"].alias("genre_id")
    )


def predict_ratings(tables: Tables) -> DataFrame:
    """Predict a rating for films that are held out or unrated, returning ``(id, held_out, estimate)``.

    Uses an additive model: the global mean rating, plus the film type effect, the mean genre effect and
    the mean director effect. Each group of effects is fitted to the residuals of the previous ones.
    """
    director_links = filter_links_by_keys(
        tables["person_film_work"].filter("role = 'director'"),
        person_id=tables["person"],
    )
    directors = collect_children(
        director_links.withColumnRenamed("film_work_id", "id"),
        ["id"],
        "directors",
        "person_id",
    )
    films = stage(
        attach_children(
            tables["film_work"], _collect_genre_ids(tables), directors
        ).selectExpr(
            "id",
            f"{HOLDOUT_CONDITION} AS held_out",
            f"IF(NOT {HOLDOUT_CONDITION} AND rating BETWEEN 0 AND 10, rating, NULL) AS known",
            "array_compact(array(type)) AS types",
            "genre_ids",
            "directors",
        )
    )
    predictions = films.withColumn("estimate", films.selectExpr("avg(known)").scalar())
    # Directors have few films each, so their effects need stronger shrinkage.
    for features_col, shrinkage in (("types", 5), ("genre_ids", 5), ("directors", 30)):
        predictions = stage(_add_feature_effects(predictions, features_col, shrinkage))
    clamped_expr = "CASE WHEN estimate < 0 THEN 0D WHEN estimate > 10 THEN 10D ELSE round(estimate, 6) END"
    return predictions.filter("known IS NULL").selectExpr(
        "id", "held_out", f"{clamped_expr} AS estimate"
    )


def _add_feature_effects(
    films: DataFrame, features_col: str, shrinkage: float
) -> DataFrame:
    """Fit a univariate ridge regression per feature on the residuals and add each film's mean effect to ``estimate``."""
    weight_expr = f"try_divide(1, size({features_col})) AS weight"
    features = films.selectExpr(
        "id",
        "known - estimate AS residual",
        weight_expr,
        f"explode({features_col}) AS feature",
    )
    effects = stage(
        features.filter("residual IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.expr(
                f"sum(weight * residual) / (sum(weight * weight) + {shrinkage}) AS effect"
            )
        )
    )
    adjustments = (
        lookup(features, effects, "feature")
        .groupBy("id")
        .agg(F.expr("sum(weight * effect) AS shift"))
    )
    return films.join(adjustments, "id", "left").selectExpr(
        "* EXCEPT (estimate, shift)", "estimate + coalesce(shift, 0) AS estimate"
    )


def _collect_genre_ids(tables: Tables) -> DataFrame:
    links = filter_links_by_keys(tables["genre_film_work"], genre_id=tables["genre"])
    return collect_children(
        links.withColumnRenamed("film_work_id", "id"), ["id"], "genre_ids", "genre_id"
    )


def _scaled_log(ratio: str) -> str:
    """Return a SQL expression for the natural log of ``ratio``, scaled by 1e6 and cast to BIGINT."""
    return f"CAST(1e6 * ln({ratio}) AS BIGINT)"
