"""Trains and saves models on data before a cutoff date, and evaluates them on the holdout period."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import day_start_epoch
from footfall.learning import next_page, probes, robots, segments
from footfall.learning.scoring import compute_roc_auc
from footfall.operators.scope import filter_time_range
from footfall.reports.links import extract_internal_clicks
from footfall.site import Site
from footfall.sources.workspace import pin

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A saved model's holdout predictions and its evaluation metric, or None if undefined."""

    rows: DataFrame
    quality: float | None


def learn_robot_behaviour(
    log: DataFrame, cut: date, model_dir: str
) -> EvaluationResult:
    """Train the crawler classifier and score each address per day in the holdout period."""
    features_df = pin(robots.build_address_day_features(log))
    robots.train_robot_model(features_df.filter(F.col("dt") < cut), model_dir)
    scored_df = robots.score_robots(features_df.filter(F.col("dt") >= cut), model_dir)
    return _build_evaluation_result(
        scored_df, "area under the ROC curve", compute_roc_auc(scored_df, "is_robot")
    )


def learn_probe_paths(log: DataFrame, cut: date, model_dir: str) -> EvaluationResult:
    """Train the probe classifier and score the paths first seen in the holdout period."""
    probes.train_probe_model(
        filter_time_range(log, None, until=day_start_epoch(cut) - 1), model_dir
    )
    scored_df = pin(
        probes.score_paths(probes.find_new_paths(log, day_start_epoch(cut)), model_dir)
    )
    return _build_evaluation_result(
        scored_df, "area under the ROC curve", compute_roc_auc(scored_df, "is_probe")
    )


def predict_next_page(
    log: DataFrame, site: Site, cut: date, model_dir: str
) -> EvaluationResult:
    """Train the next-page model and return the top three and actual pages per holdout click."""
    train_end = day_start_epoch(cut) - 1
    next_page.train_next_page_model(
        extract_internal_clicks(filter_time_range(log, None, until=train_end), site),
        model_dir,
    )
    holdout_df = extract_internal_clicks(
        filter_time_range(log, after=train_end), site
    ).drop("t")
    predictions_df = next_page.suggest_next_pages(holdout_df, model_dir)
    return _build_evaluation_result(
        predictions_df,
        "share of clicks foreseen",
        next_page.compute_hit_rate(predictions_df),
    )


def segment_visitors(log: DataFrame, model_dir: str) -> DataFrame:
    """Cluster all addresses into five segments and return each address's features and segment."""
    profiles_df = pin(segments.build_address_profiles(log))
    segments.train_segments(profiles_df, model_dir)
    return segments.assign_segments(profiles_df, model_dir)


def _build_evaluation_result(
    predictions_df: DataFrame, metric_name: str, metric_value: float | None
) -> EvaluationResult:
    logger.info("%s on the later days: %s", metric_name, metric_value)
    return EvaluationResult(predictions_df, metric_value)
