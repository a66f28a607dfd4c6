"""Plans that train and evaluate models using a time-based split of the hit table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import WEEK
from footfall.jobs import train
from footfall.learning import agents, forecast
from footfall.operators.rules import read_robot_rules
from footfall.plans.example import NOW, SITE
from footfall.plans.staging import new_temp_dir
from footfall.sources.tables import read_table

# Models are trained on hits before this date.
TRAIN_TEST_SPLIT_DATE = date(2024, 3, 4)


def learn_robot_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP address for crawler-like behaviour on each day of the test period."""
    hits = read_table(spark, data_dir, "hit_log")
    return train.learn_robot_behaviour(
        hits, TRAIN_TEST_SPLIT_DATE, _new_model_dir(spark)
    ).rows


def learn_probe_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each path first seen in the test period is to be a probe."""
    hits = read_table(spark, data_dir, "hit_log")
    return train.learn_probe_paths(
        hits, TRAIN_TEST_SPLIT_DATE, _new_model_dir(spark)
    ).rows


def predict_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three predictions and the actual next page for each click in the test period."""
    hits = read_table(spark, data_dir, "hit_log")
    return train.predict_next_page(
        hits, SITE, TRAIN_TEST_SPLIT_DATE, _new_model_dir(spark)
    ).rows


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast: return predicted and actual hourly human requests for the last week."""
    hits = read_table(spark, data_dir, "hit_log")
    return forecast.forecast_hourly_traffic(hits, SITE, start=NOW - WEEK)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP address to one of five segments and return it with its features."""
    return train.segment_visitors(
        read_table(spark, data_dir, "hit_log"), _new_model_dir(spark)
    )


def discover_robot_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user agents that match no rule into families and propose rules for likely crawlers."""
    rules = read_robot_rules(read_table(spark, data_dir, "robot_rules"))
    return agents.discover_robot_agents(read_table(spark, data_dir, "hit_log"), rules)


def _new_model_dir(spark: SparkSession) -> str:
    return f"{new_temp_dir(spark, 'models')}/model"
