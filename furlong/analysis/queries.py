"""Analyses over a data root: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.analysis import audit, conditions, forecast, form, records, speed, strength
from furlong.session import run_folder
from furlong.sources.scan import Sources
from furlong.streaming import odds


def q_past_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.past_performance(Sources(spark, data_dir))


def q_horse_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.horse_strength(Sources(spark, data_dir))


def q_win_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.win_forecast(spark, Sources(spark, data_dir))


def q_stallion_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.stallion_record(Sources(spark, data_dir))


def q_tip_mark_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.tip_mark_record(Sources(spark, data_dir))


def q_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.source_audit(Sources(spark, data_dir))


def q_speed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed.speed_figures(Sources(spark, data_dir))


def q_winning_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditions.winning_conditions(Sources(spark, data_dir))


def q_odds_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    src, root = Sources(spark, data_dir), run_folder(spark, "odds-watch")
    odds.follow_odds(spark, data_dir, src.den1, f"{root}/prices", f"{root}/checkpoint", file_glob="races_uma_odds_jvd_new.parquet")
    return odds.last_prices(spark, f"{root}/prices", src.odds_forecast)
