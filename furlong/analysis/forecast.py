"""Chances of winning, learned from earlier races: a logistic model normalised within each race.

A runner's chance is exp(weights x features) over the sum for its race.  Features are known before the start:
forecast odds and the horse's record up to the day before.  The weights maximise the likelihood of the winners;
each Newton step is one aggregation over the training races, of which only sums reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.analysis.form import past_performance
from furlong.functions.columns import parse_double, race_prefix
from furlong.session import run_folder
from furlong.sources.scan import Sources, growing

#: Penalty on the squares of the weights; steps at most.
RIDGE, STEPS = 1.0, 25


def race_day(race: str = "race_code_kol") -> Column:
    return F.substring(race, 1, 8)


def features(src: Sources) -> tuple[DataFrame, list[str]]:
    """Every runner id once with what is known of it before the start, and the names of these columns."""
    odds = src.odds_forecast.select(F.col("RaceUmaCode").alias("race_code_uma_kol"), parse_double("YosouTanOdds").alias("odds"))
    known = F.coalesce(F.col("odds") > 0, F.lit(False))

    def rate(hits: str, runs: str, like: int) -> Column:
        """Logarithm of a hit rate that starts from one in `like`."""
        return F.log((F.col(hits) + 1) / (F.col(runs) + like))

    found = {
        "x_odds": F.when(known, F.log(F.greatest("odds", F.lit(1.0)))).otherwise(0.0),
        "x_no_odds": (~known).cast("double"),
        "x_wins": rate("wins", "runs", 14),
        "x_top3": rate("top3", "runs", 5),
        "x_same_class": rate("same_class_top3", "same_class_runs", 5),
        "x_newcomer": (F.col("runs") == 0).cast("double"),
        "x_recent": F.coalesce(F.log(F.aggregate("last5", F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size("last5"), F.lit(0))), F.lit(2.0)),
    }
    rows = past_performance(src).join(odds, "race_code_uma_kol", "left")
    return rows.select("race_code_uma_kol", race_prefix("race_code_uma_kol").alias("race_code_kol"),
                       *[c.alias(name) for name, c in found.items()]), list(found)


def _score(weights: np.ndarray, names: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.lit(float(w)) * F.col(n) for w, n in zip(weights, names)])


def _sums(races: DataFrame, names: list[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature over all races, at these weights.  Rows are combined before any shuffle."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    e, won = F.col("e"), F.col("won")
    per_race = races.withColumn("score", _score(weights, names)).withColumn("e", F.exp("score")).groupBy("race_code_kol").agg(
        F.sum("e").alias("z"), F.sum("won").alias("wins"), F.sum(won * F.col("score")).alias("hit"),
        *[F.sum(won * F.col(n)).alias(f"w{i}") for i, n in enumerate(names)],
        *[F.sum(e * F.col(n)).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.sum(e * F.col(names[i]) * F.col(names[j])).alias(f"c{i}_{j}") for i, j in pairs]).where("wins > 0")
    total = per_race.agg(
        F.sum(F.log("z") - F.col("hit") / F.col("wins")).alias("loss"),
        *[F.sum(F.col(f"w{i}") / F.col("wins") - F.col(f"m{i}") / F.col("z")).alias(f"g{i}") for i in range(len(names))],
        *[F.sum(F.col(f"c{i}_{j}") / F.col("z") - F.col(f"m{i}") * F.col(f"m{j}") / F.col("z") ** 2).alias(f"h{i}_{j}") for i, j in pairs]).first()
    curve = np.zeros((len(names), len(names)))
    for i, j in pairs:
        curve[i, j] = curve[j, i] = total[f"h{i}_{j}"] or 0.0
    return total.loss or 0.0, np.array([total[f"g{i}"] or 0.0 for i in range(len(names))]), curve


def fit(races: DataFrame, names: list[str]) -> np.ndarray:
    """Weights of the features, from rows with race_code_kol, the features and `won` (0 or 1).

    Races without a winner teach nothing; without any race all weights are 0, which gives equal chances.
    """
    weights, best, step = np.zeros(len(names)), math.inf, np.zeros(len(names))
    for _ in range(STEPS):
        loss, gradient, curve = _sums(races, names, weights + step)
        loss += RIDGE / 2 * float(((weights + step) ** 2).sum())
        if loss > best:
            step = step / 2
            continue
        weights, best = weights + step, loss
        step = np.linalg.solve(curve + RIDGE * np.eye(len(names)), gradient - RIDGE * weights)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def chances(runners: DataFrame, names: list[str], weights: np.ndarray) -> DataFrame:
    """Add `win_probability`, above 0 and summing up to 1 within each race."""
    scored = runners.withColumn("score", _score(weights, names))
    top = scored.groupBy("race_code_kol").agg(F.max("score").alias("top"))
    lifted = scored.join(top, "race_code_kol").withColumn("e", F.exp(F.greatest(F.col("score") - F.col("top"), F.lit(-50.0))))
    total = lifted.groupBy("race_code_kol").agg(F.sum("e").alias("total"))
    return lifted.join(total, "race_code_kol").withColumn("win_probability", F.col("e") / F.col("total"))


def held_out_from(src: Sources) -> str:
    """First day of the latest tenth, rounded up, of the days with run races; a day after all others without any."""
    days = src.sei1.select(race_day().alias("day")).distinct()
    count = days.count()
    return days.orderBy(F.desc("day")).limit(-(-count // 10)).agg(F.min("day")).first()[0] if count else "99999999"


def win_forecast(spark: SparkSession, src: Sources) -> DataFrame:
    """Chance of every runner in held-out and upcoming races, learned from the run races before these.

    Upcoming races are those without a result.  Scratched runners and repeated deliveries count once, like others.
    """
    rows, names = features(src)
    run = src.sei1.select("race_code_kol", F.lit(True).alias("run"))
    won = src.sei2.select("race_code_uma_kol", (F.col("kakutei_chakujun") == "01").cast("int").alias("won"))
    path, first = run_folder(spark, "win-forecast"), held_out_from(src)
    (rows.join(run, "race_code_kol", "left").join(won, "race_code_uma_kol", "left")
     .withColumn("split", F.when(F.col("run").isNull(), "upcoming").when(race_day() >= first, "holdout").otherwise("train"))
     .withColumn("won", F.coalesce("won", F.lit(0))).drop("run").write.partitionBy("split").parquet(path))
    stored = growing(spark.read.parquet(path))
    weights = fit(stored.where("split = 'train'"), names)
    return chances(stored.where("split != 'train'"), names, weights).select("race_code_uma_kol", "race_code_kol", "split", "win_probability")
