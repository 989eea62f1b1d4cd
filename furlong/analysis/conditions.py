"""Under which conditions runners win more often than their odds say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.analysis.form import current_entries
from furlong.functions import codes
from furlong.functions.columns import decode, parse_int, race_prefix
from furlong.operators import marks, race, runner, workout
from furlong.sources.scan import Sources, growing

#: Conditions of a runner, and those of its race, which only count together with one of the runner.
RUNNER = ["chokyo_kijosha_kubun", "chokyo_lap_group", "chokyoshi_code", "kishu_code", "waku_kubun", "zensou_kankaku", "shirushi_point"]
RACE = ["keibajo_code", "kyori_kubun", "track_code1_dirtsiba_label", "babajotai_code_label"]

#: What else the conditions are made of, once the workout slot is selected.
_OWN = ["keibajo_code", "chokyoshi_code", "kishu_code", "wakuban", "umaban",
        "chokyo_basho", "chokyo_course", "sel_6f", "sel_4f", "sel_1f"]


def runner_conditions(src: Sources) -> DataFrame:
    """Every runner id once, as last delivered, with all conditions as text.

    Workout points are ranked over all runners of a race whose time is readable, whether they start or not.
    The latest delivery is picked among narrow rows, which have the selected workout slot only.
    """
    card = src.den1.select("race_code_kol", parse_int("toroku_tosu").alias("field_size"),
                           race.distance_class(parse_int("kyori")).alias("kyori_kubun"))
    result = src.sei1.select("race_code_kol", decode("track_code1_dirtsiba", codes.SURFACE).alias("track_code1_dirtsiba_label"),
                             decode("babajotai_code", codes.GOING).alias("babajotai_code_label"))
    own = [workout.rider_kind(F.col("chokyo_kijosha")).alias("chokyo_kijosha_kubun"), workout.lap_pattern_column(), runner.rotation_columns()[-1]]
    entries = workout.with_selected_slot(src.den2).select("race_code_uma_kol", "modified", *_OWN, *own)
    rows = (current_entries(entries, *entries.columns[2:]).join(growing(card.join(result, "race_code_kol", "left")), "race_code_kol", "left")
            .select("*", runner.draw_columns(F.col("field_size"))[0], *marks.cohort_rank_columns(timed_only=True)))
    return (rows.select("*", marks.workout_point_columns()[-1])
            .select("race_code_uma_kol", *[F.col(c).cast("string").alias(c) for c in RUNNER + RACE]))


def chances(results: DataFrame) -> DataFrame:
    """Runners with final odds: `p`, their chance by these odds among the race's starters, and `won` (0 or 1)."""
    scratched = F.coalesce(F.col("tansho_ninkijun").isin("34", "35"), F.lit(False))
    odds = results.where(~scratched).select("race_code_uma_kol", runner.final_odds_columns()[4], parse_int("kakutei_chakujun").alias("finish"))
    price = 1 / F.col("tansho_odds_float")
    field = Window.partitionBy(race_prefix("race_code_uma_kol"))
    return odds.where("tansho_odds_float > 0").select("race_code_uma_kol", (price / F.sum(price).over(field)).alias("p"),
                                                      F.coalesce(F.expr("int(finish = 1)"), F.lit(0)).alias("won"))


def winning_conditions(src: Sources) -> DataFrame:
    """Starters, wins and wins expected by the odds, for each condition of a runner alone and with one other.

    `edge` is wins over expected wins; `luck` is the standard deviation of the wins if the odds are right, by which
    an edge can be told from chance.  A starter meets at most 56 conditions and pairs; these are summed up before
    the shuffle, so frequent ones gather no rows.
    """
    listed = RUNNER + RACE
    met = [F.struct(F.lit(first).alias("condition_1"), F.col(first).alias("value_1"),
                    F.lit(other).cast("string").alias("condition_2"), (F.col(other) if other else F.lit(None).cast("string")).alias("value_2"))
           for i, first in enumerate(RUNNER) for other in [None, *listed[i + 1:]]]
    p, keys = F.col("p"), ["condition_1", "value_1", "condition_2", "value_2"]
    return (chances(src.sei2).join(runner_conditions(src), "race_code_uma_kol").select("p", "won", F.inline(F.array(*met)))
            .where("value_1 is not null and (condition_2 is null or value_2 is not null)")
            .groupBy(*keys).agg(F.count("*").alias("starters"), F.sum("won").alias("wins"), F.sum(p).alias("expected_wins"),
                                F.sqrt(F.sum(p * (1 - p))).alias("luck"))
            .select(*keys, "starters", "wins", "expected_wins", (F.col("wins") / F.col("expected_wins")).alias("edge"), "luck"))
