"""Named queries over a data root: each takes (spark, data_dir) and returns a DataFrame.

They read the raw racing sources under `data_dir` with declared schemas and run the
operators of this package over the whole tables.  Jobs that write (exports, the
partitioned race table, streams) put their output in a fresh folder under the session's
shared checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from furlong.export import fs
from furlong.functions.columns import parse_int, parse_ymd, race_prefix
from furlong.operators import  race, runner, workout
from furlong.plans import marts
from furlong.session import run_folder
from furlong.sources.scan import Sources, dealt, source_scan
from furlong.sources.schemas import JOB_LOG

# Fixed instant for the trailing-years record: its Tokyo year is 2025, so the
# record covers the calendar years 2022-2024.
TRAINER_RECORD_AS_OF = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def _src(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(spark, data_dir)


# ------------------------------------------------------------------ sources and races


def q_source_scan(spark: SparkSession, data_dir: str, name: str = "kol_den1") -> DataFrame:
    """A raw source exactly as stored, with its declared schema (validated, never inferred)."""
    return source_scan(spark, data_dir, name)


def q_venue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    card = _src(spark, data_dir).den1
    return card.select("race_code_kol", F.col("keibajo_code").alias("keibajo_code_kol"), *race.venue_columns())


def q_race_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).den1.select("race_code_kol", race.race_name().alias("race_name"))


def q_distance_class(spark: SparkSession, data_dir: str) -> DataFrame:
    k = parse_int("kyori")
    return _src(spark, data_dir).den1.select(
        "race_code_kol", k.alias("kyori_num"), race.distance_class(k).alias("kyori_kubun"),
        parse_int("toroku_tosu").alias("toroku_tosu_num"), parse_int("torikeshi_tosu").alias("torikeshi_tosu_num"))


def q_race_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).den1.select("race_code_kol", *race.start_columns())


def _card_result(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return race.join_race_result(s.den1, s.sei1)


def q_course_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_result(spark, data_dir).select("race_code_kol", *race.course_flag_columns(parse_int("kyori")))


def q_race_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_result(spark, data_dir).select("race_code_kol", *race.race_label_columns())


def q_join_race_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_result(spark, data_dir).select(
        "race_code_kol", "kaisai_nengappi", "keibajo_code", "track_code1_dirtsiba", "tenko_code",
        "babajotai_code", "tansho1_umaban")


# ------------------------------------------------------------------ marts


def q_mart_race(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return marts.mart_race(s.den1, s.sei1)


def q_mart_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_runner(_src(spark, data_dir))


def q_mart_runner_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_runner_latest(_src(spark, data_dir))


def q_mart_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_workout(_src(spark, data_dir).den2)


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return marts.mart_runner_details(marts.mart_runner(s), marts.mart_race(s.den1, s.sei1), s.den2)


def q_mart_runner_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir)


# ------------------------------------------------------------------ partner and marks


# ------------------------------------------------------------------ runner joins


def q_latest_live_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.latest_live_odds(_src(spark, data_dir).odds_live)


def q_join_live_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    odds = s.odds_live.withColumnRenamed("RaceUmaCode", "race_code_uma_kol")
    return s.den2.select("race_code_uma_kol").join(odds, "race_code_uma_kol", "left").select(
        "race_code_uma_kol", *runner.live_odds_columns())


def q_join_runner_star(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    entries = s.den2.select("race_code_uma_kol", "ketto_toroku_bango", race_prefix("race_code_uma_kol").alias("race_code_kol"))
    card = s.den1.select("race_code_kol", "hasso_jikoku")
    res = s.sei1.select("race_code_kol", "track_code1_dirtsiba")
    joined = (entries.join(s.sei2.select("race_code_uma_kol", "kakutei_chakujun"), "race_code_uma_kol", "left")
              .join(s.com1.select("race_code_uma_kol", "comment_next"), "race_code_uma_kol", "left")
              .join(s.odds_forecast.select(F.col("RaceUmaCode").alias("race_code_uma_kol"), "YosouTanNinki"),
                    "race_code_uma_kol", "left")
              .join(card, "race_code_kol", "left").join(res, "race_code_kol", "left")
              .join(s.ket.select(F.col("ketto_toroku_bango_kol").alias("ketto_toroku_bango"), "ketto1_f_bamei"),
                    "ketto_toroku_bango", "left"))
    return joined.select("race_code_uma_kol", "hasso_jikoku", "track_code1_dirtsiba", "kakutei_chakujun",
                         "comment_next", "YosouTanNinki", "ketto1_f_bamei")


def _finishers(s: Sources) -> DataFrame:
    results = s.sei2.select("race_code_uma_kol", "kakutei_chakujun")
    return (dealt(s.den2, s.size("kol_den2"), "race_code_uma_kol").join(results, "race_code_uma_kol", "left")
            .filter(runner.finisher_filter()))


def q_filter_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _finishers(_src(spark, data_dir)).select(
        "race_code_uma_kol", "ketto_toroku_bango", parse_int("kakutei_chakujun").alias("kakutei_chakujun_num"))


def q_join_runner_race(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)

    def jvd(df: DataFrame) -> DataFrame:
        return df.withColumn("race_code_jvd", race.jvd_race_id(
            "kaisai_nengappi", race.jvd_venue("keibajo_code"), "kaisai_kaiji", "kaisai_nichiji", "race_num"))

    left = jvd(_finishers(s)).select("race_code_uma_kol", "race_code_jvd")
    right = jvd(s.den1).select("race_code_jvd", "race_code_kol", "kyori")
    return marts.left_join_skipping_null_keys(left, right, "race_code_jvd", s.size("kol_den2")).select(
        "race_code_uma_kol", "race_code_jvd", "race_code_kol", "kyori")


# ------------------------------------------------------------------ runner features


def _with_pedigree(s: Sources) -> DataFrame:
    ket = s.ket.withColumnRenamed("ketto_toroku_bango_kol", "ketto_toroku_bango")
    return s.den2.join(ket, "ketto_toroku_bango", "left")


def q_runner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_pedigree(_src(spark, data_dir))
    return rows.select("race_code_uma_kol", *runner.runner_label_columns(),
                       F.col("ketto_toroku_bango").alias("ketto_toroku_bango_kol"),
                       "ketto1_f_bamei", "ketto2_m_bamei", "ketto5_mf_bamei")


def q_rotation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).den2.select("race_code_uma_kol", *runner.rotation_columns())


def q_draw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    card = s.den1.select("race_code_kol", parse_int("toroku_tosu").alias("n"))
    rows = s.den2.withColumn("race_code_kol", race_prefix("race_code_uma_kol")).join(card, "race_code_kol", "left")
    return rows.select("race_code_uma_kol", *runner.draw_columns(F.col("n")))


def q_travel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).den2.select("race_code_uma_kol", *runner.travel_columns())


def _previous_start_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with their previous start; repeated entry rows are lagged once and expanded."""
    s = _src(spark, data_dir)
    size = s.size("kol_den2")
    entries = marts.collapse_copies(s.den2.select("race_code_uma_kol", "ketto_toroku_bango", "kaisai_nengappi"))
    frame = dealt(marts.runner_race_frame(s, marts.by_race(entries, size), size), size, "ketto_toroku_bango")
    return marts.expand_with_previous_start(frame.select("*", *runner.previous_start_columns()))


def q_previous_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return _previous_start_frame(spark, data_dir).select(
        "race_code_uma_kol", "ketto_toroku_bango", "bataiju_zensou", "kyori_zensou", "kyori_kubun_zensou",
        "track_code1_label_dirtsiba_zensou")


def q_transition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _previous_start_frame(spark, data_dir).select("race_code_uma_kol", *runner.transition_columns())


def q_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _previous_start_frame(spark, data_dir).select(
        "race_code_uma_kol", "bataiju", runner.weight_band(F.col("bataiju")).alias("bataiju_kubun"),
        "bataiju_zensou", runner.weight_band(F.col("bataiju_zensou")).alias("bataiju_kubun_zensou"))


def q_final_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).sei2.select("race_code_uma_kol", *runner.final_odds_columns())


def q_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    rows = (s.sei2.withColumn("race_code_kol", race_prefix("race_code_uma_kol"))
            .join(s.sei1, "race_code_kol", "left"))
    return rows.select("race_code_uma_kol", *runner.payout_columns())


def q_finish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).sei2.select("race_code_uma_kol", *runner.finish_time_columns())


def q_margin_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).sei2.select("race_code_uma_kol", *runner.margin_columns())


def q_result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).sei2.select("race_code_uma_kol", *runner.result_label_columns())


def q_runner_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    rows = s.den2.join(s.sei2, "race_code_uma_kol", "left")
    return rows.select("race_code_uma_kol", *runner.runner_number_columns())


# ------------------------------------------------------------------ workouts


def _selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return workout.with_selected_slot(_src(spark, data_dir).den2)


def q_select_flagged_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _selected(spark, data_dir)
    texts = ["kijosha", "nengappi", "basho", "course", "babajotai"]
    after = ["ichidori", "ashiiro", "yajirushi", "reigai"]
    return rows.select(
        "race_code_uma_kol", F.col("chokyo_slot").cast("int").alias("chokyo_slot"), "chokyo_flag",
        *[F.col(f"chokyo_{t}") for t in texts],
        *[F.col(f"sel_{t}").alias(f"chokyo_{t}") for t in ["8f", "7f", "6f", "5f", "4f", "3f", "1f"]],
        *[F.col(f"chokyo_{t}") for t in after])


def q_workout_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", *workout.workout_course_columns())


def q_workout_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", "chokyo_kijosha", *workout.workout_rider_columns())


def q_workout_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", *workout.workout_time_columns())


def q_workout_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", *workout.workout_lap_columns())


def q_lap_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", workout.lap_pattern_column())


def q_standard_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", *workout.standard_time_columns())


def q_workout_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", *workout.workout_band_columns())


def q_workout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _selected(spark, data_dir).select("race_code_uma_kol", *workout.workout_label_columns())


def q_workout_slots_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return _src(spark, data_dir).den2.select("race_code_uma_kol", *workout.workout_slots_wide_columns())


def q_unpivot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    slots = workout.unpivot_slots(_src(spark, data_dir).den2)
    rid = race.jvd_race_id("kaisai_nengappi", race.jvd_venue("keibajo_code"), "kaisai_kaiji", "kaisai_nichiji", "race_num")
    return slots.select(
        F.concat("race_code_uma_kol", "chokyo_data_kubun").alias("race_code_uma_chokyodatakubun_kol"),
        "race_code_uma_kol", "chokyo_data_kubun", race_prefix("race_code_uma_kol").alias("race_code_kol"),
        rid.alias("race_code_jvd"), F.concat(rid, F.col("umaban")).alias("race_code_uma_jvd"),
        F.col("ketto_toroku_bango").alias("ketto_toroku_bango_kol"), "bamei", "chokyo_nengappi",
        parse_ymd("data_sakusei_ymd").alias("data_sakusei_date"))


# ------------------------------------------------------------------ digests and exports


# ------------------------------------------------------------------ change events


REFRESH_REPORT_SCHEMA = ("batch_id bigint, accepted_events bigint, finished_at timestamp, schedule_rows bigint, "
                         "schedule_files bigint, race_rows bigint, race_files bigint")
