"""Race-level operators: ids, names, distance classes, decoded labels and course flags.

Each builder returns Columns so a mart can assemble all of them in one projection
(one whole-stage-codegen span) instead of a chain of `withColumn` calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions import codes
from furlong.functions.columns import bands, col, decode, flag, parse_int, start_time


def jvd_venue(venue: str | Column) -> Column:
    """JV-Data venue code of a central venue; local tracks, other text and NULL give NULL."""
    return decode(venue, codes.VENUE_TO_JVD)


def jvd_race_id(date: str | Column, jvd_code: Column, kaiji: str | Column, nichiji: str | Column,
                race_num: str | Column) -> Column:
    """JV-Data race id by concatenation; NULL when any part is NULL."""
    return F.concat(col(date), jvd_code, col(kaiji), col(nichiji), col(race_num))


def venue_columns() -> list[Column]:
    """JV-Data venue code and name and race id of card rows."""
    jvd = jvd_venue("keibajo_code")
    return [
        jvd.alias("keibajo_code_jvd"),
        decode(jvd, codes.VENUE_NAME_JVD).alias("keibajo_name"),
        jvd_race_id("kaisai_nengappi", jvd, "kaisai_kaiji", "kaisai_nichiji", "race_num").alias("race_code_jvd"),
    ]


def race_name(klass: str | Column = "kyoso_joken_kubun", title: str | Column = "kyosomei_15moji",
              grade: str | Column = "grade_code", jump: str | Column = "heichi_shogai_kubun",
              age: str | Column = "kyoso_joken_age_limit") -> Column:
    """Display name: open-class title with its grade, else jump prefix + age + class words."""
    grade_part = F.coalesce(F.concat(F.lit("("), decode(grade, codes.GRADE), F.lit(")")), F.lit(""))
    other_classes = {k: v for k, v in codes.RACE_CLASS.items() if k != codes.OPEN_CLASS}
    composed = F.concat(
        F.when(col(jump) == "1", F.lit("障害")).otherwise(F.lit("")),
        decode(age, codes.AGE_LIMIT, F.lit("")),
        decode(klass, other_classes, F.lit("")),
    )
    return F.when(col(klass) == codes.OPEN_CLASS, F.concat(col(title), grade_part)).otherwise(composed)


def distance_class(distance_m: Column) -> Column:
    """Four distance bands from an integer distance; NULL distance gives NULL."""
    return bands(distance_m, codes.DISTANCE_BANDS)


def race_label_columns() -> list[Column]:
    """The 15 decoded race labels plus the Jpn flag label (card and joined result columns)."""
    return [
        decode("chuo_chiho_kubun", codes.CHUO_CHIHO).alias("chuo_chiho_kubun_label"),
        decode("grade_code", codes.GRADE).alias("grade_code_label"),
        decode("bettei_barei_handicap_summary_code", codes.HANDICAP_SUMMARY).alias("bettei_barei_handicap_summary_code_label"),
        decode("kyoso_joken_age_limit", codes.AGE_LIMIT).alias("kyoso_joken_age_limit_label"),
        decode("kyoso_joken_kubun", codes.RACE_CLASS).alias("kyoso_joken_kubun_label"),
        decode("heichi_shogai_kubun", codes.FLAT_JUMP).alias("heichi_shogai_kubun_label"),
        decode("track_code1_dirtsiba", codes.SURFACE).alias("track_code1_dirtsiba_label"),
        decode("track_code2_LRS", codes.DIRECTION).alias("track_code2_LRS_label"),
        decode("track_code3_inout", codes.INNER_OUTER).alias("track_code3_inout_label"),
        decode("course_kubun", codes.COURSE_RAIL).alias("course_kubun_label"),
        decode("tenko_code", codes.WEATHER).alias("tenko_code_label"),
        decode("babajotai_code", codes.GOING).alias("babajotai_code_label"),
        decode("pace_yosou", codes.PACE).alias("pace_yosou_label"),
        decode("pace_kekka", codes.PACE).alias("pace_kekka_label"),
        F.when(F.col("grade_code").isNotNull(), F.lit(codes.JPN_FLAG_GRADED))
         .otherwise(F.lit(codes.JPN_FLAG_OTHER)).alias("jpn_flag_label"),
    ]


def course_flag_columns(distance_m: Column) -> list[Column]:
    """Five yes/no course-shape flags from venue, distance, surface and inner/outer codes."""
    v, s, io, d = F.col("keibajo_code"), F.col("track_code1_dirtsiba"), F.col("track_code3_inout"), distance_m
    big_turn_by_surface = v.isin("01", "00", "07") & (((s == "0") & (d >= 1800)) | ((s == "1") & (d >= 2000)))
    return [
        flag(F.col("bettei_barei_handicap_summary_code").isin("00", "01")).alias("juryo_handicap_flag"),
        flag(v.isin("08", "09", "06", "03") & (d >= 1700)).alias("keibajo_komawari_curve4_flag"),
        flag(((v == "04") & (d >= 2100)) | ((v == "02") & (d >= 1800)) | big_turn_by_surface)
        .alias("keibajo_omawari_curve4_flag"),
        flag((v.isin("01", "00", "07") & ((s == "0") | (io == "0"))) | v.isin("05", "03", "06", "08", "09"))
        .alias("keibajo_straight_short_flag"),
        flag(((v == "04") & (s == "1")) | (v.isin("01", "07") & (s == "1") & (io == "1")))
        .alias("keibajo_straight_long_flag"),
    ]


def join_race_result(card: DataFrame, result: DataFrame) -> DataFrame:
    """Card left-joined with its result on race id (exact text).

    The card's `pace` becomes `pace_yosou` and the result's `pace_kekka`.  Both sides are
    keyed by race id, so the join shuffles each side once by that key (or broadcasts the
    result when AQE measures it small).
    """
    card = card.withColumnRenamed("pace", "pace_yosou")
    result = result.withColumnRenamed("pace", "pace_kekka")
    return card.join(result, "race_code_kol", "left")


def start_columns() -> list[Column]:
    """Zone-less start date-time and its day (the partition key of the race tables)."""
    ts = start_time("kaisai_nengappi", "hasso_jikoku")
    return [ts.alias("hasso_date"), F.to_date(ts).alias("hasso_day")]


def mart_race_columns(now: Column) -> list[Column]:
    """The 56 columns of the race mart over card rows left-joined with their result."""
    kyori = parse_int("kyori")
    jvd = jvd_venue("keibajo_code")
    lab = {name: c for name, c in zip(
        ["chuo", "grade", "handicap", "age", "klass", "jump", "surface", "direction", "inout",
         "rail", "weather", "going", "pace_f", "pace_a", "jpn"], race_label_columns())}
    flags = course_flag_columns(kyori)
    return [
        F.col("race_code_kol"),
        jvd_race_id("kaisai_nengappi", jvd, "kaisai_kaiji", "kaisai_nichiji", "race_num").alias("race_code_jvd"),
        start_time("kaisai_nengappi", "hasso_jikoku").alias("hasso_date"),
        F.col("kaisai_kaiji").alias("kaiji"),
        F.col("kaisai_nichiji").alias("nichiji"),
        F.col("race_num").alias("race_bango"),
        parse_int("race_num").alias("race_bango_num"),
        race_name().alias("race_name"),
        distance_class(kyori).alias("kyori_kubun"),
        jvd.alias("keibajo_code_jvd"),
        F.col("keibajo_code").alias("keibajo_code_kol"),
        decode(jvd, codes.VENUE_NAME_JVD).alias("keibajo_name"),
        F.col("chuo_chiho_kubun"), lab["chuo"],
        F.col("kyosomei_15moji"), F.col("kyosomei_7moji"),
        F.col("grade_code"), lab["grade"],
        F.col("jpn_flag"), lab["jpn"],
        F.col("bettei_barei_handicap_summary_code"), lab["handicap"],
        F.col("bettei_barei_handicap_detail"),
        F.col("kyoso_joken_age_limit"), lab["age"],
        F.col("kyoso_joken_kubun"), lab["klass"],
        F.col("heichi_shogai_kubun"), lab["jump"],
        F.col("track_code1_dirtsiba"), lab["surface"],
        F.col("track_code2_LRS"), lab["direction"],
        F.col("track_code3_inout"), lab["inout"],
        F.col("course_kubun"), lab["rail"],
        kyori.alias("kyori"),
        parse_int("toroku_tosu").alias("toroku_tosu_num"),
        parse_int("torikeshi_tosu").alias("torikeshi_tosu_num"),
        F.col("tenko_code"), lab["weather"],
        F.col("babajotai_code"), lab["going"],
        F.col("pace_yosou"), lab["pace_f"],
        F.col("pace_kekka"), lab["pace_a"],
        F.col("race_tanpyo"),
        *flags,
        now.alias("created"),
        now.alias("modified"),
    ]
