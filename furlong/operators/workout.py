"""Workout (training) operators.

An entry carries three workout slots.  The *selected* slot is the first one flagged '1';
the runner mart describes it in detail, and also lays all three slots out side by side
(the *wide* layout).  The workout mart unpivots the slots into rows (the *long* layout).
The three layouts read hill and pool splits differently; each builder here states its
layout's rule.  Raw cumulative times of a slot are called r8, r7, r6, r5, r4, r3, r1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions import codes
from furlong.functions.columns import (btrim_ws, date_label, decode, digits_only_int, flag,
                                       parse_double, parse_int, parse_ymd)
from furlong.sources.schemas import SLOT_PARTS

# Fields copied from the selected slot (all but the flag); times are kept raw as sel_*.
_SEL_TEXT = ["kijosha", "nengappi", "basho", "course", "babajotai", "ichidori", "ashiiro", "yajirushi", "reigai"]
_TIMES = ["8f", "7f", "6f", "5f", "4f", "3f", "1f"]


def selected_slot_columns() -> list[Column]:
    """Index and fields of the first slot whose flag is exactly '1'; NULLs without one.

    All fields come from that one slot (a NULL field is not filled from another slot).
    Times are returned raw as sel_8f .. sel_1f; other fields as chokyo_<field>.
    """
    def slot_struct(k: int) -> Column:
        parts = [F.lit(k).alias("slot")] + [F.col(f"chokyo{k}_{p}").alias(p) for p in SLOT_PARTS]
        return F.struct(*parts)

    sel = (F.when(F.col("chokyo1_flag") == "1", slot_struct(1))
           .when(F.col("chokyo2_flag") == "1", slot_struct(2))
           .when(F.col("chokyo3_flag") == "1", slot_struct(3)))
    out = [sel["slot"].alias("chokyo_slot"), sel["flag"].alias("chokyo_flag")]
    out += [sel[p].alias(f"chokyo_{p}") for p in _SEL_TEXT]
    out += [sel[t].alias(f"sel_{t}") for t in _TIMES]
    return out


def with_selected_slot(df: DataFrame) -> DataFrame:
    return df.select("*", *selected_slot_columns())


def course_kind(basho: Column, course: Column) -> Column:
    """Hill, else poly track, else pool, else ordinary course (also when nothing is selected)."""
    return (F.when(course == codes.HILL, F.lit(codes.COURSE_KIND_HILL))
            .when(course.isin(*codes.POLY), F.lit(codes.COURSE_KIND_POLY))
            .when(basho == codes.POOL, F.lit(codes.COURSE_KIND_POOL))
            .otherwise(F.lit(codes.COURSE_KIND_COURSE)))


def place_course_label(basho: Column, course: Column) -> Column:
    return F.concat(F.coalesce(basho, F.lit("")), F.coalesce(course, F.lit("")))


def is_wood(basho: Column, course: Column) -> Column:
    """Wood-chip course of the two main centres: 栗東 CW or 美南 Ｗ (full-width)."""
    return (((basho == codes.RITTO) & (course == codes.WOOD_COURSE[codes.RITTO]))
            | ((basho == codes.MIHO_SOUTH) & (course == codes.WOOD_COURSE[codes.MIHO_SOUTH])))


def workout_course_columns() -> list[Column]:
    """Course kind, place-course label, parsed date, date label and flag label (selected slot)."""
    b, c = F.col("chokyo_basho"), F.col("chokyo_course")
    d = parse_ymd("chokyo_nengappi")
    return [
        course_kind(b, c).alias("chokyo_course_kubun"),
        place_course_label(b, c).alias("chokyo_basho_course_label"),
        d.alias("chokyo_nengappi_date"),
        date_label(d).alias("chokyo_nengappi_label"),
        flag(F.col("chokyo_flag") == "1").alias("chokyo_flag_label"),
    ]


def rider_kind(rider: Column) -> Column:
    """Staff roles kept as they are; any other non-NULL rider is a jockey."""
    return F.when(rider.isNull(), F.lit(None)).when(rider.isin(*codes.RIDER_ROLES), rider).otherwise(F.lit(codes.RIDER_JOCKEY))


def workout_rider_columns() -> list[Column]:
    rider = F.col("chokyo_kijosha")
    return [
        rider_kind(rider).alias("chokyo_kijosha_kubun"),
        flag(btrim_ws(rider) == btrim_ws("kishumei_ryakusho")).alias("chokyo_kijosha_equal_kishumei_flag"),
    ]


def _r(t: str) -> Column:
    return F.col(f"sel_{t}")


def _n(t: str) -> Column:
    return parse_double(_r(t))


def workout_time_columns() -> list[Column]:
    """Selected layout: hill splits shift up one furlong, pool work has no times.

    Pool is tested first.  6F and 1F text are always the raw values.
    """
    pool = F.col("chokyo_basho") == codes.POOL
    hill = F.col("chokyo_course") == codes.HILL
    pool_or_hill = pool | hill
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def masked(t: str) -> list[Column]:
        return [F.when(pool_or_hill, none_s).otherwise(_r(t)).alias(f"chokyo_{t}"),
                F.when(pool_or_hill, none_d).otherwise(_n(t)).alias(f"chokyo_{t}_float")]

    r3, r4 = _n("3f"), _n("4f")
    return [
        F.when(pool_or_hill, digits_only_int(_r("6f"))).alias("chokyo_hanro_pool_kaisu_int"),
        *masked("8f"), *masked("7f"),
        _r("6f").alias("chokyo_6f"), _n("6f").alias("chokyo_6f_float"),
        *masked("5f"),
        F.when(pool, none_s).when(hill, _r("5f")).otherwise(_r("4f")).alias("chokyo_4f"),
        F.when(pool, none_d).when(hill, _n("5f")).otherwise(_n("4f")).alias("chokyo_4f_float"),
        F.when(pool, none_s).when(hill, _r("4f")).otherwise(_r("3f")).alias("chokyo_3f"),
        F.when(pool, none_d).when(hill, _n("4f")).otherwise(_n("3f")).alias("chokyo_3f_float"),
        F.round(F.when(pool, none_d).when(hill, r3).otherwise(r3 - (r4 - r3)), 1).alias("chokyo_2f_float"),
        _r("1f").alias("chokyo_1f"),
        F.when(pool, none_d).otherwise(_n("1f")).alias("chokyo_1f_float"),
    ]


def workout_lap_columns() -> list[Column]:
    """Per-furlong laps of the selected slot, rounded to 0.1 from unrounded differences."""
    pool = F.col("chokyo_basho") == codes.POOL
    hill = F.col("chokyo_course") == codes.HILL
    r8, r7, r6, r5, r4, r3, r1 = (_n(t) for t in _TIMES)
    e = r3 - (r4 - r3)
    none_d = F.lit(None).cast("double")

    def lap(expr: Column) -> Column:
        return F.round(expr, 1)

    return [
        F.when(pool | hill, none_d).otherwise(lap(r8 - r7)).alias("chokyo_lap_8f"),
        F.when(pool | hill, none_d).otherwise(lap(r7 - r6)).alias("chokyo_lap_7f"),
        F.when(pool | hill, none_d).otherwise(lap(r6 - r5)).alias("chokyo_lap_6f"),
        F.when(pool | hill, none_d).otherwise(lap(r5 - r4)).alias("chokyo_lap_5f"),
        F.when(pool, none_d).when(hill, lap(r5 - r4)).otherwise(lap(r4 - r3)).alias("chokyo_lap_4f"),
        F.when(pool, none_d).when(hill, lap(r4 - r3)).otherwise(lap(r3 - e)).alias("chokyo_lap_3f"),
        F.when(pool, none_d).when(hill, lap(r3 - r1)).otherwise(lap(e - r1)).alias("chokyo_lap_2f"),
    ]


def lap_pattern_column() -> Column:
    """Seven lap patterns of the last two furlongs of hill work at 栗東 or 美南; first match wins.

    a = last furlong, b = r3 - a, both plain doubles (not decimals), so float error counts.
    """
    basho, course = F.col("chokyo_basho"), F.col("chokyo_course")
    a = _n("1f")
    b = _n("3f") - a
    a12, b12 = (a >= 12.0) & (a < 13.0), (b >= 12.0) & (b < 13.0)
    pattern = (F.when((a < 12.0) & (a <= b), F.lit(codes.LAP_A3))
               .when((b < 12.0) & (a > b), F.lit(codes.LAP_B3))
               .when((F.round(a, 1) == F.round(b, 1)) & (a < 13.0), F.lit(codes.LAP_C1))
               .when(a12 & b12 & (a <= b), F.lit(codes.LAP_A2))
               .when(a12 & b12 & (a > b), F.lit(codes.LAP_B2))
               .when(a12 & (b >= 13.0), F.lit(codes.LAP_A1))
               .when(b12 & (a >= 13.0), F.lit(codes.LAP_B1)))
    centre = basho.contains(codes.RITTO) | basho.contains(codes.MIHO_SOUTH)
    return F.when((course == codes.HILL) & centre, pattern).alias("chokyo_lap_group")


def standard_time_columns() -> list[Column]:
    """Yes/NULL flags for beating the standard times of the two centres' hill and wood courses."""
    b, c = F.col("chokyo_basho"), F.col("chokyo_course")
    r1, r5, r6 = _n("1f"), _n("5f"), _n("6f")
    ritto_hill, miho_hill = (b == codes.RITTO) & (c == codes.HILL), (b == codes.MIHO_SOUTH) & (c == codes.HILL)
    ritto_wood, miho_wood = (b == codes.RITTO) & (c == "CW"), (b == codes.MIHO_SOUTH) & (c == "Ｗ")
    one_f = ((ritto_hill & (r1 <= 12.4)) | (miho_hill & (r1 <= 12.5))
             | (ritto_wood & (r1 <= 11.6)) | (miho_wood & (r1 <= 11.7)))
    long_split = ((ritto_hill & (r5 <= 53.9)) | (miho_hill & (r5 <= 54.9))
                  | (ritto_wood & (r6 <= 82.9)) | (miho_wood & (r6 <= 83.9)))
    return [flag(one_f, no=None).alias("chokyo_check_time_1f_flag"),
            flag(long_split, no=None).alias("chokyo_check_time_4f_6f_flag")]


def _lower_bounds(value: Column, bounds: list[tuple[float, str]]) -> Column:
    out = None
    for lo, label in bounds:
        out = F.when(value >= lo, F.lit(label)) if out is None else out.when(value >= lo, F.lit(label))
    return out


def workout_band_columns() -> list[Column]:
    """Wood bands (5F, 4F, 1F lower bounds) and hill 5F bands (closed; gaps give NULL)."""
    b, c = F.col("chokyo_basho"), F.col("chokyo_course")
    wood = is_wood(b, c)
    hill = b.isin(codes.RITTO, codes.MIHO_SOUTH) & (c == codes.HILL)
    r5, r4, r1 = _n("5f"), _n("4f"), _n("1f")
    hill_band = None
    for lo, hi in [(56.0, 57.9), (54.0, 55.9), (52.0, 53.9), (50.0, 51.9)]:
        cond = (r5 >= lo) & (r5 <= hi)
        label = F.lit(f"{lo:.1f}～{hi:.1f}")
        hill_band = F.when(cond, label) if hill_band is None else hill_band.when(cond, label)
    return [
        F.when(wood, _lower_bounds(r5, [(70.0, "70.0～"), (68.0, "68.0～69.9"), (66.0, "66.0～67.9"), (64.0, "64.0～65.9")]))
        .alias("chokyo_5f_wood_kubun"),
        F.when(wood, _lower_bounds(r4, [(56.0, "56.0～"), (54.0, "54.0～55.9"), (52.0, "52.0～53.9"), (50.0, "50.0～51.9")]))
        .alias("chokyo_4f_wood_kubun"),
        F.when(wood, _lower_bounds(r1, [(12.5, "12.5～"), (12.0, "12.0～12.4"), (11.5, "11.5～11.9"), (11.0, "11.0～11.4")]))
        .alias("chokyo_1f_wood_kubun"),
        F.when(hill, hill_band).alias("chokyo_4f_hanro_kubun"),
    ]


def lane_label(lane: Column, passthrough: bool = True) -> Column:
    return decode(lane, codes.LANE_CIRCLED, lane if passthrough else None)


def effort_label(effort: Column, passthrough: bool = True, slot1_quirk: bool = False) -> Column:
    """Normalised effort spelling.  The wide layout's first slot maps 直強目 to 強め."""
    mapping = dict(codes.EFFORT)
    if slot1_quirk:
        mapping["直強目"] = "強め"
    return decode(effort, mapping, effort if passthrough else None)


def workout_label_columns() -> list[Column]:
    """Selected layout labels: unknown lanes and efforts pass through unchanged."""
    return [
        lane_label(F.col("chokyo_ichidori")).alias("chokyo_ichidori_label"),
        effort_label(F.col("chokyo_ashiiro")).alias("chokyo_ashiiro_label"),
        decode("chokyo_yajirushi", codes.TREND).alias("chokyo_yajirushi_label"),
        decode("chokyo_awase_flag", codes.PAIRED_SLOT).alias("chokyo_awase_flag_label"),
        parse_int("chokyo_honsu_course").alias("chokyo_honsu_course_num"),
        parse_int("chokyo_honsu_hanro").alias("chokyo_honsu_hanro_num"),
        parse_int("chokyo_honsu_pool").alias("chokyo_honsu_pool_num"),
    ]


def wide_slot_columns(k: int) -> list[Column]:
    """Wide layout of slot k as chokyo{k}_*: hill keeps 5F and 4F, 3F is r4, 2F from r5 and r4."""
    def raw(p: str) -> Column:
        return F.col(f"chokyo{k}_{p}")

    b, c = raw("basho"), raw("course")
    pool, hill = b == codes.POOL, c == codes.HILL
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    n = {t: parse_double(raw(t)) for t in _TIMES}
    d = parse_ymd(raw("nengappi"))
    p = f"chokyo{k}_"
    out = [
        raw("flag").alias(p + "flag"),
        flag(raw("flag") == "1").alias(p + "flag_label"),
        raw("kijosha").alias(p + "kijosha"),
        raw("nengappi").alias(p + "nengappi"),
        d.alias(p + "nengappi_date"),
        b.alias(p + "basho"), c.alias(p + "course"),
        course_kind(b, c).alias(p + "course_kubun"),
        place_course_label(b, c).alias(p + "basho_course_label"),
        raw("babajotai").alias(p + "babajotai"),
        F.when(pool | hill, digits_only_int(raw("6f"))).alias(p + "hanro_pool_kaisu_int"),
    ]
    for t in ["8f", "7f", "6f"]:
        out += [F.when(pool | hill, none_s).otherwise(raw(t)).alias(p + t),
                F.when(pool | hill, none_d).otherwise(n[t]).alias(p + t + "_float")]
    for t in ["5f", "4f"]:
        out += [F.when(pool, none_s).otherwise(raw(t)).alias(p + t),
                F.when(pool, none_d).otherwise(n[t]).alias(p + t + "_float")]
    out += [
        F.when(hill, raw("4f")).when(pool, none_s).otherwise(raw("3f")).alias(p + "3f"),
        F.when(hill, n["4f"]).when(pool, none_d).otherwise(n["3f"]).alias(p + "3f_float"),
        F.round(F.when(pool, none_d).when(hill, n["4f"] - (n["5f"] - n["4f"]))
                .otherwise(n["3f"] - (n["4f"] - n["3f"])), 1).alias(p + "2f_float"),
        raw("1f").alias(p + "1f"),
        F.when(pool, none_d).otherwise(n["1f"]).alias(p + "1f_float"),
        raw("ichidori").alias(p + "ichidori"),
        lane_label(raw("ichidori")).alias(p + "ichidori_label"),
        raw("ashiiro").alias(p + "ashiiro"),
        effort_label(raw("ashiiro"), slot1_quirk=(k == 1)).alias(p + "ashiiro_label"),
        raw("yajirushi").alias(p + "yajirushi"),
        decode(raw("yajirushi"), codes.TREND).alias(p + "yajirushi_label"),
        raw("reigai").alias(p + "reigai"),
    ]
    return out


def workout_slots_wide_columns() -> list[Column]:
    return [c for k in (1, 2, 3) for c in wide_slot_columns(k)]


def unpivot_slots(entries: DataFrame) -> DataFrame:
    """One row per entry and recorded slot (date neither NULL nor ''), in one scan.

    The three slots are turned into an array of structs and exploded with `inline`, so the
    entry table is read once; slot flags do not matter.  Adds `chokyo_data_kubun` (the slot
    digit) and the raw slot fields under their unnumbered names.
    """
    def slot(k: int) -> Column:
        return F.struct(F.lit(str(k)).alias("chokyo_data_kubun"),
                        *[F.col(f"chokyo{k}_{p}").alias(f"chokyo_{p}") for p in SLOT_PARTS])

    slot_fields = {f"chokyo{k}_{p}" for k in (1, 2, 3) for p in SLOT_PARTS}
    keep = [c for c in entries.columns if c not in slot_fields]
    exploded = entries.select(*keep, F.inline(F.array(slot(1), slot(2), slot(3))))
    return exploded.filter(F.col("chokyo_nengappi").isNotNull() & (F.col("chokyo_nengappi") != ""))


def long_layout_columns() -> list[Column]:
    """Long layout over unpivoted slot rows: only hill and course kinds; hill keeps 5F/4F,
    3F is r4, 2F from r5 and r4; pool has no times; unknown lane and effort give NULL and the
    arrow is bare.  Slot 3 compares its first arrow code with '1Loop', so code 1 gives NULL."""
    b, c = F.col("chokyo_basho"), F.col("chokyo_course")
    pool, hill = b == codes.POOL, c == codes.HILL
    none_s = F.lit(None).cast("string")

    def raw(t: str) -> Column:
        return F.col(f"chokyo_{t}")

    def masked_text(t: str, cond: Column) -> Column:
        return F.when(cond, none_s).otherwise(raw(t))

    t8, t7, t6 = (masked_text(t, hill | pool) for t in ("8f", "7f", "6f"))
    t5, t4 = masked_text("5f", pool), masked_text("4f", pool)
    t3 = F.when(hill, raw("4f")).when(pool, none_s).otherwise(raw("3f"))
    t1 = masked_text("1f", pool)
    n5, n4, n3 = parse_double(raw("5f")), parse_double(raw("4f")), parse_double(raw("3f"))
    arrows_slot3 = {("1Loop" if k == "1" else k): v for k, v in codes.TREND_ARROW.items()}
    d = parse_ymd(raw("nengappi"))
    return [
        raw("flag"), flag(raw("flag") == "1").alias("chokyo_flag_label"),
        raw("kijosha"), raw("nengappi"), d.alias("chokyo_nengappi_date"),
        b, c,
        F.when(hill, F.lit(codes.COURSE_KIND_HILL)).otherwise(F.lit(codes.COURSE_KIND_COURSE)).alias("chokyo_course_kubun"),
        place_course_label(b, c).alias("chokyo_basho_course_label"),
        raw("babajotai"),
        F.when(hill | pool, raw("6f")).alias("hanro_pool_kaisu"),
        t8.alias("chokyo_8f"), parse_double(t8).alias("chokyo_8f_float"),
        t7.alias("chokyo_7f"), parse_double(t7).alias("chokyo_7f_float"),
        t6.alias("chokyo_6f"), parse_double(t6).alias("chokyo_6f_float"),
        t5.alias("chokyo_5f"), parse_double(t5).alias("chokyo_5f_float"),
        t4.alias("chokyo_4f"), parse_double(t4).alias("chokyo_4f_float"),
        t3.alias("chokyo_3f"), parse_double(t3).alias("chokyo_3f_float"),
        F.round(F.when(pool, F.lit(None).cast("double")).when(hill, n4 - (n5 - n4)).otherwise(n3 - (n4 - n3)), 1)
        .alias("chokyo_2f_float"),
        t1.alias("chokyo_1f"), parse_double(t1).alias("chokyo_1f_float"),
        raw("ichidori"), lane_label(raw("ichidori"), passthrough=False).alias("chokyo_ichidori_label"),
        raw("ashiiro"), effort_label(raw("ashiiro"), passthrough=False).alias("chokyo_ashiiro_label"),
        raw("yajirushi"),
        F.when(F.col("chokyo_data_kubun") == "3", decode(raw("yajirushi"), arrows_slot3))
        .otherwise(decode(raw("yajirushi"), codes.TREND_ARROW)).alias("chokyo_yajirushi_label"),
        raw("reigai"),
    ]
