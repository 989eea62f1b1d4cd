"""Runner-level operators: decoded labels, parsed numbers, previous start, results, payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.functions import codes
from furlong.functions.columns import bands, col, decode, flag, parse_double, parse_int, tenths, tokyo_hhmm


def runner_label_columns() -> list[Column]:
    return [
        decode("seibetsu_code", codes.SEX).alias("seibetsu_code_label"),
        decode("kishu_tozai_shozoku_code", codes.JOCKEY_REGION).alias("kishu_tozai_shozoku_code_label"),
        decode("kishu_minarai_code", codes.APPRENTICE).alias("kishu_minarai_code_label"),
        decode("kishu_shozokubasho_code", codes.AFFILIATION).alias("kishu_shozokubasho_code_label"),
        decode("chokyoshi_shozokubasho_code", codes.AFFILIATION).alias("chokyoshi_shozokubasho_code_label"),
        decode("chokyoshi_tracen_kubun", codes.TRAINING_CENTRE).alias("chokyoshi_tracen_kubun_label"),
        flag(F.col("blinker_shiyo_kubun") == "1").alias("blinker_shiyo_kubun_label"),
        flag(F.col("kishu_norikawari_kubun") == "1").alias("kishu_norikawari_kubun_label"),
        parse_int("barei").alias("barei_num"),
    ]


def rotation_columns() -> list[Column]:
    """Rotation labels without leading zeros (non-numbers pass) and the layoff label from the
    first rotation slot that is not NULL ('' counts as filled)."""
    out = []
    for k in range(1, 9):
        r = F.col(f"rotation{k}")
        out.append(F.coalesce(parse_int(r).cast("string"), r).alias(f"rotation{k}_label"))
    layoff = None
    for k, label in enumerate(codes.LAYOFF, start=1):
        cond = F.col(f"rotation{k}").isNotNull()
        layoff = F.when(cond, F.lit(label)) if layoff is None else layoff.when(cond, F.lit(label))
    return out + [layoff.alias("zensou_kankaku")]


def draw_columns(field_size: Column) -> list[Column]:
    """Draw class from field size and frame, and an even horse-number flag."""
    waku = F.col("wakuban")
    draw = (F.when(field_size <= 8, F.lit(codes.DRAW_MIDDLE))
            .when(waku == "1", F.lit(codes.DRAW_INNER))
            .when(waku == "8", F.lit(codes.DRAW_OUTER))
            .otherwise(F.lit(codes.DRAW_MIDDLE)))
    return [draw.alias("waku_kubun"), flag(F.pmod(parse_int("umaban"), F.lit(2)) == 0).alias("umaban_even")]


def weight_band(weight_text: Column) -> Column:
    return bands(parse_int(weight_text), codes.WEIGHT_BANDS)


def travel_columns() -> list[Column]:
    t, v = F.col("chokyoshi_tracen_kubun"), F.col("keibajo_code")
    west_to_east = (t == "1") & v.isin("04", "05", "07", "06")
    east_to_west = t.isin("2", "3") & v.isin("00", "01", "03", "02")
    return [flag(west_to_east).alias("ensei_kansai_to_kantou_flag"),
            flag(east_to_west).alias("ensei_kantou_to_kansai_flag"),
            flag(west_to_east | east_to_west).alias("ensei_flag")]


def previous_start_columns() -> list[Column]:
    """Previous start of the same horse, ordered by start (NULL first) then runner id.

    Needs `ketto_toroku_bango`, `hasso_date`, `race_code_uma_kol`, `bataiju`, `kyori` (int),
    `kyori_kubun` and `track_code1_dirtsiba_label`.  One window spec, so one sort.
    """
    w = Window.partitionBy("ketto_toroku_bango").orderBy(F.col("hasso_date").asc_nulls_first(),
                                                         F.col("race_code_uma_kol").asc_nulls_first())
    return [
        F.lag("bataiju").over(w).alias("bataiju_zensou"),
        F.lag("kyori").over(w).alias("kyori_zensou"),
        F.lag("kyori_kubun").over(w).alias("kyori_kubun_zensou"),
        F.lag("track_code1_dirtsiba_label").over(w).alias("track_code1_label_dirtsiba_zensou"),
    ]


def transition_columns() -> list[Column]:
    k, kz = F.col("kyori"), F.col("kyori_zensou")
    s, sz = F.col("track_code1_dirtsiba_label"), F.col("track_code1_label_dirtsiba_zensou")
    return [flag(k > kz).alias("kyori_extension_flag"),
            flag(k < kz).alias("kyori_shortening_flag"),
            flag((sz == codes.TURF) & (s == codes.DIRT)).alias("siba_to_dirt_flag"),
            flag((sz == codes.DIRT) & (s == codes.TURF)).alias("dirt_to_siba_flag")]


def final_odds_columns() -> list[Column]:
    pop = F.col("tansho_ninkijun")
    sentinel = pop.isin("34", "35")
    return [
        parse_int("kakutei_chakujun").alias("kakutei_chakujun_num"),
        parse_int(pop).alias("tansho_ninkijun_num"),
        F.when(sentinel, F.lit("00")).otherwise(pop).alias("kakutei_tansho_ninkijun"),
        F.when(sentinel, F.lit(0).cast("bigint")).otherwise(parse_int(pop)).alias("kakutei_tansho_ninkijun_num"),
        tenths("tansho_odds").alias("tansho_odds_float"),
        parse_int("zogen_sa").alias("zogen_sa_num"),
        parse_int("record_shisu").alias("record_shisu_num"),
    ]


def payout_columns() -> list[Column]:
    """Win payout for finish '01' and place payout for '01'-'03' from the highest-numbered
    filled slot ('' counts as filled); never matched to the horse number, else '0'."""
    fin = F.col("kakutei_chakujun")

    def last_filled(kind: str, n: int) -> Column:
        out = None
        for k in range(n, 0, -1):
            cond = F.col(f"{kind}{k}_umaban").isNotNull()
            val = F.col(f"{kind}{k}_haraimodoshikin")
            out = F.when(cond, val) if out is None else out.when(cond, val)
        return out.otherwise(F.lit("0"))

    win = F.when(fin == "01", last_filled("tansho", 3)).otherwise(F.lit("0"))
    place = F.when(fin.isin("01", "02", "03"), last_filled("fukusho", 5)).otherwise(F.lit("0"))
    return [win.alias("tansho_haraimodoshi"), parse_int(win).alias("tansho_haraimodoshi_num"),
            place.alias("fukusho_haraimodoshi"), parse_int(place).alias("fukusho_haraimodoshi_num")]


def own_number_payouts() -> tuple[Column, Column]:
    """Win and place payout for the runner's own horse number, summed over the race's payout slots.

    Numbers are compared as integers; missing or malformed payouts count 0.
    """
    def paid(kind: str, slots: int) -> Column:
        own = parse_int("umaban")
        each = [F.when(parse_int(f"{kind}{k}_umaban") == own, F.coalesce(parse_int(f"{kind}{k}_haraimodoshikin"), F.lit(0))).otherwise(0)
                for k in range(1, slots + 1)]
        return sum(each, F.lit(0).cast("bigint"))

    return paid("tansho", 3), paid("fukusho", 5)


def finish_time_columns() -> list[Column]:
    s = F.col("soha_time")
    c1, c23, c4 = F.substring(s, 1, 1), F.substring(s, 2, 2), F.substring(s, 4, 1)
    label = F.concat(c1, F.lit("分"), c23, F.lit("."), c4, F.lit("秒"))
    seconds = parse_double(c1) * 60 + parse_double(c23) + parse_double(c4) / 10
    return [label.alias("soha_time_label"), seconds.alias("soha_time_float")]


def margin_columns() -> list[Column]:
    c1, c2 = F.col("chakusa_code1"), F.col("chakusa_code2")
    whole = (F.when(c1.isNull() | (c1 == " "), F.lit(""))
             .otherwise(F.concat(parse_int(c1).cast("string"), F.lit("馬身"))))
    fraction = decode(c2, codes.MARGIN_FRACTION, F.lit(""))
    return [parse_int(c1).alias("chakusa_code1_num"),
            decode(c2, codes.MARGIN_FRACTION).alias("chakusa_code2_label"),
            F.nullif(F.concat(whole, fraction), F.lit("")).alias("chakusa_label")]


def corner_label(c: Column) -> Column:
    """Numeric corner positions padded to two characters; others pass unchanged."""
    return F.when(parse_int(c).isNull(), c).otherwise(F.lpad(c, 2, "0"))


def result_label_columns() -> list[Column]:
    return [
        decode("ijo_kubun_code1", codes.INCIDENT1).alias("ijo_kubun_code1_label"),
        decode("ijo_kubun_code2", codes.INCIDENT2).alias("ijo_kubun_code2_label"),
        decode("corner4_ichidori", codes.LAST_CORNER_LANE).alias("corner4_ichidori_label"),
        flag(F.col("record_flag") == "1").alias("record_flag_label"),
        parse_int("nyusen_juni").alias("nyusen_juni_num"),
        *[corner_label(F.col(f"corner{k}_juni")).alias(f"corner{k}_juni_label") for k in range(1, 5)],
    ]


def runner_number_columns() -> list[Column]:
    return [
        tenths("futan_juryo").alias("futan_juryo_float"),
        tenths("rating").alias("rating_float"),
        *[tenths(f"speed_shisu{k}").alias(f"speed_shisu{k}_float") for k in range(1, 6)],
        tenths("time_sa").alias("time_sa_float"),
        tenths("zenhan_3f").alias("zenhan_3f_float"),
        tenths("kohan_3f").alias("kohan_3f_float"),
    ]


def live_odds_columns() -> list[Column]:
    return [parse_int("TanshoNinkijun").alias("sokuhou_tansho_ninkijun_num"),
            parse_double("TanshoOdds").alias("sokuhou_tansho_odds_float"),
            tokyo_hhmm("HappyoTsukihiJifun").alias("sokuhou_happyo_tsukihi_jifun")]


def latest_live_odds(odds: DataFrame) -> DataFrame:
    """One live-odds row per runner: the latest announcement, ties to the greatest popularity
    then odds text.  A max over a struct is a plain aggregate, so Spark combines it map-side
    before the shuffle; a runner announced many times never gathers in one task."""
    best = F.max(F.struct("HappyoTsukihiJifun", "TanshoNinkijun", "TanshoOdds")).alias("b")
    return (odds.groupBy("RaceUmaCode").agg(best)
            .select("RaceUmaCode", "b.TanshoNinkijun", "b.TanshoOdds", "b.HappyoTsukihiJifun"))


def finisher_filter(finish_text: str | Column = "kakutei_chakujun") -> Column:
    """Integer finish position of at least 1 ('00', NULL, junk and missing results drop)."""
    return parse_int(col(finish_text)) >= 1
