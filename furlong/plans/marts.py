"""The six analysis tables (marts), each a declarative Spark plan over the raw sources.

Plans are built from DataFrame operators only; Catalyst prunes the columns a caller does
not use, pushes filters into the Parquet scans and AQE picks broadcast or sort-merge joins
from measured sizes.  Joins are grouped by key so each shuffle of the large entry table is
reused by the windows that follow it:

    race id    : the only exchange of the wide entry rows; tables keyed by runner are joined on
                 race id + runner id.  Marks, previous start and pedigree come from narrow rows
                 of their own, which name the entry row they belong to by its digest
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.functions import codes
from furlong.functions.columns import decode, parse_int, parse_ymd, race_prefix, start_time, tenths
from furlong.operators import marks, partner, race, runner, workout
from furlong.plans.packing import packed, text_columns, unpacked
from furlong.session import run_folder
from furlong.sources.scan import Sources, dealt, growing

RACE_COLUMNS_SHARED_WITH_RUNNERS = [
    "race_code_kol", "race_code_jvd", "hasso_date", "kaiji", "nichiji", "race_bango", "race_bango_num",
    "keibajo_code_jvd", "keibajo_code_kol", "created", "modified",
]


def run_instant(now: _dt.datetime | None = None) -> Column:
    """The run's start instant as one literal, so every row of a run carries the same value."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(now).cast("timestamp")


# ---------------------------------------------------------------- schedule and race


def mart_schedule(card: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Race-day calendar: one row per distinct card date, with the day's first and last second.

    `distinct` is a partial (map-side) aggregation on one short column, so a day holding a
    large share of races never concentrates raw rows in one task.
    """
    ts = run_instant(now)
    days = card.select(F.col("kaisai_nengappi").alias("id")).distinct()
    return days.select(
        "id",
        F.substring("id", 1, 4).alias("year"),
        F.substring("id", 5, 4).alias("month_day"),
        F.to_timestamp_ntz(F.concat("id", F.lit(" 00:00:00")), F.lit("yyyyMMdd HH:mm:ss")).alias("period1_start"),
        F.to_timestamp_ntz(F.concat("id", F.lit(" 23:59:59")), F.lit("yyyyMMdd HH:mm:ss")).alias("period2_end"),
        ts.alias("created"),
        ts.alias("modified"),
    )


def mart_race(card: DataFrame, result: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """One labelled row per card row (56 columns): card left-joined with its result."""
    return race.join_race_result(card, result).select(*race.mart_race_columns(run_instant(now)))


# ---------------------------------------------------------------- runner mart stages

_CARD_FOR_RUNNERS = ["hasso_jikoku", "kyori", "toroku_tosu", "kyoso_joken_kubun"]
_RESULT_FOR_RUNNERS = (["track_code1_dirtsiba"]
                       + [f"tansho{k}_{p}" for k in range(1, 4) for p in ("umaban", "haraimodoshikin")]
                       + [f"fukusho{k}_{p}" for k in range(1, 6) for p in ("umaban", "haraimodoshikin")])


COPIES = "_copies"
COPY = "_copy"


def collapse_copies(entries: DataFrame) -> DataFrame:
    """Exact repeated entry rows become one row with their count in `_copies`.

    The count is a plain aggregate, combined map-side before the shuffle, so however many
    re-deliveries of one entry arrive, they never gather in one task; windows then weigh
    each row by its count and `expand_copies` restores the rows at the end.
    """
    return entries.groupBy(*entries.columns).agg(F.count(F.lit(1)).alias(COPIES))


#: Deliveries of one runner id from which its copies are collapsed before they are brought to its race.
MANY = 1000
#: Number of an entry row among its equals.
NTH = "_nth"


def collapse_large_groups(entries: DataFrame) -> DataFrame:
    """Entry rows with `_copies`: collapsed where a runner id has many rows, single rows elsewhere.

    Collapsing exchanges whole rows, which only large groups are worth.  At most one runner id in
    `MANY` rows has that many, so these ids are few and sent to all tasks.
    """
    runner_id = "race_code_uma_kol"
    many = F.broadcast(entries.groupBy(runner_id).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MANY).select(runner_id))
    return (entries.join(many, runner_id, "left_anti").withColumn(COPIES, F.lit(1).cast("bigint"))
            .unionByName(collapse_copies(entries.join(many, runner_id, "left_semi"))))


def expand_copies(frame: DataFrame, count: str = COPIES) -> DataFrame:
    """One row per original copy again, numbered 1.. in `_copy` (a per-row generator)."""
    return frame.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count))).alias(COPY))


#: Digest of an entry row over all its columns; tells apart the deliveries of one runner id.
ROW = "_row"


def with_row_digest(entries: DataFrame) -> DataFrame:
    columns = [F.col(c) for c in entries.columns]
    return entries.withColumn(ROW, F.xxhash64(*columns, *[c.isNull() for c in columns]))


def by_race(rows: DataFrame, size: int = 0) -> DataFrame:
    """Rows with a runner id, partitioned by race like the entries, which then stay where they are in a join.

    With the `size` of the entries given, into as many partitions as `dealt` makes of narrow rows."""
    raced = rows.withColumn("race_code_kol", race_prefix("race_code_uma_kol")).repartition("race_code_kol")
    return dealt(raced, size, "race_code_kol")  # the latter partitioning replaces the former


def runner_race_frame(src: Sources, entries: DataFrame | None = None, size: int = 0) -> DataFrame:
    """Entries with their runner result, card and race result, plus start time, distance,
    distance class and surface label.

    Entries are hash-partitioned by race id once; the runner result is joined on (race id,
    runner id), which that partitioning already satisfies, so the entry rows are not shuffled
    again for it, nor for the marks that the runner mart joins next.  `size` is that which `entries`
    were partitioned with.
    """
    sei2 = by_race(src.sei2, size)
    card = src.den1.select("race_code_kol", *_CARD_FOR_RUNNERS)
    res = src.sei1.select("race_code_kol", *_RESULT_FOR_RUNNERS)
    card_res = card.join(res, "race_code_kol", "left")
    entries = by_race(src.den2) if entries is None else entries
    keys = ["race_code_kol", "race_code_uma_kol"]
    joined = dealt(entries.join(sei2, keys, "left"), size, "race_code_kol").join(card_res, "race_code_kol", "left")
    kyori = parse_int("kyori")
    return joined.select(
        *[c for c in joined.columns if c != "kyori"],
        start_time("kaisai_nengappi", "hasso_jikoku").alias("hasso_date"),
        kyori.alias("kyori"),
        race.distance_class(kyori).alias("kyori_kubun"),
        decode("track_code1_dirtsiba", codes.SURFACE).alias("track_code1_dirtsiba_label"),
        parse_int("toroku_tosu").alias("toroku_tosu_num"),
    )


#: What the workout ranks of an entry depend on, besides its race.
_RANKED = ["ketto_toroku_bango", "chokyo_basho", "chokyo_course", "sel_6f", "sel_4f", "sel_1f"]
WEIGHT = "_weight"
#: What an entry row is joined on, in this order; joins on a runner id use the first two and the same sorting.
ENTRY = ["race_code_kol", "race_code_uma_kol", ROW]


def mark_rows(src: Sources, with_odds: bool = True, by_row: bool = False, size: int = 0) -> DataFrame:
    """Narrow entry rows for the workout ranks, hash partitioned by race.

    Ranks count an entry once per copy and per matching pedigree row.  Equal rows are collapsed
    into one with that count in `_weight`, so a large group of copies never sits in one task.
    With `by_row` they stay apart by the digest of their entry row.  `size` is that of `by_race`.
    """
    ket = (src.ket.groupBy(F.col("ketto_toroku_bango_kol").alias("ketto_toroku_bango"))
           .agg(F.count(F.lit(1)).alias("_ket_rows")))
    entries = workout.with_selected_slot(with_row_digest(src.den2) if by_row else src.den2).select(
        "race_code_uma_kol", *([ROW] if by_row else []), *_RANKED)
    rows = (dealt(collapse_copies(entries), size, "ketto_toroku_bango").join(ket, "ketto_toroku_bango", "left")
            .withColumn(WEIGHT, F.col(COPIES) * F.coalesce(F.col("_ket_rows"), F.lit(1))))
    if with_odds:
        odds = src.odds_forecast.withColumnRenamed("RaceUmaCode", "race_code_uma_kol")
        rows = dealt(rows, size, "race_code_uma_kol").join(odds, "race_code_uma_kol", "left")
    return by_race(rows, size)


def with_runner_marks(frame: DataFrame, src: Sources) -> DataFrame:
    """Joins forecast odds, ranks, points, bands and tip marks to entries with their row digest.

    The windows run over `mark_rows`; the wide rows meet their results within the partitioning
    by race that they have.  Rows without a runner id get no marks.
    """
    rows = mark_rows(src, by_row=True)
    marked = marks.with_marks(rows, weight=WEIGHT)
    return frame.join(marked.select(*ENTRY, *[c for c in marked.columns if c not in rows.columns]), ENTRY, "left")


def with_previous_start_and_pedigree(frame: DataFrame, src: Sources) -> DataFrame:
    """Previous start of the horse (lag over its entries) and its pedigree rows.

    The lag runs over narrow entry rows before their pedigree join, so a repeated pedigree row
    never becomes its own previous start; window and join share the horse-id partitioning.  The
    wide rows are joined to the outcome where they are.
    """
    starts = runner_race_frame(src, by_race(collapse_copies(with_row_digest(src.den2).select(
        "race_code_uma_kol", "ketto_toroku_bango", "kaisai_nengappi", ROW))))
    lags = runner.previous_start_columns()
    ket = src.ket.withColumnRenamed("ketto_toroku_bango_kol", "ketto_toroku_bango")
    found = (starts.select(*ENTRY, "ketto_toroku_bango", *lags).dropDuplicates(["ketto_toroku_bango", *ENTRY]).join(ket, "ketto_toroku_bango", "left")
             .drop("ketto_toroku_bango").repartition("race_code_kol"))
    return frame.join(found, ENTRY, "left")


def live_odds_for_runners(src: Sources, live_odds: str) -> DataFrame:
    odds = src.odds_live
    if live_odds == "latest":
        odds = runner.latest_live_odds(odds)
    elif live_odds != "all":
        raise ValueError("live_odds must be 'all' or 'latest'")
    return odds.withColumnRenamed("RaceUmaCode", "race_code_uma_kol")


def runner_frame(src: Sources, live_odds: str = "all") -> DataFrame:
    """All runner inputs joined, before the final projection of the runner mart.

    The entry rows are exchanged by race id once and stay there; all that is joined comes to
    them.  Their texts are packed until all joins are done, so the exchange and the sorting take
    little memory and disk.  Large groups of repeated rows are collapsed before (see `collapse_large_groups`).

    `live_odds='all'` keeps every announcement (several announcements multiply the entry);
    `'latest'` keeps the latest announcement per runner.
    """
    texts = text_columns(src.den2, keep=["race_code_uma_kol", "ketto_toroku_bango", "kaisai_nengappi"])
    entries = by_race(collapse_large_groups(packed(with_row_digest(src.den2), texts)))
    # Numbered first: the sorting for this window serves all joins after it.
    entries = entries.withColumn(NTH, F.row_number().over(Window.partitionBy(*ENTRY).orderBy(ROW)))
    frame = with_previous_start_and_pedigree(with_runner_marks(runner_race_frame(src, entries), src), src)
    lookup = partner.asof_partner_join(src.den2, src.den1).select(
        "race_code_uma_kol",
        F.col("race_code_uma_kol_partner"),
        F.col("race_code_kol_partner"),
        F.col("kyoso_joken_kubun").alias("partner_kyoso_joken_kubun"))
    for known in (lookup, src.com1, live_odds_for_runners(src, live_odds)):
        frame = frame.join(by_race(known), ENTRY[:2], "left")
    return workout.with_selected_slot(unpacked(expand_with_previous_start(frame), texts))


def expand_with_previous_start(frame: DataFrame) -> DataFrame:
    """Expand collapsed copies of rows that carry a previous start computed over the
    collapsed rows.  Copies sit next to each other in the previous-start order: the first
    copy follows the horse's previous start, each further copy follows its own twin."""
    own = {"bataiju_zensou": "bataiju", "kyori_zensou": "kyori", "kyori_kubun_zensou": "kyori_kubun",
           "track_code1_label_dirtsiba_zensou": "track_code1_dirtsiba_label"}
    expanded = expand_copies(frame)
    first = F.col(COPY) == 1
    if NTH in frame.columns:
        first = first & (F.col(NTH) == 1)
    return expanded.select(
        *[c for c in expanded.columns if c not in own],
        *[F.when(first, F.col(lag)).otherwise(F.col(mine)).alias(lag) for lag, mine in own.items()])


def _ids() -> list[Column]:
    jvd = race.jvd_venue("keibajo_code")
    rid = race.jvd_race_id("kaisai_nengappi", jvd, "kaisai_kaiji", "kaisai_nichiji", "race_num")
    return [
        F.col("race_code_uma_kol"),
        F.concat(rid, F.col("umaban")).alias("race_code_uma_jvd"),
        F.col("race_code_kol"),
        rid.alias("race_code_jvd"),
        jvd.alias("keibajo_code_jvd"),
        F.col("keibajo_code").alias("keibajo_code_kol"),
        F.col("hasso_date"),
        F.col("kaisai_kaiji").alias("kaiji"),
        F.col("kaisai_kaiji").alias("nichiji"),  # the runner table carries the meeting here too
    ]


def with_runner_features(frame: DataFrame) -> DataFrame:
    """Adds the decoded and parsed per-runner features the runner mart lists by name."""
    return frame.select(
        "*",
        *runner.runner_label_columns(),
        *workout.workout_course_columns(),
        *workout.workout_rider_columns(),
        *workout.workout_label_columns(),
        *partner.partner_note_columns(),
        *partner.partner_class_columns(F.col("partner_kyoso_joken_kubun"), F.col("kyoso_joken_kubun"),
                                       F.col("chokyo_awase")),
        *runner.rotation_columns(),
        *runner.final_odds_columns(),
        *runner.finish_time_columns(),
        *runner.margin_columns(),
        *runner.result_label_columns(),
    )


def mart_runner_columns(now: Column) -> list[Column]:
    """The 333 columns of the runner mart, in the published order."""
    wt = workout.workout_time_columns()
    pay = runner.payout_columns()
    lo = runner.live_odds_columns()
    c = F.col
    speed = []
    for k in range(1, 6):
        speed += [c(f"speed_shisu{k}").alias(f"speed_sisu_last_{k}"),
                  tenths(f"speed_shisu{k}").alias(f"speed_sisu_last_{k}_float")]
    rotations = []
    for k in range(1, 9):
        rotations += [c(f"rotation{k}"), c(f"rotation{k}_label")]
    corners = []
    for k in range(1, 5):
        corners += [c(f"corner{k}_juni"), c(f"corner{k}_juni_label")]
    return [
        *_ids(),
        c("wakuban"), c("race_num").alias("race_bango"), parse_int("race_num").alias("race_bango_num"),
        c("umaban"), parse_int("umaban").alias("umaban_num"),
        c("bamei"), c("rating"), tenths("rating").alias("rating_float"),
        c("seibetsu_code"), c("seibetsu_code_label"),
        c("barei"), c("barei_num"),
        c("futan_juryo"), tenths("futan_juryo").alias("futan_juryo_float"),
        c("blinker_shiyo_kubun"), c("blinker_shiyo_kubun_label"),
        c("kyuyo_riyu"), c("banushimei"), c("banushimei_ryakusho"),
        c("ketto_toroku_bango").alias("ketto_toroku_bango_kol"),
        c("ketto1_f_hanshoku_toroku_bango"), c("ketto1_f_bamei"),
        c("ketto2_m_hanshoku_toroku_bango"), c("ketto2_m_bamei"),
        c("ketto5_mf_hanshoku_toroku_bango"), c("ketto5_mf_bamei"),
        c("kishu_code"), c("kishumei"), c("kishumei_ryakusho"),
        c("kishu_tozai_shozoku_code"), c("kishu_tozai_shozoku_code_label"),
        c("kishu_minarai_code"), c("kishu_minarai_code_label"),
        c("kishu_shozokubasho_code"), c("kishu_shozokubasho_code_label"),
        c("kishu_shozoku_chokyoshi_code"),
        c("kishu_norikawari_kubun"), c("kishu_norikawari_kubun_label"),
        c("chokyoshi_code"), c("chokyoshimei"), c("chokyoshimei_ryakusho"),
        c("chokyoshi_shozokubasho_code"), c("chokyoshi_shozokubasho_code_label"),
        c("chokyoshi_tracen_kubun"), c("chokyoshi_tracen_kubun_label"),
        c("chokyo_flag"), c("chokyo_flag_label"),
        c("chokyo_kijosha"), c("chokyo_kijosha_kubun"), c("chokyo_kijosha_equal_kishumei_flag"),
        c("chokyo_nengappi"), c("chokyo_nengappi_label"), c("chokyo_nengappi_date"),
        c("chokyo_basho"), c("chokyo_course"), c("chokyo_course_kubun"), c("chokyo_basho_course_label"),
        c("chokyo_babajotai"),
        *wt,
        *workout.workout_lap_columns(),
        workout.lap_pattern_column(),
        *workout.standard_time_columns(),
        *workout.workout_band_columns(),
        c("chokyo_ichidori"), c("chokyo_ichidori_label"), c("chokyo_ichidori_furi_win_flag"),
        c("chokyo_ashiiro"), c("chokyo_ashiiro_label"),
        c("chokyo_yajirushi"), c("chokyo_yajirushi_label"),
        c("chokyo_reigai"), c("chokyo_awase"), c("chokyo_awase_uma_bamei"),
        c("race_code_uma_kol_partner").alias("chokyo_awase_uma_race_code_uma_kol"),
        c("race_code_kol_partner").alias("chokyo_awase_uma_race_code_kol"),
        c("chokyo_awase_uma_class"),
        c("chokyo_awase_uma_kaku_kubun"),
        c("chokyo_awase_uma_kakuue_win_flag"),
        c("chokyo_awase_time_sa_float"), c("chokyo_awase_kubun"),
        c("chokyo_awase_flag"), c("chokyo_awase_flag_label"),
        c("chokyo_tanpyo"),
        c("chokyo_honsu_course"), c("chokyo_honsu_course_num"),
        c("chokyo_honsu_hanro"), c("chokyo_honsu_hanro_num"),
        c("chokyo_honsu_pool"), c("chokyo_honsu_pool_num"),
        *workout.workout_slots_wide_columns(),
        *speed,
        *rotations, c("zensou_kankaku"),
        *runner.draw_columns(c("toroku_tosu_num"))[:1],
        c("bataiju"), runner.weight_band(c("bataiju")).alias("bataiju_kubun"),
        c("bataiju_zensou"), runner.weight_band(c("bataiju_zensou")).alias("bataiju_kubun_zensou"),
        runner.draw_columns(c("toroku_tosu_num"))[1],
        c("kyori_kubun_zensou"),
        *runner.transition_columns()[:2],
        *runner.travel_columns(),
        c("track_code1_label_dirtsiba_zensou"),
        *runner.transition_columns()[2:],
        c("record_shisu"), c("record_shisu_num"),
        c("zogen_sa"), c("zogen_sa_num"),
        c("tansho_ninkijun"), c("tansho_ninkijun_num"),
        c("tansho_odds"), c("tansho_odds_float"),
        *lo,
        c("kakutei_tansho_ninkijun"), c("kakutei_tansho_ninkijun_num"),
        c("tansho_odds").alias("kakutei_tansho_odds"), tenths("tansho_odds").alias("kakutei_tansho_odds_float"),
        c("kakutei_chakujun"), c("kakutei_chakujun_num"),
        *pay,
        c("ijo_kubun_code1"), c("ijo_kubun_code1_label"),
        c("ijo_kubun_code2"), c("ijo_kubun_code2_label"),
        c("nyusen_juni"), c("nyusen_juni_num"),
        c("record_flag"), c("record_flag_label"),
        c("soha_time"), c("soha_time_label"), c("soha_time_float"),
        c("chakusa_code1"), c("chakusa_code1_num"),
        c("chakusa_code2"), c("chakusa_code2_label"), c("chakusa_label"),
        c("time_sa"), tenths("time_sa").alias("time_sa_float"),
        c("zenhan_3f"), tenths("zenhan_3f").alias("zenhan_3f_float"),
        c("kohan_3f"), tenths("kohan_3f").alias("kohan_3f_float"),
        *corners,
        c("corner4_ichidori"), c("corner4_ichidori_label"),
        c("comment_kishu_kyusha"), c("comment_next"), c("comment_last"),
        c("yosou_tansho_ninkijun_num"), c("yosou_tansho_odds_float"),
        c("shirushi_hanro_4f_flag"), c("shirushi_hanro_1f_flag"), c("shirushi_wood_6f_flag"),
        c("shirushi_wood_1f_flag"), c("shirushi_point"),
        c("shirushi_kubun_yosou_tansho_ninkijun"), c("shirushi_kubun_rank"),
        c("shirushi_shirushi_label"), c("shirushi_shirushi_num"),
        now.alias("created"), now.alias("modified"),
    ]


def use_wide_plan_settings(spark) -> None:
    """Settings the runner plans rely on.

    Catalyst's constraint propagation grows exponentially with the number of aliased
    columns in one projection (several hundred here), which stalls optimisation of any
    filter or join placed above it; filters are still pushed down without it.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    # Runner-keyed sides are joined on (race id, runner id) to entries already hash
    # partitioned by race id; let the join accept that partitioning on the leading key.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def mart_runner(src: Sources, now: _dt.datetime | None = None, live_odds: str = "all") -> DataFrame:
    """The wide runner table: one row per entry (times its pedigree and live-odds rows)."""
    use_wide_plan_settings(src.spark)
    return with_runner_features(runner_frame(src, live_odds)).select(*mart_runner_columns(run_instant(now)))


def latest_deliveries(entries: DataFrame) -> DataFrame:
    """The latest delivery of each runner id (greatest `modified`; rows equal in runner id and
    `modified` are copies and count once).  A plain maximum, combined before the only exchange."""
    runner_id = "race_code_uma_kol"
    others = [c for c in entries.columns if c not in (runner_id, "modified")]
    latest = entries.where(F.col(runner_id).isNotNull()).groupBy(runner_id).agg(F.max(F.struct("modified", *others)).alias("latest"))
    return latest.select(runner_id, "latest.*").select(*entries.columns)


def with_latest_deliveries(src: Sources, entries: DataFrame | None = None) -> Sources:
    """The sources with the latest delivery of each of the `entries` and one row per pedigree record.

    The runner table reads its entries several times, so the latest ones are found once and stored in a folder of the run.
    """
    entries = src.den2 if entries is None else entries
    path = run_folder(src.spark, "latest-deliveries")
    texts = text_columns(entries, keep=["race_code_uma_kol"])
    unpacked(latest_deliveries(packed(entries, texts)), texts).select(*entries.columns).write.parquet(path)
    latest = Sources(src.spark, src.root, src.validate, src.odds_root, dict(src._frames))
    latest._frames["kol_den2"] = growing(src.spark.read.schema(entries.schema).parquet(path))
    latest._frames["kol_ket"] = src.ket.dropDuplicates(["ketto_toroku_bango_kol"])
    return latest


def mart_runner_latest(src: Sources, now: _dt.datetime | None = None) -> DataFrame:
    """The runner table with one row per runner id: the latest delivery of the entry, one row
    per distinct pedigree record and the latest live-odds announcement."""
    return mart_runner(with_latest_deliveries(src), now, live_odds="latest")


# ---------------------------------------------------------------- workout, details, cross-tab


def mart_workout(entries: DataFrame) -> DataFrame:
    """Long workout table: one row per entry and recorded slot, long-layout times and labels."""
    slots = workout.unpivot_slots(entries)
    jvd = race.jvd_venue("keibajo_code")
    rid = race.jvd_race_id("kaisai_nengappi", jvd, "kaisai_kaiji", "kaisai_nichiji", "race_num")
    return slots.select(
        F.concat("race_code_uma_kol", "chokyo_data_kubun").alias("race_code_uma_chokyodatakubun_kol"),
        "race_code_uma_kol",
        F.concat(rid, F.col("umaban")).alias("race_code_uma_jvd"),
        race_prefix("race_code_uma_kol").alias("race_code_kol"),
        rid.alias("race_code_jvd"),
        "chokyo_data_kubun",
        F.col("ketto_toroku_bango").alias("ketto_toroku_bango_kol"),
        "bamei",
        "data_sakusei_ymd",
        parse_ymd("data_sakusei_ymd").alias("data_sakusei_date"),
        *workout.long_layout_columns(),
        "created", "modified",
    )


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, key: str, size: int = 0) -> DataFrame:
    """Left equi-join in which rows with a NULL key are spread over all partitions.

    NULL keys never match, but a sort-merge join would still hash all of them into one
    partition; when a large share of rows has no key (local venues) that one task would
    carry them all.  Such rows join on a substitute key instead: a text no real key can
    equal (it starts with a NUL character) built from a hash of the whole row, so they
    spread evenly and still find no partner.  One join, one pass over the left side.
    Narrow rows are `dealt` by their `size`, if it is given.
    """
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    keyed = left.withColumn("_join_key", F.coalesce(F.col(key), spread))
    other = right.withColumnRenamed(key, "_join_key")
    return dealt(keyed, size, "_join_key").join(other, "_join_key", "left").drop("_join_key")


def _race_attributes(races: DataFrame) -> DataFrame:
    return races.drop(*[c for c in RACE_COLUMNS_SHARED_WITH_RUNNERS if c != "race_code_jvd"])


def _races_by_entry(races: DataFrame, entries: DataFrame) -> DataFrame:
    """Race attributes by the pairs of race ids that entries have, partitioned by race like the entries."""
    pairs = entries.select(race_prefix("race_code_uma_kol").alias("race_code_kol"), jvd_key().alias("race_code_jvd")).distinct()
    return pairs.join(_race_attributes(races), "race_code_jvd").repartition("race_code_kol")


def mart_runner_details(runners: DataFrame, races: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Finishers of the runner mart with their race's attributes by JV-Data race id (378 columns).

    Runners that are still being computed are partitioned by race.  With their `entries` given, the
    attributes are brought there, by the pairs of race ids that entries have, and no runner row moves.
    """
    use_wide_plan_settings(runners.sparkSession)
    finishers = runners.filter(F.col("kakutei_chakujun_num") >= 1)
    race_side = _race_attributes(races)
    if entries is None:
        joined = left_join_skipping_null_keys(finishers, race_side, "race_code_jvd")
    else:
        # A task has few races but many wide runner rows, so the races are hashed and the runners not sorted again.
        joined = finishers.join(_races_by_entry(races, entries).hint("shuffle_hash"), ["race_code_kol", "race_code_jvd"], "left")
    return joined.select(*runners.columns, *[c for c in race_side.columns if c != "race_code_jvd"])


#: The races of a runner by JV-Data race id, as a list: a card may occur twice.
RACES = "_races"


def runners_with_races(runners: DataFrame, races: DataFrame, entries: DataFrame) -> DataFrame:
    """The runner mart, still partitioned by race, with the attributes of each runner's races in `_races`.

    Both runner tables can be made from these rows one by one (see `details_of`).
    """
    found = _races_by_entry(races, entries)
    keys = ["race_code_kol", "race_code_jvd"]
    listed = found.groupBy(*keys).agg(F.collect_list(F.struct(*[c for c in found.columns if c not in keys])).alias(RACES))
    return runners.join(listed.hint("shuffle_hash"), keys, "left").select(*runners.columns, RACES)


def details_of(runners: DataFrame) -> DataFrame:
    """The details of `mart_runner_details`, from rows that have their races with them."""
    own = [c for c in runners.columns if c != RACES]
    return runners.filter(F.col("kakutei_chakujun_num") >= 1).select(*own, F.inline_outer(RACES))


def record_years(as_of: _dt.datetime) -> tuple[int, int]:
    """First year of the three before the Tokyo calendar year of `as_of`, and that year itself."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    year = (as_of + _dt.timedelta(hours=9)).year  # fixed +09:00
    return year - 3, year


def jvd_key() -> Column:
    """JV-Data race id of card or entry rows; NULL at local venues."""
    return race.jvd_race_id("kaisai_nengappi", race.jvd_venue("keibajo_code"), "kaisai_kaiji", "kaisai_nichiji", "race_num")


def trainer_rider_rows(src: Sources, as_of: _dt.datetime) -> DataFrame:
    """Finishing entries of the record's years with what the trainer x rider record needs.

    The years are tested on the race day too, so that they reach the scan of the entries.  Like the
    runner-details mart, an entry counts once per copy, pedigree row, live-odds announcement and card
    with its JV-Data race id, and its surface is that of this card's result: NULL at local venues.  Of
    the other joins only those that give a column are made.
    """
    first, end = record_years(as_of)
    day = F.col("kaisai_nengappi")
    frame = runner_race_frame(src, by_race(src.den2.filter((day >= f"{first}0101") & (day < f"{end}0101"))))
    ket = src.ket.select(F.col("ketto_toroku_bango_kol").alias("ketto_toroku_bango"))
    live = src.odds_live.select(F.col("RaceUmaCode").alias("race_code_uma_kol"))
    rows = (frame.filter(runner_finisher())
            .join(ket, "ketto_toroku_bango", "left")
            .join(live, "race_code_uma_kol", "left"))
    pay = runner.payout_columns()
    entries = workout.with_selected_slot(rows).select(
        "race_code_uma_kol", "hasso_date", "chokyoshi_code", "chokyoshimei",
        parse_int("kakutei_chakujun").alias("kakutei_chakujun_num"), "chokyo_kijosha",
        pay[1], pay[3], jvd_key().alias("race_code_jvd"),
    ).select("*", workout.rider_kind(F.col("chokyo_kijosha")).alias("chokyo_kijosha_kubun"))
    surface = decode("track_code1_dirtsiba", codes.SURFACE).alias("track_code1_dirtsiba_label")
    cards = race.join_race_result(src.den1, src.sei1).select(jvd_key().alias("race_code_jvd"), surface)
    return left_join_skipping_null_keys(entries, cards, "race_code_jvd")


def runner_finisher() -> Column:
    return runner.finisher_filter("kakutei_chakujun")


def mart_trainer_rider(details: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Three-year record per trainer code, workout rider, rider kind and surface.

    `details` are finishing runner rows (`trainer_rider_rows`, or the runner-details mart).
    Keeps finishers whose start falls in the Tokyo calendar
    years Y-3..Y-1 of `as_of`, with a trainer name and a rider.  All aggregates are
    combinable (sums, conditional counts and a max over a struct for the latest trainer
    name), so Spark aggregates map-side before the shuffle and a dominant trainer code
    does not concentrate raw rows in one task.
    """
    lo, hi = (_dt.datetime(year, 1, 1) for year in record_years(as_of))
    rows = details.filter(
        (F.col("kakutei_chakujun_num") >= 1)
        & (F.col("hasso_date") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("hasso_date") < F.lit(hi).cast("timestamp_ntz"))
        & F.col("chokyoshimei").isNotNull() & F.col("chokyo_kijosha").isNotNull())
    fin = F.col("kakutei_chakujun_num")
    keys = ["chokyoshi_code", "chokyo_kijosha", "chokyo_kijosha_kubun", "track_code1_dirtsiba_label"]
    agg = rows.groupBy(*keys).agg(
        F.max(F.struct("hasso_date", "race_code_uma_kol", "chokyoshimei")).alias("latest"),
        F.sum("tansho_haraimodoshi_num").alias("total_tansho_haraimodoshi"),
        F.sum("fukusho_haraimodoshi_num").alias("total_fukusho_haraimodoshi"),
        F.count_if(fin == 1).alias("count_1chaku"),
        F.count_if(fin == 2).alias("count_2chaku"),
        F.count_if(fin == 3).alias("count_3chaku"),
        F.count_if(fin >= 4).alias("count_4chaku_ika"),
        F.count(F.lit(1)).alias("count_total_races"),
    )
    return agg.select(
        "chokyoshi_code",
        F.col("latest.chokyoshimei").alias("chokyoshimei"),
        "chokyo_kijosha",
        F.col("chokyo_kijosha_kubun").alias("cross_kijosha_kubun"),
        "track_code1_dirtsiba_label",
        "total_tansho_haraimodoshi", "total_fukusho_haraimodoshi",
        "count_1chaku", "count_2chaku", "count_3chaku", "count_4chaku_ika", "count_total_races",
    )
