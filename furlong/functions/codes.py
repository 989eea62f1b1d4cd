"""Code tables of the racing data: source codes and the Japanese labels the marts publish.

The values are part of the published data contract of the marts, so they are stated
here exactly as the downstream reports expect them.
"""

from __future__ import annotations

YES = "はい"
NO = "いいえ"

# Central venue code of the race-card feed -> venue code of the JV-Data id family.
VENUE_TO_JVD = {
    "08": "01", "09": "02", "06": "03", "07": "04", "04": "05",
    "05": "06", "02": "07", "00": "08", "01": "09", "03": "10",
}

# Venue name by JV-Data venue code.
VENUE_NAME_JVD = {
    "01": "札幌", "02": "函館", "03": "福島", "04": "新潟", "05": "東京",
    "06": "中山", "07": "中京", "08": "京都", "09": "阪神", "10": "小倉",
}

# Jurisdiction.
CHUO_CHIHO = {"0": "中央", "1": "南関東", "2": "その他の公営", "3": "道営", "4": "外国"}

# Grade of a graded race (flat G1-G3, jump JG1-JG3), Roman numerals U+2160-2162.
GRADE = {"0": "GⅠ", "1": "GⅡ", "2": "GⅢ", "3": "JGⅠ", "4": "JGⅡ", "5": "JGⅢ"}

# Weight rule.
HANDICAP_SUMMARY = {"00": "別定", "01": "馬齢", "02": "ハンデ", "03": "定量", "90": "規定(道営のみ)"}

# Age condition.
AGE_LIMIT = {
    "0": "2歳", "1": "3歳", "2": "4歳", "3": "3,4,5歳", "4": "4,5,6歳",
    "5": "3歳以上", "6": "4歳以上", "7": "3,4歳", "8": "4,5歳",
}

# Race class.
RACE_CLASS = {
    "00001": "新馬", "00002": "未出走", "00003": "未勝利", "00004": "オープン",
    "05000": "1勝クラス", "10000": "2勝クラス", "16000": "3勝クラス",
}
OPEN_CLASS = "00004"

# Class level used to compare a workout partner's class with the runner's own.
CLASS_LEVEL = {"00004": 5, "16000": 4, "10000": 3, "05000": 2, "00003": 1, "00002": 1, "00001": 1}

# Flat or jump.
FLAT_JUMP = {"0": "平地", "1": "障害"}

# Surface (result feed): 1 turf, 0 dirt.
SURFACE = {"1": "芝", "0": "ダ"}
TURF, DIRT = "芝", "ダ"

# Direction.
DIRECTION = {"0": "右", "1": "左", "2": "直線"}

# Inner/outer course.
INNER_OUTER = {"0": "内", "1": "外", "2": "外→内", "3": "タスキ", "4": "大障害", "5": "内２週", "6": "内→外"}

# Rail position.
COURSE_RAIL = {"0": "A", "1": "B", "2": "C", "3": "D", "4": "A1", "5": "A2", "6": "E"}

# Weather.
WEATHER = {"0": "晴", "1": "曇", "2": "雨", "3": "小雨", "4": "雪", "5": "風", "6": "小雪"}

# Going.
GOING = {"0": "良", "1": "稍", "2": "重", "3": "不良"}

# Pace (forecast and actual).
PACE = {"0": "H", "1": "M", "2": "S"}

JPN_FLAG_GRADED = "国際格付けレース(G)"
JPN_FLAG_OTHER = "それ以外の重賞(Jpn)"

# Distance classes with their inclusive metre bounds.
DISTANCE_BANDS = [("短距離", None, 1399), ("マイル", 1400, 1699), ("中距離", 1700, 2099), ("長距離", 2100, None)]

# Runner codes.
SEX = {"0": "牡", "1": "牝", "2": "せん"}
JOCKEY_REGION = {"1": "西", "2": "東", "3": "招待"}
APPRENTICE = {"1": "1kg減", "2": "2kg減", "3": "3kg減", "4": "4kg減", "5": "女性2kg減"}
AFFILIATION = {"001": "栗東", "002": "美浦南", "003": "美浦北"}
TRAINING_CENTRE = {"1": "栗東", "2": "美浦南", "3": "美浦北"}

# Result incident codes.
INCIDENT1 = {"1": "落馬", "2": "失格", "3": "中止", "4": "取消", "5": "除外", "6": "降着", "7": "繰上げ"}
INCIDENT2 = {"01": "出走取消", "02": "出走除外", "03": "競走除外", "04": "競走中止", "05": "放馬", "06": "発走除外"}
LAST_CORNER_LANE = {"1": "最内", "2": "内", "3": "中", "4": "外", "5": "大外"}

# Margin fraction labels.
MARGIN_FRACTION = {"0": "ハナ", "1": "アタマ", "2": "クビ", "3": "1/2", "4": "1/4", "5": "3/4", "7": "大差", "8": "同着"}

# Body-weight bands with inclusive kilogram bounds; the wave dash is U+FF5E.
WEIGHT_BANDS = [("500kg以上", 500, None), ("480～499kg", 480, 499), ("460～479kg", 460, 479),
                ("440～459kg", 440, 459), ("439kg以下", None, 439)]

# Layoff label by the first filled rotation slot 1..8.
LAYOFF = ["連闘", "中1週", "中2週", "中3週", "中4週", "中5週", "中6週", "中7週"]

# Workout rider roles kept as they are; any other rider is a jockey.
RIDER_ROLES = ["助手", "調教師", "見習", "厩舎"]
RIDER_JOCKEY = "騎手"

# Workout course kinds.
HILL = "坂"
POOL = "プール"
POLY = ["Ｐ", "P"]
COURSE_KIND_HILL, COURSE_KIND_POLY, COURSE_KIND_POOL, COURSE_KIND_COURSE = "坂路", "ポリトラック", "プール", "コース"
RITTO, MIHO_SOUTH = "栗東", "美南"
WOOD_COURSE = {RITTO: "CW", MIHO_SOUTH: "Ｗ"}

# Workout lane as a circled digit (U+2460-2468).
LANE_CIRCLED = {str(k): chr(0x245F + k) for k in range(1, 10)}

# Effort spellings of the workout feed -> normalised label (spaces as written; U+3000 in 不　明).
EFFORT = {
    "馬なり": "馬なり", "馬ナリ": "馬なり", "一 杯": "一杯", "一杯": "一杯", "強 め": "強め",
    "強め": "強め", "強目": "強め", "末強め": "末強め", "末強目": "末強め", "直強め": "直強め",
    "直強目": "直強め", "叩一杯": "叩一杯", "稍一杯": "稍一杯", "末一杯": "末一杯", "直一杯": "直一杯",
    "バテる": "バテる", "不明": "不明", "不　明": "不明", "不 明": "不明", "Ｇ前追": "G前追",
    "楽 走": "楽走", "向正面": "向正面", "ササる": "ササる", "稍強め": "稍強め", "止める": "止める",
    "バカ付": "バカ付", "引掛る": "引掛る", "末抑え": "末抑え", "直抑え": "直抑え", "外逃げ": "外逃げ",
    "ヨレる": "ヨレる",
}

# Trend arrow of a workout, with its wording (selected and wide layouts) or bare (long layout).
TREND = {"1": "一変(↑)", "2": "平行(→)", "3": "下降(↓)", "4": "良化(／)", "5": "下降気味(＼)"}
TREND_ARROW = {"1": "↑", "2": "→", "3": "↓", "4": "／", "5": "＼"}

# Which workout slot the paired work refers to.
PAIRED_SLOT = {"1": "調教2の併せ", "2": "調教3の併せ"}

# Paired-workout outcomes.
PAIRED_LEVEL = ["同入", "内併走", "外併走"]
PAIRED_LEVEL_LABEL = "併せ同入"
PAIRED_BEHIND, PAIRED_BEHIND_LABEL = "遅れ", "併せ遅れ"
PAIRED_AHEAD, PAIRED_AHEAD_LABEL = "先着", "併せ先着"
SOLO_LABEL = "単走"

# Relative class of the workout partner.
HIGHER, LOWER, EQUAL = "格上", "格下", "同格"

# Lap patterns of the last two furlongs of hill work.
LAP_A3 = "A3:終い1F11秒台の加速ラップ"
LAP_B3 = "B3:2F11秒台減速ラップ"
LAP_C1 = "C1:2F1F同タイム"
LAP_A2 = "A2:終い2F各12秒台の加速ラップ"
LAP_B2 = "B2:終い2F各12秒台の減速ラップ"
LAP_A1 = "A1:終い1Fのみ12秒台の加速ラップ"
LAP_B1 = "B1:2Fのみ12秒台の減速ラップ"

# Forecast-popularity bands and the tip marks given by (band, rank within band).
BAND_TOP, BAND_MID, BAND_LOW = "1～3", "4～6", "7以上"
TIP_MARKS = [
    (BAND_TOP, 1, "◎", 1), (BAND_MID, 1, "○", 2), (BAND_MID, 2, "▲", 3),
    (BAND_TOP, 2, "△", 4), (BAND_LOW, 1, "★", 5), (BAND_LOW, 2, "×", 6),
]

# Weekday characters, Sunday first.
WEEKDAYS = ["日", "月", "火", "水", "木", "金", "土"]

# Draw classes.
DRAW_MIDDLE, DRAW_INNER, DRAW_OUTER = "中", "内枠", "外枠"
