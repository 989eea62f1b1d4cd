"""The last price of every runner before its race starts, followed as announcements arrive.

Each batch of announcements leaves one row per runner in a folder named after the batch.  A batch that
is repeated after a stop replaces its own folder, and the latest of several rows does not depend on
their order, so nothing is lost or counted twice, however late an announcement comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.export import fs
from furlong.functions.columns import parse_double, race_prefix
from furlong.operators import runner
from furlong.sources.schemas import ODDS_LIVE
from furlong.streaming.events import table_stream

LAST = "RaceUmaCode string, TanshoNinkijun string, TanshoOdds string, HappyoTsukihiJifun timestamp"


def start_instants(card: DataFrame) -> DataFrame:
    """`race` and the instant of its `start`; start times are told in Japan's time, nine hours ahead of UTC."""
    told = F.concat("kaisai_nengappi", F.replace("hasso_jikoku", F.lit(":"), F.lit("")), F.lit("+0900"))
    return card.select(F.col("race_code_kol").alias("race"), F.to_timestamp(told, "yyyyMMddHHmmxx").alias("start"))


def before_start(announcements: DataFrame, card: DataFrame) -> DataFrame:
    """Announcements strictly before the start of their race; without a start time there are none."""
    return (announcements.join(start_instants(card), race_prefix("RaceUmaCode") == F.col("race"))
            .where("HappyoTsukihiJifun < start").select(announcements.columns))


def follow_odds(spark: SparkSession, odds_dir: str, card: DataFrame, prices_dir: str, checkpoint_dir: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Take in all announcements that have arrived since the last call, and stop.

    Every batch is held against the cards as they are then.  The checkpoint tells which files are taken in.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        latest = runner.latest_live_odds(before_start(batch, card))
        latest.write.mode("overwrite").parquet(f"{prices_dir}/batch={batch_id}")

    stream = table_stream(spark, ODDS_LIVE, odds_dir, file_glob, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def last_prices(spark: SparkSession, prices_dir: str, forecast: DataFrame) -> DataFrame:
    """Per runner its last price before the start, the market's share of it and its move against the forecast.

    The share is 1/odds over the race's sum of 1/odds; the move is odds over forecast odds, below 1 if the price has
    shortened.  Both are NULL without odds above 0.  Before the first batch there are no prices.
    """
    odds, expected = F.col("sokuhou_tansho_odds_float"), parse_double("YosouTanOdds")
    prices = spark.read.schema(LAST).parquet(prices_dir) if fs.is_folder(spark, prices_dir) else spark.createDataFrame([], LAST)
    latest = runner.latest_live_odds(prices).select(
        "RaceUmaCode", F.col("HappyoTsukihiJifun").alias("announced_at"), parse_double("TanshoOdds").alias("sokuhou_tansho_odds_float"))
    price = F.when(odds > 0, 1 / odds)
    share = price / F.sum(price).over(Window.partitionBy(race_prefix("RaceUmaCode")))
    return (latest.withColumn("market_share", share).join(forecast.select("RaceUmaCode", "YosouTanOdds"), "RaceUmaCode", "left")
            .select("RaceUmaCode", "announced_at", odds, "market_share", F.when((odds > 0) & (expected > 0), odds / expected).alias("odds_move")))
