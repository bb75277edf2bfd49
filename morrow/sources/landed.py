"""Landing zone inputs: one Parquet file or folder per feed, each read with an explicit schema."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrow.sources.tables import resolve_input_table

_BARS_SCHEMA = """ticker string, trade_date date, open_price double, high_price double, low_price double,
    close_price double, volume bigint, fetched_at timestamp"""
_OBSERVATIONS_SCHEMA = (
    "series_id string, obs_date date, obs_value double, fetched_at timestamp"
)

SCHEMAS = {
    "price_bars": _BARS_SCHEMA,
    "index_bars": _BARS_SCHEMA,
    "core_observations": _OBSERVATIONS_SCHEMA,
    "macro_observations": _OBSERVATIONS_SCHEMA,
    "collection_runs": "run_id bigint, topic string, start_date date, end_date date, started_at timestamp",
    "news_pages": """run_id bigint, topic string, begin_date date, end_date date, page_no int, http_status int,
        body string, fetched_at timestamp""",
    "news_articles": """article_id string, topic string, shard_id bigint, abstract string, pub_date string,
        headline_main string, tags array<string>, fetched_at timestamp""",
    "sentiment_lexicon": "token string, kind string, weight double",
    "sentiment_history": "topic string, news_date date, sentiment double",
    "forecast_archive": """ticker string, model_name string, forecast_date date, prediction double, actual double,
        published_at timestamp""",
}


@dataclass(frozen=True)
class LandingZone:
    """Reader for the feeds under ``path``. If ``before`` is set, feeds with ``fetched_at`` are read as of that time.

    Set ``spark.morrow.feed.<feed>`` to override a feed with another table, such as a cleaned version of it.
    Columns missing from that table are filled with nulls.
    """

    spark: SparkSession
    path: str
    before: datetime | None = None

    def __getitem__(self, feed: str) -> DataFrame:
        if override_path := self.spark.conf.get(f"spark.morrow.feed.{feed}", None):
            df = resolve_input_table(self.spark, override_path).to(
                StructType.fromDDL(SCHEMAS[feed])
            )
        else:
            df = self.spark.read.schema(SCHEMAS[feed]).parquet(
                f"{self.path}/{feed}.parquet"
            )
        if self.before is not None and "fetched_at" in df.columns:
            return df.filter(F.col("fetched_at") < self.before)
        return df

    def all_bars(self) -> DataFrame:
        """Return the union of price and index bars, with a ``feed`` column identifying the source."""
        price_df, index_df = (
            self[f"{feed}_bars"].withColumn("feed", F.lit(feed))
            for feed in ("price", "index")
        )
        return price_df.unionByName(index_df)
