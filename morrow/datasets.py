"""Input datasets shared by several jobs, derived from the feeds in the landing zone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.operators.pages import (
    extract_committed_articles,
    parse_pages,
    summarise_pagination,
)
from morrow.operators.panel import (
    join_sentiment,
    build_panel,
    select_regressor_observations,
)
from morrow.operators.sentiment import (
    union_sentiment_history,
    daily_sentiment,
    deduplicate_sentiment,
)
from morrow.operators.series import NEWS_DAYS, filter_since
from morrow.operators.versions import closes
from morrow.session import broadcast_if_small
from morrow.settings import (
    FRESH_NEWS_START,
    PAGES_PER_MONTH,
    PRODUCTION_START,
    REGRESSORS,
    RESEARCH_START,
    Regressors,
)
from morrow.sources.landed import LandingZone


def load_research_closes(landing_zone: LandingZone) -> DataFrame:
    """Load the closing prices used by the research jobs."""
    return closes(landing_zone["price_bars"], RESEARCH_START)


def load_production_closes(landing_zone: LandingZone) -> DataFrame:
    """Load the closing prices used by the daily job."""
    return closes(landing_zone["price_bars"], PRODUCTION_START)


def build_numeric_panel(
    landing_zone: LandingZone,
    start: date = RESEARCH_START,
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Build a panel of prices and macro regressors for each ticker's trading days from ``start``."""
    observations = select_regressor_observations(
        landing_zone["index_bars"], landing_zone["core_observations"], regressors
    )
    return build_panel(landing_zone["price_bars"], observations, start, regressors)


def build_research_sentiment(landing_zone: LandingZone, topic: str) -> DataFrame:
    """Compute daily sentiment for one topic from the stored article shards."""
    return daily_sentiment(
        landing_zone["news_articles"].filter(F.col("topic") == topic),
        landing_zone["sentiment_lexicon"],
    )


def build_research_panel(
    landing_zone: LandingZone, regressors: Regressors = REGRESSORS
) -> DataFrame:
    """Build the panel for the research jobs, including sentiment."""
    sentiment = build_research_sentiment(landing_zone, regressors.topic)
    return join_sentiment(
        build_numeric_panel(landing_zone, RESEARCH_START, regressors), sentiment
    )


def build_refreshed_sentiment(
    landing_zone: LandingZone, topic: str | None = None
) -> DataFrame:
    """Union the static sentiment history with sentiment from newer articles, for one topic or all topics."""
    pages = landing_zone["news_pages"].filter(F.col("page_no") < PAGES_PER_MONTH)
    topic_filter = F.lit(True) if topic is None else F.col("topic") == topic
    if topic is not None:
        # Keep all pages of each matching run, because any page can end pagination for one of the run's months.
        pages = pages.join(
            broadcast_if_small(pages.filter(topic_filter).select("run_id").distinct()),
            "run_id",
            "semi",
        )
    articles = extract_committed_articles(
        summarise_pagination(parse_pages(pages))
    ).filter(topic_filter)
    recent_sentiment = filter_since(
        daily_sentiment(articles, landing_zone["sentiment_lexicon"]),
        NEWS_DAYS,
        FRESH_NEWS_START,
    )
    return union_sentiment_history(
        landing_zone["sentiment_history"].filter(topic_filter), recent_sentiment
    )


def build_production_panel(
    landing_zone: LandingZone, regressors: Regressors = REGRESSORS
) -> DataFrame:
    """Build the panel for the daily job, including sentiment."""
    sentiment = deduplicate_sentiment(
        build_refreshed_sentiment(landing_zone, regressors.topic)
    )
    return join_sentiment(
        build_numeric_panel(landing_zone, PRODUCTION_START, regressors), sentiment
    )
