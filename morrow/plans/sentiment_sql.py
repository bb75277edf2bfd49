"""DuckDB reference queries over the raw feeds for the ``morrow.plans.sentiment`` jobs with default parameters."""

from morrow.plans.articles_sql import NEWS_DATE, USABLE_ARTICLES
from morrow.plans.collection_sql import ARTICLE_COLLECTION_RUN
from morrow.plans.prices_sql import CLOSES

TOKENS = r"regexp_extract_all(abstract, '[^[:space:][:punct:]]([^[:space:]]*[^[:space:][:punct:]])?')"

# Adds a sentiment ``score`` column to the ``articles`` subquery, which must have an ``abstract`` column.
SCORES_TEMPLATE = f"""
WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM ({{articles}})), split AS (
    SELECT text_no, regexp_matches(abstract, '\\p{{{{Ll}}}}') AS mixed, {TOKENS} AS words FROM texts
), words AS (
    SELECT text_no, mixed, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), looked_up AS (
    SELECT *, if(kind = 'booster', weight, 0) AS boost, if(kind = 'negation', -0.74, 1)::DOUBLE AS flip
    FROM words LEFT JOIN sentiment_lexicon ON token = lower(word)
), valued AS (
    SELECT text_no, kind, place, min(place) FILTER (kind = 'contrast') OVER (PARTITION BY text_no) AS contrast,
        (weight + sign(weight) * (if(mixed AND word = upper(word), 0.733, 0) + lag(boost, 1, 0) OVER tokens
            + 0.95 * lag(boost, 2, 0) OVER tokens + 0.9 * lag(boost, 3, 0) OVER tokens))
        * lag(flip, 1, 1) OVER tokens * lag(flip, 2, 1) OVER tokens * lag(flip, 3, 1) OVER tokens AS value
    FROM looked_up WINDOW tokens AS (PARTITION BY text_no ORDER BY place)
), sums AS (
    SELECT text_no,
        round(sum(value * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END), 9) AS total
    FROM valued WHERE kind = 'valence' GROUP BY text_no
), emphasised AS (
    SELECT texts.*, len(string_split(abstract, '?')) - 1 AS questions,
        coalesce(total + sign(total) * (0.292 * least(len(string_split(abstract, '!')) - 1, 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END), 0) AS s
    FROM texts LEFT JOIN sums USING (text_no)
)
SELECT * EXCLUDE (text_no, questions, s), round(s / sqrt(s * s + 15), 4) AS score FROM emphasised
"""

SCORED_ARTICLES = SCORES_TEMPLATE.format(articles=USABLE_ARTICLES)

ARTICLE_SENTIMENT_SCORES = f"""
SELECT article_id, topic, shard_id, score
FROM ({SCORES_TEMPLATE.format(articles="SELECT * FROM news_articles WHERE abstract IS NOT NULL")})
"""

DAILY_SENTIMENT = f"""
SELECT topic, news_date, count(*) AS articles, avg(score) AS sentiment FROM ({SCORED_ARTICLES}) GROUP BY ALL
"""

NEWS_SENTIMENT_RUN = f"""
SELECT topic, news_date, row_number() OVER w - 1 AS row_no, articles, sentiment, avg(sentiment) OVER w AS sentiment_30
FROM ({DAILY_SENTIMENT}) WINDOW w AS (PARTITION BY topic ORDER BY news_date ROWS 29 PRECEDING)
"""

COLLECTED_ARTICLES = f"""
SELECT topic, abstract, {NEWS_DATE} AS news_date FROM ({ARTICLE_COLLECTION_RUN})
WHERE abstract IS NOT NULL AND news_date IS NOT NULL
"""

COLLECTED_SENTIMENT_RUN = f"""
SELECT topic, news_date, count(*) AS articles, avg(score) AS sentiment
FROM ({SCORES_TEMPLATE.format(articles=COLLECTED_ARTICLES)}) GROUP BY ALL
"""

SENTIMENT_HISTORY_REFRESH = f"""
SELECT *, count(*) OVER (PARTITION BY topic, news_date) > 1 AS clash FROM (
    SELECT topic, news_date, 'fresh' AS source, articles, sentiment
    FROM ({COLLECTED_SENTIMENT_RUN}) WHERE news_date >= '2026-03-10'
    UNION ALL SELECT topic, news_date, 'stored', NULL, if(isfinite(sentiment), sentiment, NULL) FROM sentiment_history
)
"""

DAILY_SENTIMENT_DEDUPLICATED = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, article_id ORDER BY fetched_at DESC) = 1 AS kept
    FROM ({SCORED_ARTICLES})
)
SELECT topic, news_date, count(*) AS all_rows, avg(score) AS all_sentiment,
    count(*) FILTER (kept) AS unique_articles, avg(score) FILTER (kept) AS unique_sentiment
FROM marked GROUP BY ALL
"""

SENTIMENT_LATE_REVISIONS = f"""
SELECT topic, news_date, count(*) AS articles, count(*) FILTER (delay > 1) AS late_articles,
    max(delay)::INT AS max_delay_days, avg(score) FILTER (delay <= 1) AS early_sentiment, avg(score) AS final_sentiment
FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE - news_date AS delay FROM ({SCORED_ARTICLES}))
GROUP BY topic, news_date HAVING late_articles > 0
"""

SENTIMENT_LEXICON_COVERAGE = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, topic, news_date, {TOKENS} AS words FROM ({USABLE_ARTICLES})
), hits AS (
    SELECT text_no, count(*) AS found FROM (SELECT text_no, unnest(words) AS word FROM texts)
    JOIN sentiment_lexicon ON token = lower(word) AND kind = 'valence' GROUP BY text_no
)
SELECT topic, date_trunc('month', news_date)::DATE AS month_start, count(*) AS articles,
    sum(len(words))::BIGINT AS tokens, coalesce(sum(found), 0)::BIGINT AS valence_tokens,
    count(*) - count(found) AS unmatched_articles
FROM texts LEFT JOIN hits USING (text_no) GROUP BY ALL
"""

SENTIMENT_ASOF_TRADING_DAYS = f"""
WITH signals AS (SELECT * FROM sentiment_history WHERE topic = 'economy' AND isfinite(sentiment))
SELECT ticker, trade_date, news_date AS asof_date, sentiment AS asof_sentiment,
    last_value(if(news_date = trade_date, sentiment, NULL) IGNORE NULLS)
        OVER (PARTITION BY ticker ORDER BY trade_date) AS filled_sentiment
FROM (SELECT * FROM ({CLOSES}) WHERE trade_date >= '2023-01-01') ASOF LEFT JOIN signals ON trade_date >= news_date
"""
