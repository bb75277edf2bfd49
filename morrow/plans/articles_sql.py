"""DuckDB reference queries over the landed feeds for the ``morrow.plans.articles`` jobs with default arguments."""

NEWS_DATE = r"""
CASE WHEN regexp_full_match(pub_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}')
    THEN try_strptime(left(pub_date, 19), '%Y-%m-%dT%H:%M:%S')::DATE END
"""

USABLE_ARTICLES = f"""
SELECT *, {NEWS_DATE} AS news_date FROM news_articles WHERE abstract IS NOT NULL AND news_date IS NOT NULL
"""

ARTICLE_SHARDS_ROUNDTRIP = "SELECT * EXCLUDE (fetched_at) FROM news_articles"

ARTICLE_STORE_UPSERT = """
SELECT topic, article_id, shard_id, abstract, pub_date, fetched_at,
    min(fetched_at) OVER (PARTITION BY topic, article_id) AS first_fetched_at
FROM news_articles QUALIFY row_number() OVER (PARTITION BY topic, article_id ORDER BY fetched_at DESC) = 1
"""

ARTICLE_VALIDATION_REPORT = f"""
WITH checked AS (
    SELECT *, {NEWS_DATE} AS news_date,
        CASE WHEN abstract IS NULL THEN 'abstract' WHEN pub_date IS NULL THEN 'date'
            WHEN news_date IS NULL THEN 'bad' ELSE 'usable' END AS class
    FROM news_articles
)
SELECT shard_id, count(*) AS total_rows,
    count(*) FILTER (class = 'abstract') AS missing_abstract, count(*) FILTER (class = 'date') AS missing_date,
    count(*) FILTER (class = 'bad') AS bad_date, count(*) FILTER (class = 'usable') AS usable_rows,
    count(*) - count(DISTINCT (topic, article_id)) AS repeated_rows,
    min(news_date) FILTER (class = 'usable') AS first_date, max(news_date) FILTER (class = 'usable') AS last_date
FROM checked GROUP BY shard_id
"""

ARTICLE_KEYWORD_SEARCH = rf"""
SELECT article_id, topic, shard_id, news_date, abstract FROM ({USABLE_ARTICLES})
WHERE news_date BETWEEN '2023-01-02' AND '2026-03-09'
    AND regexp_matches(lower(abstract), '(^|[^\pL\pN])economy($|[^\pL\pN])')
"""

# The exact counts that approx_distinct_articles estimates.
DISTINCT_ARTICLES = f"""
SELECT topic, coalesce(year, 'all') AS period, count(*) AS usable_rows, count(DISTINCT article_id) AS distinct_articles
FROM (SELECT *, strftime(news_date, '%Y') AS year FROM ({USABLE_ARTICLES}))
GROUP BY GROUPING SETS ((topic, year), (topic))
"""
