"""DuckDB reference queries over the landed feeds for the ``morrow.plans.collection`` jobs with default arguments."""

from morrow.plans.articles_sql import USABLE_ARTICLES

COLLECTION_REQUEST_PLAN = """
WITH days AS (
    SELECT run_id, topic, unnest(generate_series(start_date,
        coalesce(end_date, timezone('America/New_York', started_at)::DATE - 1), INTERVAL 1 DAY))::DATE AS day
    FROM collection_runs
)
SELECT run_id, min(day) AS begin_date, max(day) AS end_date, topic,
    strftime(min(day), '%Y%m%d') AS begin_key, strftime(max(day), '%Y%m%d') AS end_key
FROM days GROUP BY run_id, topic, date_trunc('month', day)
"""

PARSED_PAGES = """
WITH bodies AS (
    SELECT DISTINCT run_id, begin_date, page_no, topic, http_status, CASE WHEN json_valid(body) THEN body END AS body
    FROM news_pages
)
SELECT run_id, begin_date, page_no, topic,
    CASE WHEN http_status = 429 THEN 'rate_limited' WHEN http_status != 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'broken_body'
        WHEN json_array_length(body, '$.response.docs') > 0 THEN 'ok' ELSE 'no_docs' END AS verdict,
    CASE WHEN verdict = 'ok' THEN json_extract(body, '$.response.docs[*]') ELSE [] END AS entries
FROM bodies
"""

ARTICLE_PAGE_VALIDATION = f"""
SELECT run_id, begin_date, page_no, verdict, len(entries)::INT AS docs,
    len([doc FOR doc IN entries IF (doc ->> 'abstract') IS NULL OR (doc ->> 'pub_date') IS NULL])::INT
        AS incomplete_docs
FROM ({PARSED_PAGES})
"""

COLLECTION_MONTH_STATUS = f"""
WITH checked AS ({ARTICLE_PAGE_VALIDATION}), slots AS (
    SELECT run_id, begin_date, unnest(range(6)) AS page_no FROM (SELECT DISTINCT run_id, begin_date FROM checked)
), walked AS (
    SELECT run_id, begin_date, page_no, if(page_no = 5, 'cap', coalesce(verdict, 'absent')) AS reason,
        sum(docs) OVER (PARTITION BY run_id, begin_date ORDER BY page_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS docs_before
    FROM slots LEFT JOIN checked USING (run_id, begin_date, page_no)
), stops AS (
    SELECT * FROM walked WHERE reason != 'ok'
    QUALIFY row_number() OVER (PARTITION BY run_id, begin_date ORDER BY page_no) = 1
), decided AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM stops e WHERE e.run_id = s.run_id AND e.begin_date <= s.begin_date AND e.reason = 'rate_limited'
    ) AS committed
    FROM stops s
)
SELECT run_id, begin_date, page_no::INT AS pages_read, reason AS stop_reason, committed,
    if(committed, coalesce(docs_before, 0), 0)::BIGINT AS articles
FROM decided
"""

ARTICLE_COLLECTION_RUN = f"""
WITH kept AS (
    SELECT run_id, begin_date, page_no, unnest(range(len(entries)))::INT AS doc_no, topic, unnest(entries) AS doc
    FROM ({PARSED_PAGES}) JOIN ({COLLECTION_MONTH_STATUS}) USING (run_id, begin_date)
    WHERE committed AND page_no >= 0 AND page_no < pages_read
)
SELECT * EXCLUDE (doc), doc ->> 'article_id' AS article_id, doc ->> 'abstract' AS abstract,
    doc ->> 'pub_date' AS pub_date, doc ->> '$.headline.main' AS headline_main,
    TRY_CAST(json_extract(doc, '$.tags') AS VARCHAR[]) AS tags
FROM kept
"""

COLLECTION_RESUME_PLAN = f"""
WITH pieces AS ({COLLECTION_REQUEST_PLAN}), complete AS (
    SELECT pieces.* FROM pieces JOIN ({COLLECTION_MONTH_STATUS}) USING (run_id, begin_date)
    WHERE committed AND stop_reason IN ('cap', 'no_docs')
)
SELECT topic, begin_date, end_date, count(*) AS waiting_runs, min(run_id) AS first_run_id FROM pieces p
WHERE NOT EXISTS (
    SELECT 1 FROM complete c WHERE c.topic = p.topic AND c.begin_date <= p.begin_date AND c.end_date >= p.end_date
)
GROUP BY ALL
"""

COLLECTION_MATCH_COUNTS = rf"""
WITH pieces AS ({COLLECTION_REQUEST_PLAN}), candidates AS MATERIALIZED (
    SELECT run_id, begin_date, lower(p.topic) AS phrase,
        string_split(chr(1) || lower(abstract) || chr(1), phrase) AS around
    FROM pieces p JOIN ({USABLE_ARTICLES}) ON news_date BETWEEN begin_date AND end_date
    WHERE phrase != '' AND contains(lower(abstract), phrase)
), counts AS (
    SELECT run_id, begin_date, count(*) AS found FROM candidates
    WHERE list_bool_or([
        NOT regexp_matches(right(phrase || around[i], 1) || left(around[i + 1] || phrase, 1), '[\pL\pN]')
        FOR i IN range(1, len(around))
    ])
    GROUP BY ALL
)
SELECT run_id, begin_date, topic, coalesce(found, 0) AS matches, greatest(matches - 50, 0) AS beyond_cap
FROM pieces LEFT JOIN counts USING (run_id, begin_date)
"""
