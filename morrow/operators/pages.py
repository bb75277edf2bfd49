"""Parse raw news search responses and extract the articles of committed months.

The collector requests one month at a time and paginates until a response is empty or fails. A rate
limit aborts the whole run, and the interrupted month is not committed. Any other failure only ends
that month's pagination early.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrow.functions.dates import previous_local_day
from morrow.operators.calendars import split_ranges_by_month
from morrow.operators.series import SeriesSpec
from morrow.settings import NEWS_TIME_ZONE, PAGES_PER_MONTH

RUN_MONTHS = SeriesSpec(("run_id",), "begin_date")
PAGE_KEY_COLUMNS = [*RUN_MONTHS.columns, "page_no"]
MONTH_STATUS_COLUMNS = [
    *RUN_MONTHS.columns,
    "pages_read",
    "stop_reason",
    "committed",
    "articles",
]

DOC_SCHEMA = """struct<article_id: string, abstract: string, pub_date: string, headline: struct<main: string>,
    tags: array<string>>"""
HTTP_OK = 200
HTTP_RATE_LIMITED = 429

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def plan_monthly_requests(runs: DataFrame) -> DataFrame:
    """Split each run into monthly requests. A run without an end date stops at yesterday in the feed's time zone."""
    end_date = F.coalesce("end_date", previous_local_day("started_at", NEWS_TIME_ZONE))
    return split_ranges_by_month(runs, F.col("start_date"), end_date).select(
        "run_id", "begin_date", "end_date", "topic"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``verdict``, its ``docs`` (empty unless 'ok') and, on error, the raw record as ``landed``.

    The error verdicts are 'rate_limited', 'http_error' and 'broken_body'; a valid but empty page is 'no_docs'.
    A body that matches the expected schema is parsed once. Only the others go through fallback parsing.
    """
    status = F.col("http_status")
    matches_schema = _is_single_json_object(F.col("parsed"))
    # A single non-object entry nulls the whole typed array, so fall back to parsing the entries individually.
    raw_docs = F.from_json(
        "body", "response struct<docs: array<string>>", _STRICT_JSON_OPTIONS
    )["response"]["docs"]
    docs = F.when(matches_schema, F.col("parsed.values")[0]["response"]["docs"]).when(
        F.isnull("fault"),
        F.transform(raw_docs, lambda raw_doc: F.from_json(raw_doc, DOC_SCHEMA)),
    )
    error_type = (
        F.when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status != HTTP_OK, "http_error")
        .when(
            ~matches_schema & ~F.exists(F.array(_parse_body()), _is_single_json_object),
            "broken_body",
        )
    )
    parsed = (
        pages.withColumn(
            "parsed",
            F.when(
                status == HTTP_OK,
                _parse_body(f"response: struct<docs: array<{DOC_SCHEMA}>>"),
            ),
        )
        .withColumn("fault", error_type)
        .withColumn("docs", F.coalesce(docs, F.array()))
    )
    verdict = F.coalesce("fault", F.when(F.size("docs") > 0, "ok").otherwise("no_docs"))
    error_record = F.when(
        F.isnotnull("fault"), F.struct(*pages.columns, F.col("fault").alias("verdict"))
    )
    return parsed.select(
        *PAGE_KEY_COLUMNS,
        "topic",
        verdict.alias("verdict"),
        "docs",
        error_record.alias("landed"),
    )


def summarise_pagination(
    parsed: DataFrame, max_pages: int = PAGES_PER_MONTH, **extra_aggs: Column
) -> DataFrame:
    """Return ``MONTH_STATUS_COLUMNS``, the ``pages`` read before pagination stopped, and ``extra_aggs`` per run and month.

    Each page number has its own aggregate, so duplicate pages are dropped before the shuffle.
    """

    def collect_by_page(value_sql: str) -> Column:
        return F.array(
            *(
                F.expr(f"first(if(page_no = {page}, {value_sql}, NULL), true)")
                for page in range(max_pages)
            )
        )

    months = parsed.groupBy(*RUN_MONTHS.columns).agg(
        collect_by_page("verdict").alias("verdicts"),
        collect_by_page("size(docs)").alias("sizes"),
        collect_by_page("struct(topic, docs)").alias("pages"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    page_statuses = F.expr(
        "array_append(transform(verdicts, verdict -> coalesce(verdict, 'absent')), 'cap')"
    )
    return (
        months.withColumn("stops", page_statuses)
        .withColumn("stop_reason", F.expr("array_remove(stops, 'ok')[0]"))
        .withColumn("pages_read", F.expr("int(array_position(stops, stop_reason)) - 1"))
        .withColumn(
            "committed",
            F.bool_and(F.col("stop_reason") != "rate_limited").over(RUN_MONTHS.so_far),
        )
        .withColumn(
            "articles",
            F.expr(
                "if(committed, aggregate(slice(sizes, 1, pages_read), 0L, (a, b) -> a + b), 0)"
            ),
        )
        .select(
            *MONTH_STATUS_COLUMNS,
            F.expr("slice(pages, 1, pages_read) AS pages"),
            *extra_aggs,
        )
    )


def extract_committed_articles(months: DataFrame) -> DataFrame:
    """Explode the pages read in committed months into one flattened row per doc, without deduplicating."""
    pages = months.filter("committed").select(
        *RUN_MONTHS.columns, F.posexplode("pages").alias("page_no", "page")
    )
    docs = pages.select(
        *PAGE_KEY_COLUMNS,
        F.posexplode("page.docs").alias("doc_no", "doc"),
        "page.topic",
    )
    return flatten(docs.select(*PAGE_KEY_COLUMNS, "doc_no", "topic", "doc.*"))


def flatten(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns named by their path, such as ``headline_main``. Arrays are left as is."""

    def iter_leaf_paths(schema: StructType, path: tuple[str, ...]):
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*path, field.name))
            else:
                yield (*path, field.name)

    return df.selectExpr(
        *(
            f"`{'`.`'.join(path)}` AS `{'_'.join(path)}`"
            for path in iter_leaf_paths(df.schema, ())
        )
    )


def _parse_body(*fields: str) -> Column:
    """Parse the body inside a JSON array, followed by an end marker that detects trailing content.

    Spark otherwise stops after the first JSON value. The marker is the body's hash, so the body cannot contain it.
    """
    wrapped = F.concat(
        F.lit('{"values":['),
        "body",
        F.lit(',{"end_of_body":"'),
        _end_of_body_marker(),
        F.lit('"}]}'),
    )
    fields_ddl = ", ".join(["end_of_body: string", *fields])
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unreadable"}
    return F.from_json(
        wrapped, f"`values` array<struct<{fields_ddl}>>, unreadable string", options
    )


def _is_single_json_object(parsed: Column) -> Column:
    body, marker = (F.get(parsed["values"], index) for index in (0, 1))
    return (
        F.isnull(parsed["unreadable"])
        & F.isnotnull(body)
        & marker["end_of_body"].eqNullSafe(_end_of_body_marker())
    )


def _end_of_body_marker() -> Column:
    return F.xxhash64("body").cast("string")
