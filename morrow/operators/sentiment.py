"""Score sentiment from -1 to 1 with a lexicon and the VADER rules (Hutto and Gilbert, 2014), and average by day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrow.functions.numbers import finite_or_null
from morrow.operators.articles import usable_articles
from morrow.operators.lexicon import match_lexicon
from morrow.operators.series import NEWS_DAYS

# Published constants of the VADER scoring rules.
ALL_CAPS_BOOST = 0.733
BOOSTER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
NORMALISATION_ALPHA = 15
SCORE_DECIMALS = 4

_PUNCTUATION_BOOST_SQL = f"""{EXCLAMATION_GAIN}d * least(exclamations, {MAX_EXCLAMATIONS})
    + CASE WHEN questions > 3 THEN {MANY_QUESTIONS_GAIN}d
           WHEN questions > 1 THEN {QUESTION_GAIN}d * questions ELSE 0 END"""


def score_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add a sentiment ``score`` for each text as a whole. A text with no lexicon matches scores 0.

    A valence token is amplified by all caps in mixed-case text and by boosters among the three preceding
    tokens, and each negation among those flips its sign. Tokens after the first contrast word are weighted
    more than those before it. Exclamation and question marks increase the magnitude of the sum.
    """
    punctuation_counts = {
        name: F.expr(
            f"octet_length(`{text_col}`) - octet_length(replace(`{text_col}`, '{char}'))"
        )
        for name, char in (("exclamations", "!"), ("questions", "?"))
    }
    contrast_position = F.expr(
        "get(matches, int(array_position(matches.kind, 'contrast')) - 1).position"
    )
    return (
        match_lexicon(df, text_col, lexicon)
        .withColumns({**punctuation_counts, "contrast_at": contrast_position})
        .withColumn("valence", F.round(_total_valence(), 9))
        .withColumn(
            "strength", F.expr(f"valence + sign(valence) * ({_PUNCTUATION_BOOST_SQL})")
        )
        .withColumn(
            "score",
            F.expr(
                f"round(strength / sqrt(strength * strength + {NORMALISATION_ALPHA}), {SCORE_DECIMALS})"
            ),
        )
        .select(*df.columns, "score")
    )


def scored_articles(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score the usable articles, adding ``news_date`` and ``points``: the score in integer ten-thousandths.

    Integer sums are exact, so means do not depend on row order or batching.
    """
    scored = score_sentiment(usable_articles(articles), "abstract", lexicon)
    return scored.withColumn(
        "points", F.rint(F.col("score") * 10**SCORE_DECIMALS).cast("bigint")
    )


def mean_score(total_points: Column | str, article_count: Column) -> Column:
    """Return the mean score from a points total and an article count, or null if the count is 0."""
    return F.try_divide(total_points, article_count * 10**SCORE_DECIMALS)


def aggregate_daily_totals(scored: DataFrame) -> DataFrame:
    """Count the ``articles`` and sum their ``points`` per topic and day."""
    return scored.groupBy(*NEWS_DAYS.columns).agg(
        F.count("*").alias("articles"), F.sum("points").alias("points")
    )


def add_daily_means(totals: DataFrame) -> DataFrame:
    """Add the mean ``sentiment`` to the output of ``aggregate_daily_totals``."""
    return totals.withColumn("sentiment", mean_score("points", F.col("articles")))


def daily_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the unweighted mean score per topic and day. Duplicates all count; days without news have no row."""
    return add_daily_means(
        aggregate_daily_totals(scored_articles(articles, lexicon))
    ).drop("points")


def union_sentiment_history(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Union stored and fresh daily sentiment, tagged by ``source``. Duplicate keys are kept and flagged as ``clash``."""
    stored = history.withColumns(
        {"source": F.lit("stored"), "sentiment": finite_or_null("sentiment")}
    )
    combined = stored.unionByName(
        fresh.withColumn("source", F.lit("fresh")), allowMissingColumns=True
    )
    is_duplicate = F.count("*").over(Window.partitionBy(*NEWS_DAYS.columns)) > 1
    return combined.select(
        *NEWS_DAYS.columns,
        "source",
        "articles",
        "sentiment",
        is_duplicate.alias("clash"),
    )


def deduplicate_sentiment(combined: DataFrame) -> DataFrame:
    """Deduplicate ``union_sentiment_history`` output to one ``sentiment`` per topic and day, preferring the fresh row."""
    return combined.groupBy(*NEWS_DAYS.columns).agg(
        F.expr("max_by(sentiment, source = 'fresh') AS sentiment")
    )


def _total_valence() -> Column:
    """Sum the adjusted valences. Any modifier in range is among the three previous matches, so the cost is linear."""
    previous_matches = [
        f"get(matches, i - {offset})"
        for offset in range(1, len(BOOSTER_DISTANCE_WEIGHTS) + 1)
    ]
    distance_weights = (
        f"array({', '.join(f'{weight}d' for weight in BOOSTER_DISTANCE_WEIGHTS)})"
    )
    nearby_kinds = [
        f"m.position - {match}.position <= {len(BOOSTER_DISTANCE_WEIGHTS)} AND {match}.kind"
        for match in previous_matches
    ]
    boosts = " + ".join(
        f"if({kind} = 'booster', {match}.weight * {distance_weights}[m.position - {match}.position - 1], 0)"
        for match, kind in zip(previous_matches, nearby_kinds)
    )
    negations = " * ".join(
        f"if({kind} = 'negation', {NEGATION_FACTOR}d, 1)" for kind in nearby_kinds
    )
    return F.expr(f"""
        aggregate(
            transform(matches, (m, i) -> if(m.kind != 'valence', 0,
                (m.weight + sign(m.weight) * (if(m.shouted, {ALL_CAPS_BOOST}d, 0) + {boosts}))
                * {negations}
                * CASE WHEN m.position < contrast_at THEN {BEFORE_CONTRAST}d
                       WHEN m.position > contrast_at THEN {AFTER_CONTRAST}d ELSE 1 END)),
            0d, (total, value) -> total + value)""")
