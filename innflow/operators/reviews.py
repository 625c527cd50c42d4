"""Review sentiment: a replaceable lexicon scorer, summaries and complaint topics.

The default scorer stands in for a hosted sentiment service.  It tokenises
each review with a regular expression and counts lexicon hits with
higher-order array functions, all inside one projection: no shuffle, no join
and no Python.  With ``p`` positive and ``n`` negative hits the scores are
``p / (p + n + 0.25)`` and ``n / (p + n + 0.25)``; the label is NEUTRAL without
hits, POSITIVE when ``p > 2n``, NEGATIVE when ``n > 2p`` and MIXED otherwise.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from innflow.functions import rules
from innflow.functions.columns import month_key, string_array, utc_date, with_evaluated_once

# Default polarity lexicon for Portuguese guest reviews (lower case).
POSITIVE_WORDS = (
    "adoramos", "adorei", "amei", "amamos", "limpo", "limpa", "arrumado", "arrumada",
    "incrível", "incríveis", "delicioso", "deliciosa", "ótimo", "ótima", "excelente",
    "simpática", "simpático", "simpáticos", "recomendo", "confortável", "confortáveis",
    "perfeito", "perfeita", "maravilhoso", "maravilhosa", "lindo", "linda", "agradável",
    "tranquilo", "tranquila", "gostei", "gostamos", "atencioso", "atenciosa", "bom", "boa",
    "melhor", "top", "acolhedor", "acolhedora",
)
NEGATIVE_WORDS = (
    "grosseiro", "grosseira", "frio", "fria", "difícil", "demorado", "demorada", "sujo",
    "suja", "sujos", "reforma", "horrível", "horríveis", "caiu", "longe", "lento", "lenta",
    "faltou", "falta", "barulho", "barulhento", "péssimo", "péssima", "ruim", "quebrado",
    "quebrada", "problema", "problemas", "decepcionante", "caro", "cara", "mofo", "não",
    "nunca", "pior", "fedor", "desconfortável",
)

NEUTRAL_BIAS = 0.25
LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")


def _with_plain_forms(words: Iterable[str]) -> list[str]:
    """Each word plus its accent-free form, so decomposed text also matches."""
    out = []
    for w in words:
        plain = "".join(ch for ch in unicodedata.normalize("NFD", w)
                        if not unicodedata.combining(ch))
        out.extend([w] if plain == w else [w, plain])
    return out


def _tokens(text: Column) -> Column:
    """Lower-cased words with combining marks removed."""
    cleaned = F.regexp_replace(F.lower(text), r"\p{M}", "")
    return F.regexp_extract_all(cleaned, F.lit(r"\p{L}+"), 0)


def score_sentiment(reviews: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
                    negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Label and scores for every review, keyed by ``review_id``; text unchanged."""
    pos = string_array(_with_plain_forms(positive))
    neg = string_array(_with_plain_forms(negative))
    words = _tokens(F.coalesce(F.col("text"), F.lit("")))
    hits = F.transform(F.array(pos, neg), lambda known: F.size(
        F.filter(F.col("_words"), lambda w: F.array_contains(known, w))).cast("double"))
    scored = with_evaluated_once(with_evaluated_once(reviews, "_words", words), "_hits", hits)
    p, n = F.col("_hits")[0], F.col("_hits")[1]
    denom = p + n + NEUTRAL_BIAS
    label = (F.when((p + n) == 0, F.lit("NEUTRAL"))
             .when(p > 2 * n, F.lit("POSITIVE"))
             .when(n > 2 * p, F.lit("NEGATIVE"))
             .otherwise(F.lit("MIXED")))
    return scored.select("review_id", "property_id", "text", label.alias("label"),
                         (p / denom).alias("positive_score"), (n / denom).alias("negative_score"))


def strong_negative_reviews(scored: DataFrame,
                            threshold: float = rules.STRONG_NEGATIVE_SCORE) -> DataFrame:
    """NEGATIVE reviews with a negative score strictly above ``threshold``."""
    return (scored.where((F.col("label") == "NEGATIVE") & (F.col("negative_score") > threshold))
            .select("review_id", "property_id", "text", "negative_score"))


def satisfaction_action(pct: Column) -> Column:
    expr = F.lit(rules.LOW_SATISFACTION_ACTION)
    for minimum, advice in reversed(rules.SATISFACTION_BANDS):
        expr = F.when(pct >= minimum, F.lit(advice)).otherwise(expr)
    return expr


def sentiment_summary(scored: DataFrame, by: Sequence[str] = ("property_id",),
                      threshold: float = rules.STRONG_NEGATIVE_SCORE) -> DataFrame:
    """Label counts (zeros kept), satisfaction over all reviews, mean positive
    score, strong negatives and the action band."""
    counts = [F.count_if(F.col("label") == lb).alias(lb.lower()) for lb in LABELS]
    strong = (F.col("label") == "NEGATIVE") & (F.col("negative_score") > threshold)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), *counts,
        F.avg("positive_score").alias("mean_positive_score"),
        F.count_if(strong).alias("strong_negatives"))
    pct = F.lit(100.0) * F.col("positive") / F.col("total")
    return agg.select(*by, "total", "positive", "negative", "neutral", "mixed",
                      pct.alias("satisfaction_pct"), "mean_positive_score", "strong_negatives",
                      satisfaction_action(pct).alias("action"))


def sentiment_by_month(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, positive and negative counts and satisfaction per property and
    review month (UTC)."""
    joined = scored.select("review_id", "label").join(
        reviews.select("review_id", "property_id", "created_at"), "review_id")
    agg = joined.groupBy("property_id", month_key(utc_date("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == "POSITIVE").alias("positive"),
        F.count_if(F.col("label") == "NEGATIVE").alias("negative"))
    return agg.withColumn("satisfaction_pct", F.lit(100.0) * F.col("positive") / F.col("total"))


def complaint_topics(negatives: DataFrame, topics=rules.COMPLAINT_TOPICS, k: int = 5,
                     by: Sequence[str] = ("property_id",)) -> DataFrame:
    """Top ``k`` topics per group: one point per (review, keyword) whose keyword
    is a substring of the lower-cased text; ties by smallest scoring review,
    then lexicon order."""
    text = F.lower(F.col("text"))
    per_topic = F.array(*[
        F.struct(F.lit(name).alias("topic"), F.lit(i).alias("pos"),
                 F.size(F.filter(string_array(words), lambda w: F.instr(text, w) > 0))
                 .alias("points"))
        for i, (name, words) in enumerate(topics)])
    hits = (negatives.select(*by, "review_id", F.inline(per_topic))
            .where(F.col("points") > 0))
    agg = hits.groupBy(*by, "topic", "pos").agg(
        F.sum("points").cast("long").alias("points"), F.min("review_id").alias("first_review"))
    w = Window.partitionBy(*by).orderBy(F.col("points").desc(), "first_review", "pos")
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*by, "rank", "topic", "points"))


PRIOR_WORDS = 500      # weight of the general use of words against a property's own


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def _distinct_words(text: Column) -> Column:
    """Lower-cased words with composed accents, each once.  Only texts with characters
    that composing can change leave the JVM."""
    lower = F.lower(text)
    composed = F.coalesce(_composed(F.when(lower.rlike(r"[^\x{0}-\x{2FF}]"), lower)), lower, F.lit(""))
    return F.array_distinct(F.regexp_extract_all(composed, F.lit(r"\p{L}+"), 0))


def bad_review_words(scored: DataFrame, prior: float = PRIOR_WORDS) -> DataFrame:
    """Words that set a property's NEGATIVE reviews apart from its others.

    The score is the weighted log-odds ratio with an informative prior: every word
    starts from its use over all properties, so rare words need more evidence, and
    words that are common everywhere don't stand out.  A word counts once per review.
    """
    words = scored.select("property_id", (F.col("label") == "NEGATIVE").alias("is_bad"),
                          F.explode(_distinct_words(F.col("text"))).alias("word"))
    counts = words.groupBy("property_id", "word").agg(
        F.count_if("is_bad").alias("bad"), F.count_if(~F.col("is_bad")).alias("other"))
    used = counts.groupBy("word").agg(F.sum(F.col("bad") + F.col("other")).alias("uses"))
    totals = counts.groupBy("property_id").agg(F.sum("bad").alias("all_bad"), F.sum("other").alias("all_other"))
    all_uses = counts.select(F.sum(F.col("bad") + F.col("other"))).scalar()
    a = F.lit(float(prior)) * F.col("uses") / all_uses

    def log_odds(n: str, total: str) -> Column:
        rest = F.col(total) + F.lit(float(prior)) - F.col(n) - F.col("a")
        return F.ln((F.col(n) + F.col("a")) / F.when(rest > 0, rest))

    spread = F.sqrt(1 / (F.col("bad") + F.col("a")) + 1 / (F.col("other") + F.col("a")))
    return (counts.where("bad > 0").join(used.withColumn("a", a), "word").join(totals, "property_id")
            .select("property_id", "word", "bad", "other",
                    ((log_odds("bad", "all_bad") - log_odds("other", "all_other")) / spread).alias("score")))


# ------------------------------------------------ reference SQL (DuckDB)

def _sql_words(words: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{w}'" for w in _with_plain_forms(words)) + "]"


SCORE_SENTIMENT_SQL = f"""
WITH t AS (
  SELECT review_id, property_id, text,
         regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '\\p{{M}}', '', 'g'),
                            '\\p{{L}}+') AS w
  FROM reviews),
c AS (
  SELECT *, len(list_filter(w, lambda x: list_contains({_sql_words(POSITIVE_WORDS)}, x)))::DOUBLE AS p,
         len(list_filter(w, lambda x: list_contains({_sql_words(NEGATIVE_WORDS)}, x)))::DOUBLE AS n
  FROM t)
SELECT review_id, property_id, text,
       CASE WHEN p + n = 0 THEN 'NEUTRAL' WHEN p > 2 * n THEN 'POSITIVE'
            WHEN n > 2 * p THEN 'NEGATIVE' ELSE 'MIXED' END AS label,
       p / (p + n + {NEUTRAL_BIAS}) AS positive_score,
       n / (p + n + {NEUTRAL_BIAS}) AS negative_score
FROM c
"""

STRONG_NEGATIVE_REVIEWS_SQL = "WITH s AS (" + SCORE_SENTIMENT_SQL + f""")
SELECT review_id, property_id, text, negative_score FROM s
WHERE label = 'NEGATIVE' AND negative_score > {rules.STRONG_NEGATIVE_SCORE}
"""

SENTIMENT_SUMMARY_SQL = "WITH s AS (" + SCORE_SENTIMENT_SQL + f"""),
a AS (
  SELECT property_id, count(*) AS total,
         count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
         count(*) FILTER (WHERE label = 'NEGATIVE') AS negative,
         count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral,
         count(*) FILTER (WHERE label = 'MIXED') AS mixed,
         avg(positive_score) AS mean_positive_score,
         count(*) FILTER (WHERE label = 'NEGATIVE'
                          AND negative_score > {rules.STRONG_NEGATIVE_SCORE}) AS strong_negatives
  FROM s GROUP BY property_id)
SELECT property_id, total, positive, negative, neutral, mixed,
       100.0 * positive / total AS satisfaction_pct, mean_positive_score, strong_negatives,
       CASE {" ".join(f"WHEN 100.0 * positive / total >= {m} THEN '{a}'"
                      for m, a in rules.SATISFACTION_BANDS)}
            ELSE '{rules.LOW_SATISFACTION_ACTION}' END AS action
FROM a
"""

SENTIMENT_BY_MONTH_SQL = "WITH s AS (" + SCORE_SENTIMENT_SQL + """)
SELECT r.property_id, strftime(r.created_at, '%Y-%m') AS month, count(*) AS total,
       count(*) FILTER (WHERE s.label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE s.label = 'NEGATIVE') AS negative,
       100.0 * count(*) FILTER (WHERE s.label = 'POSITIVE') / count(*) AS satisfaction_pct
FROM s JOIN reviews r USING (review_id)
GROUP BY ALL
"""

_TOPICS_VALUES = ", ".join(
    f"('{name}', {i}, [{', '.join(repr(w) for w in words)}])"
    for i, (name, words) in enumerate(rules.COMPLAINT_TOPICS))

COMPLAINT_TOPICS_SQL = "WITH s AS (" + STRONG_NEGATIVE_REVIEWS_SQL + f"""),
k(topic, pos, words) AS (VALUES {_TOPICS_VALUES}),
h AS (
  SELECT s.property_id, s.review_id, k.topic, k.pos,
         len(list_filter(k.words, lambda w: contains(lower(s.text), w))) AS points
  FROM s, k),
a AS (
  SELECT property_id, topic, pos, sum(points)::BIGINT AS points, min(review_id) AS first_review
  FROM h WHERE points > 0 GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY property_id
                               ORDER BY points DESC, first_review, pos) AS rank
  FROM a)
SELECT property_id, rank::INTEGER AS rank, topic, points FROM r WHERE rank <= 5
"""

BAD_REVIEW_WORDS_SQL = "WITH s AS (" + SCORE_SENTIMENT_SQL + f"""),
w AS (SELECT property_id, label = 'NEGATIVE' AS is_bad, unnest(list_distinct(
               regexp_extract_all(nfc_normalize(lower(coalesce(text, ''))), '\\p{{L}}+'))) AS word
      FROM s),
c AS (SELECT property_id, word, count(*) FILTER (WHERE is_bad) AS bad,
             count(*) FILTER (WHERE NOT is_bad) AS other FROM w GROUP BY ALL),
t AS (SELECT *, sum(bad) OVER (PARTITION BY property_id) AS b, sum(other) OVER (PARTITION BY property_id) AS o,
             {PRIOR_WORDS} * sum(bad + other) OVER (PARTITION BY word) / sum(bad + other) OVER () AS a FROM c)
SELECT property_id, word, bad, other,
       CASE WHEN b + {PRIOR_WORDS} - bad - a > 0 AND o + {PRIOR_WORDS} - other - a > 0
            THEN (ln((bad + a) / (b + {PRIOR_WORDS} - bad - a)) - ln((other + a) / (o + {PRIOR_WORDS} - other - a)))
                 / sqrt(1 / (bad + a) + 1 / (other + a)) END AS score
FROM t WHERE bad > 0
"""
