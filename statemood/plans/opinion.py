"""Reports on what the archive's sentiment says: words, voters, and weekly shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.config import new_run_dir
from statemood.functions.text import STOP_WORDS, remove_stopwords, tokenize
from statemood.operators.lemmas import lexicon_lemma_map
from statemood.plans import sql_fragments as sq
from statemood.plans.scoring import (ARCHIVE_RESCORED_SQL, DAILY_STATE_SENTIMENT_SQL,
                                     daily_state_sentiment, rescored_archive)


def first_copies(posts: DataFrame, *columns: str) -> DataFrame:
    """name, id and ``columns`` of each post's lowest-id copy; posts without a tweet_id all stay."""
    lone = F.when(F.col("tweet_id").isNull(), F.col("id")).alias("lone")
    return posts.groupBy("name", "tweet_id", lone).agg(
        F.min_by(F.struct("id", *columns), "id").alias("p")).select("name", "p.*")


def sentiment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set a subject's positive posts apart from its negative ones.

    Per subject and word: the positive and negative posts that hold it, and its
    lift, the ratio of its (smoothed) shares in the two. Stop words are left out,
    other words count as their lemma, once a post.
    """
    t = Tables(spark, folder)
    path = f"{new_run_dir(spark, 'sentiment-terms')}/posts"
    # Scored once, read for the words and for the totals.
    first_copies(rescored_archive(t).where(F.col("sentiment").isNotNull()),
                 "sentiment").write.parquet(path)
    posts = spark.read.parquet(path)

    def having(sentiment: int) -> Column:
        return F.count_if(F.col("sentiment") == sentiment)

    words = posts.join(t.tweet_archive.select("id", "tweet"), "id").select(
        "id", "name", "sentiment", F.explode(F.array_distinct(
            remove_stopwords(tokenize("tweet")))).alias("token"))
    lemmas = lexicon_lemma_map(t.noun_lexicon, t.noun_exceptions)
    held = words.join(lemmas, "token", "left").select(
        "id", "name", "sentiment", F.coalesce("lemma", "token").alias("word")).distinct()
    counts = held.groupBy("name", "word").agg(having(1).alias("positive"), having(0).alias("negative"))
    totals = posts.groupBy("name").agg(having(1).alias("all_positive"), having(0).alias("all_negative"))
    lift = (((F.col("positive") + 1) / (F.col("all_positive") + 2))
            / ((F.col("negative") + 1) / (F.col("all_negative") + 2)))
    return counts.join(totals, "name").select("name", "word", "positive", "negative", lift.alias("lift"))


def author_posts(t: Tables) -> DataFrame:
    """Scored posts with a US state and an author, each counted once: state, user_id, created_at, sentiment."""
    posts = rescored_archive(t, extra=["user_id", "created_at"]).where(
        "state IS NOT NULL AND sentiment IS NOT NULL AND user_id <> ''")
    return first_copies(posts, "state", "user_id", "created_at", "sentiment")


def author_choices(posts: DataFrame, *period: str) -> DataFrame:
    """Each subject that an author writes about in a state (and ``period``), and whether they back it.

    An author backs the subject that they write about most favourably there:
    the one with the highest balance of positive over negative posts, if it is
    above zero and no other subject's equals it.
    """
    voter = ["state", "user_id", *period]
    balances = posts.groupBy(*voter, "name").agg(F.sum(2 * F.col("sentiment") - 1).alias("balance"))
    # One row per subject in each of these windows.
    author = Window.partitionBy(*voter)
    judged = balances.withColumns({
        "best": F.max("balance").over(author),
        "equal": F.count("*").over(author.orderBy("balance").rangeBetween(0, 0))})
    backs = (F.col("balance") > 0) & (F.col("balance") == F.col("best")) & (F.col("equal") == 1)
    return judged.select(*voter, "name", backs.alias("backs"))


def state_supporters(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's vote, with one voice an author, however much they post."""
    votes = author_choices(author_posts(Tables(spark, folder))).groupBy("state", "name").agg(
        F.count("*").alias("authors"), F.count_if("backs").alias("backers"))
    all_backers = F.sum("backers").over(Window.partitionBy("state"))
    return votes.withColumn("vote_share", F.col("backers") / F.nullif(all_backers, F.lit(0)))


def supporter_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How each state's authors move between subjects from one month to the next.

    Authors who post from a state in two months running count once, from the
    subject backed before to the one backed now; null stands for nobody.
    """
    posts = author_posts(Tables(spark, folder)).where("created_at IS NOT NULL").withColumn(
        "month", F.to_date(F.date_trunc("month", "created_at")))
    monthly = author_choices(posts, "month").groupBy("state", "user_id", "month").agg(
        F.max(F.when(F.col("backs"), F.col("name"))).alias("to_name"))
    before = Window.partitionBy("state", "user_id").orderBy("month")
    return (monthly.withColumn("last", F.lag(F.struct("month", "to_name")).over(before))
            .where(F.add_months("last.month", 1) == F.col("month"))
            .groupBy("state", "month", F.col("last.to_name").alias("from_name"), "to_name")
            .agg(F.count("*").alias("authors")))


def sentiment_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each state's positive share of a subject from one week to the next.

    Weeks start on Monday, and only neighbouring weeks are compared. ``z`` is
    the two-sample z-score of the change: beyond 2 either way it is hardly chance.
    """
    weekly = daily_state_sentiment(spark, folder).groupBy(
        "name", "state", F.to_date(F.date_trunc("week", "day")).alias("week")).agg(
        F.sum("posts").alias("posts"), F.sum("positive").alias("positive"))
    before = Window.partitionBy("name", "state").orderBy("week")
    pairs = weekly.withColumn("last", F.lag(F.struct("week", "posts", "positive")).over(before)).where(
        F.date_add("last.week", 7) == F.col("week"))
    n, m = F.col("posts"), F.col("last.posts")
    share = F.col("positive") / n
    change = share - F.col("last.positive") / m
    both = (F.col("positive") + F.col("last.positive")) / (n + m)
    error = F.sqrt(both * (1 - both) * (1 / n + 1 / m))
    return pairs.select("name", "state", "week", "posts", share.alias("positive_share"),
                        change.alias("change"), (change / F.nullif(error, F.lit(0.0))).alias("z"))


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
_COPIES = "row_number() OVER (PARTITION BY name, tweet_id, CASE WHEN tweet_id IS NULL THEN id END ORDER BY id)"

SENTIMENT_TERMS_SQL = ARCHIVE_RESCORED_SQL + f""",
posts AS (SELECT id, name, sentiment FROM rescored WHERE sentiment IS NOT NULL QUALIFY {_COPIES} = 1),
held AS (SELECT DISTINCT p.id, p.name, p.sentiment, coalesce(l.lemma, t.token) AS word
         FROM posts p JOIN sc_tok t ON t.k = p.id LEFT JOIN lemmas l USING (token)
         WHERE t.token NOT IN ({', '.join(sq.q(w) for w in STOP_WORDS)})),
totals AS (SELECT name, count_if(sentiment = 1) AS p, count_if(sentiment = 0) AS n FROM posts GROUP BY name),
counts AS (SELECT name, word, count_if(sentiment = 1) AS positive, count_if(sentiment = 0) AS negative
           FROM held GROUP BY ALL)
SELECT name, word, CAST(positive AS BIGINT) AS positive, CAST(negative AS BIGINT) AS negative,
       ((positive + 1) / (p + 2)) / ((negative + 1) / (n + 2)) AS lift
FROM counts JOIN totals USING (name)"""

STATE_SUPPORTERS_SQL = ARCHIVE_RESCORED_SQL + f""",
posts AS (SELECT r.id, r.name, r.state, r.sentiment, a.user_id
          FROM rescored r JOIN (SELECT id, user_id FROM tweet_archive) a USING (id)
          WHERE r.state IS NOT NULL AND r.sentiment IS NOT NULL AND a.user_id <> '' QUALIFY {_COPIES} = 1),
balances AS (SELECT state, user_id, name, sum(CASE sentiment WHEN 1 THEN 1 ELSE -1 END) AS balance
             FROM posts GROUP BY ALL),
choices AS (SELECT state, user_id, name AS choice FROM balances
            QUALIFY balance > 0 AND rank() OVER (PARTITION BY state, user_id ORDER BY balance DESC) = 1
                    AND count(*) OVER (PARTITION BY state, user_id, balance) = 1),
votes AS (SELECT b.state, b.name, count(*) AS authors, count_if(coalesce(c.choice = b.name, false)) AS backers
          FROM balances b LEFT JOIN choices c USING (state, user_id) GROUP BY ALL)
SELECT state, name, authors, CAST(backers AS BIGINT) AS backers,
       backers / nullif(sum(backers) OVER (PARTITION BY state), 0) AS vote_share FROM votes"""

SUPPORTER_MOVES_SQL = ARCHIVE_RESCORED_SQL + f""",
posts AS (SELECT r.id, r.name, r.state, r.sentiment, r.created_at, a.user_id
          FROM rescored r JOIN (SELECT id, user_id FROM tweet_archive) a USING (id)
          WHERE r.state IS NOT NULL AND r.sentiment IS NOT NULL AND a.user_id <> '' QUALIFY {_COPIES} = 1),
balances AS (SELECT state, user_id, CAST(date_trunc('month', created_at) AS DATE) AS month, name,
                    count_if(sentiment = 1) - count_if(sentiment = 0) AS balance
             FROM posts WHERE created_at IS NOT NULL GROUP BY ALL),
tops AS (SELECT state, user_id, month, max(balance) AS top FROM balances GROUP BY ALL),
choices AS (SELECT t.state, t.user_id, t.month,
                   CASE WHEN top > 0 AND count(*) = 1 THEN min(name) END AS choice
            FROM tops t JOIN balances b ON b.state = t.state AND b.user_id = t.user_id AND b.month = t.month
                                           AND b.balance = t.top GROUP BY t.state, t.user_id, t.month, top)
SELECT b.state, b.month, a.choice AS from_name, b.choice AS to_name, count(*) AS authors
FROM choices b JOIN choices a ON a.state = b.state AND a.user_id = b.user_id AND a.month + INTERVAL 1 MONTH = b.month
GROUP BY ALL"""

SENTIMENT_SHIFTS_SQL = f"""
WITH daily AS ({DAILY_STATE_SENTIMENT_SQL}),
weekly AS (SELECT name, state, CAST(date_trunc('week', day) AS DATE) AS week,
                  CAST(sum(posts) AS BIGINT) AS n, sum(positive) AS k FROM daily GROUP BY ALL),
pairs AS (SELECT a.*, b.n AS m, b.k AS j, (a.k + b.k) / (a.n + b.n) AS q
          FROM weekly a JOIN weekly b ON a.name = b.name AND a.state = b.state AND a.week = b.week + 7)
SELECT name, state, week, n AS posts, k / n AS positive_share, k / n - j / m AS change,
       CASE WHEN q > 0 AND q < 1 THEN (k / n - j / m) / sqrt(q * (1 - q) * (1 / n + 1 / m)) END AS z
FROM pairs"""
