"""Physical-plan properties the jobs are written for."""

import re

from statemood.plans import geography, scoring


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_in_the_jvm(spark, sf001):
    p = plan(scoring.score_sentiment(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_state_lookup_is_broadcast(spark, sf001):
    df = geography.resolve_state(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(geography.filter_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United States)]" in p
    assert "ReadSchema: struct<id:bigint,name:string,country:string>" in p


def test_scoring_shuffles_raw_items_once(spark, sf001):
    p = plan(scoring.score_sentiment(spark, sf001))
    assert p.count("hashpartitioning(dataset_id") == 1
    assert p.count("tweet_items.parquet") == 1


def test_flagship_reads_each_large_table_once(spark, sf001):
    from statemood.plans import batch
    p = plan(batch.state_sentiment_batch(spark, sf001))
    for table in ("tweet_items", "tweet_archive", "geo_hits"):
        assert p.count(f"{table}.parquet") == 1, table
    assert "SortMergeJoin" not in p


def test_a_location_of_most_posts_is_split_over_tasks(spark, small_splits):
    from pyspark.sql import functions as F

    from statemood.operators import geo
    # Posts and places made up for this test; half of the posts come from one place.
    place = F.when(F.col("id") % 2 == 0, "Ohio").otherwise(F.concat(F.lit("p"), F.col("id") % 500))
    posts = spark.range(0, 40_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                                place.alias("user_location"))
    hits = spark.range(500).select(
        F.when(F.col("id") == 0, "Ohio").otherwise(F.concat(F.lit("p"), "id")).alias("query"),
        F.lit(0).alias("hit_rank"), F.lit("Ohio, United States").alias("display_name"),
        F.lit("1").alias("lat"), F.lit("2").alias("lon"))
    located = geo.geocode(posts, geo.top_geocode_hits(hits))
    assert len(located.collect()) == 40_000
    assert "skew=true" in plan(located)


def test_posts_are_scored_in_parts_that_do_not_grow_with_the_table(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    # Short posts made up for this test, many more than a task should regroup at once.
    posts = spark.range(0, 200_000, 1, 4)
    posts.select(F.lit("d1").alias("dataset_id"), F.col("id").cast("int").alias("pos"),
                 F.lit("very").alias("text")).write.parquet(f"{tmp_path}/tweet_items.parquet")
    posts.select("id", F.lit("alpha").alias("name"), F.col("id").cast("string").alias("tweet_id"),
                 F.lit("very").alias("tweet"), *[F.lit("Ohio").alias(c) for c in ("country", "state_1", "state_2")]
                 ).write.parquet(f"{tmp_path}/tweet_archive.parquet")
    for table in ("us_states", "labelled_posts", "noun_lexicon", "noun_exceptions"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf001}/{table}.parquet")
    for job in (scoring.score_sentiment, scoring.predict_sentiment, scoring.rescore_archive):
        sizes = job(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().agg(
            F.sum("count"), F.max("count")).first()
        assert sizes[0] == 200_000 and sizes[1] < 12_000, job.__name__


def test_a_vocabulary_is_fitted_in_parts_that_do_not_grow_with_the_labelled_posts(spark, sf001):
    from pyspark.sql import functions as F

    from statemood.catalog import Tables
    from statemood.operators.features import fit_vocabulary
    # Short posts made up for this test, many more than a task should find the distinct terms of at once.
    posts = spark.range(0, 200_000, 1, 4).select(F.col("id").alias("post_id"), F.lit("very very").alias("tweet"))
    t = Tables(spark, sf001)
    vocabulary = fit_vocabulary(posts, "post_id", "tweet", t.noun_lexicon, t.noun_exceptions)
    p = plan(vocabulary)
    assert p.count("hashpartitioning(post_id") == 1
    assert re.search(r"hashpartitioning\(post_id#\d+L?, 20\), REPARTITION_BY_NUM", p)
    assert [(r.term, r.df, r.idf) for r in vocabulary.collect()] == [("very", 200_000, 1.0)]
