"""Topic modeling and synonym discovery for search queries.

Neither job limits the vocabulary size, and tokens remain distributed across the cluster.
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.scores import image_factor, is_converted, row_weight
from trendloom.functions.text import clean_tokens, token_bucket, token_buckets
from trendloom.functions.times import utc_date
from trendloom.operators.joins import skew_join
from trendloom.operators.neighbours import cosine_neighbours
from trendloom.operators.ranking import first_rows
from trendloom.operators.sessions import (
    assign_sessions,
    session_time_bucket,
    interval_bounds,
)
from trendloom.plans.history.tables import attributed_searches, clean_searches
from trendloom.sources.scratch import checkpoint, release_checkpoints

METRIC_COLUMNS = ("num_searches", "num_converted", "engagement_weight")
# One dimension for each bit of a token's hash.
EMBEDDING_DIM = 64
# Sessions with more queries than this are aggregated across tasks rather than in a single task.
LONG_SESSION_THRESHOLD = 1_000


def query_topics(
    spark: SparkSession,
    source_dir: str,
    num_topics: int = 16,
    num_words: int = 8,
    num_features: int = 2**14,
    passes: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Fit LDA style topics on each user's search tokens and compute daily metrics per topic.

    Returns one row per topic and UTC day. Tokens are hashed into ``num_features`` features, and
    each of the ``passes`` iterations trains on all users. Each search is assigned to its most
    probable topic, or to a null topic if it has no clean tokens, so every search is counted.
    ``top_words`` lists the tokens with the highest search counts in the topic.
    """
    searches_df = checkpoint(
        attributed_searches(spark, source_dir).select(
            "user_id",
            F.array_distinct(clean_tokens("text")).alias("tokens"),
            utc_date("created_at").alias("search_date"),
            is_converted().alias("is_converted"),
            (row_weight() * image_factor()).alias("weight"),
        )
    )
    users_df = checkpoint(
        searches_df.select("user_id", F.explode("tokens").alias("token"))
        .groupBy("user_id")
        .agg(token_buckets("token", num_features).alias("terms"))
    )
    # Topics are independent of date and token order, so run inference once per token set.
    queries_df = (
        searches_df.groupBy("search_date", F.sort_array("tokens"))
        .agg(F.count("*"), F.count_if("is_converted"), F.sum("weight"))
        .toDF("search_date", "tokens", *METRIC_COLUMNS)
        .groupBy("tokens")
        .agg(F.collect_list(F.struct("search_date", *METRIC_COLUMNS)).alias("days"))
        .withColumn(
            "terms",
            F.transform("tokens", lambda token: token_bucket(token, num_features)),
        )
    )
    lda = LDA(
        k=num_topics,
        maxIter=passes,
        subsamplingRate=1.0,
        seed=seed,
        # Random initialization and the prior also cover unused features and must not dominate.
        learningOffset=0.01,
        topicConcentration=0.001,
        # Forcing users into a single topic early in training would merge unrelated topics.
        docConcentration=[1.0],
        optimizeDocConcentration=False,
    )
    topics_df = _assign_topics(queries_df, users_df, lda, num_features)
    assignments_df = checkpoint(topics_df.select("topic", "tokens", F.inline("days")))
    release_checkpoints(searches_df, users_df)
    return (
        assignments_df.groupBy("topic", "search_date")
        .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
        .join(_get_top_words_per_topic(assignments_df, num_words), "topic", "left")
        .select("topic", "top_words", "search_date", *METRIC_COLUMNS)
    )


def token_neighbours(
    spark: SparkSession, source_dir: str, num_neighbours: int = 5
) -> DataFrame:
    """Build word vectors from sessions and return each token's nearest neighbours as synonyms.

    There is no minimum frequency: any token that co-occurs with another in a session has
    neighbours and can be returned as one.
    """
    return cosine_neighbours(
        build_word_vectors(clean_searches(spark, source_dir)), num_neighbours
    )


def build_word_vectors(
    searches_df: DataFrame, long_session: int = LONG_SESSION_THRESHOLD
) -> DataFrame:
    """Build a ``vector`` for each ``token`` using random indexing (Kanerva et al., 2000).

    A token's hash bits form its random index vector. Its embedding is the mean index vector of
    the other tokens in its sessions minus the global mean, a random projection of its
    co-occurrences. Sessions are only summed, so they are never split or truncated. Short sessions
    are summed with a window over co-located tokens to avoid shuffling a vector per session.
    """
    session_key = ["user_id", "session_start"]
    queries_df = checkpoint(
        searches_df.groupBy("user_id", session_time_bucket(), "text").agg(
            *interval_bounds()
        )
    )
    is_long = (F.col("session_parts") > long_session).alias("is_long")
    sessionized_df = checkpoint(
        assign_sessions(queries_df).select(*session_key, "text", is_long)
    )
    tokens_df = sessionized_df.select(
        *session_key, "is_long", F.explode_outer(clean_tokens("text")).alias("token")
    ).dropna()
    short_sessions_df, long_sessions_df = (
        df.distinct().withColumn("code", F.xxhash64("token"))
        for df in (
            tokens_df.where("NOT is_long").repartition(*session_key),
            tokens_df.where("is_long"),
        )
    )
    hash_bits = {f"d{i}": F.expr(f"bit_get(code, {i})") for i in range(EMBEDDING_DIM)}
    session_aggs = {
        "size": F.count("*"),
        **{dim: F.sum(bit) for dim, bit in hash_bits.items()},
    }
    long_totals_df = long_sessions_df.groupBy(session_key).agg(
        *(agg.alias(name) for name, agg in session_aggs.items())
    )
    window_aggs = {
        name: agg.over(Window.partitionBy(session_key))
        for name, agg in session_aggs.items()
    }
    context_size = F.col("size") - 1
    context_means = (
        (F.sum((F.col(dim) - bit) / context_size) / F.count("*"))
        for dim, bit in hash_bits.items()
    )
    means_df = checkpoint(
        short_sessions_df.withColumns(window_aggs)
        .unionByName(skew_join(long_sessions_df, long_totals_df, session_key))
        .where(context_size > 0)
        .groupBy("token")
        .agg(F.count("*"), *context_means)
        .toDF("token", "uses", *hash_bits)
    )
    release_checkpoints(queries_df, sessionized_df)
    global_means = means_df.selectExpr(
        *(f"coalesce(sum({dim} * uses) / sum(uses), 0)" for dim in hash_bits)
    ).first()
    vector = F.array(*(F.col(dim) - mean for dim, mean in zip(hash_bits, global_means)))
    return means_df.select("token", vector.alias("vector"))


def _assign_topics(
    queries_df: DataFrame, users_df: DataFrame, lda: LDA, num_features: int
) -> DataFrame:
    """Fit LDA on the users' ``terms`` and add the most probable ``topic`` for each query."""
    if users_df.isEmpty():
        return queries_df.withColumn("topic", F.lit(None).cast("int"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    # Training is compute-heavy relative to the input size, so repartition to use every core.
    num_partitions = users_df.sparkSession.sparkContext.defaultParallelism
    model = lda.fit(
        hashing_tf.transform(users_df.repartition(num_partitions, "user_id"))
    )
    topic_probs = F.col("shares")
    top_topic = F.array_position(topic_probs, F.array_max(topic_probs)).cast("int") - 1
    return (
        model.transform(hashing_tf.transform(queries_df))
        .withColumn("shares", vector_to_array(F.col("topicDistribution")))
        .select(
            *queries_df.columns, F.when(F.size("terms") > 0, top_topic).alias("topic")
        )
    )


def _get_top_words_per_topic(assignments_df: DataFrame, num_words: int) -> DataFrame:
    ranked_tokens = F.sort_array(F.collect_list(F.struct("rank", "token")))
    return (
        assignments_df.withColumn("token", F.explode("tokens"))
        .groupBy("topic", "token")
        .agg(F.sum("num_searches").alias("searches"))
        .transform(first_rows, num_words, ["topic"], [F.desc("searches"), "token"])
        .groupBy("topic")
        .agg(F.array_join(ranked_tokens["token"], " ").alias("top_words"))
    )
