"""Chat log jobs: question tagging, usage, cost, sanitising and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import text as T
from gridspark.operators.ranges import range_totals

# Price per 1000 tokens by model; other or missing models cost 0.
DEFAULT_MODEL_PRICES = {"modelo-a": 0.03, "modelo-b": 0.015, "modelo-c": 0.0015}
SESSION_GAP_SECONDS = 3600
# Dataset that answers questions on a topic; generation has several, named after it.
TOPIC_DATASETS = {"carga_energia": "carga", "cmo_pld": "cmo", "bandeiras_tarifarias": "bandeira"}
# Subsystem that each region of a question stands for.
REGION_SUBSYSTEMS = {"Sudeste/CO": "SUDESTE", "Sul": "SUL", "Nordeste": "NORDESTE", "Norte": "NORTE"}


def question_tags(chat: DataFrame) -> DataFrame:
    q = chat.filter(F.col("role") == "user")
    c = F.col("content")
    return q.select("message_id", "session_id", T.intent(c).alias("intent"),
                    T.period(c).alias("period"), T.regions(c).alias("regions"))


def intent_rollup(chat: DataFrame) -> DataFrame:
    """Questions per (UTC day, intent, region); a question counts once per distinct region."""
    q = chat.filter(F.col("role") == "user")
    c = F.col("content")
    tagged = q.select(F.to_date("created_at").alias("day"), T.intent(c).alias("intent"),
                      F.explode_outer(F.array_distinct(T.regions(c))).alias("region"))
    return tagged.groupBy("day", "intent", "region").agg(F.count("*").alias("questions"))


def answer_questions(chat: DataFrame, records: DataFrame) -> DataFrame:
    """Each user question answered from the stored records of its topic, for the period and regions it names.

    A question without a period is about the last week; one without regions about all.  Tariff flags
    are those from the period's start on, whatever region is named.  ``records`` counts the records
    found; average, maximum and latest period are null when there are none, as for topics without records.
    """
    c, at = F.col("content"), F.col("created_at")
    asked = chat.filter(F.col("role") == "user").select("message_id", T.intent(c).alias("intent"), T.period(c).alias("period"),
                                                        F.array_distinct(T.regions(c)).alias("regions"), "created_at")
    period, today = F.col("period"), F.date_trunc("DAY", at)
    start = (F.when(period == "today", today).when(period == "yesterday", today - F.expr("INTERVAL 1 DAY"))
             .otherwise(at - F.make_interval(days=F.when(period == "month", 30).when(period == "year", 365).otherwise(7))))
    end = (F.when(F.col("intent") == "bandeira", F.greatest("created_at", records.agg(F.max("period_start")).scalar()))
           .when(period == "yesterday", today - F.expr("INTERVAL 1 MICROSECOND")).otherwise(at))
    names = F.create_map(*[F.lit(x) for pair in REGION_SUBSYSTEMS.items() for x in pair])
    every = (F.size("regions") == 0) | (F.col("intent") == "bandeira")
    places = F.when(every, F.array(F.lit("*"))).otherwise(F.transform("regions", lambda r: names[r]))
    series = lambda topic, place: F.concat_ws("|", topic, place)
    ranges = asked.filter(F.col("intent").isNotNull()).select(
        F.col("message_id").alias("id"), "intent", start.alias("start"), end.alias("end"), F.explode(places).alias("place"))
    dataset = F.col("dataset_id")
    topic = F.when(dataset.contains("geracao"), "geracao")
    for name, about in TOPIC_DATASETS.items():
        topic = topic.when(dataset == name, about)
    facts = records.select(topic.alias("topic"), F.explode(F.array(F.lit("*"), F.upper("subsystem"))).alias("place"),
                           F.col("period_start").alias("at"), "value").filter("topic is not null and place is not null")
    found = range_totals(ranges.withColumn("series", series(F.col("intent"), F.col("place"))),
                         facts.withColumn("series", series(F.col("topic"), F.col("place"))))
    return asked.join(found.withColumnRenamed("id", "message_id"), "message_id", "left").select(
        "message_id", "intent", F.coalesce("n", F.lit(0)).alias("records"), (F.col("total") / F.col("n")).alias("avg_value"),
        F.col("highest").alias("max_value"), F.col("latest").alias("latest_period"))


def usage_hourly(chat: DataFrame) -> DataFrame:
    reply_len = F.when(F.col("role") == "assistant", F.char_length("content"))
    return (chat.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.count("*").alias("messages"),
                 F.countDistinct("session_id").alias("sessions"),
                 F.countDistinct("user_id").alias("users"),
                 F.avg(reply_len).alias("mean_reply_chars")))


def cost_rollup(chat: DataFrame, prices: dict | None = None) -> DataFrame:
    """Tokens and cost per (model, session) of assistant replies; unknown models cost 0."""
    prices = DEFAULT_MODEL_PRICES if prices is None else prices
    pairs = []
    for model, price in prices.items():
        pairs += [F.lit(model), F.lit(float(price))]
    price = F.coalesce(F.create_map(*pairs)[F.col("model_used")], F.lit(0.0))
    replies = chat.filter((F.col("role") == "assistant") & F.col("tokens_used").isNotNull())
    out = replies.groupBy("model_used", "session_id").agg(
        F.count("*").alias("replies"), F.sum("tokens_used").cast("long").alias("tokens"),
        F.first(price).alias("price"))
    return out.select("model_used", "session_id", "replies", "tokens",
                      (F.col("tokens") / 1000.0 * F.col("price")).alias("cost"))


def sanitise(chat: DataFrame) -> DataFrame:
    q = chat.filter(F.col("role") == "user")
    clean = T.sanitise(F.col("content"))
    return q.select("message_id", clean.alias("clean"),
                    F.char_length("content").alias("length_before"),
                    F.char_length(clean).alias("length_after"),
                    (clean != F.col("content")).alias("changed"))


def length_problems(chat: DataFrame) -> DataFrame:
    """Messages outside their length limit: questions 1..2000, others 1..5000 characters."""
    n = F.char_length(T.strip_outer_space(F.col("content")))
    limit = F.when(F.col("role") == "user", 2000).otherwise(5000)
    problem = F.when(n < 1, "empty").when(n > limit, "too_long")
    return (chat.select("message_id", "role", n.cast("int").alias("length"), problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def sessions(chat: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, sessions split by more than ``gap_seconds`` of inactivity.

    A single account may own a large share of all messages, so no window
    spans a user's whole history.  Messages are ordered within (user, day)
    buckets; the only cross-bucket information is each bucket's last message
    time and last session start, carried forward over the (few) bucket rows
    of a user.
    """
    t = F.unix_micros("created_at")
    m = chat.select("user_id", "created_at", "role", t.alias("us"),
                    F.to_date("created_at").alias("bucket"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("us")
    m = m.withColumn("prev_us", F.lag("us").over(in_bucket))
    # Last message time of every earlier bucket of the user.
    buckets = m.groupBy("user_id", "bucket").agg(F.max("us").alias("last_us"))
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    buckets = buckets.withColumn("carry_us", F.lag("last_us").over(by_bucket))
    m = m.join(buckets.select("user_id", "bucket", "carry_us"), ["user_id", "bucket"])
    prev = F.coalesce(F.col("prev_us"), F.col("carry_us"))
    starts = prev.isNull() | ((F.col("us") - prev) > F.lit(gap_seconds * 1_000_000))
    m = m.withColumn("start_us", F.when(starts, F.col("us")))
    m = m.withColumn("open_us", F.max("start_us").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    # A bucket whose first message continues a session inherits the latest
    # session start of the earlier buckets.
    opened = m.groupBy("user_id", "bucket").agg(F.max("start_us").alias("bucket_start"))
    opened = opened.withColumn("inherited", F.max("bucket_start").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    m = m.join(opened.select("user_id", "bucket", "inherited"), ["user_id", "bucket"])
    m = m.withColumn("session_us", F.coalesce("open_us", "inherited"))
    return (m.groupBy("user_id", "session_us")
            .agg(F.min("created_at").alias("session_start"),
                 F.max("created_at").alias("session_end"),
                 F.count("*").alias("messages"),
                 F.count_if(F.col("role") == "user").alias("questions"))
            .select("user_id", "session_start", "session_end", "messages", "questions"))
