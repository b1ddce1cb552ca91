"""Jobs over the data assistant's chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators import chat
from gridspark.plans import records
from gridspark.session import table_path
from gridspark.sources.tables import read_table

CHAT_USAGE_HOURLY_SQL = """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS messages,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       avg(length(content)) FILTER (WHERE role = 'assistant') AS mean_reply_chars
FROM chat_mensagens GROUP BY 1
"""

CHAT_SESSIONS_SQL = """
WITH o AS (
  SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS prev
  FROM chat_mensagens),
f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 3600000000
                     THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY created_at
                                              ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS messages, count(*) FILTER (WHERE role = 'user') AS questions
FROM f GROUP BY user_id, sid
"""


CHAT_QUESTION_TAGS_SQL = """
WITH q AS (SELECT message_id, session_id, lower(content) AS t FROM chat_mensagens WHERE role = 'user')
SELECT message_id, session_id,
  CASE WHEN t LIKE '%carga%' OR t LIKE '%consumo%' OR t LIKE '%demanda%' OR t LIKE '%mw%' OR t LIKE '%energia%'
         THEN 'carga'
       WHEN t LIKE '%cmo%' OR t LIKE '%pld%' OR t LIKE '%preço%' OR t LIKE '%custo%' OR t LIKE '%marginal%'
         THEN 'cmo'
       WHEN t LIKE '%bandeira%' OR t LIKE '%tarifária%' OR t LIKE '%tarifa%' OR t LIKE '%adicional%'
         THEN 'bandeira'
       WHEN t LIKE '%geração%' OR t LIKE '%produção%' OR t LIKE '%usina%' OR t LIKE '%solar%'
         OR t LIKE '%eólica%' OR t LIKE '%hidrelétrica%' THEN 'geracao'
       WHEN t LIKE '%reservatório%' OR t LIKE '%água%' OR t LIKE '%nível%' OR t LIKE '%armazenamento%'
         THEN 'reservatorio'
       WHEN t LIKE '%intercâmbio%' OR t LIKE '%transferência%' OR t LIKE '%fluxo%' OR t LIKE '%troca%'
         THEN 'intercambio' END AS intent,
  CASE WHEN t LIKE '%hoje%' THEN 'today' WHEN t LIKE '%ontem%' THEN 'yesterday'
       WHEN t LIKE '%semana%' THEN 'week' WHEN t LIKE '%mês%' THEN 'month' WHEN t LIKE '%ano%' THEN 'year'
       WHEN t LIKE '%última%' OR t LIKE '%últimos%' THEN 'last' END AS period,
  list_filter([CASE WHEN t LIKE '%sudeste%' THEN 'Sudeste/CO' END,
               CASE WHEN t LIKE '%se/co%' THEN 'Sudeste/CO' END,
               CASE WHEN t LIKE '%sul%' THEN 'Sul' END,
               CASE WHEN t LIKE '%nordeste%' THEN 'Nordeste' END,
               CASE WHEN t LIKE '%ne%' THEN 'Nordeste' END,
               CASE WHEN t LIKE '%norte%' THEN 'Norte' END], lambda x: x IS NOT NULL) AS regions
FROM q
"""

CHAT_SANITISE_SQL = """
WITH q AS (SELECT message_id, content FROM chat_mensagens WHERE role = 'user'),
c AS (SELECT message_id, content,
             substr(regexp_replace(regexp_replace(content, '[<>"''%;()&+]', '', 'g'),
                                   '^\\s+|\\s+$', '', 'g'), 1, 5000) AS clean FROM q)
SELECT message_id, clean, CAST(length(content) AS INTEGER) AS length_before,
       CAST(length(clean) AS INTEGER) AS length_after, clean <> content AS changed
FROM c
"""

CHAT_COST_ROLLUP_SQL = """
SELECT model_used, session_id, count(*) AS replies, sum(tokens_used) AS tokens,
       sum(tokens_used) / 1000.0 * CASE model_used WHEN 'modelo-a' THEN 0.03 WHEN 'modelo-b' THEN 0.015
                                                   WHEN 'modelo-c' THEN 0.0015 ELSE 0 END AS cost
FROM chat_mensagens WHERE role = 'assistant' AND tokens_used IS NOT NULL
GROUP BY 1, 2
"""

CHAT_INTENT_ROLLUP_SQL = "WITH tags AS (" + CHAT_QUESTION_TAGS_SQL + """),
d AS (SELECT m.message_id, CAST(m.created_at AS DATE) AS day, t.intent, list_distinct(t.regions) AS rs
      FROM tags t JOIN chat_mensagens m USING (message_id)),
e AS (SELECT day, intent, unnest(CASE WHEN len(rs) = 0 THEN [NULL] ELSE rs END) AS region FROM d)
SELECT day, intent, region, count(*) AS questions FROM e GROUP BY 1, 2, 3
"""

QUALITY_CHAT_LENGTH_SQL = """
WITH m AS (SELECT message_id, role,
                  CAST(length(regexp_replace(content, '^\\s+|\\s+$', '', 'g')) AS INTEGER) AS length
           FROM chat_mensagens)
SELECT message_id, role, length,
       CASE WHEN length < 1 THEN 'empty' ELSE 'too_long' END AS problem
FROM m WHERE length < 1 OR length > CASE WHEN role = 'user' THEN 2000 ELSE 5000 END
"""


ANSWER_CHAT_QUESTIONS_SQL = records.LONG_RECORDS_CTE + ", tags AS (" + CHAT_QUESTION_TAGS_SQL + """),
q AS (SELECT t.*, created_at AS c, date_trunc('day', created_at) AS d FROM tags t JOIN chat_mensagens USING (message_id)),
span AS (SELECT *, CASE period WHEN 'today' THEN d WHEN 'yesterday' THEN d - INTERVAL 1 DAY WHEN 'month' THEN c - INTERVAL 30 DAY
                     WHEN 'year' THEN c - INTERVAL 365 DAY ELSE c - INTERVAL 7 DAY END AS a,
                CASE WHEN period = 'yesterday' THEN d - INTERVAL 1 MICROSECOND ELSE c END AS b FROM q),
hit AS (SELECT message_id, value, period_start FROM span JOIN s
        ON dataset_id = CASE intent WHEN 'carga' THEN 'carga_energia' WHEN 'cmo' THEN 'cmo_pld' WHEN 'bandeira' THEN 'bandeiras_tarifarias' END
        AND period_start >= a AND (period_start <= b OR intent = 'bandeira')
        AND (intent = 'bandeira' OR len(regions) = 0 OR list_contains(
             list_transform(regions, lambda x: CASE x WHEN 'Sudeste/CO' THEN 'SUDESTE' ELSE upper(x) END), upper(subsystem))))
SELECT q.message_id, any_value(intent) AS intent, count(value) AS records, avg(value) AS avg_value, max(value) AS max_value,
       max(period_start) AS latest_period
FROM q LEFT JOIN hit USING (message_id) GROUP BY q.message_id
"""


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_mensagens")


def chat_question_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.question_tags(messages(spark, base_dir))


def chat_intent_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.intent_rollup(messages(spark, base_dir))


def chat_usage_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.usage_hourly(messages(spark, base_dir))


def chat_cost_rollup(spark: SparkSession, base_dir: str, prices: dict | None = None) -> DataFrame:
    return chat.cost_rollup(messages(spark, base_dir), prices)


def chat_sanitise(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.sanitise(messages(spark, base_dir))


def chat_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.sessions(messages(spark, base_dir))


def quality_chat_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.length_problems(messages(spark, base_dir))


def answer_chat_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer all questions from the stored records and keep the answers as a table."""
    path = table_path(spark, "chat", base_dir, "answers")
    chat.answer_questions(messages(spark, base_dir), records.stored(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
