"""Guest chat logs: conversation context, intents and front-end actions.

Client retries repeat rows; a message is identified by ``(session_id, turn)``
and repeats are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.functions.columns import contains_any


def unique_messages(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["session_id", "turn"])


def chat_context(messages: DataFrame, n: int = rules.CHAT_CONTEXT) -> DataFrame:
    """For each user message: the session's ``n`` previous messages then itself,
    in turn order, as ``(turn, role, text)``.

    A bounded ``ROWS`` frame keeps every list at ``n + 1`` entries, also in a
    very long session.
    """
    w = Window.partitionBy("session_id").orderBy("turn").rowsBetween(-n, 0)
    ctx = unique_messages(messages).withColumn(
        "context", F.collect_list(F.struct("turn", "role", "text")).over(w))
    return ctx.where(F.col("role") == "user").select("session_id", "turn", "context")


def classify_intents(messages: DataFrame, rules_=rules.INTENT_RULES,
                     default: str = rules.DEFAULT_INTENT) -> DataFrame:
    """Intent of each user message: the first rule with a keyword in the lower-cased text."""
    text = F.lower(F.col("text"))
    intent = F.lit(default)
    for name, words in reversed(rules_):
        intent = F.when(contains_any(text, words), F.lit(name)).otherwise(intent)
    return (unique_messages(messages).where(F.col("role") == "user")
            .select("session_id", "turn", intent.alias("intent")))


def detect_actions(messages: DataFrame, rules_=rules.ACTION_RULES,
                   carries_client_info=("redirect_booking",)) -> DataFrame:
    """Actions fired by each assistant reply, numbered in rule order; the booking
    redirect carries the message's client info."""
    text = F.lower(F.col("text"))
    fired = F.array_compact(F.array(*[
        F.when(contains_any(text, words), F.lit(name)) for name, words in rules_]))
    return (unique_messages(messages).where(F.col("role") == "assistant")
            .select("session_id", "turn", "client_info", F.posexplode(fired).alias("pos", "action"))
            .select("session_id", "turn", (F.col("pos") + 1).cast("int").alias("seq"), "action",
                    F.when(F.col("action").isin(*carries_client_info), F.col("client_info"))
                    .alias("client_info")))


CLASSIFY_INTENTS_SQL = """
SELECT session_id, turn,
  CASE WHEN contains(lower(text), 'reserva') OR contains(lower(text), 'booking') THEN 'booking'
       WHEN contains(lower(text), 'precio') OR contains(lower(text), 'cost') THEN 'price'
       WHEN contains(lower(text), 'atividade') OR contains(lower(text), 'tour') THEN 'activities'
       ELSE 'greeting' END AS intent
FROM (SELECT DISTINCT ON (session_id, turn) * FROM chat_messages) WHERE role = 'user'
"""

CHAT_CONTEXT_SQL = """
WITH m AS (SELECT DISTINCT ON (session_id, turn) * FROM chat_messages),
c AS (SELECT session_id, turn, role,
        list({'turn': turn, 'role': role, 'text': text}) OVER (
          PARTITION BY session_id ORDER BY turn ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
        AS context
      FROM m)
SELECT session_id, turn, context FROM c WHERE role = 'user'
"""

_ACTION_CASES = ", ".join(
    "CASE WHEN " + " OR ".join(f"contains(lower(text), '{w}')" for w in words)
    + f" THEN '{name}' END" for name, words in rules.ACTION_RULES)

DETECT_ACTIONS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (session_id, turn) * FROM chat_messages),
a AS (
  SELECT session_id, turn, client_info,
         list_filter([{_ACTION_CASES}], lambda x: x IS NOT NULL) AS acts
  FROM m WHERE role = 'assistant'),
u AS (
  SELECT session_id, turn, client_info, unnest(acts) AS action,
         generate_subscripts(acts, 1) AS seq
  FROM a)
SELECT session_id, turn, seq::INTEGER AS seq, action,
       CASE WHEN action = 'redirect_booking' THEN client_info END AS client_info
FROM u
"""
