"""Erase the personal data of guests who haven't been seen for long.

A person is an email, lower-cased and trimmed.  Spark finds the people in every row,
those whose every row is old enough, and the rows that hold them.  Only JSON texts with
such a person in them are rewritten in Python.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from innflow.functions.columns import variant_text
from innflow.functions.hmac import hmac_sha256_hex
from innflow.operators.booking import with_request_body
from innflow.operators.channels import secret_keys

# What a JSON object tells about a guest: names, addresses, phones and free texts.
PERSONAL = ("cliente_nome", "cliente_email", "cliente_telefone", "observacoes",
            "first_name", "last_name", "firstName", "lastName", "email", "phone",
            "special_requests", "specialRequests")
JSON_COLUMNS = {"request_log": "event", "webhooks": "body", "channel_responses": "body",
                "reservation_events": "body"}
TABLES = ("guests", "reservations", "request_log", "webhooks", "channel_responses",
          "reservation_events", "chat_messages")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def midnight(day: Column) -> Column:
    """The start of a date in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86_400)


def _emails_and_time(name: str, table: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The table, an array of the emails in a row, and when the row saw them."""
    if name == "guests":
        return table, F.array("email"), F.col("updated_at")
    if name == "reservations":
        return table, F.array("guest_email"), F.greatest("created_at", midnight(F.col("checkout")))
    if name == "chat_messages":
        return table, F.array(F.col("client_info")["email"]), F.col("ts")
    if name == "request_log":
        return (with_request_body(table), F.array(F.try_variant_get("_b", "$.cliente_email", "string")),
                F.col("received_at"))
    if name == "channel_responses":
        listed = F.from_json("body", "bookings array<struct<guest:struct<email:string>>>")
        return table, listed["bookings"]["guest"]["email"], F.col("fetched_at")
    body = F.try_parse_json("body")
    if name == "webhooks":
        return (table, F.array(*[F.try_variant_get(body, path, "string")
                                 for path in ("$.guest.email", "$.booking.guest.email")]), F.col("received_at"))
    if name == "reservation_events":
        data = F.try_parse_json(variant_text(body, "$.data"))
        return table, F.array(F.try_variant_get(data, "$.cliente_email", "string")), F.col("sent_at")
    raise ValueError(f"no people are known in {name}")


def with_people(name: str, table: DataFrame) -> DataFrame:
    """Adds ``people``, a sorted array of the persons in a row, and ``seen_at``."""
    parsed, emails, seen = _emails_and_time(name, table)
    persons = F.filter(F.transform(emails, lambda e: F.lower(F.trim(e))), lambda e: e != "")
    people = F.array_sort(F.array_distinct(F.coalesce(persons, F.array().cast("array<string>"))))
    return parsed.select(*table.columns, people.alias("people"), seen.alias("seen_at"))


def holders(name: str, peopled: DataFrame) -> DataFrame:
    """How many rows of a table hold the same people, and the last time."""
    return (peopled.where(F.size("people") > 0).groupBy("people")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("seen_at").alias("seen_at"))
            .withColumn("table_name", F.lit(name)))


def due_holders(held: DataFrame, before) -> DataFrame:
    """Of all tables' ``holders``, those with persons last seen before ``before``, 00:00 UTC;
    these persons are in ``due``."""
    one, end = held.withColumn("person", F.explode("people")), midnight(F.lit(before).cast("date"))
    due = (one.groupBy("person").agg(F.max("seen_at").alias("last"))
           .where(F.col("last") < end).select("person"))
    # Nobody in rows seen since then is due, so only the others are looked up.
    old = one.where(F.col("seen_at").isNull() | (F.col("seen_at") < end))
    return (old.join(due, "person").groupBy("table_name", "people")
            .agg(F.collect_set("person").alias("due"), F.first("rows").alias("rows")))


def erasure_report(marked: DataFrame) -> DataFrame:
    """Rows with a due person and distinct due persons per table, zeros included."""
    tables = marked.sparkSession.createDataFrame([(t,) for t in TABLES], "table_name string")
    rows = marked.groupBy("table_name").agg(F.sum("rows").alias("rows"))
    people = (marked.select("table_name", F.explode("due").alias("person")).distinct()
              .groupBy("table_name").agg(F.count(F.lit(1)).alias("people")))
    return (tables.join(rows, "table_name", "left").join(people, "table_name", "left")
            .select("table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "people")]))


def blank_person(value, due: set[str]):
    """A parsed JSON value without what it tells about the persons in ``due``.

    An object belongs to the person named in it or in its ``guest``; JSON kept as text
    inside JSON (a request's ``body``, an event's ``data``) is rewritten too.
    """
    if isinstance(value, list):
        return [blank_person(v, due) for v in value]
    if not isinstance(value, dict):
        return value
    guest = value.get("guest")
    email = value.get("cliente_email") or (guest.get("email") if isinstance(guest, dict) else None)
    value = {k: blank_person(v, due) for k, v in value.items()}
    if str(email).strip(" ").lower() in due:
        for part in (value, value.get("guest")):
            if isinstance(part, dict):
                part.update({k: None for k in PERSONAL if k in part})
    for k in ("body", "data"):
        if isinstance(value.get(k), str):
            try:
                inner = json.loads(value[k], strict=False)
            except ValueError:
                continue
            value[k] = json.dumps(blank_person(inner, due), separators=(",", ":"))
    return value


@F.pandas_udf(StringType())
def blanked(texts: pd.Series, due: pd.Series) -> pd.Series:
    """JSON texts without their due persons; null stays null."""
    return pd.Series([None if text is None else json.dumps(
        blank_person(json.loads(text, strict=False), set(people)), separators=(",", ":"))
        for text, people in zip(texts, due)], dtype=object)


def erase(name: str, peopled: DataFrame, marked: DataFrame, secrets: DataFrame) -> DataFrame:
    """A table without the names, emails, phones and free texts of its due persons.

    Their rows in ``guests`` go.  Elsewhere rows stay, so bookings, nights and revenue do
    too; an erased reservation has an empty email.  A webhook whose signature was right is
    signed again, as it would be refused otherwise.
    """
    columns = [c for c in peopled.columns if c not in ("people", "seen_at")]
    # Rows without people get a key of their own that matches nothing, so they spread over tasks.
    nobody = F.array(F.concat(F.lit(" "), F.xxhash64(columns[0]).cast("string")))
    marks = marked.where(F.col("table_name") == name).select("people", "due")
    rows = (peopled.withColumn("people", F.when(F.size("people") > 0, F.col("people")).otherwise(nobody))
            .join(marks, "people", "left"))
    is_due = F.col("due").isNotNull()
    if name == "guests":
        return rows.where(~is_due).select(*columns)
    if name == "reservations":
        new = {"guest_email": F.lit(""), "guest_name": F.lit(None), "guest_phone": F.lit(None),
               "notes": F.lit(None)}
    elif name == "chat_messages":
        new = {"text": F.lit(""), "client_info": F.lit(None)}
    else:
        text = JSON_COLUMNS[name]
        rows = rows.withColumn("blanked", blanked(F.when(is_due, F.col(text)), "due"))
        new = {text: F.col("blanked")}
    if name == "webhooks":
        rows = rows.join(secret_keys(secrets), "channel", "left")
        old, signed = (hmac_sha256_hex(F.col("ipad_key"), F.col("opad_key"), F.col(c)) for c in ("body", "blanked"))
        new["signature"] = F.when(F.col("signature") == old, signed).otherwise(F.col("signature"))
    return rows.select(*[F.when(is_due, new[c]).otherwise(F.col(c)).alias(c) if c in new else c
                         for c in columns])


LAPSED_GUESTS_SQL = """
WITH parsed AS (
  SELECT 'guests' AS table_name, row_number() OVER () AS n, [email] AS emails, updated_at AS ts FROM guests
  UNION ALL
  SELECT 'reservations', row_number() OVER (), [guest_email],
         greatest(created_at, checkout::TIMESTAMP AT TIME ZONE 'UTC') FROM reservations
  UNION ALL
  SELECT 'chat_messages', row_number() OVER (), [client_info['email']], ts FROM chat_messages
  UNION ALL
  SELECT 'request_log', row_number() OVER (), [CASE WHEN json_valid(b) THEN b->>'$.cliente_email' END], received_at
  FROM (SELECT received_at, CASE WHEN json_valid(event) THEN coalesce(event->>'$.body', event) END AS b
        FROM request_log)
  UNION ALL
  SELECT 'webhooks', row_number() OVER (), CASE WHEN json_valid(body) THEN
         [body->>'$.guest.email', body->>'$.booking.guest.email'] END, received_at FROM webhooks
  UNION ALL
  SELECT 'channel_responses', row_number() OVER (), CASE WHEN json_valid(body) THEN
         json_extract_string(body, '$.bookings[*].guest.email') END, fetched_at FROM channel_responses
  UNION ALL
  SELECT 'reservation_events', row_number() OVER (), [CASE WHEN json_valid(d) THEN d->>'$.cliente_email' END], sent_at
  FROM (SELECT sent_at, CASE WHEN json_valid(body) THEN body->>'$.data' END AS d FROM reservation_events)),
held AS (
  SELECT table_name, n, ts, lower(trim(e)) AS person
  FROM (SELECT table_name, n, ts, unnest(emails) AS e FROM parsed) WHERE trim(e) <> ''),
due AS (SELECT person FROM held GROUP BY person HAVING max(ts) < '{before} 00:00:00+00'::TIMESTAMPTZ)
SELECT t.table_name, count(DISTINCT d.n) AS rows, count(DISTINCT d.person) AS people
FROM (SELECT DISTINCT table_name FROM parsed) t
LEFT JOIN (SELECT * FROM held SEMI JOIN due USING (person)) d USING (table_name)
GROUP BY t.table_name
"""
