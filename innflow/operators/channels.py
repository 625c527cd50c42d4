"""Sales-channel work: webhook verification and normalisation, the unified
reservation ledger, inventory and rate feeds, call statistics and sync jobs.

Webhook bodies are parsed once into Spark's VARIANT type and fields are read
with typed ``try_variant_get``, so a malformed field yields null instead of
failing the batch.  The secrets table holds one row per channel; its join
carries no broadcast hint, so Spark broadcasts it only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.functions.columns import empty_to, month_key, utc_date, with_evaluated_once
from innflow.functions.hmac import hmac_sha256_hex, padded_keys

CANONICAL = ("reservation_id", "guest_name", "guest_email", "guest_phone", "checkin", "checkout",
             "room_id", "room_type", "total", "currency", "status", "guests", "notes",
             "created_at", "source", "commission", "payment_method", "bed_type")

INGEST_REASONS = ("missing_secret", "bad_signature", "bad_json", "missing_guest",
                  "missing_reservation_id")


# -------------------------------------------------------------- signatures

def secret_keys(secrets: DataFrame) -> DataFrame:
    """Per channel: whether a secret is configured and its padded HMAC keys."""
    inner, outer = padded_keys(F.col("secret"))
    return secrets.select("channel", F.col("secret").isNotNull().alias("has_secret"),
                          F.when(F.col("secret").isNotNull(), inner).alias("ipad_key"),
                          F.when(F.col("secret").isNotNull(), outer).alias("opad_key"))


def with_signature_check(webhooks: DataFrame, secrets: DataFrame) -> DataFrame:
    """Adds ``has_secret`` and ``signature_ok`` (exact, case-sensitive hex match)."""
    keyed = webhooks.join(secret_keys(secrets), "channel", "left")
    expected = hmac_sha256_hex(F.col("ipad_key"), F.col("opad_key"), F.col("body"))
    return keyed.withColumns({
        "has_secret": F.coalesce("has_secret", F.lit(False)),
        "signature_ok": F.coalesce(F.col("signature") == expected, F.lit(False)),
    }).drop("ipad_key", "opad_key")


def verify_webhooks(webhooks: DataFrame, secrets: DataFrame) -> DataFrame:
    """Every webhook row with ``valid`` and the first failing reason."""
    checked = with_signature_check(webhooks, secrets)
    reason = (F.when(~F.col("has_secret"), F.lit("missing_secret"))
              .when(F.col("signature").isNull(), F.lit("missing_signature"))
              .when(~F.col("signature_ok"), F.lit("bad_signature")))
    return checked.select("event_id", "channel", reason.isNull().alias("valid"),
                          reason.alias("reason"))


# ----------------------------------------------------------- normalisation

def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _name(first: Column, last: Column) -> Column:
    return F.concat_ws(" ", first, last)


def _status(raw: Column, known: Sequence[str]) -> Column:
    return F.when(raw.isin(*known), raw).otherwise(F.lit("unknown"))


def _booking_fields(v: Column) -> dict[str, Column]:
    g = "$.guest"
    return {
        "reservation_id": _get(v, "$.reservation_id"),
        "guest_name": _name(_get(v, f"{g}.first_name"), _get(v, f"{g}.last_name")),
        "guest_email": _get(v, f"{g}.email"),
        "guest_phone": _get(v, f"{g}.phone"),
        "checkin": _get(v, "$.check_in_date", "date"),
        "checkout": _get(v, "$.check_out_date", "date"),
        "room_id": _get(v, "$.room_id"),
        "room_type": _get(v, "$.room_type"),
        "total": _get(v, "$.total_price", "decimal(18,2)"),
        "currency": _get(v, "$.currency"),
        "status": _status(_get(v, "$.status"), rules.BOOKING_STATUSES),
        "guests": _get(v, "$.number_of_guests", "int"),
        "notes": F.coalesce(_get(v, "$.special_requests"), F.lit("")),
        "created_at": _get(v, "$.booking_date", "timestamp"),
        "source": F.lit("booking"),
        "commission": F.coalesce(_get(v, "$.commission", "decimal(18,2)"),
                                 F.lit(0)).cast("decimal(18,2)"),
        "payment_method": empty_to(_get(v, "$.payment_method"), rules.DEFAULT_PAYMENT_METHOD),
        "bed_type": F.lit(None).cast("string"),
    }


def _hostelworld_fields(v: Column) -> dict[str, Column]:
    b, g = "$.booking", "$.booking.guest"
    return {
        "reservation_id": _get(v, f"{b}.bookingId"),
        "guest_name": _name(_get(v, f"{g}.firstName"), _get(v, f"{g}.lastName")),
        "guest_email": _get(v, f"{g}.email"),
        "guest_phone": empty_to(_get(v, f"{g}.phone"), ""),
        "checkin": _get(v, f"{b}.checkInDate", "date"),
        "checkout": _get(v, f"{b}.checkOutDate", "date"),
        "room_id": _get(v, f"{b}.roomType.id"),
        "room_type": _get(v, f"{b}.roomType.name"),
        "total": _get(v, f"{b}.totalAmount", "decimal(18,2)"),
        "currency": _get(v, f"{b}.currency"),
        "status": _status(_get(v, f"{b}.status"), rules.HOSTELWORLD_STATUSES),
        "guests": _get(v, f"{b}.numberOfGuests", "int"),
        "notes": F.coalesce(_get(v, f"{b}.specialRequests"), F.lit("")),
        "created_at": _get(v, f"{b}.bookingDate", "timestamp"),
        "source": F.lit("hostelworld"),
        "commission": F.coalesce(_get(v, f"{b}.commission", "decimal(18,2)"),
                                 F.lit(0)).cast("decimal(18,2)"),
        "payment_method": empty_to(_get(v, f"{b}.paymentMethod"), rules.DEFAULT_PAYMENT_METHOD),
        "bed_type": empty_to(_get(v, f"{b}.bedType"), rules.DEFAULT_BED_TYPE),
    }


def _guest_path(channel: Column) -> Column:
    return F.when(channel == "hostelworld", F.lit("$.booking.guest")).otherwise(F.lit("$.guest"))


def normalize_webhooks(webhooks: DataFrame) -> DataFrame:
    """Canonical reservation fields for booking and hostelworld payloads.

    Adds ``parsed`` (the body is JSON), ``has_guest`` (a guest object is
    present) and ``version_ts`` (body timestamp for hostelworld, receipt time
    for booking).  Other channels get null fields.
    """
    df = with_evaluated_once(webhooks, "_v", F.try_parse_json("body"))
    v = F.col("_v")
    bk, hw = _booking_fields(v), _hostelworld_fields(v)
    is_hw = F.col("channel") == "hostelworld"
    is_bk = F.col("channel") == "booking"
    fields = {name: F.when(is_bk, bk[name]).when(is_hw, hw[name]) for name in CANONICAL}
    guest_obj = (F.when(is_hw, _is_object(F.variant_get(v, "$.booking.guest", "variant")))
                 .otherwise(_is_object(F.variant_get(v, "$.guest", "variant"))))
    return df.select(
        *webhooks.columns,
        v.isNotNull().alias("parsed"),
        F.coalesce(guest_obj, F.lit(False)).alias("has_guest"),
        *[c.alias(n) for n, c in fields.items()],
        F.when(is_hw, _get(v, "$.timestamp", "timestamp"))
        .otherwise(F.col("received_at")).alias("version_ts"),
    )


def normalize_booking_webhooks(webhooks: DataFrame) -> DataFrame:
    """Booking-channel rows whose body parses and carries a guest object."""
    n = normalize_webhooks(webhooks.where(F.col("channel") == "booking"))
    return n.where("parsed AND has_guest").select("event_id", *CANONICAL)


def normalize_hostelworld_webhooks(webhooks: DataFrame) -> DataFrame:
    """Hostelworld rows whose body parses and carries a guest object."""
    n = normalize_webhooks(webhooks.where(F.col("channel") == "hostelworld"))
    return n.where("parsed AND has_guest").select("event_id", *CANONICAL)


def intake(webhooks: DataFrame, secrets: DataFrame) -> DataFrame:
    """Every webhook row, normalised, with its first intake failure (null if accepted)."""
    checked = normalize_webhooks(with_signature_check(webhooks, secrets))
    reason = (F.when(~F.col("has_secret"), F.lit("missing_secret"))
              .when(~F.col("signature_ok"), F.lit("bad_signature"))
              .when(~F.col("parsed"), F.lit("bad_json"))
              .when(~F.col("has_guest"), F.lit("missing_guest"))
              .when(F.col("reservation_id").isNull(), F.lit("missing_reservation_id")))
    return checked.withColumn("reject_reason", reason)


LEDGER_COLUMNS = ("channel", "reservation_id", "property_id", "status", "guest_name",
                  "guest_email", "checkin", "checkout", "room_id", "room_type", "guests", "total",
                  "currency", "commission", "payment_method", "bed_type", "event_id")


def latest_versions(accepted: DataFrame, *more: str) -> DataFrame:
    """Newest accepted version per (channel, reservation_id) by (version time, event_id),
    with ``more`` of its columns than the ledger has.

    A partial/final ``max_by`` aggregate: redeliveries and repeated log lines
    collapse, and a version arriving late cannot displace a newer one.
    """
    columns = [*LEDGER_COLUMNS, *more]
    payload = F.struct(*[c for c in columns if c not in ("channel", "reservation_id")])
    return (accepted.groupBy("channel", "reservation_id")
            .agg(F.max_by(payload, F.struct("version_ts", "event_id")).alias("v"))
            .select("channel", "reservation_id", "v.*")
            .select(*columns))


def channel_ledger(webhooks: DataFrame, secrets: DataFrame) -> DataFrame:
    """Latest accepted version of every channel reservation."""
    return latest_versions(intake(webhooks, secrets).where(F.col("reject_reason").isNull()))


def webhook_quarantine_report(webhooks: DataFrame, secrets: DataFrame) -> DataFrame:
    """Rejected deliveries per channel, property, UTC day and reason (repeats once)."""
    rejected = (intake(webhooks.dropDuplicates(["event_id"]), secrets)
                .where(F.col("reject_reason").isNotNull()))
    return (rejected.groupBy("channel", "property_id", utc_date("received_at").alias("day"),
                             F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejected")))


# ----------------------------------------------------------------- ledger

def canonical_status(status: Column) -> Column:
    s = F.lower(F.trim(status))
    return (F.when(s == "confirmada", F.lit("confirmed"))
            .when(s == "cancelada", F.lit("cancelled")).otherwise(s))


UNIFIED_COLUMNS = ("channel", "reservation_id", "property_id", "guest_email", "checkin",
                   "checkout", "room_type", "guests", "total", "currency", "status")


def unify_reservations(reservations: DataFrame, ledger: DataFrame,
                       keep_commission: bool = False) -> DataFrame:
    """Direct bookings (channel ``direct``, no currency) plus the channels' latest
    versions, with statuses lower-cased and Portuguese ones translated."""
    extra = ["commission"] if keep_commission else []
    direct = reservations.select(
        F.lit("direct").alias("channel"), "reservation_id", "property_id", "guest_email",
        "checkin", "checkout", "room_type", "guests", "total",
        F.lit(None).cast("string").alias("currency"), "status",
        *([F.lit(0).cast("decimal(18,2)").alias("commission")] if keep_commission else []))
    channel = ledger.select(*UNIFIED_COLUMNS, *extra)
    both = direct.unionByName(channel)
    return both.withColumn("status", canonical_status(F.col("status")))


def channel_revenue_by_month(unified: DataFrame) -> DataFrame:
    """Bookings, cancellations, revenue and commission per property, channel,
    currency and check-in month; cancelled rows add neither revenue nor commission."""
    live = F.col("status") != "cancelled"
    return (unified.groupBy("property_id", "channel", "currency",
                            month_key("checkin").alias("checkin_month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled"),
                 F.coalesce(F.sum(F.when(live, F.col("total"))), F.lit(0))
                 .cast("decimal(28,2)").alias("revenue"),
                 F.coalesce(F.sum(F.when(live, F.col("commission"))), F.lit(0))
                 .cast("decimal(28,2)").alias("commission")))


# ------------------------------------------------------------------ feeds

def validate_channel_updates(updates: DataFrame) -> DataFrame:
    """Every update with its first missing required field (null when accepted)."""
    room_missing = F.col("room_id").isNull() | F.col("room_id").isin("", "0")
    inventory = (F.when(room_missing, F.lit("missing_room"))
                 .when(F.col("date").isNull(), F.lit("missing_date"))
                 .when(F.col("available").isNull(), F.lit("missing_available"))
                 .when(F.col("price").isNull() | (F.col("price") == 0), F.lit("missing_price")))
    rates = (F.when(room_missing, F.lit("missing_room"))
             .when(F.col("date_from").isNull(), F.lit("missing_date_from"))
             .when(F.col("date_to").isNull(), F.lit("missing_date_to"))
             .when(F.col("rates").isNull(), F.lit("missing_rates")))
    reason = (F.when(F.col("kind") == "inventory", inventory)
              .when(F.col("kind") == "rates", rates)
              .otherwise(F.lit("unknown_kind")))
    return updates.withColumn("reject_reason", reason)


def _currency(c: Column) -> Column:
    return F.coalesce(c, F.lit(rules.DEFAULT_CURRENCY))


def _day(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def _per_channel(df: DataFrame, booking_payload: Column, hostelworld_payload: Column) -> DataFrame:
    """One row per channel from a single pass over the updates."""
    opts = {"ignoreNullFields": "false"}
    both = F.array(
        F.struct(F.lit("booking").alias("channel"),
                 F.to_json(booking_payload, opts).alias("payload")),
        F.struct(F.lit("hostelworld").alias("channel"),
                 F.to_json(hostelworld_payload, opts).alias("payload")))
    return df.select("update_id", "kind", F.inline(both))


def build_inventory_feed(updates: DataFrame) -> DataFrame:
    """Channel payloads for accepted inventory updates: flat for booking, nested
    rate and restrictions for hostelworld."""
    inv = validate_channel_updates(updates).where(
        (F.col("kind") == "inventory") & F.col("reject_reason").isNull())
    closed = F.col("available") == 0
    booking_payload = F.struct(
        F.col("property_id").alias("hotel_id"), "room_id", _day(F.col("date")).alias("date"),
        F.col("available").alias("availability"), F.col("price").alias("rate"),
        _currency(F.col("currency")).alias("currency"),
        F.when(closed, 1).otherwise(0).alias("close_out"))
    hostelworld_payload = F.struct(
        F.col("property_id").alias("propertyId"), F.col("room_id").alias("roomTypeId"),
        _day(F.col("date")).alias("date"), F.col("available").alias("availability"),
        F.struct(F.col("price").alias("amount"),
                 _currency(F.col("currency")).alias("currency")).alias("rate"),
        F.struct(closed.alias("closed"), F.lit(rules.MIN_STAY).alias("minStay"),
                 F.lit(rules.MAX_STAY).alias("maxStay")).alias("restrictions"))
    return _per_channel(inv, booking_payload, hostelworld_payload)


def build_rate_feed(updates: DataFrame) -> DataFrame:
    """Channel payloads for accepted rate updates; rate order is kept and each
    element's currency defaults to USD."""
    rt = validate_channel_updates(updates).where(
        (F.col("kind") == "rates") & F.col("reject_reason").isNull())
    booking_rates = F.transform("rates", lambda r: F.struct(
        _day(r["date"]).alias("date"), r["price"].alias("rate"),
        _currency(r["currency"]).alias("currency")))
    hostelworld_rates = F.transform("rates", lambda r: F.struct(
        _day(r["date"]).alias("date"), r["price"].alias("amount"),
        _currency(r["currency"]).alias("currency")))
    booking_payload = F.struct(
        F.col("property_id").alias("hotel_id"), "room_id",
        _day(F.col("date_from")).alias("date_from"), _day(F.col("date_to")).alias("date_to"),
        booking_rates.alias("rates"))
    hostelworld_payload = F.struct(
        F.col("property_id").alias("propertyId"), F.col("room_id").alias("roomTypeId"),
        _day(F.col("date_from")).alias("dateFrom"), _day(F.col("date_to")).alias("dateTo"),
        hostelworld_rates.alias("rates"))
    return _per_channel(rt, booking_payload, hostelworld_payload)


# ------------------------------------------------------------ rate parity

def sent_prices(updates: DataFrame) -> DataFrame:
    """Every night's price in the accepted updates, with what puts them in order."""
    accepted = validate_channel_updates(updates).where(F.col("reject_reason").isNull())
    single = F.array(F.struct("date", "price", "currency"))
    prices = accepted.select("property_id", "room_id", "received_at", "update_id", F.posexplode(
        F.when(F.col("kind") == "inventory", single).otherwise(F.col("rates"))).alias("position", "sent"))
    return (prices.where("sent.date IS NOT NULL AND sent.price IS NOT NULL")
            .select("property_id", "room_id", F.col("sent.date").alias("night"), "received_at", F.struct(
                F.col("sent.price").alias("rate"), _currency(F.col("sent.currency")).alias("currency"),
                "update_id", "position").alias("sent")))


def rate_parity(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Each night of the channels' bookings against the price last sent before they were made.

    ``bookings`` are latest versions with their ``created_at``.  Prices and booked nights of
    one room and night form one stream in time order, in which every booked night takes
    the price before it.  A busy room has a stream for each of its nights, so its rows are
    spread over tasks, and no pairs of bookings and prices are made.
    """
    length = F.datediff("checkout", "checkin")
    nights = (bookings.where((F.col("checkout") > F.col("checkin")) & ~F.equal_null("status", F.lit("cancelled")))
              .select("property_id", "room_id",
                      F.explode(F.sequence("checkin", F.date_sub("checkout", 1))).alias("night"),
                      F.col("created_at").alias("received_at"),
                      F.struct("channel", "reservation_id", "currency",
                               (F.col("total").cast("double") / length).alias("rate")).alias("booked")))
    stream = sent_prices(updates).unionByName(nights, allowMissingColumns=True)
    # At the same moment prices come first; a booking without a time comes before them all.
    order = [F.col("received_at").asc_nulls_first(), F.col("booked").isNotNull(),
             "sent.update_id", "sent.position"]
    before = Window.partitionBy("property_id", "room_id", "night").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    rows = stream.withColumn("sent", F.last("sent", ignorenulls=True).over(before)).where("booked IS NOT NULL")
    comparable = (F.upper("booked.currency") == F.upper("sent.currency")) & (F.col("sent.rate") != 0)
    gap = 100 * (F.col("booked.rate") - F.col("sent.rate").cast("double")) / F.col("sent.rate").cast("double")
    return rows.select(
        "booked.channel", "booked.reservation_id", "night", "property_id", "room_id", "booked.currency",
        F.col("booked.rate").alias("booked_rate"), F.col("sent.rate").alias("sent_rate"),
        F.col("sent.currency").alias("sent_currency"), "sent.update_id", F.when(comparable, gap).alias("gap_pct"))


# ------------------------------------------------------------------ calls

def _success() -> Column:
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def channel_stats(calls: DataFrame, by: Sequence[str] = ("property_id", "channel")) -> DataFrame:
    """Call totals, success rate, last successful syncs and current health.

    Health starts true; in call-time order a success sets it, a status >= 500
    or a failed connection test clears it, anything else leaves it.  So it
    equals the outcome of the latest health-changing call, a ``max_by`` that
    Spark aggregates partially on each task (and in streaming state).
    """
    ok = _success()
    changes = ok | F.coalesce(F.col("http_status") >= 500, F.lit(False)) | (
        (F.col("operation") == "test_connection") & ~ok)
    agg = calls.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("successful"),
        F.max(F.when(ok & (F.col("operation") == "update_inventory"), F.col("ts")))
        .alias("last_inventory_sync"),
        F.max(F.when(ok & (F.col("operation") == "update_rates"), F.col("ts")))
        .alias("last_rate_sync"),
        F.max_by(ok, F.when(changes, F.struct("ts", "call_id"))).alias("_health"),
    )
    return agg.select(
        *by, "total", "successful", (F.col("total") - F.col("successful")).alias("failed"),
        F.round(F.lit(100.0) * F.col("successful") / F.col("total"), 2).alias("success_pct"),
        "last_inventory_sync", "last_rate_sync",
        F.coalesce("_health", F.lit(True)).alias("healthy"))


def _last_so_far(calls: DataFrame, name: str, value: Column, before: bool = False) -> DataFrame:
    """Add the last non-null ``value`` of the connection up to each call, or before it.

    Each day of a connection is one window; what earlier days leave behind comes
    from one row per day, so a busy connection is spread over many tasks.
    """
    connection, order = ["property_id", "channel"], F.struct("ts", "call_id")
    valued = calls.withColumn("_value", value)
    days = (valued.where(F.col("_value").isNotNull()).groupBy(*connection, "day")
            .agg(F.max_by("_value", order).alias("_left"))
            .unionByName(calls.select(*connection, "day").distinct(), allowMissingColumns=True)
            .groupBy(*connection, "day").agg(F.first("_left", ignorenulls=True).alias("_left")))
    earlier = Window.partitionBy(*connection).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*connection, "day",
                          F.last("_left", ignorenulls=True).over(earlier).alias("_earlier"))
    today = Window.partitionBy(*connection, "day").orderBy("ts", "call_id").rowsBetween(
        Window.unboundedPreceding, -1 if before else 0)
    return (valued.withColumn("_today", F.last("_value", ignorenulls=True).over(today))
            .join(carried, [*connection, "day"])
            .withColumn(name, F.coalesce("_today", "_earlier"))
            .drop("_value", "_today", "_earlier"))


def channel_outages(calls: DataFrame) -> DataFrame:
    """Every period in which a property's connection to a channel was down.

    In call order, a status of 500 or more or a failed connection test starts an
    outage, and the next successful call ends it.  Calls in between count as
    failed, those that carried inventory or rates also as missed updates.
    """
    ok = _success()
    fault = F.coalesce(F.col("http_status") >= 500, F.lit(False)) | (
        (F.col("operation") == "test_connection") & ~ok)
    seen = calls.select("property_id", "channel", "ts", "call_id", "operation", ok.alias("ok"),
                        F.when(ok, True).when(fault, False).alias("up_after"), utc_date("ts").alias("day"))
    seen = _last_so_far(seen, "up_before", F.col("up_after"), before=True)
    up_before = F.coalesce("up_before", F.lit(True))
    start = F.when(up_before & (F.col("up_after") == F.lit(False)), F.struct("ts", "call_id"))
    seen = _last_so_far(seen, "outage", start)
    failed = ~F.col("ok")
    update = F.col("operation").isin("update_inventory", "update_rates")
    return (seen.where(~up_before | start.isNotNull())
            .groupBy("property_id", "channel", "outage")
            .agg(F.min(F.when(F.col("ok"), F.col("ts"))).alias("ended_at"),
                 F.count_if(failed).alias("failed_calls"),
                 F.count_if(failed & update).alias("missed_updates"))
            .select("property_id", "channel", F.col("outage.call_id").alias("first_call_id"),
                    F.col("outage.ts").alias("started_at"), "ended_at", "failed_calls",
                    "missed_updates"))


def api_error_rate_daily(calls: DataFrame) -> DataFrame:
    """Calls, errors and latency percentiles per property, channel, operation and
    UTC day of the call.  A call without a 2xx answer is an error; a percentile is
    the smallest latency that covers that share of the calls with one."""
    def percentile(share: float):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY latency_ms)").cast("int")

    keys = ["property_id", "channel", "operation", "day"]
    return (calls.withColumn("day", utc_date("ts")).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(~_success()).alias("errors"),
                 percentile(0.5).alias("p50_ms"), percentile(0.95).alias("p95_ms"))
            .select(*keys, "calls", "errors",
                    (F.lit(100.0) * F.col("errors") / F.col("calls")).alias("error_pct"),
                    "p50_ms", "p95_ms"))


API_ERROR_RATE_DAILY_SQL = """
SELECT property_id, channel, operation, ts::DATE AS day, count(*) AS calls,
       count(*) FILTER (WHERE NOT coalesce(http_status BETWEEN 200 AND 299, false)) AS errors,
       100.0::DOUBLE * errors / calls AS error_pct,
       quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.95) AS p95_ms
FROM channel_calls GROUP BY ALL
"""


# ------------------------------------------------------------------- jobs

def job_states(events: DataFrame) -> DataFrame:
    """Per job: latest event by (ts, event_id), first and last time, failures."""
    latest = F.max_by(F.struct("queue", "status", "progress", "failed_reason"),
                      F.struct("ts", "event_id"))
    return (events.groupBy("job_id")
            .agg(latest.alias("l"), F.min("ts").alias("created_at"),
                 F.max("ts").alias("updated_at"),
                 F.count_distinct(F.when(F.col("status") == "failed", F.col("event_id")))
                 .alias("attempts"))
            .select("job_id", "l.queue", "l.status", "l.progress", "l.failed_reason",
                    "created_at", "updated_at",
                    F.when(F.col("l.status").isin("completed", "failed"), F.col("updated_at"))
                    .alias("finished_at"),
                    "attempts"))


def queue_totals(states: DataFrame) -> DataFrame:
    return states.groupBy("queue", "status").agg(F.count(F.lit(1)).alias("jobs"))


def sync_job_status(events: DataFrame) -> DataFrame:
    """Current state of every job plus the number of jobs in its queue and state.

    The per-(queue, state) totals are a tiny aggregate joined back, rather
    than a window whose partitions would be as large as a queue state.
    """
    states = job_states(events)
    totals = queue_totals(states).withColumnRenamed("jobs", "jobs_in_state")
    return states.join(totals, ["queue", "status"], "left").select(
        "job_id", "queue", "status", "progress", "failed_reason", "created_at", "updated_at",
        "finished_at", "attempts", "jobs_in_state")


# ------------------------------------------------ reference SQL (DuckDB)

CHANNEL_STATS_SQL = """
WITH c AS (SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
                  coalesce(http_status BETWEEN 200 AND 299, false)
                  OR coalesce(http_status >= 500, false)
                  OR (operation = 'test_connection'
                      AND NOT coalesce(http_status BETWEEN 200 AND 299, false)) AS changes
           FROM channel_calls)
SELECT property_id, channel, count(*) AS total, count(*) FILTER (WHERE ok) AS successful,
       count(*) FILTER (WHERE NOT ok) AS failed,
       round(100.0 * count(*) FILTER (WHERE ok) / count(*), 2) AS success_pct,
       max(ts) FILTER (WHERE ok AND operation = 'update_inventory') AS last_inventory_sync,
       max(ts) FILTER (WHERE ok AND operation = 'update_rates') AS last_rate_sync,
       coalesce(arg_max(ok, (ts, call_id)) FILTER (WHERE changes), true) AS healthy
FROM c GROUP BY ALL
"""

SYNC_JOB_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM sync_job_events),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, event_id DESC) AS rn,
             min(ts) OVER (PARTITION BY job_id) AS created_at,
             count(DISTINCT event_id) FILTER (WHERE status = 'failed')
               OVER (PARTITION BY job_id) AS attempts
      FROM e),
j AS (SELECT job_id, queue, status, progress, failed_reason, created_at, ts AS updated_at, attempts
      FROM r WHERE rn = 1)
SELECT job_id, queue, status, progress, failed_reason, created_at, updated_at,
       CASE WHEN status IN ('completed', 'failed') THEN updated_at END AS finished_at,
       attempts, count(*) OVER (PARTITION BY queue, status) AS jobs_in_state
FROM j
"""

VALIDATE_CHANNEL_UPDATES_SQL = """
SELECT update_id, kind,
  CASE WHEN kind = 'inventory' THEN
         CASE WHEN room_id IS NULL OR room_id IN ('', '0') THEN 'missing_room'
              WHEN date IS NULL THEN 'missing_date'
              WHEN available IS NULL THEN 'missing_available'
              WHEN price IS NULL OR price = 0 THEN 'missing_price' END
       WHEN kind = 'rates' THEN
         CASE WHEN room_id IS NULL OR room_id IN ('', '0') THEN 'missing_room'
              WHEN date_from IS NULL THEN 'missing_date_from'
              WHEN date_to IS NULL THEN 'missing_date_to'
              WHEN rates IS NULL THEN 'missing_rates' END
       ELSE 'unknown_kind' END AS reject_reason
FROM channel_updates
"""

BUILD_INVENTORY_FEED_SQL = """
WITH inv AS (
  SELECT * FROM channel_updates
  WHERE kind = 'inventory' AND NOT (room_id IS NULL OR room_id IN ('', '0'))
    AND date IS NOT NULL AND available IS NOT NULL AND price IS NOT NULL AND price <> 0
)
SELECT update_id, 'booking' AS channel,
  json_object('hotel_id', property_id, 'room_id', room_id,
              'date', strftime(date, '%Y-%m-%d'), 'availability', available,
              'rate', price, 'currency', coalesce(currency, 'USD'),
              'close_out', CASE WHEN available = 0 THEN 1 ELSE 0 END)::VARCHAR AS payload
FROM inv
UNION ALL
SELECT update_id, 'hostelworld' AS channel,
  json_object('propertyId', property_id, 'roomTypeId', room_id,
              'date', strftime(date, '%Y-%m-%d'), 'availability', available,
              'rate', json_object('amount', price, 'currency', coalesce(currency, 'USD')),
              'restrictions', json_object('closed', available = 0, 'minStay', 1,
                                          'maxStay', 30))::VARCHAR AS payload
FROM inv
"""

BUILD_RATE_FEED_SQL = """
WITH rt AS (
  SELECT * FROM channel_updates
  WHERE kind = 'rates' AND NOT (room_id IS NULL OR room_id IN ('', '0'))
    AND date_from IS NOT NULL AND date_to IS NOT NULL AND rates IS NOT NULL
)
SELECT update_id, 'booking' AS channel,
  json_object('hotel_id', property_id, 'room_id', room_id,
              'date_from', strftime(date_from, '%Y-%m-%d'),
              'date_to', strftime(date_to, '%Y-%m-%d'),
              'rates', list_transform(rates, lambda r: json_object(
                  'date', strftime(r.date, '%Y-%m-%d'), 'rate', r.price,
                  'currency', coalesce(r.currency, 'USD'))))::VARCHAR AS payload
FROM rt
UNION ALL
SELECT update_id, 'hostelworld' AS channel,
  json_object('propertyId', property_id, 'roomTypeId', room_id,
              'dateFrom', strftime(date_from, '%Y-%m-%d'),
              'dateTo', strftime(date_to, '%Y-%m-%d'),
              'rates', list_transform(rates, lambda r: json_object(
                  'date', strftime(r.date, '%Y-%m-%d'), 'amount', r.price,
                  'currency', coalesce(r.currency, 'USD'))))::VARCHAR AS payload
FROM rt
"""

NORMALIZE_BOOKING_WEBHOOKS_SQL = """
WITH w AS (SELECT event_id, body::JSON AS j FROM webhooks
           WHERE channel = 'booking' AND json_valid(body)),
g AS (SELECT * FROM w WHERE json_type(j, '$.guest') = 'OBJECT')
SELECT event_id, json_extract_string(j, '$.reservation_id') AS reservation_id,
  concat_ws(' ', json_extract_string(j, '$.guest.first_name'),
                 json_extract_string(j, '$.guest.last_name')) AS guest_name,
  json_extract_string(j, '$.guest.email') AS guest_email,
  json_extract_string(j, '$.guest.phone') AS guest_phone,
  TRY_CAST(json_extract_string(j, '$.check_in_date') AS DATE) AS checkin,
  TRY_CAST(json_extract_string(j, '$.check_out_date') AS DATE) AS checkout,
  json_extract_string(j, '$.room_id') AS room_id,
  json_extract_string(j, '$.room_type') AS room_type,
  TRY_CAST(json_extract_string(j, '$.total_price') AS DECIMAL(18,2)) AS total,
  json_extract_string(j, '$.currency') AS currency,
  CASE WHEN json_extract_string(j, '$.status') IN
            ('confirmed', 'cancelled', 'no_show', 'checked_in', 'checked_out')
       THEN json_extract_string(j, '$.status') ELSE 'unknown' END AS status,
  TRY_CAST(json_extract_string(j, '$.number_of_guests') AS INTEGER) AS guests,
  coalesce(json_extract_string(j, '$.special_requests'), '') AS notes,
  TRY_CAST(json_extract_string(j, '$.booking_date') AS TIMESTAMPTZ) AS created_at,
  'booking' AS source,
  coalesce(TRY_CAST(json_extract_string(j, '$.commission') AS DECIMAL(18,2)), 0)
    ::DECIMAL(18,2) AS commission,
  coalesce(nullif(json_extract_string(j, '$.payment_method'), ''), 'ota_collect')
    AS payment_method,
  NULL::VARCHAR AS bed_type
FROM g
"""


# ------------------------------------------------- saved channel responses

def listed_bookings(responses: DataFrame) -> DataFrame:
    """Every booking in saved booking-list responses: the response's own columns, the
    canonical reservation fields, ``parsed`` and ``has_guest``.

    ``body`` is the response JSON with a ``bookings`` list of hostelworld-shaped
    bookings.  A missing or null list contributes no rows.
    """
    own = [c for c in responses.columns if c not in ("channel", "body")]
    listed = responses.select(
        "channel", *own, F.explode(F.from_json("body", "bookings array<string>")["bookings"]).alias("booking"))
    as_webhooks = listed.select(
        F.lit("hostelworld").alias("channel"), F.col("channel").alias("source_channel"), *own,
        F.lit(None).cast("timestamp").alias("received_at"),
        F.concat(F.lit('{"booking":'), F.col("booking"), F.lit("}")).alias("body"))
    return (normalize_webhooks(as_webhooks).drop("channel", "received_at", "body", "version_ts")
            .withColumnRenamed("source_channel", "channel"))


def read_channel_bookings(responses: DataFrame, start, end) -> DataFrame:
    """Bookings listed in saved booking-list responses, as canonical channel
    reservation fields, with check-in in ``[start, end]``."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (listed_bookings(responses).where(F.col("parsed") & F.col("checkin").between(lo, hi))
            .select("channel", "property_id", *CANONICAL))


def read_channel_room_types(responses: DataFrame) -> DataFrame:
    """One row per property, channel and room type from saved room-type responses
    (a ``roomTypes`` list of ``{id, name}``); a missing list is empty."""
    types = F.from_json("body", "roomTypes array<struct<id:string,name:string>>")["roomTypes"]
    return (responses.select("channel", "property_id", F.inline(types))
            .select("property_id", "channel", F.col("id").alias("room_type_id"),
                    F.col("name").alias("room_type"))
            .dropDuplicates(["property_id", "channel", "room_type_id"]))

# HMAC-SHA256 in DuckDB: the key (hashed when longer than the 64-byte block)
# is zero-padded in hex, XORed byte by byte with the pads, and hashed twice.
_PADDED_KEYS_SQL = """
k AS (
  SELECT channel, CASE WHEN octet_length(encode(secret)) > 64 THEN unhex(sha256(encode(secret)))
                       ELSE encode(secret) END AS kb
  FROM channel_secrets WHERE secret IS NOT NULL),
kh AS (SELECT channel, rpad(hex(kb), 128, '0') AS khex FROM k),
pads AS (
  SELECT channel,
    unhex(array_to_string(list_transform(range(64), lambda i: lpad(to_hex(xor(
      ('0x' || substr(khex, 2 * i + 1, 2))::INTEGER, 54)), 2, '0')), '')) AS ipad,
    unhex(array_to_string(list_transform(range(64), lambda i: lpad(to_hex(xor(
      ('0x' || substr(khex, 2 * i + 1, 2))::INTEGER, 92)), 2, '0')), '')) AS opad
  FROM kh)"""

VERIFY_WEBHOOKS_SQL = "WITH" + _PADDED_KEYS_SQL + """
SELECT w.event_id, w.channel,
  CASE WHEN p.channel IS NULL THEN 'missing_secret'
       WHEN w.signature IS NULL THEN 'missing_signature'
       WHEN w.body IS NULL OR w.signature IS DISTINCT FROM
            sha256(p.opad || unhex(sha256(p.ipad || encode(w.body)))) THEN 'bad_signature'
  END IS NULL AS valid,
  CASE WHEN p.channel IS NULL THEN 'missing_secret'
       WHEN w.signature IS NULL THEN 'missing_signature'
       WHEN w.body IS NULL OR w.signature IS DISTINCT FROM
            sha256(p.opad || unhex(sha256(p.ipad || encode(w.body)))) THEN 'bad_signature'
  END AS reason
FROM webhooks w LEFT JOIN pads p USING (channel)
"""


def _status_sql(path: str, known: Sequence[str]) -> str:
    values = ", ".join(f"'{s}'" for s in known)
    return (f"CASE WHEN json_extract_string(j, '{path}') IN ({values}) "
            f"THEN json_extract_string(j, '{path}') ELSE 'unknown' END")


# Canonical fields of hostelworld bodies, as DuckDB expressions over ``j``.
HOSTELWORLD_FIELDS_SQL = f"""
  json_extract_string(j, '$.booking.bookingId') AS reservation_id,
  concat_ws(' ', json_extract_string(j, '$.booking.guest.firstName'),
                 json_extract_string(j, '$.booking.guest.lastName')) AS guest_name,
  json_extract_string(j, '$.booking.guest.email') AS guest_email,
  coalesce(json_extract_string(j, '$.booking.guest.phone'), '') AS guest_phone,
  TRY_CAST(json_extract_string(j, '$.booking.checkInDate') AS DATE) AS checkin,
  TRY_CAST(json_extract_string(j, '$.booking.checkOutDate') AS DATE) AS checkout,
  json_extract_string(j, '$.booking.roomType.id') AS room_id,
  json_extract_string(j, '$.booking.roomType.name') AS room_type,
  TRY_CAST(json_extract_string(j, '$.booking.totalAmount') AS DECIMAL(18,2)) AS total,
  json_extract_string(j, '$.booking.currency') AS currency,
  {_status_sql('$.booking.status', rules.HOSTELWORLD_STATUSES)} AS status,
  TRY_CAST(json_extract_string(j, '$.booking.numberOfGuests') AS INTEGER) AS guests,
  coalesce(json_extract_string(j, '$.booking.specialRequests'), '') AS notes,
  TRY_CAST(json_extract_string(j, '$.booking.bookingDate') AS TIMESTAMPTZ) AS created_at,
  'hostelworld' AS source,
  coalesce(TRY_CAST(json_extract_string(j, '$.booking.commission') AS DECIMAL(18,2)), 0)
    ::DECIMAL(18,2) AS commission,
  coalesce(nullif(json_extract_string(j, '$.booking.paymentMethod'), ''),
           '{rules.DEFAULT_PAYMENT_METHOD}') AS payment_method,
  coalesce(nullif(json_extract_string(j, '$.booking.bedType'), ''),
           '{rules.DEFAULT_BED_TYPE}') AS bed_type"""

NORMALIZE_HOSTELWORLD_WEBHOOKS_SQL = f"""
WITH w AS (SELECT event_id, body::JSON AS j FROM webhooks
           WHERE channel = 'hostelworld' AND json_valid(body)),
g AS (SELECT * FROM w WHERE json_type(j, '$.booking.guest') = 'OBJECT')
SELECT event_id, {HOSTELWORLD_FIELDS_SQL}
FROM g
"""

# The canonical booking fields: the projection of the booking normalisation.
_BOOKING_FIELDS_SQL = NORMALIZE_BOOKING_WEBHOOKS_SQL[
    NORMALIZE_BOOKING_WEBHOOKS_SQL.rindex("SELECT event_id,") + len("SELECT event_id,"):
    NORMALIZE_BOOKING_WEBHOOKS_SQL.rindex("FROM g")]

ACCEPTED_SQL = "WITH" + _PADDED_KEYS_SQL + f""",
ok AS (
  SELECT w.*, w.body::JSON AS j FROM webhooks w JOIN pads p USING (channel)
  WHERE w.signature = sha256(p.opad || unhex(sha256(p.ipad || encode(w.body))))
    AND json_valid(w.body)),
n AS (
  SELECT channel, property_id, event_id, received_at AS version_ts, {_BOOKING_FIELDS_SQL}
  FROM ok WHERE channel = 'booking' AND json_type(j, '$.guest') = 'OBJECT'
  UNION ALL
  SELECT channel, property_id, event_id,
         TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS version_ts,
         {HOSTELWORLD_FIELDS_SQL}
  FROM ok WHERE channel = 'hostelworld' AND json_type(j, '$.booking.guest') = 'OBJECT')"""

# Every accepted webhook, repeated log lines once.
ACCEPTED_VERSIONS_SQL = ACCEPTED_SQL + """
SELECT DISTINCT * FROM n WHERE reservation_id IS NOT NULL
"""

CHANNEL_LEDGER_SQL = ACCEPTED_SQL + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY channel, reservation_id
                               ORDER BY version_ts DESC NULLS LAST, event_id DESC) AS rn
  FROM n WHERE reservation_id IS NOT NULL)
SELECT channel, reservation_id, property_id, status, guest_name, guest_email, checkin, checkout,
       room_id, room_type, guests, total, currency, commission, payment_method, bed_type,
       event_id
FROM r WHERE rn = 1
"""

CANONICAL_STATUS_SQL = """CASE lower(trim(status)) WHEN 'confirmada' THEN 'confirmed'
       WHEN 'cancelada' THEN 'cancelled' ELSE lower(trim(status)) END"""

_UNIFIED_WITH_COMMISSION_SQL = "WITH l AS (" + CHANNEL_LEDGER_SQL + f"""),
u AS (
  SELECT 'direct' AS channel, reservation_id, property_id, guest_email, checkin, checkout,
         room_type, guests, total, NULL::VARCHAR AS currency, status,
         0::DECIMAL(18,2) AS commission
  FROM reservations
  UNION ALL
  SELECT channel, reservation_id, property_id, guest_email, checkin, checkout, room_type,
         guests, total, currency, status, commission
  FROM l)
SELECT channel, reservation_id, property_id, guest_email, checkin, checkout, room_type, guests,
       total, currency, {CANONICAL_STATUS_SQL} AS status, commission
FROM u"""

UNIFY_RESERVATIONS_SQL = "WITH x AS (" + _UNIFIED_WITH_COMMISSION_SQL + """)
SELECT channel, reservation_id, property_id, guest_email, checkin, checkout, room_type, guests,
       total, currency, status FROM x
"""

CHANNEL_REVENUE_BY_MONTH_SQL = "WITH x AS (" + _UNIFIED_WITH_COMMISSION_SQL + """)
SELECT property_id, channel, currency, strftime(checkin, '%Y-%m') AS checkin_month,
       count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       coalesce(sum(total) FILTER (WHERE status IS DISTINCT FROM 'cancelled'), 0)
         ::DECIMAL(28,2) AS revenue,
       coalesce(sum(commission) FILTER (WHERE status IS DISTINCT FROM 'cancelled'), 0)
         ::DECIMAL(28,2) AS commission
FROM x GROUP BY ALL
"""

WEBHOOK_QUARANTINE_REPORT_SQL = "WITH" + _PADDED_KEYS_SQL + """,
d AS (SELECT DISTINCT * FROM webhooks),
c AS (
  SELECT d.*, p.channel IS NOT NULL AS has_secret,
         coalesce(d.signature = sha256(p.opad || unhex(sha256(p.ipad || encode(d.body)))),
                  false) AS signature_ok,
         coalesce(json_valid(d.body), false) AS parsed
  FROM d LEFT JOIN pads p USING (channel)),
j AS (SELECT *, CASE WHEN parsed THEN body::JSON END AS j FROM c),
r AS (
  SELECT channel, property_id, received_at::DATE AS day,
    CASE WHEN NOT has_secret THEN 'missing_secret'
         WHEN NOT signature_ok THEN 'bad_signature'
         WHEN NOT parsed THEN 'bad_json'
         WHEN coalesce(json_type(j, CASE WHEN channel = 'hostelworld' THEN '$.booking.guest'
                                         ELSE '$.guest' END) = 'OBJECT', false) = false
           THEN 'missing_guest'
         WHEN (CASE channel WHEN 'booking' THEN json_extract_string(j, '$.reservation_id')
                            WHEN 'hostelworld' THEN json_extract_string(j, '$.booking.bookingId')
               END) IS NULL THEN 'missing_reservation_id' END AS reason
  FROM j)
SELECT channel, property_id, day, reason, count(*) AS rejected
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

QUEUE_TOTALS_SQL = "WITH s AS (" + SYNC_JOB_STATUS_SQL + """)
SELECT queue, status, count(*) AS jobs FROM s GROUP BY ALL
"""

# A plain search for every booked night among all prices sent for it.
RATE_PARITY_SQL = "WITH v AS (" + ACCEPTED_VERSIONS_SQL + "), a AS (" + VALIDATE_CHANNEL_UPDATES_SQL + f"""),
b AS (SELECT * FROM v
      QUALIFY row_number() OVER (PARTITION BY channel, reservation_id
                                 ORDER BY version_ts DESC NULLS LAST, event_id DESC) = 1),
n AS (SELECT channel, reservation_id, d::DATE AS night, property_id, room_id, currency, created_at,
             total::DOUBLE / (checkout - checkin) AS booked_rate
      FROM b, generate_series(checkin, checkout - 1, INTERVAL 1 DAY) s(d)
      WHERE status IS DISTINCT FROM 'cancelled' AND checkout > checkin),
u AS (SELECT c.* FROM channel_updates c JOIN a USING (update_id) WHERE a.reject_reason IS NULL),
p AS (SELECT property_id, room_id, received_at, update_id, 0 AS i, date AS night, price, currency
      FROM u WHERE kind = 'inventory'
      UNION ALL
      SELECT property_id, room_id, received_at, update_id, i, rates[i].date, rates[i].price, rates[i].currency
      FROM u, range(1, len(rates) + 1) r(i) WHERE kind = 'rates'),
m AS (SELECT channel, reservation_id, night,
             arg_max(struct_pack(price := p.price, currency := coalesce(p.currency, '{rules.DEFAULT_CURRENCY}'),
                                 update_id := p.update_id), (p.received_at, p.update_id, p.i)) AS sent
      FROM n JOIN p USING (property_id, room_id, night)
      WHERE p.received_at <= n.created_at AND p.price IS NOT NULL GROUP BY ALL)
SELECT channel, reservation_id, night, property_id, room_id, currency, booked_rate,
       sent.price AS sent_rate, sent.currency AS sent_currency, sent.update_id AS update_id,
       CASE WHEN upper(currency) = upper(sent.currency) AND sent.price <> 0
            THEN 100 * (booked_rate - sent.price::DOUBLE) / sent.price::DOUBLE END AS gap_pct
FROM n LEFT JOIN m USING (channel, reservation_id, night)
"""
