"""Booking API work over tables: request routing, validation, availability,
pricing, admission in arrival order, guest upserts, listings, cancellations,
room-night inventory and double-booking audits.

Interval overlap (a requested or stored stay against the stored stays of
its room) is counted by a sorted event sweep per room and time block, never
by pairing stays, so its cost grows with the number of stays and requests
even when one room holds many overlapping bookings.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.functions.columns import (is_blocking, nights, strict_date, utc_date,
                                       with_evaluated_once)

ACTIONS = {
    "criar_reserva": "create",
    "consultar_disponibilidade": "search",
    "listar_reservas": "list",
    "cancelar_reserva": "cancel",
}

# The admission sweep runs in Python workers; ship this module's code with the
# task so executors need no separate install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- routing

def with_request_body(log: DataFrame) -> DataFrame:
    """Adds ``_e``, the parsed event, and ``_b``, the parsed request in it: the envelope's
    ``body``, or the event itself where there is none."""
    event = F.col("_e")
    inner = F.try_variant_get(event, "$.body", "string")
    body = F.when(event.isNull(), F.lit(None)).when(inner.isNull(), event).otherwise(
        F.try_parse_json(inner))
    # Each parse runs once per row, however many later filters read its fields.
    return with_evaluated_once(
        with_evaluated_once(log, "_e", F.try_parse_json("event")), "_b", body)


def route_requests(log: DataFrame) -> DataFrame:
    """Typed rows from the raw request log.

    The body is the envelope's ``body`` field (a JSON string) when present,
    else the event itself.  ``parse_ok`` is false when either does not parse;
    ``route`` is create/search/list/cancel for the four known actions,
    ``unknown`` for anything else and ``error`` for unparsable requests.
    """
    base = log.select("request_id", "client", "received_at", "property_id", "event")
    parsed = with_request_body(base)
    b = F.col("_b")

    def text(path):
        return F.try_variant_get(b, f"$.{path}", "string")

    guests_type = F.schema_of_variant(F.variant_get(b, "$.num_hospedes", "variant"))
    whole = guests_type.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$")
    routes = F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])
    route = F.coalesce(routes[text("action")], F.lit("unknown"))
    ok = b.isNotNull()
    return parsed.select(
        "request_id", "client", "received_at", "property_id",
        ok.alias("parse_ok"),
        F.when(ok, F.coalesce(text("action"), F.lit(""))).alias("action"),
        F.when(ok, route).otherwise(F.lit("error")).alias("route"),
        text("cliente_nome").alias("guest_name"),
        text("cliente_email").alias("guest_email"),
        text("cliente_telefone").alias("guest_phone"),
        text("checkin").alias("checkin"),
        text("checkout").alias("checkout"),
        text("tipo_quarto").alias("room_type"),
        F.when(whole, F.try_variant_get(b, "$.num_hospedes", "int")).alias("guests"),
        text("reserva_id").alias("reservation_id"),
    )


# ------------------------------------------------------------- validation

EMAIL_PATTERN = r"\A[^\s@]+@[^\s@]+\.[^\s@]+\z"


def _blank(c):
    return c.isNull() | (F.trim(c) == "")


def _empty(c):
    return c.isNull() | (c == "")


def rejection_checks(level: str):
    """Ordered (reason, failing condition) pairs for a validation level."""
    ci, co = strict_date("checkin"), strict_date("checkout")
    as_of = utc_date("received_at")
    dates_missing = ci.isNull() | co.isNull()
    search = [
        ("missing_dates", dates_missing),
        ("checkin_in_past", ci < as_of),
        ("checkout_not_after_checkin", co <= ci),
    ]
    if level == "search":
        return search
    if level == "booking":
        return search + [
            ("missing_name", _blank(F.col("guest_name"))),
            ("missing_email", _empty(F.col("guest_email"))),
            ("missing_room_type", _empty(F.col("room_type"))),
            ("bad_guests", F.col("guests").isNull() | (F.col("guests") < 1)),
            ("bad_email", ~F.coalesce(F.col("guest_email").rlike(EMAIL_PATTERN), F.lit(False))),
        ]
    if level == "required":
        return [
            ("missing_email", _empty(F.col("guest_email"))),
            ("missing_dates", dates_missing),
            ("missing_room_type", _empty(F.col("room_type"))),
            ("missing_guests", F.col("guests").isNull()),
            ("checkout_not_after_checkin", co <= ci),
        ]
    raise ValueError(f"unknown validation level {level!r}")


def reject_reason(level: str):
    """First failing reason at ``level``; null when every check passes."""
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(rejection_checks(level)):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def validate_booking_requests(routed: DataFrame, levels: Sequence[str] = ("search", "booking",
                                                                           "required")) -> DataFrame:
    """Every create or search request with its first failing reason per level."""
    reqs = routed.where(F.col("route").isin("create", "search"))
    level_rows = F.array(*[F.struct(F.lit(lv).alias("level"), reject_reason(lv).alias("reason"))
                           for lv in levels])
    return (reqs.select("request_id", F.inline(level_rows))
            .withColumnRenamed("reason", "reject_reason"))


def dated_requests(routed: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Requests of the given routes whose dates parse and form at least one night."""
    return (routed.where(F.col("route").isin(*routes))
            .withColumns({"req_in": strict_date("checkin"), "req_out": strict_date("checkout")})
            .where(F.col("req_out") > F.col("req_in")))


# Days per block of the overlap sweep: a room's history is cut into blocks
# that are swept in parallel and stitched with per-block totals.
SWEEP_BLOCK_DAYS = 28

# Event kinds of the sweep, in the order they sort on the same day: a probe's
# end (stays starting that day do not start before it), stay checkouts, stay
# check-ins, then a probe's start (stays ending that day are over and stays
# starting that day have begun).
PROBE_OUT, END, START, PROBE_IN = 0, 1, 2, 3


# ----------------------------------------------------------- availability

def blocking_stays(reservations: DataFrame,
                   statuses: Sequence[str] = rules.BLOCKING_STATUSES) -> DataFrame:
    """Stored stays that hold their room: blocking status and a known room."""
    return (reservations.where(is_blocking("status", statuses) & F.col("room_id").isNotNull())
            .select("property_id", "room_id", "checkin", "checkout"))


def candidate_rooms(requests: DataFrame, rooms: DataFrame, any_type_words=("todos",),
                    exact_only: bool = False, how: str = "inner") -> DataFrame:
    """Rooms a request may take: same property and the requested type, or any
    room of the property when the type is absent or ``todos``.

    One equi-join on ``(property_id, any_type, type_key)``: every room is
    listed once under its own type and once as a room of any type, and a
    request asks for one of the two.  Typed and untyped requests thus come
    from one scan of the requests, and no branch becomes a nested loop.  With
    ``how="left"`` a request without any such room keeps one row, its room null.
    """
    room_cols = rooms.select("property_id", "room_id", F.col("room_type").alias("room_room_type"),
                             "capacity", "nightly_rate", "amenities")
    if exact_only:
        return requests.join(room_cols.withColumn("room_type", F.col("room_room_type")),
                             ["property_id", "room_type"], "inner")
    listings = F.array(
        F.struct(F.lit(False).alias("any_type"), F.col("room_room_type").alias("type_key")),
        F.struct(F.lit(True).alias("any_type"), F.lit("").alias("type_key")))
    listed = room_cols.select("*", F.inline(listings))
    any_type = F.col("room_type").isNull() | F.col("room_type").isin(*any_type_words)
    asks = requests.withColumns({
        "any_type": any_type,
        "type_key": F.when(any_type, F.lit("")).otherwise(F.col("room_type"))})
    return (asks.join(listed, ["property_id", "any_type", "type_key"], how)
            .drop("any_type", "type_key"))


def probe_candidates(candidates: DataFrame, stays: DataFrame, keep: Sequence[str] = (),
                     block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """Every candidate row (``request_id``, ``property_id``, ``room_id``, the
    ``keep`` columns) with ``taken``: whether its room has a stored stay with
    ``checkin < requested checkout`` and ``checkout > requested checkin``.

    A room is taken for ``[in, out)`` exactly when the latest checkout among
    its stays checking in before ``out`` is after ``in``.  Stays (at their
    check-in) and candidates (at their checkout) form one stream per room and
    time block; a running maximum of checkouts, completed by the maxima of
    earlier blocks, answers every candidate in one pass without pairing
    requests and stays.  Those maxima come from the stays alone, one short list
    per room, so the requests are read once.  Every candidate comes out once with its flag, so
    callers need no join back to the candidate list.  This holds for any
    stored dates, reversed ones too.
    """
    room = ["property_id", "room_id"]
    keep = list(keep)
    types = {f.name: f.dataType for f in candidates.schema.fields}
    probes = candidates.select("request_id", *room, *keep, F.lit(PROBE_OUT).alias("kind"),
                               F.unix_date("req_out").alias("day"),
                               F.unix_date("req_in").alias("val"))
    dated = stays.where(F.col("checkin").isNotNull() & F.col("checkout").isNotNull())
    events = (dated
              .select(F.lit(None).cast("string").alias("request_id"), *room,
                      *[F.lit(None).cast(types[c]).alias(c) for c in keep],
                      F.lit(START).alias("kind"), F.unix_date("checkin").alias("day"),
                      F.unix_date("checkout").alias("val"))
              .unionByName(probes)
              .withColumn("block", F.floor(F.col("day") / block_days)))
    start_val = F.when(F.col("kind") == START, F.col("val"))
    part = [*room, "block"]
    upto = Window.partitionBy(*part).orderBy("day", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("max_here", F.max(start_val).over(upto))
    blocks = (dated.groupBy(*room, F.floor(F.unix_date("checkin") / block_days).alias("block"))
              .agg(F.max(F.unix_date("checkout")).alias("latest"))
              .groupBy(*room).agg(F.collect_list(F.struct("block", "latest")).alias("blocks")))
    max_before = F.array_max(F.transform(
        F.filter("blocks", lambda b: b["block"] < F.col("block")), lambda b: b["latest"]))
    latest = F.greatest("max_here", max_before)
    return (swept.where(F.col("kind") == PROBE_OUT)
            .join(blocks, room, "left")
            .select("request_id", *room, *keep,
                    F.coalesce(latest > F.col("val"), F.lit(False)).alias("taken")))


def taken_pairs(candidates: DataFrame, stays: DataFrame,
                block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """Distinct ``(request_id, room_id)`` whose room is taken for the request."""
    return (probe_candidates(candidates, stays, block_days=block_days)
            .where("taken").select("request_id", "room_id").distinct())


def find_conflicts(routed: DataFrame, rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """For each dated search or booking request and candidate room, whether a
    blocking stored stay in that room overlaps the requested dates."""
    reqs = dated_requests(routed, ("search", "create"))
    return (probe_candidates(candidate_rooms(reqs, rooms), blocking_stays(reservations))
            .select("request_id", "room_id", "taken"))


FREE_ROOM_COLUMNS = ("room_room_type", "capacity", "nightly_rate", "amenities")


def _is_free():
    return F.col("room_id").isNotNull() & ~F.col("taken")


def _searched_rooms(routed, rooms, reservations, keep=()):
    """Every dated search with its candidate rooms, or once without a room."""
    cands = candidate_rooms(dated_requests(routed, ("search",)), rooms, how="left")
    return probe_candidates(cands, blocking_stays(reservations), keep=keep)


def search_available_rooms(routed: DataFrame, rooms: DataFrame,
                           reservations: DataFrame) -> DataFrame:
    """Free rooms (sorted by room_id) and their number for each dated search."""
    room = F.struct("room_id", F.col("room_room_type").alias("room_type"), "capacity",
                    "nightly_rate", "amenities")
    return (_searched_rooms(routed, rooms, reservations, keep=FREE_ROOM_COLUMNS)
            .groupBy("request_id")
            .agg(F.array_sort(F.collect_list(F.when(_is_free(), room))).alias("rooms"))
            .select("request_id", F.size("rooms").cast("int").alias("rooms_found"), "rooms"))


def first_available_room(routed: DataFrame, rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per dated search: whether a candidate room is free and the smallest free room_id."""
    return (_searched_rooms(routed, rooms, reservations)
            .groupBy("request_id").agg(F.min(F.when(_is_free(), F.col("room_id"))).alias("room_id"))
            .select("request_id", F.col("room_id").isNotNull().alias("available"), "room_id"))


# ---------------------------------------------------------------- pricing

def first_room_rates(rooms: DataFrame) -> DataFrame:
    """Nightly rate of the smallest room_id per property and type (rooms with a rate)."""
    return (rooms.where(F.col("nightly_rate").isNotNull())
            .groupBy("property_id", "room_type")
            .agg(F.min_by("nightly_rate", "room_id").alias("rate")))


def stay_total(rate, guests, n):
    extra = F.greatest(guests - F.lit(rules.FREE_GUESTS), F.lit(0)) * rules.EXTRA_GUEST_FEE
    return ((rate + extra) * n).cast("decimal(18,2)")


def booking_total(rate, guests, n):
    """Price of a booking; 0 where its room type has no rate."""
    return (F.when(rate.isNull(), F.lit(0).cast("decimal(18,2)"))
            .otherwise(stay_total(rate, F.coalesce(guests, F.lit(0)), n)))


def price_stays(routed: DataFrame, rooms: DataFrame) -> DataFrame:
    """``(rate + 15 * max(guests - 2, 0)) * nights`` for each dated booking request,
    the rate being that of the type's first room; an unknown type costs 0."""
    reqs = dated_requests(routed, ("create",))
    rates = first_room_rates(rooms)
    n = nights("req_in", "req_out")
    return (reqs.join(rates, ["property_id", "room_type"], "left")
            .select("request_id", n.cast("int").alias("nights"),
                    F.coalesce("rate", F.lit(0)).cast("decimal(18,2)").alias("rate"),
                    booking_total(F.col("rate"), F.col("guests"), n).alias("total")))


def quote_stays(routed: DataFrame, prices: dict[str, int] | None = None) -> DataFrame:
    """Website quote from a fixed price list; unknown types have rate 0 but still
    pay the guest surcharge, and missing or zero guests count as one."""
    prices = prices or rules.WEBSITE_PRICES
    reqs = dated_requests(routed, ("create",))
    rate = F.lit(0)
    for room_type, price in prices.items():
        rate = F.when(F.col("room_type") == room_type, F.lit(price)).otherwise(rate)
    g = F.when(F.coalesce(F.col("guests"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("guests"))
    n = nights("req_in", "req_out")
    return reqs.select("request_id", n.cast("int").alias("nights"),
                       stay_total(rate, g, n).alias("total"))


# -------------------------------------------------------------- admission

ADMISSION_SCHEMA = "request_id string, room_id string"

# Order of the admission stream: one (property, room type) group after
# another, requests by arrival inside a group, rooms ascending per request.
ADMISSION_ORDER = ("property_id", "room_type", "received_at", "request_id", "room_id")


def _admit_in_order(batches):
    """Sequential allocation over a sorted stream of (request, free room) pairs.

    Rows arrive ordered by :data:`ADMISSION_ORDER`.  Each request takes its
    first candidate room that no earlier admitted request of the group
    overlaps.  The only state is the admitted stays of the current group, kept
    per room as sorted, disjoint ``(lo, hi)`` day spans, so memory grows with
    rooms times calendar days, not with the number of requests; a request's
    rows may span Arrow batches.
    """
    import bisect

    import pandas as pd

    group = None
    booked: dict[str, list[tuple[int, int]]] = {}
    current, decided = None, False
    for pdf in batches:
        out_ids, out_rooms = [], []
        rows = zip(pdf["property_id"].to_numpy(), pdf["room_type"].to_numpy(),
                   pdf["request_id"].to_numpy(), pdf["room_id"].to_numpy(),
                   pdf["lo"].to_numpy(), pdf["hi"].to_numpy())
        for prop, room_type, request_id, room, lo, hi in rows:
            if (prop, room_type) != group:
                group, booked, current = (prop, room_type), {}, None
            if request_id != current:
                current, decided = request_id, False
            if decided:
                continue
            spans = booked.setdefault(room, [])
            i = bisect.bisect_left(spans, (hi, -1))
            if i > 0 and spans[i - 1][1] > lo:
                continue
            spans.insert(i, (int(lo), int(hi)))
            out_ids.append(request_id)
            out_rooms.append(room)
            decided = True
        yield pd.DataFrame({"request_id": pd.Series(out_ids, dtype=object),
                            "room_id": pd.Series(out_rooms, dtype=object)})


def allocate_rooms(pairs: DataFrame) -> DataFrame:
    """``(request_id, room_id)`` for the admitted requests among free candidate pairs.

    ``pairs`` holds ``property_id, room_type, request_id, received_at,
    room_id, lo, hi`` (stay bounds as day numbers).  The pairs are hash
    partitioned by group and sorted inside each partition with Spark's
    spilling sort, then swept by :func:`_admit_in_order` through Arrow
    batches.  Groups are independent and run in parallel; a single busy
    group is one sequential task, as arrival-order admission requires, but
    it is streamed rather than held in memory.
    """
    ordered = (pairs.repartition("property_id", "room_type")
               .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in ADMISSION_ORDER]))
    return ordered.mapInPandas(_admit_in_order, ADMISSION_SCHEMA)


def admit_bookings(routed: DataFrame, rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Admit or reject booking requests in arrival order.

    Rejection reasons: the first failing ``required`` check, else
    ``no_room``.  Rooms clashing with stored stays are removed in Spark
    (bucketed interval join); the order-dependent part, where an admitted
    request blocks later ones, is the sorted sweep of
    :func:`allocate_rooms`.  Admitted rows carry the room and the price of
    :func:`price_stays`.
    """
    creates = routed.where(F.col("route") == "create").withColumn(
        "reason", reject_reason("required"))
    valid = (creates.where(F.col("reason").isNull())
             .withColumns({"req_in": strict_date("checkin"), "req_out": strict_date("checkout")}))
    cands = candidate_rooms(valid, rooms, exact_only=True)
    free = probe_candidates(cands, blocking_stays(reservations),
                            keep=("room_type", "received_at", "req_in", "req_out"))
    pairs = free.where(~F.col("taken")).select(
        "property_id", "room_type", "request_id", "received_at", "room_id",
        F.unix_date("req_in").alias("lo"), F.unix_date("req_out").alias("hi"))
    admitted = allocate_rooms(pairs)
    rates = first_room_rates(rooms)
    n = nights(strict_date("checkin"), strict_date("checkout"))
    return (creates.join(admitted, "request_id", "left")
            .join(rates, ["property_id", "room_type"], "left")
            .select(
                "request_id",
                F.col("room_id").isNotNull().alias("admitted"),
                F.when(F.col("room_id").isNotNull(), F.lit(None).cast("string"))
                .otherwise(F.coalesce("reason", F.lit("no_room"))).alias("reason"),
                "room_id",
                F.when(F.col("room_id").isNotNull(),
                       booking_total(F.col("rate"), F.col("guests"), n)).alias("total")))


def assign_missing_rooms(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """A free room of its type for every blocking stay stored without one.

    Stays are served in order of booking, each taking the first room in which it
    overlaps neither a stored stay nor one served before it.  Types compare in
    lower case without padding.  Returns ``reservation_id, property_id, room_id,
    reason``; without a room the reason is ``unknown_type`` or ``no_room``.
    """
    type_key = F.lower(F.trim("room_type")).alias("room_type")
    roomless = (reservations.where(F.col("room_id").isNull() & is_blocking("status")
                                   & (F.col("checkout") > F.col("checkin")))
                .select(F.col("reservation_id").alias("request_id"), "property_id", type_key,
                        F.col("created_at").alias("received_at"), F.col("checkin").alias("req_in"),
                        F.col("checkout").alias("req_out")))
    typed = rooms.withColumn("room_type", type_key)
    free = probe_candidates(candidate_rooms(roomless, typed, exact_only=True),
                            blocking_stays(reservations),
                            keep=("room_type", "received_at", "req_in", "req_out")).where("NOT taken")
    served = allocate_rooms(free.select(
        "property_id", "room_type", "request_id", "received_at", "room_id",
        F.unix_date("req_in").alias("lo"), F.unix_date("req_out").alias("hi")))
    known = typed.select("property_id", "room_type", F.lit(True).alias("known")).distinct()
    return (roomless.join(served, "request_id", "left").join(known, ["property_id", "room_type"], "left")
            .select(F.col("request_id").alias("reservation_id"), "property_id", "room_id",
                    F.when(F.col("room_id").isNotNull(), F.lit(None).cast("string"))
                    .when(F.col("known"), "no_room").otherwise("unknown_type").alias("reason")))


# ------------------------------------------------------------ guest table

def upsert_guests(guests: DataFrame, routed: DataFrame, admitted: DataFrame) -> DataFrame:
    """Last write per exact email replaces the whole guest row.

    Stored rows and admitted bookings are unioned and the latest write per
    email wins by ``(updated_at, source, request_id)``, stored rows ranking
    before requests at equal time.  A missing name or phone is written as ''.
    """
    writes = (routed.join(admitted.where("admitted").select("request_id"), "request_id")
              .select(F.col("guest_email").alias("email"),
                      F.coalesce("guest_name", F.lit("")).alias("name"),
                      F.coalesce("guest_phone", F.lit("")).alias("phone"),
                      F.col("received_at").alias("updated_at"),
                      F.lit(1).alias("src"), "request_id"))
    stored = guests.select("email", "name", "phone", "updated_at", F.lit(0).alias("src"),
                           F.lit(None).cast("string").alias("request_id"))
    latest = F.max_by(F.struct("name", "phone", "updated_at"),
                      F.struct("updated_at", "src", "request_id"))
    return (stored.unionByName(writes).where(F.col("email").isNotNull())
            .groupBy("email").agg(latest.alias("w"))
            .select("email", "w.name", "w.phone", "w.updated_at"))


# ---------------------------------------------------- listing, cancelling

def list_reservations(routed: DataFrame, reservations: DataFrame) -> DataFrame:
    """Each list request's reservations (exact email), numbered by check-in."""
    reqs = routed.where(F.col("route") == "list").select("request_id", "guest_email")
    res = reservations.select("reservation_id", "guest_email", "checkin", "checkout", "status")
    w = Window.partitionBy("request_id").orderBy("checkin", "reservation_id")
    return (reqs.join(res, "guest_email", "inner")
            .withColumn("seq", F.row_number().over(w))
            .select("request_id", "reservation_id", "seq", "checkin", "checkout", "status"))


def cancel_reservations(routed: DataFrame, reservations: DataFrame) -> DataFrame:
    """The earliest cancel request per reservation cancels a blocking stay; it is
    free when made by 15:00 UTC on the day before check-in."""
    first = (routed.where((F.col("route") == "cancel") & F.col("reservation_id").isNotNull())
             .groupBy("reservation_id")
             .agg(F.min_by(F.struct("request_id", "received_at"),
                           F.struct("received_at", "request_id")).alias("r")))
    deadline = (F.to_timestamp("checkin") + F.make_interval(
        hours=F.lit(rules.CHECKIN_HOUR - rules.FREE_CANCELLATION_HOURS)))
    cancelled = is_blocking("status")
    return (first.join(reservations.select("reservation_id", "status", "checkin"),
                       "reservation_id", "inner")
            .select("reservation_id", F.col("r.request_id").alias("request_id"),
                    F.col("r.received_at").alias("cancelled_at"),
                    cancelled.alias("cancelled"),
                    F.when(cancelled, F.col("r.received_at") <= deadline)
                    .alias("free_cancellation")))


# ------------------------------------------------------ inventory, audits

def room_night_inventory(rooms: DataFrame, reservations: DataFrame, start, end) -> DataFrame:
    """Per property, room type and night in ``[start, end]``: rooms, distinct
    occupied rooms (blocking stays of a known room), available and utilisation.

    Occupied nights come from exploding each blocking stay over its nights,
    clipped to the range, then de-duplicated per room and night before the
    count; the night spine is generated per type from the room counts.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    counts = rooms.groupBy("property_id", "room_type").agg(F.count(F.lit(1)).alias("rooms"))
    spine = counts.select("property_id", "room_type", "rooms",
                          F.explode(F.sequence(lo, hi)).alias("night"))
    room_types = rooms.select("property_id", "room_id", "room_type")
    stays = (blocking_stays(reservations).where(F.col("checkout") > F.col("checkin"))
             .where((F.col("checkin") <= hi) & (F.col("checkout") > lo))
             .join(room_types, ["property_id", "room_id"], "inner"))
    nights_taken = (stays.select("property_id", "room_type", "room_id", F.explode(F.sequence(
        F.greatest("checkin", lo), F.least(F.date_sub("checkout", 1), hi))).alias("night"))
        .distinct()
        .groupBy("property_id", "room_type", "night").agg(F.count(F.lit(1)).alias("occupied")))
    return (spine.join(nights_taken, ["property_id", "room_type", "night"], "left")
            .select("property_id", "room_type", "night", F.col("rooms").cast("long"),
                    F.coalesce("occupied", F.lit(0)).cast("long").alias("occupied"))
            .withColumns({"available": F.col("rooms") - F.col("occupied"),
                          "utilisation": F.col("occupied") / F.col("rooms")}))


def monthly_occupancy_rate(inventory: DataFrame) -> DataFrame:
    """Room-nights on offer and occupied, and their ratio, per property and month."""
    return (inventory.groupBy("property_id", F.date_format("night", "yyyy-MM").alias("month"))
            .agg(F.sum("rooms").cast("long").alias("room_nights"),
                 F.sum("occupied").cast("long").alias("occupied"))
            .withColumn("occupancy_rate", F.col("occupied") / F.col("room_nights")))


def revenue_per_available_room(rooms: DataFrame, reservations: DataFrame, start, end) -> DataFrame:
    """Per property and month of ``[start, end]``: room-nights on offer, nights
    sold, room revenue, average daily rate (ADR), revenue per available room
    (RevPAR) and occupancy.

    The offer is the property's distinct rooms times the month's days in the
    range.  A blocking stay of a listed room spreads its total evenly over
    its nights; each month gets the nights inside it and the range.  Stays
    are expanded by month, not by night, so a stay adds one or two rows and
    the monthly sums are combined map-side before the shuffle.  ADR divides
    revenue by nights sold (null when none sold); totals that are null add
    nights but no revenue.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    month = F.expr("interval 1 month")
    listed = (rooms.where(F.col("property_id").isNotNull() & F.col("room_id").isNotNull())
              .select("property_id", "room_id").distinct())
    offer = (listed.groupBy("property_id").agg(F.count(F.lit(1)).alias("rooms"))
             .select("property_id", "rooms",
                     F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), month))
                     .alias("m"))
             .select("property_id", F.date_format("m", "yyyy-MM").alias("month"),
                     (F.col("rooms") * F.datediff(F.least(F.add_months("m", 1), F.date_add(hi, 1)),
                                                  F.greatest("m", lo))).cast("long")
                     .alias("room_nights")))
    stays = (reservations.where(is_blocking("status") & F.col("room_id").isNotNull()
                                & (F.col("checkout") > F.col("checkin"))
                                & (F.col("checkin") <= hi) & (F.col("checkout") > lo))
             .join(listed, ["property_id", "room_id"], "inner")
             .select("property_id", "checkin", "checkout", "total",
                     F.greatest("checkin", lo).alias("first"),
                     F.least("checkout", F.date_add(hi, 1)).alias("past")))
    per_month = stays.select(
        "*", F.explode(F.sequence(F.trunc("first", "month"),
                                  F.trunc(F.date_sub("past", 1), "month"), month)).alias("m"))
    inside = F.datediff(F.least(F.add_months("m", 1), F.col("past")), F.greatest("m", "first"))
    share = F.col("total").cast("double") * inside / F.datediff("checkout", "checkin")
    sold = per_month.groupBy("property_id", F.date_format("m", "yyyy-MM").alias("month")).agg(
        F.sum(inside).cast("long").alias("sold_nights"), F.sum(share).alias("room_revenue"))
    revenue = F.coalesce("room_revenue", F.lit(0.0))
    nights_sold = F.coalesce("sold_nights", F.lit(0)).cast("long")
    return (offer.join(sold, ["property_id", "month"], "left")
            .select("property_id", "month", "room_nights", nights_sold.alias("sold_nights"),
                    revenue.alias("room_revenue"),
                    F.when(nights_sold > 0, revenue / nights_sold).alias("adr"),
                    (revenue / F.col("room_nights")).alias("revpar"),
                    (nights_sold / F.col("room_nights")).alias("occupancy")))


def overlap_sweep(stays: DataFrame, probes: DataFrame, keys: Sequence[str],
                  block_days: int = SWEEP_BLOCK_DAYS, self_count: int = 0) -> DataFrame:
    """For each probe interval, the stays of the same ``keys`` that overlap it.

    ``stays`` has ``keys, lo, hi`` and ``probes`` has ``keys, probe_id, lo,
    hi``, all day numbers with ``lo < hi``.  Returns ``keys, probe_id,
    overlaps, first_lo``: the number of stays with ``lo < probe.hi`` and
    ``hi > probe.lo``, less ``self_count`` (1 when the probes are the stays
    themselves), and the smallest ``lo`` among them.

    No pairs are formed.  ``overlaps = #{lo < p.hi} - #{hi <= p.lo}`` (a stay
    over by ``p.lo`` also began before ``p.hi``).  The first overlapping stay
    is the earliest-starting stay still open after ``p.lo`` when one was open
    at ``p.lo``, else the next stay to start after ``p.lo``.  Running counts
    and minima come from one sorted stream of events per ``(keys, block)``,
    completed by prefix and suffix totals over the key's blocks, so a busy
    room is split across tasks by time.
    """
    keys = list(keys)
    pid = probes.schema["probe_id"].dataType.simpleString()

    def events_of(df, probe_id, val, kinds):
        return df.select(*keys, probe_id.alias("probe_id"), val.alias("val"), F.inline(F.array(
            *[F.struct(F.lit(kind).alias("kind"), F.col(day).alias("day"))
              for kind, day in kinds])))

    events = (events_of(stays, F.lit(None).cast(pid), F.col("lo"), ((END, "hi"), (START, "lo")))
              .unionByName(events_of(probes, F.col("probe_id"), F.lit(None).cast("int"),
                                     ((PROBE_OUT, "hi"), (PROBE_IN, "lo"))))
              .withColumn("block", F.floor(F.col("day") / block_days)))
    is_start, is_end = F.col("kind") == START, F.col("kind") == END
    start_day = F.when(is_start, F.col("day"))
    end_lo = F.when(is_end, F.col("val"))

    blocks = events.groupBy(*keys, "block").agg(
        F.count_if(is_start).alias("b_starts"), F.count_if(is_end).alias("b_ends"),
        F.min(start_day).alias("b_first_start"), F.min(end_lo).alias("b_min_end_lo"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col("block").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *keys, "block",
        F.coalesce(F.sum("b_starts").over(earlier), F.lit(0)).alias("starts_before"),
        F.coalesce(F.sum("b_ends").over(earlier), F.lit(0)).alias("ends_before"),
        F.min("b_first_start").over(later).alias("later_first_start"),
        F.min("b_min_end_lo").over(later).alias("later_min_end_lo"))

    part = [*keys, "block"]
    upto = Window.partitionBy(*part).orderBy("day", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*part).orderBy(F.col("day").desc(), F.col("kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    probed = (events.select(
        "probe_id", *part, "kind",
        F.sum(is_start.cast("long")).over(upto).alias("starts"),
        F.sum(is_end.cast("long")).over(upto).alias("ends"),
        F.min(start_day).over(after).alias("next_start"),
        F.min(end_lo).over(after).alias("open_min_lo"))
        .where(F.col("kind").isin(PROBE_OUT, PROBE_IN))
        .join(offsets, part, "left"))
    out_probe, in_probe = F.col("kind") == PROBE_OUT, F.col("kind") == PROBE_IN
    starts = F.col("starts_before") + F.col("starts")
    per_probe = probed.groupBy(*keys, "probe_id").agg(
        F.max(F.when(out_probe, starts)).alias("started_before_out"),
        F.max(F.when(in_probe, F.col("ends_before") + F.col("ends"))).alias("ended_by_in"),
        F.max(F.when(in_probe, starts)).alias("started_by_in"),
        F.max(F.when(in_probe, F.coalesce("next_start", "later_first_start"))).alias("next_in"),
        F.max(F.when(in_probe, F.least("open_min_lo", "later_min_end_lo"))).alias("open_lo"))
    overlaps = F.col("started_before_out") - F.col("ended_by_in") - self_count
    open_at_in = F.col("started_by_in") - F.col("ended_by_in") - self_count
    first = F.when(overlaps > 0, F.when(open_at_in > 0, F.col("open_lo"))
                   .otherwise(F.col("next_in")))
    return per_probe.select(*keys, "probe_id", overlaps.cast("long").alias("overlaps"),
                            first.cast("int").alias("first_lo"))


def double_bookings(reservations: DataFrame, block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """Blocking stays that overlap another blocking stay of the same room: per
    stay, the number of such stays and their earliest check-in.

    Each stay probes the stays of its own room through :func:`overlap_sweep`
    (counting itself once), so no pairs of stays are formed and a dormitory
    with many overlapping bookings costs a sort rather than a square.
    """
    room = ["property_id", "room_id"]
    st = (reservations.where(is_blocking("status") & F.col("room_id").isNotNull()
                             & (F.col("checkout") > F.col("checkin")))
          .select(F.col("reservation_id").alias("probe_id"), *room,
                  F.unix_date("checkin").alias("lo"), F.unix_date("checkout").alias("hi")))
    swept = overlap_sweep(st.drop("probe_id"), st, room, block_days, self_count=1)
    return (swept.where(F.col("overlaps") > 0)
            .select(F.col("probe_id").alias("reservation_id"), *room,
                    F.col("overlaps").alias("clashes"),
                    F.date_from_unix_date("first_lo").alias("first_clash")))


# ------------------------------------------------ reference SQL (DuckDB)

ROUTE_REQUESTS_SQL = r"""
WITH e AS (
  SELECT *, CASE WHEN json_valid(event) THEN event::JSON END AS ev FROM request_log),
b AS (
  SELECT *, CASE
      WHEN ev IS NULL THEN NULL
      WHEN json_extract_string(ev, '$.body') IS NOT NULL THEN
        CASE WHEN json_valid(json_extract_string(ev, '$.body'))
             THEN json_extract_string(ev, '$.body')::JSON END
      ELSE ev END AS body
  FROM e)
SELECT request_id, client, received_at, property_id,
  (body IS NOT NULL) AS parse_ok,
  CASE WHEN body IS NOT NULL THEN coalesce(json_extract_string(body, '$.action'), '') END AS action,
  CASE WHEN body IS NULL THEN 'error'
       WHEN json_extract_string(body, '$.action') = 'criar_reserva' THEN 'create'
       WHEN json_extract_string(body, '$.action') = 'consultar_disponibilidade' THEN 'search'
       WHEN json_extract_string(body, '$.action') = 'listar_reservas' THEN 'list'
       WHEN json_extract_string(body, '$.action') = 'cancelar_reserva' THEN 'cancel'
       ELSE 'unknown' END AS route,
  json_extract_string(body, '$.cliente_nome') AS guest_name,
  json_extract_string(body, '$.cliente_email') AS guest_email,
  json_extract_string(body, '$.cliente_telefone') AS guest_phone,
  json_extract_string(body, '$.checkin') AS checkin,
  json_extract_string(body, '$.checkout') AS checkout,
  json_extract_string(body, '$.tipo_quarto') AS room_type,
  CASE WHEN json_type(body, '$.num_hospedes') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(body, '$.num_hospedes') AS INTEGER) END AS guests,
  json_extract_string(body, '$.reserva_id') AS reservation_id
FROM b
"""

_DATED = r"""
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(checkin, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_STRPTIME(checkin, '%Y-%m-%d')::DATE END AS req_in,
    CASE WHEN regexp_full_match(checkout, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_STRPTIME(checkout, '%Y-%m-%d')::DATE END AS req_out
  FROM r)"""

_CANDIDATES = r"""
q AS (SELECT * FROM d WHERE route IN ('search', 'create') AND req_out > req_in),
c AS (
  SELECT q.request_id, q.route, q.property_id, m.room_id, q.req_in, q.req_out
  FROM q JOIN rooms m ON m.property_id = q.property_id
   AND (m.room_type = q.room_type OR q.room_type IS NULL OR q.room_type = 'todos')),
t AS (
  SELECT DISTINCT c.request_id, c.room_id FROM c JOIN reservations s
    ON s.property_id = c.property_id AND s.room_id = c.room_id
   AND lower(trim(s.status)) IN ('confirmada', 'confirmed')
   AND s.checkin < c.req_out AND s.checkout > c.req_in)"""

VALIDATE_BOOKING_REQUESTS_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + ")," + _DATED + r""",
v AS (
  SELECT request_id,
    CASE WHEN req_in IS NULL OR req_out IS NULL THEN 'missing_dates'
         WHEN req_in < (received_at AT TIME ZONE 'UTC')::DATE THEN 'checkin_in_past'
         WHEN req_out <= req_in THEN 'checkout_not_after_checkin' END AS s,
    CASE WHEN guest_name IS NULL OR trim(guest_name) = '' THEN 'missing_name'
         WHEN guest_email IS NULL OR guest_email = '' THEN 'missing_email'
         WHEN room_type IS NULL OR room_type = '' THEN 'missing_room_type'
         WHEN guests IS NULL OR guests < 1 THEN 'bad_guests'
         WHEN NOT regexp_full_match(guest_email, '[^\s@]+@[^\s@]+\.[^\s@]+') THEN 'bad_email'
    END AS b,
    CASE WHEN guest_email IS NULL OR guest_email = '' THEN 'missing_email'
         WHEN req_in IS NULL OR req_out IS NULL THEN 'missing_dates'
         WHEN room_type IS NULL OR room_type = '' THEN 'missing_room_type'
         WHEN guests IS NULL THEN 'missing_guests'
         WHEN req_out <= req_in THEN 'checkout_not_after_checkin' END AS q
  FROM d WHERE route IN ('create', 'search'))
SELECT request_id, 'search' AS level, s AS reject_reason FROM v
UNION ALL SELECT request_id, 'booking', coalesce(s, b) FROM v
UNION ALL SELECT request_id, 'required', q FROM v
"""

FIND_CONFLICTS_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + ")," + _DATED + "," + _CANDIDATES + """
SELECT c.request_id, c.room_id, (t.request_id IS NOT NULL) AS taken
FROM c LEFT JOIN t USING (request_id, room_id)
"""

FIRST_AVAILABLE_ROOM_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + ")," + _DATED + "," + _CANDIDATES + """,
f AS (SELECT c.request_id, min(c.room_id) AS room_id FROM c
      LEFT JOIN t USING (request_id, room_id) WHERE t.request_id IS NULL GROUP BY c.request_id)
SELECT q.request_id, (f.room_id IS NOT NULL) AS available, f.room_id
FROM q LEFT JOIN f USING (request_id) WHERE q.route = 'search'
"""

PRICE_STAYS_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + ")," + _DATED + """,
rt AS (SELECT property_id, room_type, arg_min(nightly_rate, room_id) AS rate
       FROM rooms WHERE nightly_rate IS NOT NULL GROUP BY ALL)
SELECT d.request_id, (d.req_out - d.req_in)::INTEGER AS nights,
       coalesce(rt.rate, 0)::DECIMAL(18,2) AS rate,
       CASE WHEN rt.rate IS NULL THEN 0
            ELSE (rt.rate + 15 * greatest(coalesce(d.guests, 0) - 2, 0)) * (d.req_out - d.req_in)
       END::DECIMAL(18,2) AS total
FROM d LEFT JOIN rt ON rt.property_id = d.property_id AND rt.room_type = d.room_type
WHERE d.route = 'create' AND d.req_out > d.req_in
"""

QUOTE_STAYS_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + ")," + _DATED + """
SELECT request_id, (req_out - req_in)::INTEGER AS nights,
  ((CASE room_type WHEN 'dormitorio' THEN 25 WHEN 'privado_duplo' THEN 60
                   WHEN 'familiar' THEN 90 ELSE 0 END)
   + 15 * greatest(CASE WHEN coalesce(guests, 0) = 0 THEN 1 ELSE guests END - 2, 0))
   * (req_out - req_in) :: DECIMAL(18,2) AS total
FROM d WHERE route = 'create' AND req_out > req_in
"""

LIST_RESERVATIONS_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + """)
SELECT r.request_id, s.reservation_id,
  row_number() OVER (PARTITION BY r.request_id ORDER BY s.checkin, s.reservation_id)::INTEGER AS seq,
  s.checkin, s.checkout, s.status
FROM r JOIN reservations s ON s.guest_email = r.guest_email WHERE r.route = 'list'
"""

CANCEL_RESERVATIONS_SQL = "WITH r AS (" + ROUTE_REQUESTS_SQL + """),
f AS (SELECT reservation_id, arg_min(request_id, (received_at, request_id)) AS request_id,
             min(received_at) AS cancelled_at
      FROM r WHERE route = 'cancel' AND reservation_id IS NOT NULL GROUP BY reservation_id)
SELECT f.reservation_id, f.request_id, f.cancelled_at,
  lower(trim(s.status)) IN ('confirmada', 'confirmed') AS cancelled,
  CASE WHEN lower(trim(s.status)) IN ('confirmada', 'confirmed')
       THEN f.cancelled_at <= (s.checkin::TIMESTAMP + INTERVAL 15 HOUR - INTERVAL 24 HOUR)
                              AT TIME ZONE 'UTC' END AS free_cancellation
FROM f JOIN reservations s USING (reservation_id)
"""

ROOM_NIGHT_INVENTORY_SQL = """
WITH n AS (SELECT property_id, room_type, count(*) AS rooms FROM rooms GROUP BY ALL),
sp AS (SELECT property_id, room_type, rooms,
              unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS night
       FROM n),
o AS (SELECT s.property_id, m.room_type, g.night, count(DISTINCT s.room_id) AS occupied
      FROM reservations s JOIN rooms m ON m.property_id = s.property_id AND m.room_id = s.room_id,
      LATERAL (SELECT unnest(generate_series(s.checkin, s.checkout - 1, INTERVAL 1 DAY))::DATE AS night) g
      WHERE lower(trim(s.status)) IN ('confirmada', 'confirmed') AND s.checkout > s.checkin
        AND g.night BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
      GROUP BY ALL)
SELECT sp.property_id, sp.room_type, sp.night, sp.rooms::BIGINT AS rooms,
       coalesce(o.occupied, 0)::BIGINT AS occupied,
       (sp.rooms - coalesce(o.occupied, 0))::BIGINT AS available,
       coalesce(o.occupied, 0) / sp.rooms AS utilisation
FROM sp LEFT JOIN o USING (property_id, room_type, night)
"""

MONTHLY_OCCUPANCY_RATE_SQL = "WITH i AS (" + ROOM_NIGHT_INVENTORY_SQL + """)
SELECT property_id, strftime(night, '%Y-%m') AS month, sum(rooms)::BIGINT AS room_nights,
       sum(occupied)::BIGINT AS occupied, sum(occupied) / sum(rooms) AS occupancy_rate
FROM i GROUP BY ALL
"""

# Night by night: each sold night carries its stay's total over its nights.
REVENUE_PER_AVAILABLE_ROOM_SQL = """
WITH k AS (SELECT DISTINCT property_id, room_id FROM rooms
           WHERE property_id IS NOT NULL AND room_id IS NOT NULL),
c AS (SELECT property_id, count(*) AS rooms FROM k GROUP BY ALL),
ms AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(checkin) FROM reservations)),
                                     date_trunc('month', (SELECT max(checkout) - 1 FROM reservations)), INTERVAL 1 MONTH))::DATE AS m),
o AS (SELECT c.property_id, strftime(ms.m, '%Y-%m') AS month,
             (c.rooms * datediff('day', greatest(ms.m, (SELECT min(checkin) FROM reservations)),
                                 least((ms.m + INTERVAL 1 MONTH)::DATE, (SELECT max(checkout) - 1 FROM reservations) + 1)))::BIGINT
               AS room_nights
      FROM c CROSS JOIN ms),
s AS (SELECT r.* FROM reservations r JOIN k USING (property_id, room_id)
      WHERE lower(trim(r.status)) IN ('confirmada', 'confirmed') AND r.checkout > r.checkin
        AND r.checkin <= (SELECT max(checkout) - 1 FROM reservations) AND r.checkout > (SELECT min(checkin) FROM reservations)),
d AS (SELECT property_id, total::DOUBLE / (checkout - checkin) AS per_night,
             unnest(generate_series(greatest(checkin, (SELECT min(checkin) FROM reservations)),
                                    least(checkout - 1, (SELECT max(checkout) - 1 FROM reservations)), INTERVAL 1 DAY))::DATE AS night
      FROM s),
n AS (SELECT property_id, strftime(night, '%Y-%m') AS month, count(*) AS sold_nights,
             sum(per_night) AS room_revenue FROM d GROUP BY ALL)
SELECT o.property_id, o.month, o.room_nights, coalesce(n.sold_nights, 0)::BIGINT AS sold_nights,
       coalesce(n.room_revenue, 0) AS room_revenue,
       coalesce(n.room_revenue, 0) / nullif(coalesce(n.sold_nights, 0), 0) AS adr,
       coalesce(n.room_revenue, 0) / o.room_nights AS revpar,
       coalesce(n.sold_nights, 0) / o.room_nights AS occupancy
FROM o LEFT JOIN n USING (property_id, month)
"""

DOUBLE_BOOKINGS_SQL = """
WITH b AS (SELECT * FROM reservations WHERE room_id IS NOT NULL AND checkout > checkin
             AND lower(trim(status)) IN ('confirmada', 'confirmed'))
SELECT a.reservation_id, a.property_id, a.room_id, count(*) AS clashes,
       min(o.checkin) AS first_clash
FROM b a JOIN b o ON o.property_id = a.property_id AND o.room_id = a.room_id
 AND o.reservation_id <> a.reservation_id AND a.checkin < o.checkout AND o.checkin < a.checkout
GROUP BY ALL
"""

SEARCH_AVAILABLE_ROOMS_SQL = ("WITH r AS (" + ROUTE_REQUESTS_SQL + ")," + _DATED + "," + _CANDIDATES
                              + """,
f AS (
  SELECT c.request_id,
         list_sort(list(struct_pack(room_id := m.room_id, room_type := m.room_type,
                                    capacity := m.capacity, nightly_rate := m.nightly_rate,
                                    amenities := m.amenities))) AS rooms
  FROM c LEFT JOIN t USING (request_id, room_id)
  JOIN rooms m ON m.property_id = c.property_id AND m.room_id = c.room_id
  WHERE t.request_id IS NULL AND c.route = 'search'
  GROUP BY c.request_id)
SELECT q.request_id, coalesce(len(f.rooms), 0)::INTEGER AS rooms_found,
       coalesce(f.rooms, []) AS rooms
FROM q LEFT JOIN f USING (request_id) WHERE q.route = 'search'
""")
