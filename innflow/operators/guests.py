"""Guest value, tiers, retention, profiles and recommendations.

Guests are identified by the exact stored email: case and padding make
different guests.  Every operator groups on ``by`` plus the email, so the
work is spread by guest, and per-guest lists (extras) are built from
distinct values only, never from the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions import rules
from innflow.functions.columns import string_array

BY = ("property_id",)


def guest_value(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Spend, reservations and nights per guest email."""
    return stays.groupBy(*by, "guest_email").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
        F.count(F.lit(1)).alias("reservations"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("long").alias("nights"),
    )


GUEST_VALUE_SQL = """
SELECT property_id, guest_email, coalesce(sum(total), 0)::DECIMAL(28,2) AS spend,
       count(*) AS reservations, sum(checkout - checkin)::BIGINT AS nights
FROM reservations GROUP BY ALL
"""


def guest_tiers(value: DataFrame, by: Sequence[str] = BY,
                tiers=rules.SPEND_TIERS) -> DataFrame:
    """Guests per right-closed spend tier; empty tiers appear with 0.

    One aggregation counts every tier per group, then ``stack`` turns the
    counts into rows, so no join with a tier list is needed.
    """
    counts = []
    for name, lo, hi in tiers:
        cond = F.col("spend") > F.lit(lo)
        if hi is not None:
            cond = cond & (F.col("spend") <= F.lit(hi))
        counts.append(F.count_if(cond).alias(f"t{len(counts)}"))
    agg = value.groupBy(*by).agg(*counts)
    pairs = ", ".join(f"'{name}', t{i}" for i, (name, _, _) in enumerate(tiers))
    return agg.select(*by, F.expr(f"stack({len(tiers)}, {pairs}) AS (tier, guests)"))


GUEST_TIERS_SQL = """
WITH v AS (SELECT property_id, guest_email, coalesce(sum(total), 0) AS spend
           FROM reservations GROUP BY ALL),
c AS (SELECT property_id,
        count(*) FILTER (WHERE spend > 0 AND spend <= 100) AS b,
        count(*) FILTER (WHERE spend > 100 AND spend <= 300) AS p,
        count(*) FILTER (WHERE spend > 300 AND spend <= 1000) AS o,
        count(*) FILTER (WHERE spend > 1000) AS pl
      FROM v GROUP BY property_id)
SELECT property_id, 'Bronze' AS tier, b AS guests FROM c
UNION ALL SELECT property_id, 'Prata', p FROM c
UNION ALL SELECT property_id, 'Ouro', o FROM c
UNION ALL SELECT property_id, 'Platino', pl FROM c
"""


def guest_retention(value: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct guests, repeat guests, their percentage and mean spend per guest."""
    return (value.groupBy(*by).agg(
        F.count(F.lit(1)).alias("guests"),
        F.count_if(F.col("reservations") > 1).alias("repeat_guests"),
        F.avg(F.col("spend").cast("double")).alias("mean_spend"))
        .select(*by, "guests", "repeat_guests",
                (F.lit(100.0) * F.col("repeat_guests") / F.col("guests")).alias("repeat_pct"),
                "mean_spend"))


GUEST_RETENTION_SQL = """
WITH v AS (SELECT property_id, guest_email, coalesce(sum(total), 0) AS spend, count(*) AS n
           FROM reservations GROUP BY ALL)
SELECT property_id, count(*) AS guests, count(*) FILTER (WHERE n > 1) AS repeat_guests,
       100.0 * count(*) FILTER (WHERE n > 1) / count(*) AS repeat_pct,
       avg(spend::DOUBLE) AS mean_spend
FROM v GROUP BY property_id
"""


def top_guests(value: DataFrame, k: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """The ``k`` highest spenders per group; ties go to the smaller email.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so only ``k`` rows per group and task are exchanged.
    """
    w = Window.partitionBy(*by).orderBy(F.col("spend").desc(), F.col("guest_email"))
    return (value.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, "rank", "guest_email", "spend", "reservations", "nights"))


TOP_GUESTS_SQL = """
WITH v AS (SELECT property_id, guest_email, coalesce(sum(total), 0)::DECIMAL(28,2) AS spend,
                  count(*) AS reservations, sum(checkout - checkin)::BIGINT AS nights
           FROM reservations GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY property_id
                                   ORDER BY spend DESC, guest_email) AS rank FROM v)
SELECT property_id, rank::INTEGER AS rank, guest_email, spend, reservations, nights
FROM r WHERE rank <= 10
"""


def guest_profiles(stays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per guest: modal room type and check-in month (ties to the smallest), mean
    spend, mean party size, stay count and the sorted distinct extras.

    Extras are exploded and de-duplicated per guest before they are gathered,
    so a guest's list holds distinct values only, however many stays it has.
    """
    keys = [*by, "guest_email"]
    main = stays.groupBy(*keys).agg(
        F.mode("room_type", True).alias("room_type"),
        F.mode(F.month("checkin"), True).alias("fav_month"),
        F.avg(F.col("total").cast("double")).alias("mean_spend"),
        F.avg(F.col("guests").cast("double")).alias("mean_guests"),
        F.count(F.lit(1)).alias("stays"),
    )
    extras = (stays.select(*keys, F.explode("extras").alias("extra"))
              .where(F.col("extra").isNotNull())
              .groupBy(*keys).agg(F.array_sort(F.collect_set("extra")).alias("extras")))
    return (main.join(extras, keys, "left")
            .withColumn("extras", F.coalesce("extras", F.array().cast("array<string>"))))


def guest_profiles_sql(by: Sequence[str] = BY) -> str:
    """DuckDB SQL for ``guest_profiles`` over ``reservations`` keyed by ``by``."""
    keys = ", ".join([*by, "guest_email"])
    prefixed = ", ".join(f"b.{k}" for k in [*by, "guest_email"])
    return f"""
WITH base AS (
  SELECT {keys},
         avg(total::DOUBLE) AS mean_spend, avg(guests::DOUBLE) AS mean_guests,
         count(*) AS stays
  FROM reservations GROUP BY ALL),
rt AS (SELECT {keys}, arg_min(room_type, (-n, room_type)) AS room_type
       FROM (SELECT {keys}, room_type, count(*) AS n
             FROM reservations GROUP BY ALL) GROUP BY ALL),
fm AS (SELECT {keys}, arg_min(m, (-n, m))::INTEGER AS fav_month
       FROM (SELECT {keys}, month(checkin) AS m, count(*) AS n
             FROM reservations GROUP BY ALL) GROUP BY ALL),
ex AS (SELECT {keys}, list_sort(list(DISTINCT e)) AS extras
       FROM (SELECT {keys}, unnest(extras) AS e FROM reservations)
       WHERE e IS NOT NULL GROUP BY ALL)
SELECT {prefixed}, rt.room_type, fm.fav_month, b.mean_spend, b.mean_guests,
       b.stays, coalesce(ex.extras, []::VARCHAR[]) AS extras
FROM base b JOIN rt USING ({keys}) JOIN fm USING ({keys})
LEFT JOIN ex USING ({keys})
"""


GUEST_PROFILES_SQL = guest_profiles_sql()


def activities_expr(mean_spend: str = "mean_spend", mean_guests: str = "mean_guests"):
    """Activity list: premium ones for high spenders, group ones for larger parties,
    then the basic ones; distinct, at most five."""
    none = F.array().cast("array<string>")
    premium = F.when(F.col(mean_spend) > rules.PREMIUM_SPEND,
                     string_array(rules.PREMIUM_ACTIVITIES)).otherwise(none)
    group = F.when(F.col(mean_guests) > rules.GROUP_SIZE,
                   string_array(rules.GROUP_ACTIVITIES)).otherwise(none)
    allof = F.array_distinct(F.concat(premium, group, string_array(rules.BASIC_ACTIVITIES)))
    return F.slice(allof, 1, rules.MAX_ACTIVITIES)


def suggest_activities(profiles: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return profiles.select(*by, "guest_email", activities_expr().alias("activities"))


def offer_expr(mean_spend: str = "mean_spend"):
    expr = F.lit(rules.DEFAULT_OFFER)
    for threshold, offer in reversed(rules.SPEND_OFFERS):
        expr = F.when(F.col(mean_spend) > threshold, F.lit(offer)).otherwise(expr)
    return expr


def recommend_offers(profiles: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Suggested room type, up to three extras, favourite month name, a spend-based
    offer, a loyalty discount and activities, for every profiled guest."""
    months = string_array(rules.MONTH_NAMES)
    return profiles.select(
        *by, "guest_email", "room_type",
        F.slice("extras", 1, rules.MAX_SERVICES).alias("services"),
        F.element_at(months, F.col("fav_month")).alias("best_month"),
        offer_expr().alias("offer"),
        F.least(F.col("stays") * rules.LOYALTY_STEP, F.lit(rules.LOYALTY_CAP))
        .cast("int").alias("loyalty_discount"),
        activities_expr().alias("activities"),
    )


def recommend_for_audience(audience: DataFrame, history: DataFrame) -> DataFrame:
    """Recommendations for every audience email.

    ``audience`` has an ``email`` column; ``history`` is enriched stays.  A
    guest with stays gets its profile-based offer computed over all of its
    stays regardless of property; one without gets the cold-start offer.
    """
    emails = audience.select("email").distinct()
    profiles = guest_profiles(history, by=())
    offers = recommend_offers(profiles, by=()).withColumnRenamed("guest_email", "email")
    cs = rules.COLD_START
    known = F.col("offer").isNotNull()
    return (emails.join(offers, "email", "left").select(
        "email",
        (~known).alias("cold_start"),
        F.when(known, F.col("room_type")).otherwise(F.lit(cs["room_type"])).alias("room_type"),
        F.when(known, F.col("services")).otherwise(string_array(cs["services"])).alias("services"),
        F.when(known, F.col("best_month")).otherwise(F.lit(cs["best_month"])).alias("best_month"),
        F.when(known, F.col("offer")).otherwise(F.lit(cs["offer"])).alias("offer"),
        F.when(known, F.col("loyalty_discount")).otherwise(F.lit(cs["loyalty_discount"]))
        .cast("int").alias("loyalty_discount"),
        F.when(known, F.col("activities")).otherwise(string_array(cs["activities"]))
        .alias("activities"),
    ))


def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_ACTIVITIES_SQL = (
    f"list_concat(CASE WHEN mean_spend > {rules.PREMIUM_SPEND} "
    f"THEN {_sql_list(rules.PREMIUM_ACTIVITIES)} ELSE []::VARCHAR[] END, "
    f"CASE WHEN mean_guests > {rules.GROUP_SIZE} THEN {_sql_list(rules.GROUP_ACTIVITIES)} "
    f"ELSE []::VARCHAR[] END, {_sql_list(rules.BASIC_ACTIVITIES)})[1:{rules.MAX_ACTIVITIES}]")

SUGGEST_ACTIVITIES_SQL = "WITH p AS (" + GUEST_PROFILES_SQL + f""")
SELECT property_id, guest_email, {_ACTIVITIES_SQL} AS activities FROM p
"""

def recommend_offers_sql(by: Sequence[str] = BY) -> str:
    """DuckDB SQL for ``recommend_offers`` keyed by ``by``."""
    keys = ", ".join([*by, "guest_email"])
    return "WITH p AS (" + guest_profiles_sql(by) + f""")
SELECT {keys}, room_type, extras[1:{rules.MAX_SERVICES}] AS services,
       {_sql_list(rules.MONTH_NAMES)}[fav_month] AS best_month,
       CASE {" ".join(f"WHEN mean_spend > {t} THEN '{o}'" for t, o in rules.SPEND_OFFERS)}
            ELSE '{rules.DEFAULT_OFFER}' END AS offer,
       least({rules.LOYALTY_STEP} * stays, {rules.LOYALTY_CAP})::INTEGER AS loyalty_discount,
       {_ACTIVITIES_SQL} AS activities
FROM p
"""


RECOMMEND_OFFERS_SQL = recommend_offers_sql()


_COLD = rules.COLD_START

RECOMMEND_FOR_AUDIENCE_SQL = "WITH o AS (" + recommend_offers_sql(()) + f"""),
a AS (SELECT DISTINCT email FROM guests)
SELECT a.email, o.guest_email IS NULL AS cold_start,
  CASE WHEN o.guest_email IS NULL THEN '{_COLD["room_type"]}' ELSE o.room_type END AS room_type,
  CASE WHEN o.guest_email IS NULL THEN {_sql_list(_COLD["services"])} ELSE o.services END
    AS services,
  CASE WHEN o.guest_email IS NULL THEN '{_COLD["best_month"]}' ELSE o.best_month END
    AS best_month,
  CASE WHEN o.guest_email IS NULL THEN '{_COLD["offer"]}' ELSE o.offer END AS offer,
  CASE WHEN o.guest_email IS NULL THEN {_COLD["loyalty_discount"]}
       ELSE o.loyalty_discount END::INTEGER AS loyalty_discount,
  CASE WHEN o.guest_email IS NULL THEN {_sql_list(_COLD["activities"])} ELSE o.activities END
    AS activities
FROM a LEFT JOIN o ON a.email = o.guest_email
"""


def return_curve(stays: DataFrame) -> DataFrame:
    """Per property, the share of guests back within so many days of a checkout.

    A Kaplan-Meier estimate: guests who haven't returned by the property's latest
    check-in count as waiting until then, not as lost.  Stays are first folded to one
    row per guest and day, so a busy guest holds no more rows than the calendar has days.
    """
    guest = ["property_id", "guest_email"]
    taken = stays.where((F.col("checkout") > F.col("checkin"))
                        & F.lower(F.trim("status")).isin(*rules.STAY_STATUSES))
    arrival, departure = (F.struct(F.col(c).alias("day"), F.lit(c == "checkin").alias("arrives"))
                          for c in ("checkin", "checkout"))
    days = (taken.select(*guest, F.inline(F.array(arrival, departure))).groupBy(*guest, "day")
            .agg(F.bool_or("arrives").alias("arrives"), F.count_if(~F.col("arrives")).alias("left")))
    # Latest day first: the last arrival met so far is the next one after this day.
    later = Window.partitionBy(*guest).orderBy(F.col("day").desc())
    waits = days.withColumn("next", F.min(F.when(F.col("arrives"), F.col("day"))).over(later))
    ends = taken.groupBy("property_id").agg(F.max("checkin").alias("as_of"))
    counts = (waits.where("left > 0").join(ends, "property_id").where("day <= as_of")
              .groupBy("property_id", F.datediff(F.coalesce("next", "as_of"), "day").alias("days"))
              .agg(F.sum("left").alias("waiting"),
                   F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("left"))), F.lit(0))
                   .alias("returned")))
    longest = Window.partitionBy("property_id").orderBy(F.col("days").desc())
    shortest = Window.partitionBy("property_id").orderBy("days")
    back = counts.withColumn("at_risk", F.sum("waiting").over(longest)).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(shortest)
    return back.select("property_id", "days", "at_risk", "returned", (100 * (1 - away)).alias("returned_pct"))


RETURN_CURVE_SQL = """
WITH s AS (SELECT reservation_id, property_id, guest_email, checkin, checkout FROM reservations
           WHERE checkout > checkin AND lower(trim(status)) IN ('confirmada', 'confirmed', 'checked_in')),
e AS (SELECT property_id, max(checkin) AS as_of FROM s GROUP BY ALL),
w AS (SELECT s.property_id, s.checkout, e.as_of,
             (SELECT min(n.checkin) FROM s n WHERE n.property_id = s.property_id
              AND n.guest_email = s.guest_email AND n.checkin >= s.checkout) AS back
      FROM s JOIN e USING (property_id) WHERE s.checkout <= e.as_of),
d AS (SELECT property_id, coalesce(back, as_of) - checkout AS days, count(*) AS n, count(back) AS returned
      FROM w GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY property_id ORDER BY days DESC) AS at_risk FROM d)
SELECT property_id, days, at_risk::BIGINT AS at_risk, returned,
       100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY property_id ORDER BY days)) AS returned_pct
FROM r WHERE returned > 0
"""
