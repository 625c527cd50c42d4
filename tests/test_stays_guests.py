"""Stay, guest and recommendation operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from innflow.operators import guests, stays

RES_DDL = ("reservation_id string, property_id string, guest_email string, checkin date, "
           "checkout date, room_type string, guests int, total decimal(18,2), status string, "
           "created_at timestamp, extras array<string>")

D = dt.date
T = dt.datetime


def three_reservations(spark):
    rows = [
        ("res_001", "p1", "teste1@email.com", D(2024, 1, 15), D(2024, 1, 18), "dormitorio", 2,
         Decimal("75"), "confirmada", T(2024, 1, 10), ["cafe_manha"]),
        ("res_002", "p1", "teste2@email.com", D(2024, 1, 20), D(2024, 1, 23), "privado_duplo", 2,
         Decimal("180"), "confirmada", T(2024, 1, 15), ["kayak", "cafe_manha"]),
        ("res_003", "p1", "teste1@email.com", D(2024, 2, 10), D(2024, 2, 13), "dormitorio", 1,
         Decimal("75"), "confirmada", T(2024, 2, 5), ["cafe_manha"]),
    ]
    return stays.enrich_stays(spark.createDataFrame(rows, RES_DDL))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict()
            for r in df.collect()}


def test_enrich_stays_sample(spark):
    rows = by_key(three_reservations(spark), "reservation_id")
    assert [rows[k]["nights"] for k in ("res_001", "res_002", "res_003")] == [3, 3, 3]
    assert [rows[k]["total_per_night"] for k in ("res_001", "res_002", "res_003")] == [25, 60, 25]
    assert [rows[k]["iso_week"] for k in ("res_001", "res_002", "res_003")] == [3, 3, 6]
    assert [rows[k]["weekday_name"] for k in ("res_001", "res_002", "res_003")] == [
        "Monday", "Saturday", "Saturday"]
    assert [rows[k]["lead_days"] for k in ("res_001", "res_002", "res_003")] == [5, 5, 5]


def test_lead_days_floor_and_zero_nights(spark):
    df = spark.createDataFrame([
        ("a", "p", "x@y.z", D(2024, 3, 1), D(2024, 3, 1), "dormitorio", 1, Decimal("10"),
         "confirmada", T(2024, 3, 1, 10, 0), None),
        ("b", "p", "x@y.z", D(2024, 3, 1), D(2024, 2, 28), "dormitorio", 1, Decimal("-10"),
         "confirmada", T(2024, 2, 29, 23, 59, 59), None),
    ], RES_DDL)
    rows = by_key(stays.enrich_stays(df), "reservation_id")
    assert rows["a"]["lead_days"] == -1
    assert rows["a"]["total_per_night"] is None
    assert rows["b"]["lead_days"] == 0
    assert rows["b"]["nights"] == -2
    assert rows["b"]["total_per_night"] == 5.0


def test_scan_is_inclusive_and_fills_extras(spark):
    df = three_reservations(spark).drop("nights")
    out = stays.scan_reservations(df, "2024-01-15", "2024-02-10").collect()
    assert sorted(r.reservation_id for r in out) == ["res_001", "res_002", "res_003"]
    none = stays.scan_reservations(df, "2024-02-11", "2024-01-01").collect()
    assert none == []
    nulls = spark.createDataFrame([("n", "p", "e", D(2024, 1, 1), D(2024, 1, 2), "t", 1, None,
                                    "x", T(2024, 1, 1), None)], RES_DDL)
    assert stays.scan_reservations(nulls, "2024-01-01", "2024-01-01").first().extras == []


def test_booking_kpis_and_breakdowns(spark):
    s = three_reservations(spark)
    k = stays.booking_kpis(s).first()
    assert (k.reservations, k.revenue, k.mean_revenue, k.nights, k.mean_lead_days) == (
        3, Decimal("330.00"), 110.0, 9, 5.0)
    occ = by_key(stays.occupancy_by_room_type(s), "room_type")
    assert (occ["dormitorio"]["reservations"], occ["dormitorio"]["revenue"],
            occ["dormitorio"]["nights"]) == (2, Decimal("150.00"), 6)
    assert occ["privado_duplo"]["nights"] == 3
    pop = stays.most_popular_room_type(stays.occupancy_by_room_type(s)).first()
    assert (pop.room_type, pop.reservations) == ("dormitorio", 2)
    months = by_key(stays.monthly_seasonality(s), "checkin_month")
    assert (months["2024-01"]["reservations"], months["2024-01"]["revenue"]) == (2, Decimal("255"))
    assert (months["2024-02"]["reservations"], months["2024-02"]["revenue"]) == (1, Decimal("75"))
    wd = by_key(stays.weekday_trend(s), "weekday_name")
    assert (wd["Monday"]["reservations"], wd["Monday"]["mean_revenue"]) == (1, 75.0)
    assert (wd["Saturday"]["reservations"], wd["Saturday"]["mean_revenue"]) == (2, 127.5)


def test_groups_add_up_to_property_kpis(spark, mid_root):
    from innflow.plans import analytics
    s = analytics.all_stays(spark, mid_root)
    k = {r.property_id: r for r in stays.booking_kpis(s).collect()}
    for part in (stays.occupancy_by_room_type(s), stays.monthly_seasonality(s)):
        sums = part.groupBy("property_id").sum("reservations", "revenue").collect()
        for r in sums:
            assert r["sum(reservations)"] == k[r.property_id].reservations
            assert r["sum(revenue)"] == k[r.property_id].revenue


def test_guest_value_top_tiers_retention(spark):
    s = three_reservations(spark)
    value = guests.guest_value(s)
    top = guests.top_guests(value).orderBy("rank").collect()
    assert [(r.guest_email, r.spend, r.reservations, r.nights) for r in top] == [
        ("teste2@email.com", Decimal("180.00"), 1, 3),
        ("teste1@email.com", Decimal("150.00"), 2, 6)]
    tiers = by_key(guests.guest_tiers(value), "tier")
    assert {t: tiers[t]["guests"] for t in tiers} == {"Bronze": 0, "Prata": 2, "Ouro": 0,
                                                        "Platino": 0}
    ret = guests.guest_retention(value).first()
    assert (ret.guests, ret.repeat_guests, ret.repeat_pct, ret.mean_spend) == (2, 1, 50.0, 165.0)


def test_tier_boundaries(spark):
    value = spark.createDataFrame(
        [("p", f"g{i}", Decimal(s), 1, 1) for i, s in
         enumerate(["0", "100", "100.01", "300", "1000", "1001", "-5"])],
        "property_id string, guest_email string, spend decimal(28,2), reservations long, "
        "nights long")
    tiers = {r.tier: r.guests for r in guests.guest_tiers(value).collect()}
    assert tiers == {"Bronze": 1, "Prata": 2, "Ouro": 1, "Platino": 1}


def test_recommendations_sample(spark):
    s = three_reservations(spark)
    prof = guests.guest_profiles(s)
    offers = by_key(guests.recommend_offers(prof), "guest_email")
    t1, t2 = offers["teste1@email.com"], offers["teste2@email.com"]
    assert (t1["room_type"], t1["services"], t1["best_month"]) == (
        "dormitorio", ["cafe_manha"], "Janeiro")
    assert t1["offer"] == "Café da manhã gratuito por 2 dias" and t1["loyalty_discount"] == 10
    assert t1["activities"] == ["Kayak", "Stand-up paddle", "Tour cenotes"]
    assert (t2["room_type"], t2["services"], t2["best_month"]) == (
        "privado_duplo", ["cafe_manha", "kayak"], "Janeiro")
    assert t2["offer"] == "Desconto de 20% em serviços extras" and t2["loyalty_discount"] == 5
    assert t2["activities"] == ["Tour lancha premium", "Jantar romântico na laguna", "Kayak",
                                "Stand-up paddle", "Tour cenotes"]


@pytest.mark.parametrize("spend,stays_n,offer,discount", [
    (100.0, 1, "Café da manhã gratuito por 2 dias", 5),
    (200.0, 1, "Desconto de 20% em serviços extras", 5),
    (200.01, 6, "Upgrade gratuito para quarto premium", 25),
    (None, 2, "Café da manhã gratuito por 2 dias", 10),
])
def test_offer_rules(spark, spend, stays_n, offer, discount):
    prof = spark.createDataFrame(
        [("p", "g", "familiar", 3, spend, 3.0, stays_n, [])],
        "property_id string, guest_email string, room_type string, fav_month int, "
        "mean_spend double, mean_guests double, stays long, extras array<string>")
    r = guests.recommend_offers(prof).first()
    assert (r.offer, r.loyalty_discount, r.best_month) == (offer, discount, "Março")
    assert r.activities[:2] == (["Tour familiar cenotes", "Atividades grupo"]
                                if not spend or spend <= 150 else
                                ["Tour lancha premium", "Jantar romântico na laguna"])
    assert len(r.activities) <= 5


def test_cold_start_audience(spark):
    s = three_reservations(spark)
    audience = spark.createDataFrame([("teste1@email.com",), ("novo@email.com",),
                                      ("novo@email.com",)], "email string")
    out = by_key(guests.recommend_for_audience(audience, s), "email")
    assert len(out) == 2
    assert out["novo@email.com"]["cold_start"] is True
    assert out["novo@email.com"]["loyalty_discount"] == 15
    assert out["novo@email.com"]["services"] == ["cafe_manha", "kayak"]
    assert out["teste1@email.com"]["cold_start"] is False
