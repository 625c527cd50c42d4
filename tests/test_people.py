"""Linking of guest records: people made up for the test, with known duplicates."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from innflow.operators import people
from innflow.operators.people import guest_persons
from innflow.plans import channels

SCHEMA = "email string, name string, phone string, seen_at timestamp, bookings int"
DAY = datetime(2024, 3, 1)
SYLLABLES = ("ma", "ro", "li", "ta", "be", "zu", "ne", "co", "fi", "da", "pe", "su", "gi", "lo", "va", "ke")


def made_up_people(count: int, rng: random.Random):
    """``person, row``: bookings with other emails, spellings and phone numbers, some by an agency."""
    for person in range(count):
        first, last = ("".join(rng.choices(SYLLABLES, k=3)).title() for _ in range(2))
        emails = [f"{first}{last}{person}.{i}@mail.test".lower() for i in range(rng.choice([1, 1, 2, 3]))]
        phones = [f"+55 11 9{rng.randrange(10**8):08d}" for _ in range(rng.choice([1, 1, 2]))]
        for _ in range(rng.choice([1, 2, 4, 6])):
            name = rng.choice([f"{first} {last}", f"{last}, {first}", f"{first} {last}".upper(),
                               f"{first} {last.replace('a', 'á')}", f"{first}{first[-1]} {last}"])
            email = "agency@trips.test" if rng.random() < 0.1 else rng.choice(emails)
            phone = rng.choice([*phones, *phones, phones[0].replace(" ", "")[3:], None])
            yield person, (email, name, phone, DAY + timedelta(days=rng.randrange(300)), 1)


def test_finds_planted_duplicates(spark):
    rows = list(made_up_people(1500, random.Random(4)))
    found = guest_persons(spark.createDataFrame([r for _, r in rows], SCHEMA)).collect()
    assert sum(p["bookings"] for p in found) == len(rows)

    holders = {}
    for p in found:
        for email in p["emails"]:
            if email != "agency@trips.test":
                holders.setdefault(email, set()).add(p["person_id"])
    truth = {}
    for person, row in rows:
        if row[0] in holders:
            truth.setdefault(person, set()).add(row[0])
    owner = {e: person for person, emails in truth.items() for e in emails}
    merged = [{owner[e] for e in p["emails"] if e in owner} for p in found]
    assert sum(len(m) > 1 for m in merged) <= 0.01 * len(found)

    # Pairs of a person's emails that were booked with one phone number.
    users = {}
    for person, row in rows:
        if row[0] in holders and row[2]:
            users.setdefault((person, row[2][-8:]), set()).add(row[0])
    pairs = {pair for emails in users.values() for pair in combinations(sorted(emails), 2)}
    joined = sum(bool(holders[a] & holders[b]) for a, b in pairs)
    assert len(pairs) > 300 and joined >= 0.95 * len(pairs)


def test_agency_clients_stay_apart(spark):
    rows = [("agency@trips.test", f"{a}{b} Silva", None, DAY, 1) for a in ("Ma", "Ro", "Li", "Ta") for b in
            ("ra", "co", "na", "pe", "du")]
    rows += [("ana@mail.test", "Ana Reis", "11 98888-7777", DAY, 1), ("ANA@mail.test ", "Reis Ana", None, DAY, 1),
             ("ana@mail.test", None, None, DAY, 1), ("a.reis@work.test", "Aná Reis", "+55 11 98888-7777", DAY, 0),
             (None, None, None, DAY, 1), ("", " ", "", None, 1)]
    rows += [("bo@mail.test", "Bo Lima", f"11 97777-{i:04d}", DAY, 1) for i in range(200)]
    others = [row for _, row in made_up_people(300, random.Random(5)) if row[0] != "agency@trips.test"]
    found = guest_persons(spark.createDataFrame(rows * 2 + others, SCHEMA)).collect()
    ours = {row[0].strip().lower() for row in rows if row[0]}
    found = [p for p in found if ours & set(p["emails"])]
    assert Counter(tuple(p["emails"]) for p in found) == {
        ("agency@trips.test",): 20, ("a.reis@work.test", "ana@mail.test"): 1, ("bo@mail.test",): 1}
    assert sum(p["bookings"] for p in found) == 446
    assert guest_persons(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stores_little_more_than_the_records(spark, monkeypatch):
    """Guests with one email and name, but another phone number each time."""
    rows = [(f"guest{i}@mail.test", f"{a}{b} {c}{d}", f"11 9{i:04d}{k:04d}", DAY, 1) for i, (a, b, c, d) in
            enumerate(combinations(SYLLABLES, 4)) if i < 400 for k in range(5)]
    written = []

    def counted(df, job, store=people.stored):
        written.append((out := store(df, job)).count())
        return out

    monkeypatch.setattr(people, "stored", counted)
    found = guest_persons(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(p["emails"] for p in found) == sorted([f"guest{i}@mail.test"] for i in range(400))
    assert all(p["bookings"] == len(p["phones"]) == 5 for p in found)
    assert sum(written) <= 2 * len(rows)


@pytest.mark.parametrize("copy", ["small_root", "mid_root"])
def test_sample_tables(spark, copy, request):
    """Every known email is in a profile, and no profile holds many."""
    root = request.getfixturevalue(copy)
    found = channels.link_guest_records(spark, root).collect()
    emails = {e for p in found for e in p["emails"]}
    known = {r[0].strip().lower() for r in spark.read.parquet(f"{root}/guests.parquet").select("email").collect()}
    assert known - {""} <= emails and max(len(p["emails"]) for p in found) <= 3
