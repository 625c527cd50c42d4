"""One guest behind several emails, phone numbers and spellings of a name.

Record linkage without comparing pairs.  Two records agree on a set of fields
exactly if they fall into the same group by these fields, so group sizes alone
tell how many of all pairs agree on what.  From these eight numbers an
expectation-maximisation learns how often the fields agree for one person and
for two.  Whether agreement is enough then depends on the group's own values: a
rare name says more than a common one, and an email that a travel agency uses for
all its clients says little.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.session import stored

FIELDS = ("email", "name", "phone")
VALUES = [f"value_{f}" for f in FIELDS]
FIELD_SETS = [s for size in (1, 2, 3) for s in combinations(FIELDS, size)]
ACCENTED, PLAIN = "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn"
SURE = 0.9             # probability from which two records count as one person
PHONE_DIGITS = 8       # last digits of a number, the same with and without prefixes


@dataclass(frozen=True)
class Weights:
    """``agree``: how often each field agrees for two records of one person;
    ``copies``: how many other records a record's person has on average."""

    agree: dict[str, float]
    copies: float


def _name_key(name: Column) -> Column:
    """How the words of a name sound, in any order and without accents."""
    words = F.regexp_extract_all(F.translate(F.lower(name), ACCENTED, PLAIN), F.lit(r"\p{L}+"), 0)
    return F.array_join(F.array_sort(F.transform(words, F.soundex)), " ")


def _digest(*values: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws("\n", *values)))


def _filled(value: Column) -> Column:
    return F.when(value != "", value)


def contact_records(contacts: DataFrame) -> DataFrame:
    """Each combination of contact details once, with its bookings and dates.

    ``contacts`` has ``email, name, phone, seen_at, bookings``.  Rows without a name take
    that of their email if it is known under one only; rows without any detail are
    nobody's and left out."""
    digits = F.regexp_replace("phone", r"\D", "")
    rows = contacts.select(
        _filled(F.lower(F.trim("email"))).alias("email"), _filled(_name_key(F.col("name"))).alias("name"),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"),
        _filled(F.trim("name")).alias("full_name"), _filled(F.trim("phone")).alias("full_phone"),
        "seen_at", "bookings")
    found = stored(rows.groupBy(*FIELDS).agg(
        F.max(F.when(F.col("full_name").isNotNull(), F.struct("seen_at", "full_name")))["full_name"].alias("full_name"),
        F.max("full_phone").alias("full_phone"), F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"), F.sum("bookings").alias("bookings")), "guest-records")
    known = stored(found.where("email IS NOT NULL").groupBy("email")
                   .agg(F.min("name").alias("only"), F.max("name").alias("other"),
                        F.count_if(F.isnull("name")).alias("gaps"))
                   .where("only = other AND gaps > 0").select("email", "only"), "guest-names")
    gap = F.col("name").isNull() & F.col("email").isNotNull()
    filled = found.where(gap).join(known, "email", "left").withColumn("name", F.col("only")).select(found.columns)
    details = [F.coalesce(F.col(c), F.lit("")) for c in (*FIELDS, "full_name")]
    return (found.where(~gap).unionByName(filled).where(F.coalesce(*FIELDS).isNotNull())
            .select(_digest(*details).alias("record"), *FIELDS, "full_name", "full_phone",
                    "first_seen", "last_seen", "bookings"))


def _values(records: DataFrame) -> DataFrame:
    """``records`` with ``value_email, value_name, value_phone``, short forms to compare."""
    return records.select("*", F.when(F.col("email").isNotNull(), _digest(F.col("email"))).alias("value_email"),
                          F.col("name").alias("value_name"), F.col("phone").cast("int").alias("value_phone"))


def _shared_groups(values: DataFrame) -> DataFrame:
    """``fields, value_email, value_name, value_phone, n``: the groups of two or more
    records that agree on a set of fields; the other fields are null."""
    def group(number: int, fields: tuple[str, ...]) -> Column:
        whole = F.struct(F.lit(number).alias("fields"), *[
            (F.col(v) if f in fields else F.lit(None).cast(values.schema[v].dataType)).alias(v)
            for f, v in zip(FIELDS, VALUES)])
        return F.when(reduce(Column.__and__, [F.col(f"value_{f}").isNotNull() for f in fields]), whole)

    groups = F.array(*[group(i, fields) for i, fields in enumerate(FIELD_SETS)])
    return (values.select(F.inline(F.filter(groups, F.isnotnull))).groupBy("fields", *VALUES)
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def learn_weights(agreeing: dict[tuple[str, ...], int], records: int, rounds: int = 500) -> Weights:
    """Fit the two kinds of pairs, of one person and of two, to how many pairs agree
    on at least each set of fields."""
    pairs = records * (records - 1) / 2
    least = {frozenset(s): agreeing.get(s, 0) for s in FIELD_SETS} | {frozenset(): pairs}
    exact = {s: max(0, sum((-1) ** (len(t) - len(s)) * n for t, n in least.items() if t >= s)) for s in least}
    if not pairs:
        return Weights(dict.fromkeys(FIELDS, 0.5), 0.0)
    same = dict.fromkeys(FIELDS, 0.8)
    chance = {f: max(least[frozenset([f])] / pairs, 1e-12) for f in FIELDS}
    share = max(sum(n for s, n in exact.items() if len(s) > 1), 1) / pairs

    def likelihood(s: frozenset, p: dict[str, float]) -> float:
        out = 1.0
        for f in FIELDS:
            out *= p[f] if f in s else 1 - p[f]
        return out

    for _ in range(rounds):
        one = {}
        for s, n in exact.items():
            a, b = share * likelihood(s, same), (1 - share) * likelihood(s, chance)
            one[s] = n * a / (a + b)
        total = sum(one.values())
        share = min(max(total / pairs, 1e-15), 0.5)
        for f in FIELDS:
            same[f] = min(max(sum(n for s, n in one.items() if f in s) / max(total, 1e-9), 0.001), 0.999)
            apart = sum(exact[s] - n for s, n in one.items() if f in s)
            chance[f] = min(max(apart / max(pairs - total, 1e-9), 1e-12), 0.999)
    return Weights(same, share * (records - 1))


def _sure_groups(groups: DataFrame, number: int, weights: Weights, records: int, sure: float) -> DataFrame:
    """Groups by one set of fields whose members are one person: the odds of any two
    records, times what agreeing on each of the group's values adds.

    A value says less the more records hold it.  Where several fields agree, only the
    holders outside the group count, so that frequent guests don't spoil their own values."""
    fields = FIELD_SETS[number]
    odds = F.lit(log(max(weights.copies, 1e-9) / records))
    found = groups.where(F.col("fields") == number)
    for field in fields:
        others = F.col("n")
        if len(fields) > 1:
            holders = groups.where(F.col("fields") == FIELDS.index(field))
            found = found.join(holders.select(f"value_{field}", F.col("n").alias(f"n_{field}")), f"value_{field}")
            others = F.col(f"n_{field}") - (F.col("n") - 1)
        odds = odds + F.ln(F.lit(weights.agree[field]) / (others / F.lit(records)))
    return found.where(odds >= log(sure / (1 - sure))).select([f"value_{f}" for f in fields])


def _joined(links: DataFrame) -> DataFrame:
    """``group, person``: the smallest group that shared keys lead to.  Each round
    passes it on through the keys and then skips ahead to what that group reached."""
    reached = stored(links.select("group", F.col("group").alias("person")).distinct(), "guest-links")
    while True:
        least = links.join(reached, "group").groupBy("key").agg(F.min("person").alias("person"))
        passed = links.join(least, "key").groupBy("group").agg(F.min("person").alias("person"))
        ahead = reached.select(F.col("group").alias("person"), F.col("person").alias("further"))
        after = stored(passed.join(ahead, "person").select("group", F.least("person", "further").alias("person")),
                       "guest-links")
        if after.join(reached, ["group", "person"], "left_anti").isEmpty():
            return after
        reached = after


def _with_groups(values: DataFrame, sure_groups: dict[int, DataFrame]) -> DataFrame:
    """Adds ``groups``: the sure groups a record is in, without those inside another one."""
    for number, found in sure_groups.items():
        values = values.join(found.withColumn(f"in_{number}", F.lit(True)), found.columns, "left")
    groups = []
    for number in sure_groups:
        fields = FIELD_SETS[number]
        wider = [F.col(f"in_{i}").isNotNull() for i in sure_groups if set(FIELD_SETS[i]) < set(fields)]
        key = _digest(F.lit(str(number)), *[F.hex(f"value_{f}") for f in fields])
        groups.append(F.when(reduce(lambda kept, w: kept & ~w, wider, F.col(f"in_{number}").isNotNull()), key))
    return values.withColumn("groups", F.filter(F.array(*groups), F.isnotnull))


def link_records(records: DataFrame, sure: float = SURE) -> DataFrame:
    """``records`` with ``person``, the same for all records of one person.

    Most records are in one sure group, which then is the person.  Only groups that have
    a record in common need to be followed further."""
    values = _values(records)
    groups = stored(_shared_groups(values), "guest-groups")
    sizes = groups.groupBy("fields").agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2).alias("pairs"))
    agreeing = {r["fields"]: r["pairs"] for r in sizes.collect()}
    total = records.count()
    weights = learn_weights({FIELD_SETS[i]: pairs for i, pairs in agreeing.items()}, total)
    found = {i: stored(_sure_groups(groups, i, weights, total, sure), "guest-sure-groups") for i in sorted(agreeing)}
    found = {i: g for i, g in found.items() if not g.isEmpty()}
    if not found:
        return records.withColumn("person", F.col("record"))
    placed = _with_groups(values, found).withColumn("group", F.coalesce(F.get("groups", F.lit(0)), "record"))
    person = F.col("group")
    if len(found) > 1:
        several = _with_groups(values.select(*VALUES), found).where(F.size("groups") > 1)
        links = several.select(F.explode("groups").alias("group"), F.col("groups")[0].alias("key")).distinct()
        placed = placed.join(_joined(stored(links, "guest-links")), "group", "left")
        person = F.coalesce("person", "group")
    return placed.select(*records.columns, person.alias("person"))


def guest_persons(contacts: DataFrame, sure: float = SURE) -> DataFrame:
    """One profile per person: the latest name, all emails and phone numbers, the
    number of bookings, and when the person was first and last seen.  A person is named
    by its smallest record."""
    return (link_records(contact_records(contacts), sure).groupBy("person")
            .agg(F.lower(F.hex(F.min("record"))).alias("person_id"),
                 F.max(F.when(F.col("full_name").isNotNull(), F.struct("last_seen", "full_name")))["full_name"]
                 .alias("name"),
                 F.array_sort(F.collect_set("email")).alias("emails"),
                 F.array_sort(F.collect_set("full_phone")).alias("phones"),
                 F.sum("bookings").alias("bookings"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen")).drop("person"))
