"""Lasting changes in how fast the sales channels' APIs answer."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import utc_date

BASELINE = 30      # daily values that show what is normal
SLACK = 0.5        # deviations that a day may be off without counting
LIMIT = 8.0        # summed deviations that make a shift
SHIFTS_SCHEMA = ("channel string, operation string, detected_on date, direction string, "
                 "started_on date, before_ms double, after_ms double")


def shifts(days: list, values: list[float], baseline: int = BASELINE, slack: float = SLACK,
           limit: float = LIMIT) -> Iterator[tuple]:
    """Cumulative sums of one series in date order: ``detected_on, direction,
    started_on, before_ms, after_ms`` of each shift.  After a shift the next values
    are the new normal."""
    start = 0
    while start + baseline < len(values):
        normal = pd.Series(values[start:start + baseline], dtype=float)
        mean, spread = normal.mean(), max(normal.std(ddof=0), 1.0)
        sums, since = {"slower": 0.0, "faster": 0.0}, {}
        found = None
        for i in range(start + baseline, len(values)):
            z = (values[i] - mean) / spread
            for way, change in (("slower", z), ("faster", -z)):
                if sums[way] == 0:
                    since[way] = i
                sums[way] = max(0.0, sums[way] + change - slack)
                if sums[way] > limit:
                    found = way
            if found:
                part = values[since[found]:i + 1]
                yield days[i], found, days[since[found]], float(mean), float(sum(part) / len(part))
                break
        if not found:
            return
        start = i + 1


def latency_shifts(calls: DataFrame) -> DataFrame:
    """Days on which an operation of a channel became lastingly slower or faster.

    Spark reduces the calls to one median per channel, operation and UTC day; each
    series, no longer than the calendar, is then read in order by one task.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").cast("int")
    daily = (calls.where(F.col("latency_ms").isNotNull())
             .groupBy("channel", "operation", utc_date("ts").alias("day")).agg(median.alias("ms")))

    def read(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        rows = [(series["channel"].iloc[0], series["operation"].iloc[0], *shift)
                for shift in shifts(series["day"].tolist(), series["ms"].tolist())]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in SHIFTS_SCHEMA.split(", ")])

    return daily.where("day IS NOT NULL").groupBy("channel", "operation").applyInPandas(read, SHIFTS_SCHEMA)


LATENCY_SHIFTS_SQL = f"""
WITH RECURSIVE d AS (
  SELECT channel, operation, ts::DATE AS day, quantile_disc(latency_ms, 0.5)::DOUBLE AS x
  FROM channel_calls WHERE latency_ms IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
v AS (SELECT *, row_number() OVER s AS i,
             avg(x) OVER (s ROWS BETWEEN {BASELINE} PRECEDING AND 1 PRECEDING) AS m,
             greatest(stddev_pop(x) OVER (s ROWS BETWEEN {BASELINE} PRECEDING AND 1 PRECEDING), 1) AS sd
      FROM d WINDOW s AS (PARTITION BY channel, operation ORDER BY day)),
-- Each step reads one value; m and sd are those of the baseline that ended last.
r AS (
  SELECT channel, operation, {BASELINE}::BIGINT AS i, 0::DOUBLE AS m, 1::DOUBLE AS sd, 0::DOUBLE AS up,
         0::DOUBLE AS down, 0::BIGINT AS up_from, 0::BIGINT AS down_from, true AS fresh
  FROM v WHERE i = 1
  UNION ALL
  SELECT channel, operation, CASE WHEN hit THEN i + {BASELINE} ELSE i END, m, sd, up, down, up_from, down_from, hit
  FROM (SELECT *, up > {LIMIT} OR down > {LIMIT} AS hit FROM (
    SELECT channel, operation, i, m, sd,
           greatest(0, u + (x - m) / sd - {SLACK}) AS up, greatest(0, w - (x - m) / sd - {SLACK}) AS down,
           CASE WHEN u = 0 THEN i ELSE up_from END AS up_from,
           CASE WHEN w = 0 THEN i ELSE down_from END AS down_from
    FROM (SELECT v.channel, v.operation, v.i, v.x, CASE WHEN r.fresh THEN v.m ELSE r.m END AS m,
                 CASE WHEN r.fresh THEN v.sd ELSE r.sd END AS sd, CASE WHEN r.fresh THEN 0 ELSE r.up END AS u,
                 CASE WHEN r.fresh THEN 0 ELSE r.down END AS w, r.up_from, r.down_from
          FROM r JOIN v ON v.channel = r.channel AND v.operation = r.operation AND v.i = r.i + 1)))),
h AS (SELECT channel, operation, i - {BASELINE} AS i, m, up > {LIMIT} AS slower,
             CASE WHEN up > {LIMIT} THEN up_from ELSE down_from END AS since
      FROM r WHERE up > {LIMIT} OR down > {LIMIT})
SELECT h.channel, h.operation, max(v.day) AS detected_on, CASE WHEN slower THEN 'slower' ELSE 'faster' END AS direction,
       min(v.day) AS started_on, h.m AS before_ms, avg(v.x) AS after_ms
FROM h JOIN v ON v.channel = h.channel AND v.operation = h.operation AND v.i BETWEEN h.since AND h.i
GROUP BY h.channel, h.operation, h.i, h.m, slower
"""
