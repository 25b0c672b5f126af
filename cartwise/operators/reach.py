"""How many households shopped in any range of days, from small stored summaries.

Each day has a sketch of its households. Sketches of several days merge into one of
all their households, in which a household counts once, so a range needs no look at
the lines. Newly loaded lines get sketches of their own beside the stored ones, also
for days that have some already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import shopper_lines

# log2 of the sketch size: a relative standard error of 0.6%, so an error of 3% is
# five standard errors away. A day takes at most 32 KB.
REACH_LG_K = 15
QUARTER_DAYS, QUARTERS = 91, 8


def consecutive_quarters() -> list[tuple[int, int]]:
    """First and last day of every series of one or more quarters of the study."""
    return [(QUARTER_DAYS * first + 1, QUARTER_DAYS * last) for first in range(QUARTERS) for last in range(first + 1, QUARTERS + 1)]


def daily_reach(lines: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """(day, households): a sketch of the households that shopped on each day."""
    shopped = shopper_lines(lines).where("day IS NOT NULL")
    return shopped.groupBy("day").agg(F.hll_sketch_agg("household", lg_k).alias("households"))


def reach_of(summaries: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """first_day, last_day and num_households, estimated from `daily_reach` rows, of
    each distinct range, in which both days are included; 0 if nobody shopped."""
    wanted = summaries.sparkSession.createDataFrame(sorted(set(ranges)), "first_day int, last_day int")
    inside = F.col("day").between(F.col("first_day"), F.col("last_day"))
    # A row per range and a row per day and load, whatever the number of lines.
    found = F.broadcast(wanted).join(summaries, inside).groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("households")).alias("n"))
    return wanted.join(found, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("num_households"))
