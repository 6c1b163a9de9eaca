"""Finding, splitting and explaining audiences from the cells of profiles.

Cells are rows of ``member``, ``tag_code`` and ``tag_value``, some with their day ``dt``.  A member
has as many cells as tags, or a few more if several uid texts read as its number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.audience import AllOf, AnyOf, Condition, Has, Not
from tagloom.session import cut_lineage

#: Bits of a member's random number that place it in a slice of its stratum.
SLICE_BITS = 16


def frequent_value_sets(cells: DataFrame, one_in: int = 100) -> DataFrame:
    """Every set of two or more values that at least one in ``one_in`` members hold together.

    ``cells`` has a row for every member, with NULL values where there are none.  Returns ``items``
    (``code=value`` in string order) and ``users``.  Sets may have any size.  They are grown by FP-growth:
    members are merged into prefix trees, one for each frequent value, before anything is shuffled.
    """
    item = F.concat("tag_code", F.lit("="), "tag_value")
    held = cut_lineage(cells.groupBy("member").agg(F.collect_set(item).alias("items")), "values-held")
    members = held.count()
    if not members:
        return cells.sparkSession.createDataFrame([], "items array<string>, users long")
    least = -(-members // one_in)
    # Half a user below the bar, so that no rounding of the share moves it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / members).fit(held).freqItemsets
    return found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("users"))


def random_split(members: DataFrame, seed: int, share: str = "0.2") -> DataFrame:
    """Put an exact random ``share`` of every ``stratum`` into the 'control' arm and the others into 'treated'.

    A stratum's control group has ``share`` times its members, rounded up or down at random.
    Members are drawn by a hash of their number and ``seed``, so the layout of the input has no effect.  A stratum may
    hold any part of all members: they are counted in 65,536 slices by that hash,
    and only the slice in which the control group ends is put in order.
    """
    drawn = members.withColumn("_draw", F.xxhash64("member", F.lit(seed))) \
        .withColumn("_slice", F.shiftrightunsigned("_draw", 64 - SLICE_BITS))
    drawn = cut_lineage(drawn, "drawn")
    stratum = Window.partitionBy("stratum")
    wanted = F.col("_all") * F.lit(Decimal(share))
    rounding = F.shiftrightunsigned(F.xxhash64("stratum", F.lit(seed), F.lit("rounding")), 32) / 2.0 ** 32
    slices = drawn.groupBy("stratum", "_slice").agg(F.count("*").alias("_n")) \
        .withColumn("_before", F.sum("_n").over(stratum.orderBy("_slice")) - F.col("_n")) \
        .withColumn("_all", F.sum("_n").over(stratum).cast("decimal(19,0)")) \
        .withColumn("_wanted", (F.floor(wanted) + (wanted - F.floor(wanted) > rounding).cast("int")).cast("long")) \
        .select(F.col("stratum").alias("_stratum"), F.col("_slice").alias("_in"),
                F.least(F.greatest(F.col("_wanted") - F.col("_before"), F.lit(0)), "_n").alias("_take"), "_n")
    placed = drawn.join(slices, drawn["stratum"].eqNullSafe(slices["_stratum"]) & (drawn["_slice"] == slices["_in"]))
    split = (F.col("_take") > 0) & (F.col("_take") < F.col("_n"))
    order = Window.partitionBy("stratum", "_slice").orderBy("_draw", "member")
    whole = placed.where(~split).withColumn("_control", F.col("_take") > 0)
    last = placed.where(split).withColumn("_control", F.row_number().over(order) <= F.col("_take"))
    return whole.unionByName(last).select(
        "member", "stratum", F.when(F.col("_control"), "control").otherwise("treated").alias("arm"))


def _parts(cond: Condition) -> list[Has]:
    if isinstance(cond, Has):
        return [cond]
    return [p for part in ([cond.part] if isinstance(cond, Not) else cond.parts) for p in _parts(part)]


def _holds(cond: Condition, parts: dict[Has, Column]) -> Column:
    if isinstance(cond, Has):
        return parts[cond]
    if isinstance(cond, Not):
        return ~_holds(cond.part, parts)
    found = [_holds(p, parts) for p in cond.parts]
    result = found[0]
    for more in found[1:]:
        result = result & more if isinstance(cond, AllOf) else result | more
    return result


def churn_reasons(cells: DataFrame, cond: AllOf | AnyOf | Has, old_dt: str, new_dt: str) -> DataFrame:
    """For members who joined or left an audience between two days, the tags whose part of the condition changed.

    ``cells`` holds both days.  Returns ``member``, ``move`` ('joined' or 'left'), ``tag_code``, and the member's
    ``old_values`` and ``new_values`` of that tag.  One aggregate per member
    decides every part of the condition on both days; the audience on each day follows from the parts.
    """
    parts = list(dict.fromkeys(_parts(cond)))
    tags = list(dict.fromkeys(p.tag_code for p in parts))

    def on(day: str, test: Column) -> Column:
        return (F.col("dt") == day) & test

    flags = [F.coalesce(F.bool_or(on(day, (F.col("tag_code") == p.tag_code) & F.col("tag_value").isin(*p.values))), F.lit(False))
             .alias(f"_{side}{k}") for side, day in (("old", old_dt), ("new", new_dt)) for k, p in enumerate(parts)]
    values = [F.array_sort(F.collect_set(F.when(on(day, F.col("tag_code") == tag), F.col("tag_value")))).alias(f"_{side}_of{k}")
              for side, day in (("old", old_dt), ("new", new_dt)) for k, tag in enumerate(tags)]
    members = cells.where(F.col("tag_code").isin(*tags)).groupBy("member").agg(*flags, *values)
    was, now = (_holds(cond, {p: F.col(f"_{side}{k}") for k, p in enumerate(parts)}) for side in ("old", "new"))
    reasons = []
    for k, tag in enumerate(tags):
        changed = F.lit(False)
        for n, part in enumerate(parts):
            if part.tag_code == tag:
                changed = changed | (F.col(f"_old{n}") != F.col(f"_new{n}"))
        reasons.append(F.when(changed, F.struct(F.lit(tag).alias("tag_code"), F.col(f"_old_of{k}").alias("old_values"),
                                                F.col(f"_new_of{k}").alias("new_values"))))
    return members.where(was != now).select(
        "member", F.when(now, "joined").otherwise("left").alias("move"), F.explode(F.array_compact(F.array(*reasons))).alias("_r")) \
        .select("member", "move", "_r.tag_code", "_r.old_values", "_r.new_values")
