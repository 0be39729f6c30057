"""The flight network: how central each airport is, the fastest ways through it, and the groups it falls into."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linecraft.session import stored


def airport_importance(flights: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """``(airport, importance)``: the long-run share of stops that a random traveller makes at each airport.

    With probability ``damping`` the traveller takes any flight that leaves the airport, else, and wherever none
    leaves, goes on from any airport.  Flights shrink to counted routes first.  Every step spreads the
    shares along the routes and stores them; steps end once no share can still change
    by more than ``precision`` of itself.
    """
    routes = stored(flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n")), "routes")
    leaving = routes.groupBy(F.col("origin").alias("airport")).agg(F.sum("n").alias("total"))
    moves = stored(routes.join(leaving, F.col("origin") == F.col("airport"))
                   .select("origin", "dest", (F.col("n") / F.col("total")).alias("chance")), "moves")
    airports = stored(routes.select(F.explode(F.array("origin", "dest")).alias("airport")).distinct()
                      .join(leaving, "airport", "left").select("airport", F.col("total").isNotNull().alias("leaves")), "airports")
    count, open_ends = airports.agg(F.count("*"), F.count_if("leaves")).first()
    if not count:
        return airports.select("airport", F.lit(0.0).alias("importance"))
    shares, moving = airports.withColumn("importance", F.lit(1 / count)), open_ends / count
    # A step shrinks every difference to the final shares by ``damping`` at least.
    enough = precision * (1 - damping) ** 2 / damping / count
    for _ in range(math.ceil(math.log(enough / 2) / math.log(damping))):
        arriving = (moves.join(shares, F.col("origin") == F.col("airport"))
                    .groupBy("dest").agg(F.sum(F.col("chance") * F.col("importance")).alias("arriving")))
        share = damping * F.coalesce("arriving", F.lit(0.0)) + (1 - damping * moving) / count
        step, seen = shares.join(arriving, F.col("airport") == F.col("dest"), "left"), Observation()
        step = step.select("airport", "leaves", share.alias("importance"), F.abs(share - F.col("importance")).alias("change"))
        shares = stored(step.observe(seen, F.sum(F.when(F.col("leaves"), F.col("importance"))).alias("moving"),
                                     F.sum("change").alias("change")), "shares").drop("change")
        moving = seen.get["moving"] or 0.0
        if seen.get["change"] <= enough:
            break
    return shares.select("airport", "importance")


def fastest_itineraries(flights: DataFrame, change: int = 45) -> DataFrame:
    """``(origin, dest, minutes, flights, airports)``: the fastest way between every two airports that flights join.

    A leg takes the shortest planned ``duration`` of its flights (null or not above 0: left out), and each change of plane ``change`` minutes.  Of equally fast
    ways, the one with fewer flights counts.  ``airports`` lists the stops of one such way.

    Flights shrink to legs first.  Every step adds one leg to the ways that the step before made faster,
    and stops when none got faster.  Time and number of flights are one whole number until then, so steps sort nothing; the stops are
    filled in at the end, from the airport before the last.
    """
    legs = stored(flights.where((F.col("origin") != F.col("dest")) & (F.col("duration") > 0))
                  .groupBy("origin", "dest").agg(F.min("duration").cast("long").alias("leg")), "legs")
    # Minutes, then 15 bits of flights, then whether the way is new; of equal ways the known one stays.
    cost = lambda minutes: minutes * 2 ** 16 + 2
    best = legs.select("origin", "dest", cost(F.col("leg")).alias("cost"))
    onward = legs.select(F.col("origin").alias("at"), F.col("dest").alias("next"), cost(F.col("leg") + change).alias("more"))
    one_more = lambda ways: (ways.join(onward, F.col("dest") == F.col("at")).where(F.col("next") != F.col("origin"))
                             .select("origin", F.col("next").alias("dest"), "at", (F.col("cost") + F.col("more")).alias("cost")))
    faster = best
    while not faster.isEmpty():
        longer = one_more(faster).select("origin", "dest", (F.col("cost") + 1).alias("cost"))
        step = stored(best.select("origin", "dest", "cost").unionByName(longer).groupBy("origin", "dest").agg(F.min("cost").alias("cost")), "ways")
        is_new = F.col("cost") % 2
        best = step.select("origin", "dest", (F.col("cost") - is_new).alias("cost"), (is_new == 1).alias("new"))
        faster = best.where("new")

    flights_of = F.shiftright("cost", 1).bitwiseAND(2 ** 15 - 1).cast("int")
    found = best.select("origin", "dest", F.shiftright("cost", 16).alias("minutes"), flights_of.alias("flights"), "cost")
    before = one_more(best).join(best, ["origin", "dest", "cost"], "left_semi").groupBy("origin", "dest").agg(F.min("at").alias("at"))
    changing = stored(found.join(before, ["origin", "dest"]).drop("cost"), "changes")
    result = part = found.where("flights = 1").select("origin", "dest", "minutes", "flights", F.array("origin", "dest").alias("airports"))
    for flights_taken in range(2, (changing.agg(F.max("flights")).first()[0] or 1) + 1):
        start = part.select("origin", F.col("dest").alias("at"), "airports")
        part = stored(changing.where(F.col("flights") == flights_taken).join(start, ["origin", "at"])
                      .select("origin", "dest", "minutes", "flights", F.concat("airports", F.array("dest")).alias("airports")), "itineraries")
        result = result.unionByName(part)
    return result


def airport_groups(flights: DataFrame, patience: int = 3) -> DataFrame:
    """``(airport, group_name)``: groups with many more flights inside than their airports' traffic alone would give.

    The quality of a grouping is its modularity: the share of flights inside groups less the share expected if flights joined airports at random.
    Direction doesn't matter; flights back to their own airport are left out.  A group is named after its smallest airport.

    Flights shrink to counted routes first.  Airports start alone.  In every step each group picks the merger that raises
    the quality most, and pairs that pick each other merge, so many merge at once.  Then single airports move to the group
    that suits them best, half of them at a time, until ``patience`` steps in a row bring nothing; the best grouping seen stays.
    """
    routes = stored(flights.where("origin != dest").groupBy(F.least("origin", "dest").alias("a"), F.greatest("origin", "dest").alias("b"))
                    .agg(F.count("*").alias("n")), "routes")
    total = routes.agg(F.sum("n")).first()[0]
    if not total:
        return routes.select(F.col("a").alias("airport"), F.col("a").alias("group_name"))
    ways = stored(routes.select("a", "b", "n").union(routes.select("b", "a", "n")), "ways")
    groups = stored(ways.groupBy(F.col("a").alias("airport")).agg(F.sum("n").alias("ends")).select("airport", "ends", F.col("airport").alias("group")), "groups")
    groups = best = _merged(ways, groups, total)
    quality, idle, step = -1.0, 0, 0
    while idle < patience:
        now, moved = _moved(ways, groups, total, step)
        idle, step = 0 if now > quality + 1e-9 else idle + 1, step + 1
        if now > quality:
            best, quality = groups, now
        groups = moved
    groups = _merged(ways, best, total)
    return groups.join(groups.groupBy("group").agg(F.min("airport").alias("group_name")), "group").select("airport", "group_name")


def _between(ways: DataFrame, groups: DataFrame) -> DataFrame:
    """``(group, other, n)``: flights from each group's airports to each group's, its own included; both directions are rows."""
    start, end = groups.select(F.col("airport").alias("a"), "group"), groups.select(F.col("airport").alias("b"), F.col("group").alias("other"))
    return ways.join(start, "a").join(end, "b").groupBy("group", "other").agg(F.sum("n").alias("n"))


def _merged(ways: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``groups`` after merging pairs until no merger raises the quality."""
    while True:
        sizes = groups.groupBy("group").agg(F.sum("ends").alias("size"))
        gain = F.col("n") - F.col("size") * F.col("other_size") / (2.0 * total)
        # Both sides order a pair alike, so the best pair of all is always picked by both.
        pick = F.max(F.struct(gain.alias("gain"), F.least("group", "other").alias("into"), F.greatest("group", "other").alias("group"))).alias("pick")
        pairs = (_between(ways, groups).where(F.col("group") != F.col("other")).join(sizes, "group")
                 .join(sizes.select(F.col("group").alias("other"), F.col("size").alias("other_size")), "other").where(gain > 0)
                 .groupBy("group").agg(pick).groupBy("pick.group", "pick.into").count().where("count = 2").select("group", "into"))
        seen = Observation()
        groups = stored(groups.join(pairs, "group", "left").observe(seen, F.count("into").alias("merged"))
                        .select("airport", "ends", F.coalesce("into", "group").alias("group")), "groups")
        if not seen.get["merged"]:
            return groups


def _moved(ways: DataFrame, groups: DataFrame, total: int, step: int) -> tuple[float, DataFrame]:
    """The quality of ``groups``, and ``groups`` after half of the airports, another half in each step, moved to the group that suits them best."""
    sizes = groups.groupBy(F.col("group").alias("to")).agg(F.sum("ends").alias("size"))
    links = (ways.join(groups.select(F.col("airport").alias("b"), F.col("group").alias("to")), "b").select(F.col("a").alias("airport"), "to", "n")
             .union(groups.select("airport", F.col("group").alias("to"), F.lit(0))).groupBy("airport", "to").agg(F.sum("n").alias("n")))
    stays = F.col("to") == F.col("group")
    gain = F.col("n") - F.col("ends") * (F.col("size") - F.when(stays, F.col("ends")).otherwise(0)) / (2.0 * total)
    may_move = F.pmod(F.xxhash64("airport", F.lit(step)), F.lit(2)) == 0
    # What an airport's flights into its own group exceed the expected ones by; over all airports, the quality.
    worth = F.max(F.when(stays, F.col("n") - F.col("ends") * F.col("size") / (2.0 * total))).alias("worth")
    seen = Observation()
    moved = (links.join(sizes, "to").join(groups, "airport").where(stays | may_move)
             .groupBy("airport", "ends").agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "to"))["to"].alias("group"), worth)
             .observe(seen, F.sum("worth").alias("worth")))
    moved = stored(moved, "groups").drop("worth")
    return seen.get["worth"] / (2 * total), moved
