"""Probabilistic record linkage without comparing all pairs.

Records of one table are looked up in another by agreement on several fields. People who
agree with a record on the same fields are equally likely to be meant, so it is enough to
know how many they are: every combination of field values is a cell with a count, and a
record meets one row per combination however many people share a name and birth date.

The same counts say how many of all pairs agree on which fields. From them expectation
maximisation learns how often each field agrees for the same person, and so how much its
agreement counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 200
#: A person is named if this likely to be the one meant.
LIKELY = 0.5


def _combinations(fields: Sequence[str], least: int = 1) -> list[tuple[str, ...]]:
    return [c for size in range(least, len(fields) + 1) for c in combinations(fields, size)]


def with_cells(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``records`` once for every combination of fields that it has values for, named by
    ``agree`` (the fields) and ``cell`` (their values)."""
    cells = [F.when(F.concat(*[F.col(f).cast("string") for f in own]).isNotNull(),
                    F.struct(F.lit("+".join(own)).alias("agree"), F.to_json(F.array(*[F.col(f).cast("string") for f in own])).alias("cell")))
             for own in _combinations(fields)]
    return records.withColumn("__c", F.explode(F.array_compact(F.array(*cells)))).select("*", "__c.*").drop("__c")


def agreement_odds(agreeing: Mapping[str, int], pairs: int, matches: int, fields: Sequence[str]) -> dict[str, float]:
    """The odds that two records mean the same person, by the fields on which they agree.

    ``agreeing`` counts the pairs, of ``pairs`` in all, that agree on at least the named
    fields; at most ``matches`` pairs can be the same person. Chance agreement is what all
    pairs show; agreement between records of the same person is learnt.
    """
    at_least = {own: agreeing.get("+".join(own), 0) for own in _combinations(fields)} | {(): pairs}
    patterns = {}
    for flags in product((False, True), repeat=len(fields)):
        own = tuple(f for f, flag in zip(fields, flags) if flag)
        others = [f for f in fields if f not in own]
        # Exactly these fields: inclusion and exclusion over those that contain them.
        patterns[own] = max(0, sum((-1) ** len(more) * at_least[tuple(f for f in fields if f in own or f in more)]
                                   for more in [(), *_combinations(others)]))
    chance = {f: min(0.5, max(1, at_least[f,]) / max(1, pairs)) for f in fields}
    same, share = dict.fromkeys(fields, 0.9), 0.5 * matches / max(1, pairs)

    def odds(own: tuple[str, ...]) -> float:
        value = share / (1 - share)
        for f in fields:
            value *= same[f] / chance[f] if f in own else (1 - same[f]) / (1 - chance[f])
        return value
    for _ in range(ROUNDS):
        weight = {own: n * odds(own) / (1 + odds(own)) for own, n in patterns.items()}
        total = max(sum(weight.values()), 1e-9)
        share = min(max(total, 1e-3), matches) / max(1, pairs + 1)
        same = {f: min(0.99, max(0.5, sum(w for own, w in weight.items() if f in own) / total)) for f in fields}
    return {"+".join(own): odds(own) for own in _combinations(fields, 2)}


def most_likely(asked: DataFrame, people: DataFrame, person: str, fields: Sequence[str]) -> DataFrame:
    """(fields, person, probability): for each distinct row of field values in ``asked``,
    the person most likely meant; no row if nobody is likely.

    ``people`` has the column ``person`` and the fields, perhaps several rows each. Whoever
    is named agrees on two fields at least. Someone who agrees on all of them is named if
    nobody else agrees on two. Missing values agree with nothing.
    """
    asked = asked.select(*fields).where(F.coalesce(*[F.col(f).cast("string") for f in fields]).isNotNull())
    asked = asked.groupBy(*fields).agg(F.count("*").alias("__times")).checkpoint()
    people = people.select(person, *fields).distinct()
    cells = (with_cells(people, fields).groupBy("agree", "cell")
             .agg(F.count("*").alias("rows"), F.min(person).alias("first"), F.max(person).alias("last")))
    met = with_cells(asked, fields).join(cells, ["agree", "cell"]).drop("cell").checkpoint()
    agreeing = {r.agree: int(r.n) for r in met.groupBy("agree").agg(
        F.sum(F.col("__times").cast("decimal(38,0)") * F.col("rows")).alias("n")).collect()}
    calls = asked.agg(F.sum("__times")).first()[0] or 0
    odds = agreement_odds(agreeing, calls * people.count(), calls, fields)

    every = "+".join(fields)
    alone = F.col("first") == F.col("last")
    weight = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair])[F.col("agree")]
    found = met.where(F.col("agree").contains("+")).withColumn("odds", weight)
    # Those who agree on all fields are also in the cells of fewer fields.
    best = found.groupBy(*fields).agg(
        F.sum(F.col("odds") * F.when(alone, 1).otherwise(F.col("rows"))).alias("all"),
        F.max_by(F.struct("first", "odds", alone.alias("alone"), (F.col("agree") == every).alias("full")), F.struct("odds", "agree")).alias("best"),
        F.min("first").alias("least"), F.max("last").alias("most"))
    probability = F.col("best.odds") / (1 + F.greatest(F.col("all"), F.col("best.odds")))
    only = F.col("best.full") & (F.col("least") == F.col("most"))
    return (best.withColumn("probability", probability)
            .where(only | (F.col("best.alone") & (F.col("probability") >= LIKELY)))
            .select(*fields, F.col("best.first").alias(person), "probability"))
