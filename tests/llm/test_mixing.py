"""Apportionment against the plain method, and the promises of the mix."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from cartwise.llm.mixing import apportion, mix_sources, source_targets, with_size


def highest_quotients(votes, seats):
    won = [0] * len(votes)
    queue = [(-v, i) for i, v in enumerate(votes) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats if queue else 0):
        _, i = heapq.heappop(queue)
        won[i] += 1
        heapq.heappush(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 4321])
def test_seats_go_to_highest_quotients(spark, seats):
    rng = random.Random(seats)
    votes = [rng.uniform(0, 10) ** 4 for _ in range(30)] + [0.0]
    rows = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)],
                                 "party int, votes double, seats long")
    got = apportion(rows, [], "votes", "seats").orderBy("party").collect()
    assert [r.won for r in got] == highest_quotients(votes, seats)


def test_targets_are_reshared(spark):
    sizes, weights = [100, 50, 400, 0, 30], [3, 1, 2, 3, 1]
    rows = spark.createDataFrame(list(zip("abcde", sizes, weights, strict=True)),
                                 "source string, source_size long, weight int")
    got = [r.target for r in source_targets(rows, 1.5, 2.0).orderBy("source").collect()]
    want, free, left = [0.0] * 5, {0, 1, 2, 3, 4}, 1.5 * sum(sizes)
    while over := {i for i in free
                   if left * weights[i] / sum(weights[j] for j in free) > 2 * sizes[i]}:
        for i in over:
            want[i] = 2.0 * sizes[i]
        free -= over
        left = 1.5 * sum(sizes) - sum(want[i] for i in range(5) if i not in free)
    for i in free:
        want[i] = left * weights[i] / sum(weights[j] for j in free)
    assert got == pytest.approx(want)


def test_small_sources_reach_their_target(spark):
    """Invented sources: a large one, and two of ten and three short documents."""
    rows = [(i, "a", 500) for i in range(100)] + [(i, "b", 4) for i in range(100, 110)] \
        + [(i, "c", 1) for i in range(110, 113)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    for r in mix.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("want")).collect():
        assert abs(r.t - r.want) <= 1, r


def test_mix_keeps_its_promises(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randint(0, 300), 1)
            for i in range(2000)] + [(None, "b", None, 1), (5, "a", "same id", 1)]
    df = with_size(spark.createDataFrame(rows, "doc_id long, source string, text string, target int"))
    mix = mix_sources(df)
    assert mix.count() == len(rows)
    assert mix.filter("taken < 0 or taken > 2 * size").count() == 0
    for r in mix.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("want"),
                                       F.sum("size").alias("s"), F.first("source_size").alias("z")).collect():
        assert r.s == r.z and abs(r.t - r.want) < 0.02 * r.want
    again = mix_sources(df.repartition(5))
    assert mix.select("doc_id", "taken").exceptAll(again.select("doc_id", "taken")).count() == 0
    assert mix_sources(df.filter("false")).count() == 0
