"""Members of a crowd are paired wherever a link is possible, and hardly elsewhere."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from pulpline.llm.components import component_labels
from pulpline.llm.crowds import pairs_to_compare


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_no_link_beside_the_centre_is_missed(spark, least):
    rng = random.Random(5)
    hub = set(range(60))
    sets = [hub - set(rng.sample(range(60), rng.randint(0, 30))) | set(rng.sample(range(100, 130), rng.randint(0, 12))) for _ in range(60)]
    sets += [s - {rng.choice(sorted(s))} for s in sets[:30]] + [set(range(45)), set(range(46)), set(range(200, 260)), set(range(201, 261))]
    jaccard = lambda a, b: len(a & b) / len(a | b)
    near = [jaccard(s, hub) >= least for s in sets]
    # members linked with the centre (-1) are in its component, each other one is its own
    rows = [(i, -1, len(s), len(hub), len(s & hub), sorted(s - hub), -1 if near[i] else i, -1) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "node long, hub long, n int, hub_n int, common int, extra array<long>, part long, hub_part long")
    found = {tuple(sorted(r)) for r in pairs_to_compare(members, least).collect()}
    links = {(i, j) for i, j in combinations(range(len(sets)), 2) if not (near[i] and near[j]) and jaccard(sets[i], sets[j]) >= least}
    assert len(links) > 20
    assert links <= found


def test_members_that_differ_in_their_own_ways_are_not_paired(spark):
    rows = [(i, -1, 100, 100, 88, [1000 * i + k for k in range(12)], i, -1) for i in range(300)]
    members = spark.createDataFrame(rows, "node long, hub long, n int, hub_n int, common int, extra array<long>, part long, hub_part long")
    assert pairs_to_compare(members, 0.85).isEmpty()


def test_components_of_few_nodes_take_few_shuffles(spark):
    """Made up: a chain of 40 nodes, whose order says nothing about their numbers."""
    chain = random.Random(14).sample(range(10**6), 40)
    links = spark.createDataFrame(list(pairwise(chain)), "node long, other long")
    context, group, limit = spark.sparkContext, "components of few nodes", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were too large for Spark to send them unasked
    context.setJobGroup(group, group)
    try:
        found = {r["node"]: r["label"] for r in component_labels(links).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(limit, before)
    assert found == dict.fromkeys(chain, min(chain))
    seen = context.statusTracker()
    stages = [seen.getStageInfo(s) for job in seen.getJobIdsForGroup(group) for s in seen.getJobInfo(job).stageIds]
    assert sum(1 for s in stages if s and s.numCompletedTasks) < 85
