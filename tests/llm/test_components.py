"""Connected components against a plain union of sets."""

import random

from flowpulse.llm.components import connected_components


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 300 + i) for i in range(50)] + [(9, 9)]
    links += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(links + links[:5], "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert len(got) == len(linked) and {r.node: r.component for r in got} == {n: label[n] for n in linked}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_to_the_smallest_need_no_turn(spark, monkeypatch):
    links = spark.createDataFrame([(2, 1), (3, 1), (9, 8), (8, 9)], "a long, b long")
    written, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, *a, **k: written.append(1) or checkpoint(df, *a, **k))
    assert {r.node: r.component for r in connected_components(links).collect()} == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
    assert len(written) == 1
