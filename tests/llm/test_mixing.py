"""The mix meets its targets and gives every document its share of copies."""

from __future__ import annotations

from collections import defaultdict

from convolytics.llm.mixing import mix_copies, take_mix

DOCS = "doc_id long, text string, source string, copies string"


def test_sources_with_one_long_document_meet_their_targets(spark):
    sizes = [(f"s{s}", n) for s in range(6) for n in (3000 + s, 7, 40, 200, 1)] + [(None, 50), ("empty", 0)]
    docs = spark.createDataFrame([(i, "word " * n, s, "x") for i, (s, n) in enumerate(sizes)], DOCS)
    taken, targets = defaultdict(int), {}
    for r in mix_copies(docs).collect():
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.copies * r.size <= r.taken <= 2 * r.size
    assert len(targets) == 8 and all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    kept = take_mix(spark, docs, "")
    assert kept.columns == [*docs.columns, "copies_", "taken"] and kept.count() > 10


def test_a_long_document_gets_its_share_over_many_seeds(spark, monkeypatch):
    monkeypatch.setattr("convolytics.llm.mixing.BLOCK", 8)
    docs = spark.createDataFrame([(0, "word " * 10, "a", "x")] + [(i, "word", "a", "x") for i in range(1, 31)], DOCS).coalesce(1)
    shares = [mix_copies(docs, seed).where("doc_id = 0").first().taken / 10 for seed in range(8)]
    assert abs(sum(shares) / len(shares) - 1.5) < 0.2
