"""Frequent phrases against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from convolytics.llm import phrases
from convolytics.llm.phrases import Mining, collocations

DOCS = "text string, lang string, phrase string, gram long"


def counted(rows, least, longest=5):
    of, n = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            of[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in of.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] == a}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n[lang], score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["Ab", "ab", "é", "x-y", " ", "the", "end"] + [f"w{i}" for i in range(12)]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["a set phrase here. " * 30, None, "", " .,\n", "the end " * 20_000]
    return [(t, rng.choice(["en", "de", None]), "x", 1) for t in texts] * 2


@pytest.mark.parametrize("how", [Mining(least=12), Mining(least=12, shards=1), Mining(least=5, shards=7, bits=8, held=50)])
def test_counts_do_not_depend_on_shards_or_bits(spark, rows, how):
    got = collocations(spark.createDataFrame(rows, DOCS).repartition(9), how)
    assert {tuple(r) for r in got.select("lang", "phrase", "a", "l", "r", "n", "score").collect()} == counted(rows, how.least)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_longer_phrases_join_and_leave_the_count(spark, rows, monkeypatch):
    scans, scan = [], phrases._scan

    def watched(shard, first, shared, how):
        scans.append((first, int((shared.value[0] != 0).sum())))
        return scan(shard, first, shared, how)

    monkeypatch.setattr(phrases, "_scan", watched)
    collocations(spark.createDataFrame(rows, DOCS).repartition(9), Mining(least=12, shards=4))
    assert [first for first, _ in scans[:5]] == [True] * 4 + [False]
    assert scans[1][1] > 0, "frequent words let pairs into the count before the first circle is closed"
    assert len(scans) < 5 * 4


def test_old_counts_are_deleted(spark, rows, monkeypatch):
    kept, most, save, release = set(), [], phrases.saved, phrases.release

    def watched(df, name, **options):
        table = save(df, name, **options)
        if name in ("tokens", "counts"):
            kept.add(id(table))
            most.append((len(kept), table))
        return table

    monkeypatch.setattr(phrases, "saved", watched)
    monkeypatch.setattr(phrases, "release", lambda table: kept.discard(id(table)) or release(table))
    collocations(spark.createDataFrame(rows, DOCS).repartition(9), Mining(least=12, shards=2))
    assert len(most) > 4 and max(n for n, _ in most) == 3, "the words, and the counts of one circle"
    assert not kept


def test_rare_phrases_are_left_out_before_counts_are_added_up(spark):
    rare = [[(i * 0x9E3779B97F4A7C15 % 2**63 - 2**62, 1) for i in range(k, 20_000, 2)] for k in range(3)]
    common = {7: (40, 30, 30), -5: (0, 99, 1), 2**62: (34, 33, 33), 11: (33, 33, 33)}
    counts = [spark.createDataFrame(rare[k] + [(g, n[k]) for g, n in common.items() if n[k]], "gram long, n long") for k in range(3)]
    how = Mining(least=100)
    assert phrases._likely(counts, 1 << 12, how).count() < 1_000
    for size in (1, 1 << 12):
        assert {tuple(r) for r in phrases._frequent(counts, size, how).collect()} == {(7, 100), (-5, 100), (2**62, 100)}
