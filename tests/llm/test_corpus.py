"""Corpus operators against plain re-computations on small texts, with nulls, ties, repeats and empty tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from convolytics.llm import chat, contamination, mixing, personal, quality, repeats, revisits, similar, toxicity, urls
from convolytics.llm.words import split_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int, n: int = 60) -> list[str | None]:
    """Random texts of 0 to 80 made-up words, with copies, near copies, shared passages, nulls and blanks."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=20))
    out: list[str | None] = [None, "", " \n\t", "one", "one two three", "one two three"]
    while len(out) < n:
        words = rng.choices(vocabulary, k=rng.randint(1, 80))
        kind = rng.random()
        if kind < 0.2 and out[-1]:
            words = out[-1].split()
            words[rng.randrange(len(words))] = "edited"
        elif kind < 0.4:
            words[len(words) // 2 : len(words) // 2] = passage.split()
        elif kind < 0.5:
            out.append(out[-1])
            continue
        out.append(rng.choice([" ", "  ", "\n"]).join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts(3))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def as_dict(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_words_keep_texts_apart():
    words = split_words(pa.array(["a b", None, "b", "", " é\tb "]))
    assert words.counts().tolist() == [2, 0, 1, 0, 2]
    assert words.hash[1] == words.hash[2] == words.hash[4] != words.hash[0]


def test_similar_documents_match_all_pairs(docs, nothing):
    sets = {}
    for i, t in enumerate(texts(3)):
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert as_dict(similar.link_similar(docs)) == {i: (len(s), root[i]) for i, s in sets.items()}
    assert similar.link_similar(nothing).count() == 0


def test_no_task_needs_all_documents_of_an_ngram(docs, monkeypatch):
    plans, save = [], similar.saved

    def saved(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return save(df, name)

    monkeypatch.setattr(similar, "saved", saved)
    similar.link_similar(docs)
    assert plans and not any("Window" in p for p in plans)


def test_repeated_passages_match_windows(docs, nothing):
    first, want = {}, {}
    for i, t in enumerate(texts(3)):
        w = WORD.findall(t or "")
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                keep[k : k + 13] = [False] * 13
        want[i] = (" ".join(x for x, y in zip(w, keep) if y), len(w), keep.count(False))
    clash = docs.withColumn("kept", F.lit("mine"))
    got = repeats.cut_passages(clash)
    assert as_dict(got.select("doc_id", "kept_", "n_words", "n_removed")) == want
    assert sum(w[2] for w in want.values()) > 100
    assert repeats.cut_passages(nothing).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 7])
def test_equal_edges_meet_in_batches_of_any_size(rows):
    keys = [1, 2, 2, 2, 2, 2, 3, 4, 4, 4, 4, 5]
    # Edge 100 + key is in the first and the last row of each key, all others are in one row only.
    ends = [i for i, k in enumerate(keys) if keys.index(k) == i or i + 1 == len(keys) or keys[i + 1] != k]
    edges = [np.uint64(100 + k if i in ends else 1000 + i).tobytes() for i, k in enumerate(keys)]
    none = [None] * len(keys)
    table = pa.table(
        [pa.array(keys, pa.int32()), pa.array(range(len(keys)), pa.int64()), pa.array([0] * len(keys), pa.int32()), pa.array(edges, pa.binary()),
         pa.array(none, pa.int32()), pa.array(none, pa.int64()), pa.array(none, pa.int32())],
        ["key", "doc_id", "start", "edges", "n", "source", "source_start"],
    )
    for size in (0, 60, 150, 1 << 24):
        found = [(r["doc_id"], r["source"]) for b in repeats._meet(iter(table.to_batches(rows)), size) for r in b.to_pylist()]
        assert found == [(5, 1), (10, 7)]


def test_edges_around_a_frequent_phrase_are_dealt_out(spark):
    rng = random.Random(5)

    def words(n: int) -> list[str]:
        return [f"v{rng.randrange(10**6)}" for _ in range(n)]

    # The hash of this phrase is small, so most edges around it have it as their minimiser.
    phrase, whole = "five phrase that all use".split(), words(20)
    rows = [[*words(12), *phrase, *words(12)] for _ in range(300)]
    rows[7][12:12] = rows[250][17:17] = whole
    lines = [" ".join(w) for w in rows]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    crowded = repeats._crowded(docs, 13, 5, 200)
    largest = []
    for keys in (crowded[:0], crowded):
        found = repeats._edge_rows(pa.array(lines), np.arange(len(lines)), 13, 5, keys)
        largest.append(max(Counter(k for b in found for k in b.column("key").to_pylist()).values()))
    assert largest[0] >= 250 and largest[1] < 10
    results = [sorted(map(tuple, repeats.repeated_passages(docs, crowd=c).collect())) for c in (0, 200, 1_000_000)]
    assert results[0] == results[1] == results[2] == [(250, 17, 8, 7, 12)]


def test_contamination_and_removal_of_spans(spark):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda."
    benchmark = spark.createDataFrame([(1, item), (2, "Short one"), (3, None), (4, "...")], "item_id long, text string")
    rows = [(1, f"Before it. {item} After!"), (2, "a short ONE here"), (3, None), (4, "clean text only"), (5, "alpha beta gamma delta")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in contamination.contamination(docs, benchmark).collect()}
    assert found == {1: (11, ["1"]), 2: (2, ["2"])}
    assert set(as_dict(contamination.remove_contamination(docs, benchmark))) == {3, 4, 5}
    cut = as_dict(contamination.remove_contamination(docs, benchmark, "spans"))
    assert cut[1] == ("Before it. After!",) and cut[2] == ("a here",) and cut[4] == ("clean text only",)
    assert contamination.contamination(docs, benchmark.limit(0)).count() == 0


def test_contamination_without_ids(spark, tmp_path):
    # Made-up texts; items and documents may lack an id.
    spark.createDataFrame([(None, "Alpha beta gamma"), (2, "short one")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "an alpha beta gamma"), (None, "a short one, alpha beta gamma"), (None, "clean text"), (None, None), (5, "clean too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in contamination.contaminated_documents(spark, str(tmp_path)).collect()}
    assert got == {(1, 4, 3, 0), (None, 6, 5, 1), (None, 2, 0, 0), (None, 0, 0, 0), (5, 2, 0, 0)}
    benchmark = spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.text for r in contamination.remove_contamination(docs, benchmark).collect()} == {"clean text", None, "clean too"}
    assert {r.text for r in contamination.remove_contamination(docs, benchmark, "spans").collect()} == {"an", "a", "clean text", None, "clean too"}


def test_rule_counts():
    text = "a b c d e\n\na b c d e\n $x| é\n"
    assert [c.tolist() for c in quality.rule_counts(pa.array([text, None, ""]))] == [[12, 0, 0], [14, 0, 0], [2, 0, 0], [1, 0, 0], [10, 0, 0]]


def test_quality_keeps_good_and_rejects_junk(spark, nothing):
    good = [(i, " ".join(f"word{(i * 31 + k * 17) % 997}" for k in range(60))) for i in range(300)]
    junk = [(300 + i, " ".join(f"#x{i}{k}$$|" for k in range(60))) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 320, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(300))
    assert quality.judge_quality(nothing, labels).count() == 0


def test_mix_comes_near_targets_and_repeats_itself(spark, nothing):
    rows = [(i, "w " * (1 + i * 7 % 40), None if i % 10 == 9 else f"s{min(i % 10, 5)}") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "s0")], "doc_id long, text string, source string")
    mixed = mixing.mix_copies(docs).collect()
    assert len(mixed) == 3001 and sorted(mixed) == sorted(mixing.mix_copies(docs.repartition(5)).collect())
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 20 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in mixed)) < 1e-6
    assert mixing.mix_copies(nothing).count() == 0


def test_strict_personal_data_and_redaction(spark):
    # Made-up addresses and numbers; the card number is a published test number.
    text = "é mail a.b@example.com, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain 12")], "doc_id long, text string")
    found = {r.doc_id: [(personal.KINDS[s.kind], text[s.start : s.end]) for s in r.strict] for r in personal.find_personal(docs).collect()}
    assert found == {1: [("email", "a.b@example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")], 2: [], 3: []}
    redacted = as_dict(personal.redact(docs))
    assert redacted[1][0].startswith("é mail [EMAIL], host [IP] not ") and redacted[1][0].endswith("card [CARD], call [PHONE].")
    assert redacted[2] == (None,) and redacted[3] == ("plain 12",)


@pytest.mark.parametrize(
    "kind, text, want",
    [
        # Made-up addresses and numbers.
        ("email", "ask name[at]host.org, or name [at] host.org.", ["name[at]host.org", "name [at] host.org"]),
        ("email", "ask name(at)host.org or <a.b@example.com>.", ["name(at)host.org", "a.b@example.com"]),
        ("phone", "call 5550109999, (5550109999) or +15550109999.", ["5550109999", "(5550109999)", "+15550109999"]),
        ("phone", "call 555 010 9999, not 12345678 or 1234567890123456.", ["555 010 9999"]),
    ],
)
def test_loose_patterns_propose(spark, kind, text, want):
    found = spark.createDataFrame([(text,)], "text string").select(personal._proposals(F.col("text"), kind)["text"]).first()[0]
    assert found == want


def test_trees_find_what_strict_patterns_miss(spark):
    # Made-up addresses and numbers.
    rng = random.Random(5)

    def card():
        digits = [rng.randint(1, 9) for _ in range(15)]
        digits.append(-sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10)
        return "".join(map(str, digits))

    def phone():
        return f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    def text(i):
        noise = f"order {rng.randint(100, 10**8)} of {rng.randint(10, 28)}.03.2026 with {rng.randint(1, 99)} 000 parts"
        cue = rng.choice(["mail", "ask", "see"])
        name, host = rng.choice(["bo", "li.wu", "eva.k", "user7"]), rng.choice(["example.com", "mail.example.com", "mail3.example.com"])
        return f"{noise}, {cue} {name}@{host} or +1 {phone()} and pay {card()} to 10.0.{i}.1"

    train = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(200, None), (201, "")], "doc_id long, text string")
    hidden = {
        1000: "write to jo.doe [at] shop.example.org soon", 1001: "or anna (at) example.net, please", 1002: "ring (555) 010-9999 at noon",
        1003: "ring 001 (555) 010-9999 at noon", 1004: "paid with 4111.1111.1111.1111 today",
    }
    plain = {2000: "hi @anna, 3 @ 5 each", 2001: "on 2026-03-01 12:30 we sold 1234567", 2002: "host 10.0.0.256 has 12.345.678 rows", 2003: "not 4111.1111.1111.1112"}
    docs = train.unionByName(spark.createDataFrame([*hidden.items(), *plain.items()], "doc_id long, text string"))
    got = {r.doc_id: r for r in personal.find_personal(docs).collect()}
    assert [i for i in hidden if not got[i].personal or got[i].strict] == []
    assert [(i, got[i].personal) for i in plain if got[i].personal] == []
    assert all(len(got[i].strict) == 4 and got[i].personal == got[i].strict for i in range(200)) and got[200].personal == got[201].personal == []


def test_chat_reads_back_exactly(spark):
    # Made-up turns that try to pose as markers.
    tricky = "x <|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> <\\\\| <"
    records = spark.createDataFrame(
        [(1, [("user", tricky), ("assistant", tricky), (None, None)], None, None), (2, None, tricky, "b"), (3, None, None, "only")],
        "id long, messages array<struct<role:string,content:string>>, prompt string, response string",
    )
    out = chat.format_chat(records).select("id", chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("l"))
    got = {r.id: ([tuple(t) for t in r.t] if r.t else None, r.l) for r in out.collect()}
    assert got == {1: ([("user", tricky), ("assistant", tricky), ("", "")], tricky), 2: ([("user", tricky), ("assistant", "b")], "b"), 3: (None, None)}


def test_url_rules_and_model(spark):
    rows = [(i, f"https://good{i}.org/fr/news") for i in range(60)] + [(100 + i, f"http://spam{i}.net/win/cash") for i in range(60)]
    odd = [(300, None), (301, "no scheme"), (302, "http://A.Example.NET/en/x?q"), (303, "https://good7.info/fr/news"), (304, "https://spam7.info/win/cash")]
    got = as_dict(urls.judge_urls(spark.createDataFrame(rows + odd, "page_id long, url string")).drop("url"))
    assert got[300] == got[301] == ("", "", None, "allow")
    assert got[302] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[303][3] == "allow" and got[304][3] == "block"


def test_url_columns_with_clashing_names(spark):
    pages = spark.createDataFrame([(1, "http://a.example.net/en/", "mine", 0.5)], "id long, url string, host string, score double")
    row = urls.judge_urls(pages).first().asDict()
    assert row == {"id": 1, "url": "http://a.example.net/en/", "host": "mine", "score": 0.5, "host_": "a.example.net", "path": "/en/", "rule": "example.net/en/", "verdict": "allow"}


def test_toxicity_on_held_out_texts_and_neutral_mentions():
    rng = random.Random(1)
    words = [f"plain{i}" for i in range(200)]
    # Made-up insult stems; mentions of a group are more frequent in toxic texts on purpose.
    def text(bad: bool) -> str:
        extra = [f"grunk{rng.choice('abcdef')}x" for _ in range(3)] if bad else []
        mention = ["muslims"] if rng.random() < (0.8 if bad else 0.1) else []
        out = rng.choices(words, k=40) + extra + mention
        rng.shuffle(out)
        return " ".join(out)
    labels = [i % 2 for i in range(400)]
    model = toxicity.fit([text(bool(y)) for y in labels], labels)
    fresh = toxicity.scores(model, pa.array([text(i % 2 == 1) for i in range(200)])) >= model.settings.threshold
    assert np.mean(fresh == (np.arange(200) % 2 == 1)) > 0.97
    neutral = " ".join(words[:40])
    plain, mention, other = toxicity.scores(model, pa.array([neutral, neutral + " muslims", neutral + " christians"]))
    assert mention < model.settings.threshold and abs(mention - other) < 0.2
    assert toxicity.scores(model, pa.array([None, ""], pa.string())).max() < model.settings.threshold


def test_revisits_take_latest_earlier_response(spark):
    rows = [
        (1, "http://A.com/x?utm_source=f", 10, "response", {"ETag": "1", "Content-Type": "text/html"}),
        (2, "https://a.com/x/", 20, "revisit", {"etag": "W/1", "Content-Type": "none", "Date": "d"}),
        (3, "https://a.com/x", 30, "response", {"ETag": "2"}), (4, "https://a.com/x#top", 40, "revisit", {"ETag": "1"}),
        (5, "https://a.com/y", 50, "revisit", None), (6, None, 60, "revisit", {}),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, t long, kind string, headers map<string,string>")
    got = {r.record_id: (r.source_id, r.outcome, r.headers) for r in revisits.resolve_revisits(captures.withColumn("crawled_at", F.timestamp_seconds("t"))).collect()}
    assert got == {
        2: (1, "resolved", {"content-type": "text/html", "etag": "W/1", "date": "d"}),
        4: (None, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None),
    }
