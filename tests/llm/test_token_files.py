"""Token files read back exactly, whole and document by document."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convolytics.llm import token_files
from convolytics.llm.token_files import read_tokens, write_tokens
from convolytics.session import work_path

DOCS = "doc_id long, text string, n long, frame string"
TEXTS = [
    None, "", " \n", "One two  two.", "é ́x y z", "it's 12,5\tIT'S", "<|endoftext|> a<|endoftext|>b", "\U0001f600‍ x", "again and again " * 30_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("whole", [False, True])
def test_round_trip(spark, tokenizer, whole, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 400)
    rows = [(7 * i % 101, TEXTS[i % len(TEXTS)], 1, "x") for i in range(101)] + [(5, "One two  two.", 1, "x"), (5, "twice", 1, "x"), (None, "no id", 1, "x")]
    path = work_path(spark, "tokens")
    write_tokens(spark.createDataFrame(rows, DOCS).repartition(4), path, tokenizer, end_id=2, whole=whole)
    encoder = Tokenizer.from_str(tokenizer)
    want = sorted((-1 if i is None else i, encoder.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in rows)
    got = read_tokens(spark, path).orderBy("start").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]

    some = read_tokens(spark, path, [5, 100, 999])
    assert sorted(map(tuple, some.collect())) == sorted(tuple(r) for r in got if r.doc_id in (5, 100))


def test_no_documents(spark, tokenizer):
    path = work_path(spark, "tokens")
    write_tokens(spark.createDataFrame([], DOCS), path, tokenizer, end_id=2)
    assert read_tokens(spark, path).count() == 0


def test_dictionary_helps_short_documents(spark, tokenizer):
    path = work_path(spark, "tokens")
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the answer to question number "), F.col("id") % 50, F.lit(" is yes")).alias("text"))
    write_tokens(texts, path, tokenizer, end_id=2)
    packed = spark.read.parquet(f"{path}/blocks").agg(F.sum(F.length("frames"))).first()[0]
    assert packed < 2 * read_tokens(spark, path).agg(F.sum("n_tokens")).first()[0]
