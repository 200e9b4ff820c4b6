import os
import time
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wasteflow.llm.packing import Limits, Piece, pack, pack_examples
from wasteflow.llm.token_counts import count_tokens

# Invented texts with odd white space, special strings and several scripts.
ODD = [None, "", " ", "\n\n \t", "Hello, World's  best   \n  thing", "<|endoftext|> a<|startoftext|>b", "x" * 5000, "É́ é ́a ΑΣ Σ",
       "a b c \u0085d\x1ce", "漢字かな交じり文 текст 123 4567", "end ", " 's 't it's", "a\r\nb\x0b\x0cc", "word " * 3000]


def texts_of(data_dir, spark):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("text").limit(400).collect()
    return ODD + [r.text for r in rows]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, table, data_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = texts_of(data_dir, spark)
    library = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    got = count_tokens(table([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int"), path)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_packed_pieces_give_every_document_back(spark, table, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = texts_of(data_dir, spark)
    library = Tokenizer.from_file(path)
    rows = pack_examples(table(list(enumerate(texts)), "doc_id long, text string"), path, 1).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    padding = 0
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0, *(r.length for r in held)])[:-1].tolist()
        n = sum(r.length for r in held)
        assert n <= 2048
        padding += 0 if n & (n - 1) == 0 else 2048 - n
    assert padding <= 0.01 * sum(r.length for r in rows)


def test_white_space_without_end(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b\n"
    rows = pack_examples(table([(1, text)], "doc_id long, text string"), path, 1).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows]).tolist()
    assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_many_short_texts_pack_in_little_time():
    docs = [Piece(i, n, 0, 0, np.arange(n)) for i, n in enumerate([2, 2, 2, 3, 5] * 60_000)]
    began = time.process_time()
    sequences = pack(docs, Limits())
    assert time.process_time() - began < 30
    assert sum(map(len, sequences)) <= len(docs) + len(sequences)
    assert min(len(held) == 256 or sum(len(p.ids) for p in held) == 2048 for held in sequences[:-1])


def test_all_limits_hold_at_once():
    rng = np.random.default_rng(1)
    limits = Limits(tokens=100, segments=4, loss_tokens=40)
    docs = [Piece(i, n, int(rng.integers(0, n)), 0, np.arange(n)) for i, n in enumerate(rng.integers(1, 250, 300).tolist())]
    sequences = pack(docs, limits)
    seen = defaultdict(list)
    for held in sequences:
        assert len(held) <= 4 and sum(len(p.ids) for p in held) <= 100
        assert sum(t >= p.loss_from for p in held for t in p.ids) <= 40
        for p in held:
            seen[p.doc_id] += p.ids.tolist()
    assert all(sorted(seen[d.doc_id]) == list(range(d.total)) for d in docs)


def test_empty_table(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table([], "doc_id long, text string")
    assert count_tokens(docs, path).collect() == pack_examples(docs, path, 1).collect() == []
