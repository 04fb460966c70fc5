"""Tokenizing operators against the libraries that define their results."""

import hashlib
import os
import pickle
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark import cloudpickle
from tokenizers import Tokenizer

from rillet.llm import jobs, token_alignment, word_bpe
from rillet.llm.byte_bpe import default_vocabulary


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    letters = ["a", "b", "e", "st", "ing", "Q", "é", "é", "Σ", "İ", "漢", "字", "😀", "Ᲊ", "7", "'s", "!", "?!", " ", "  ", "\n", "\x85", "\x00"]
    rows = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    return [*rows, None, "", " \t\n", "I'LL <|startoftext|>say<|endoftext|><|endoftext|> <|x|>", "ab" * 20_000,
            "漢字" * 2_000, "same again", "same again"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns have names that the operators use themselves.
    rows = [(k, t, "x", "y", "z") for k, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, decoded string, part string")


def test_word_tokens_are_those_of_the_library(spark, documents, texts):
    path = default_vocabulary(jobs.WORD_TOKENIZER)
    plain = Tokenizer.from_file(path)
    found = word_bpe.decode_words(word_bpe.encode_words(documents, path), path).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        if row["doc_id"] is not None:
            want = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
            assert row["tokens"] == want
            assert row["decoded"] == plain.decode(want, skip_special_tokens=False)
            assert row["packed"] == struct.pack(f"<{len(want)}I", *want)
    assert word_bpe.encode_words(documents.limit(0), path).count() == 0


def test_guessed_words_are_merged_where_a_border_falls():
    encoder = word_bpe.WordEncoder(word_bpe.read_definition(default_vocabulary(jobs.WORD_TOKENIZER)))
    draw = random.Random(3)
    words = ["".join(draw.choice("aabeinst") for _ in range(draw.randint(1, 30))) for _ in range(3_000)]
    ids, count = encoder.encode_words(words)
    begin = 0
    for word, n in zip(words, count.tolist()):
        symbols = [encoder.inner[b] for b in word.encode()[:-1]] + [encoder.last[word.encode()[-1]]]
        assert ids[begin:begin + n].tolist() == encoder.merges.merge(symbols)
        begin += n


def test_tasks_get_a_small_encoder():
    encoder = word_bpe.WordEncoder(word_bpe.read_definition(default_vocabulary(jobs.WORD_TOKENIZER)))
    sent = cloudpickle.dumps(encoder)
    tracemalloc.start()
    copy = pickle.loads(sent)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 3 * len(sent) < 24e6
    assert [t.tolist() for t in copy(["Some words, ᲊ"])] == [t.tolist() for t in encoder(["Some words, ᲊ"])]


def test_word_tokens_pass_two_python_steps(spark, data_root):
    plan = jobs.word_tokens_job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("MapInArrow"), plan.count("EvalPython")) == (2, 0)


def test_digests_of_word_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plain = Tokenizer.from_file(default_vocabulary(jobs.WORD_TOKENIZER))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.word_tokens_job(spark, folder).collect():
        ids = plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        said = plain.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                                  hashlib.sha256(said.encode()).hexdigest())


def _both_ways():
    """Tokens with the bytes that each covers, by the libraries' plain interfaces."""
    one = Tokenizer.from_file(default_vocabulary("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=default_vocabulary(jobs.ALIGNED_MODEL))
    byte = word_bpe.byte_characters()

    def cover(text):
        ids = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        first = [(k, bytes(byte[c] for c in one.id_to_token(k))) for k in ids]
        second = [(k, bytes([int(two.id_to_piece(k)[3:5], 16)]) if two.is_byte(k) else two.id_to_piece(k).replace("▁", " ").encode())
                  for k in two.encode(text)] if text else []
        same = b"".join(t for _, t in first) == b"".join(t for _, t in second) == f" {text}".encode()
        return (first, second) if same else ([], [])

    return cover


def _spans(tokens):
    ends = np.cumsum([len(t) for _, t in tokens]).tolist()
    return [(k, end - len(t), end) for (k, t), end in zip(tokens, ends)]


def test_alignment_against_all_pairs_of_tokens(documents, texts):
    short = {k: t for k, t in enumerate(texts) if len(t or "") < 3_000}
    cover = _both_ways()
    want, links = {}, {}
    for k, text in short.items():
        first, second = (_spans(tokens) for tokens in cover(text or ""))
        links[k] = [(a, b) for a, i, j in first for b, m, n in second if i < n and m < j]
        cuts = sorted({j for _, _, j in first} & {n for _, _, n in second})
        groups = [";".join("|".join(",".join(str(t) for t, _, end in side if low < end <= high) for side in (first, second))
                           for low, high in zip([0, *cuts], cuts))]
        want[k] = (len(first), len(second), len(cuts), len(links[k]), *groups)
    count = Counter(pair for found in links.values() for pair in found)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    paths = [default_vocabulary(name) for name in (jobs.ALIGNED_RANKS, jobs.ALIGNED_MODEL)]
    aligned = token_alignment.align_tokens(documents.where("doc_id is not null and coalesce(length(text), 0) < 3000"), *paths)
    for row in token_alignment.rate_links(aligned).collect():
        mine = links[row["doc_id"]]
        assert tuple(row)[1:6] == want[row["doc_id"]]
        assert row["n_best"] == sum(count[pair] == highest[pair[1]] for pair in mine)
        assert row["count_sum"] == sum(count[pair] for pair in mine)
    assert token_alignment.rate_links(token_alignment.align_tokens(documents.limit(0), *paths)).count() == 0


def test_long_texts_are_walked_in_stretches(documents, texts):
    paths = [default_vocabulary(name) for name in (jobs.ALIGNED_RANKS, jobs.ALIGNED_MODEL)]
    cover = _both_ways()
    for row in token_alignment.align_tokens(documents.where("length(text) > 3000"), *paths).collect():
        first, second = cover(texts[row["doc_id"]])
        cuts = {end for _, _, end in _spans(first)} & {end for _, _, end in _spans(second)}
        assert (row["n_first"], row["n_second"], row["n_groups"]) == (len(first), len(second), len(cuts))
        assert row["n_links"] == len(first) + len(second) - len(cuts)
