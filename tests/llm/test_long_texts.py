"""Memory and equal results for very long texts, and the state kept in workers."""

import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pulsecube.llm import byte_bpe, ngram_join, toxicity, words


def plain_grams(text):
    """The hashed n-grams of a text worked on as a whole."""
    data = np.frombuffer(f"  {' '.join(text.lower().split())}  ".encode(), np.uint8).astype(np.uint64)
    if len(data) < 6:
        return np.empty(0, np.int64)
    grams = sum((data[i:len(data) - 5 + i] << np.uint64(8 * i) for i in range(6)), np.uint64(0))
    grams = grams * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((grams >> np.uint64(64 - toxicity.HASH_BITS)).astype(np.int64))


def test_character_grams_do_not_depend_on_blocks(monkeypatch):
    texts = ["", " ", "a", "ab c", "Some words  with\n\tspace ", "x" * 100, "ÄÖÜ ß " * 9, " lead", "trail  " * 5]
    for block in (1, 7, 16, 1 << 16):
        monkeypatch.setattr(toxicity, "TEXT_BLOCK", block)
        for text in texts:
            assert toxicity.hashed_grams(text).tolist() == plain_grams(text).tolist(), (block, text)


@pytest.mark.parametrize("grams", [
    lambda text: ngram_join.ngram_sets(pa.array([text])).grams, toxicity.hashed_grams])
def test_a_text_of_20_mb_needs_less_than_300_mb(grams):
    text = " ".join(map(str, range(2_600_000)))
    tracemalloc.start()
    assert len(grams(text))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 18e6 and peak < 300e6


def test_sets_of_several_texts_equal_those_of_single_ones(monkeypatch):
    texts = [None, "", " ", "a", "A b", "a b c d e", "a b c d e f", "x\ty  z " * 9, "é ß " * 40, "", "one two three four five one two three four five one"]
    alone = [ngram_join.ngram_sets(pa.array([text], pa.string())) for text in texts]
    assert [len(sets.grams) for sets in alone] == [0, 0, 0, 1, 1, 1, 2, 3, 2, 0, 5]
    for block in (40, 200, 1 << 16):
        monkeypatch.setattr(words, "BLOCK", block)
        blocks = list(words.text_blocks(pa.array(["", *texts], pa.string()).slice(1)))
        assert sum(map(len, blocks)) == len(texts) and (len(blocks) == 1) == (block == 1 << 16)
        found = [ngram_join.ngram_sets(each) for each in blocks]
        assert np.concatenate([sets.keys for sets in found]).tolist() == [int(sets.keys[0]) for sets in alone]
        assert np.concatenate([sets.grams for sets in found]).tolist() == np.concatenate([sets.grams for sets in alone]).tolist()


def test_a_worker_keeps_its_encoder_between_tasks_and_drops_it_when_idle(monkeypatch):
    monkeypatch.setattr(byte_bpe, "IDLE_SECONDS", 0.2)
    with open(byte_bpe.rank_path(os.environ["TOKENIZER_DIR"]), "rb") as file:
        ranks = file.read()
    with byte_bpe._worker_encoder(ranks) as first:
        wanted = first.encode("some words")
    with byte_bpe._worker_encoder(ranks) as second:
        assert second is first
        time.sleep(0.4)
        assert second.encode("some words") == wanted
    assert byte_bpe._kept
    time.sleep(0.6)
    assert not byte_bpe._kept
