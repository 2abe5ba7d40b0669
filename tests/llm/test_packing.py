"""Tokens and their packing into sequences: exact round trips, capacities and how full the sequences are."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelkit.llm.packing import Capacity, pack, pack_documents, plan, sequences, tokenizer_file
from funnelkit.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def texts():
    """Odd white space, marks, capitals, special tokens, long and empty texts; all made up for the test."""
    rng = random.Random(5)
    words = ["The", "tour,", "it's", "ΑΣ", "ΑΣ.", "á", "á", "12.5", "日本語", "<|endoftext|>", "<|ENDOFTEXT|>", "x\x1cy", "b\x85c", "İx"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "  ", "　"]) for _ in range(n))
    return [None, "", " ", "same", "same", "same", *(prose(n) for n in (5, 30, 200, 3000)), *(prose(rng.randint(1, 90)) for _ in range(60))]


@pytest.mark.parametrize("capacity", [Capacity(tokens=100), Capacity(tokens=100, documents=3, attention=4000, score="dot")])
def test_sequences_hold_every_token_once_within_all_capacities(spark, texts, capacity):
    docs = spark.createDataFrame([(k % 60, t, "own", 3) for k, t in enumerate(texts)], "doc_id long, text string, length string, piece int")
    packed = pack_documents(docs.repartition(4), tokenizer_file(), capacity).cache()
    encoder = Tokenizer.from_file(tokenizer_file())
    want = []
    for k, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = np.array(ids[start : start + 100], "<u4")
            want.append((k % 60, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = packed.collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    whole = {r.sequence_id: r for r in sequences(packed).collect()}
    for r in rows:
        assert whole[r.sequence_id].ids[r.offset : r.offset + r.length] == r.ids
    for key, sequence in whole.items():
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == key)
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist() == sequence.starts
        assert len(sequence.ids) <= 100
        if len(inside) > 1 and capacity.documents:  # a piece that exceeds a capacity stands alone
            assert len(inside) <= 3 and sum(n * n for _, n in inside) <= 4000


def test_accented_words_are_encoded_exactly_and_without_the_slow_steps():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordTokenizer(file.read())
    exact, slow = encoder.tokenizer, []

    class Watched:
        model = exact.model

        def encode_batch_fast(self, words, **options):
            slow.extend(words)
            return exact.encode_batch_fast(words, **options)

    encoder.tokenizer = Watched()
    # Made up for the test; the accent of J\u030c joins the small letter only.
    texts = ["L'été, où À la carte. Straße! ÉTÉ", "J\u030c T\u0308 a\u0301.", "ª. º, × ÷. ñ:É", "", "x " * 1_500_000 + "fin"]
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert ids.tolist() == exact.encode(text, add_special_tokens=False).ids
    assert not {"été", "où", "à", "straße", "fin"} & {w.strip(" .,!").lower() for w in slow}


def test_packing_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(3)
    for lengths in (np.minimum(4096, rng.lognormal(5.8, 1.2, 50_000).astype(int) + 1), rng.integers(1, 4097, 20_000)):
        counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
        places = plan(counts, Capacity())
        left = places["length"].map(counts)
        pieces = places.groupby("length")["rank"].shift(-1).fillna(left) - places["rank"]
        used = (places["sequence"] + (pieces - 1) // places["each"]).max() + 1
        assert used <= 1.01 * lengths.sum() / 4096 + 1


def test_places_do_not_depend_on_how_pieces_are_dealt(spark):
    pieces = spark.range(5000).select("id", (F.col("id") % 37 * 90 + 1).alias("length"), F.lit(2).alias("x"))
    runs = [sorted(map(tuple, pack(pieces.repartition(n), order_by=("id",)).collect())) for n in (2, 9)]
    assert runs[0] == runs[1]
    assert pack(pieces.limit(0), order_by=("id",)).collect() == []
