import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablestats.llm import sequences
from tablestats.llm.sequences import SpacedWordEncoder, pack_by_sum_of_squares, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_each_piece_goes_where_the_sum_of_squares_is_least():
    rng = np.random.default_rng(0)
    capacity, lengths = 20, np.r_[rng.integers(1, 21, 300), 20, 1]
    sequence, offset = pack_by_sum_of_squares(lengths, capacity)
    used = {}
    score = lambda: sum(c * c for c in np.bincount([capacity - u for u in used.values() if u < capacity]).tolist())
    for size, own, start in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        assert used.get(own, 0) == start
        after = []
        for choice in [*used, "new"]:
            before = used.get(choice, 0)
            if before + size <= capacity:
                used[choice] = before + size
                after.append(score())
                used[choice] = before
                if choice == "new":
                    del used["new"]
        used[own] = start + size
        assert score() == min(after)


@pytest.mark.parametrize("group", [30_000, 20])
def test_pieces_are_whole_and_sequences_have_no_gaps(spark, monkeypatch, group):
    monkeypatch.setattr(sequences, "GROUP_PIECES", group)
    rng = np.random.default_rng(1)
    odd = ["", None, " \n\t", "café café İIΣ  x\x1cy", "it's 12,000 (don't) <|endoftext|> a<|endoftext|>.", "\U0001f600" * 40, "long" * 2000]
    words = ["the", "Whale,", "hunted", "x1y2", "\n", "sea.\r\n"]
    texts = odd + [" ".join(rng.choice(words, rng.integers(1, 150))) for _ in range(60)] + ["same text"] * 30
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)], "doc_id bigint, text string, piece int")
    rows = pack_documents(df, TOKENIZER, capacity=64).collect()
    tokenizer, places = Tokenizer.from_file(TOKENIZER), {}
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [ids[at : at + 64] for at in range(0, len(ids), 64)]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [(n, 64 * n, len(c), zlib.crc32(np.array(c, "<u4"))) for n, c in enumerate(cuts)]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for inside in places.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in rows)
    assert len(places) <= total / 64 * 1.05 + 1 + 3 * (1 + len(rows) / group)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).count() == 0


def test_words_in_any_case_encode_like_whole_texts():
    rng = random.Random(4)
    # Made-up texts of characters that compose, change with their case or look like special tokens.
    pool = [*"aBéÉßΣİK²3'’_.,H=\n\t \u00a0\u0301\u0331\u0338", "'s", "'LL", "  ", "The", "中文", "\0", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(15))) for _ in range(3000)]
    plain, words = Tokenizer.from_file(TOKENIZER), SpacedWordEncoder(TOKENIZER, most_words=500)
    for at in range(0, len(texts), 500):
        ids, counts = words.encode(texts[at : at + 500], 0)
        want = [plain.encode(t, add_special_tokens=False).ids + [0] for t in texts[at : at + 500]]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
    words.clear()
    words.encode([" Word wORD, word."], 0)
    assert [w for w in words.number if "word" in w.lower()] == [" word"]
