import os

from tokenizers import Tokenizer

from burstscope.llm.packing import WordEncoder, cut_pieces, pack_documents, plan_best_fit
from burstscope.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, WORD_BPE = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD = ["", " ", "a  b", "\n b\n\n  c ", "x y \x1cz\x85  q", "it's  'S DON'T we'll", "<|endoftext|> a<|endoftext|>",
       "İSTANBUL Σας ΟΔΟΣ", "é ́x ét", "12 345 ６７", "😀 👩‍👩‍👧", "a" * 3000, "\t\tfoo  bar\r\n", "Straße, ÉCOLE!?"]


def test_counts_match_library(docs, corpus):
    library = Tokenizer.from_file(BYTE_BPE)
    want = sorted((-1 if i is None else i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t, _ in corpus)
    got = count_tokens(docs, BYTE_BPE).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)


def test_odd_texts_match_library():
    with open(BYTE_BPE) as f, open(WORD_BPE) as g:
        counter, encoder = TokenCounter(f.read()), WordEncoder(g.read())
    bytes_, words = Tokenizer.from_file(BYTE_BPE), Tokenizer.from_file(WORD_BPE)
    for text in ODD:
        assert counter.count(text) == len(bytes_.encode(text).ids), text
        ids = words.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_packing(docs, corpus):
    got = pack_documents(docs, WORD_BPE, capacity=512).collect()
    pieces = cut_pieces(docs, WORD_BPE, 512, 1).collect()
    assert len(got) == len(pieces) and sum(r["start"] == 0 for r in got) == len(corpus)
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    tokens = sum(r["length"] for r in got)
    assert len(sequences) <= -(-tokens // 512) + 3


def one_by_one(lengths, capacity):
    """Best-fit decreasing, piece by piece."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in range(len(rooms)) if rooms[r] >= length]
        if fitting:
            rooms[min(fitting, key=lambda r: rooms[r])] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_is_as_good_as_piece_by_piece():
    import random
    for seed in range(30):
        rng = random.Random(seed)
        histogram = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(12)}
        plan = plan_best_fit(histogram, 50)
        used = set()
        for _, low, high, first, each, _ in plan:
            used.update(first + k // each for k in range(high - low))
        lengths = [n for n, c in histogram.items() for _ in range(c)]
        assert len(used) <= one_by_one(lengths, 50)
        assert used == set(range(len(used)))


def test_empty_table(no_docs):
    assert count_tokens(no_docs, BYTE_BPE).collect() == []
    assert pack_documents(no_docs, WORD_BPE).collect() == []
