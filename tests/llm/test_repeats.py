import random

import numpy as np

from reelhouse.llm.repeats import Block, RunLengthIndex, remove_repeats
from tests.llm.rows import documents, empty, odd_texts, prose


def expected(texts, width=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                removed[i:i + width] = True
            seen.add(data[i:i + width])
        spans = int(np.count_nonzero(np.diff(np.concatenate(([False], removed)).astype(int)) == 1))
        out.append((len(data), int(removed.sum()), spans, np.frombuffer(data, np.uint8)[~removed].tobytes()))
    return out


def test_index_marks_strings_that_start_earlier():
    draw = random.Random(5)
    for width in (3, 8, 20, 100):
        for letters in ("a", "ab", "abcdefgh"):
            base = "".join(draw.choice(letters) for _ in range(150)).encode()
            texts = [base[draw.randrange(100):] + base[:draw.randrange(100)] for _ in range(12)] + [b"", b"\0" * 30]
            index, seen, at = RunLengthIndex(texts, width), set(), 0
            found = index.matches()
            for text in texts:
                for i in range(len(text)):
                    part = text[i:i + width]
                    assert (found[at + i] == width) == (len(part) == width and part in seen)
                    if len(part) == width:
                        seen.add(part)
                at += len(text) + 1


def test_streamed_texts_get_their_longest_matches():
    draw = random.Random(9)
    for width in (3, 8, 20, 100):
        for letters in ("a", "ab", "abcdefgh"):
            base = "".join(draw.choice(letters) for _ in range(150)).encode()
            texts, asked = ([base[draw.randrange(100):] + base[:draw.randrange(100)] for _ in range(6)] for _ in range(2))
            asked += [b"", b"zz" + base[:30] + b"\0z" + base[5:40]]
            for text, found in zip(asked, RunLengthIndex(texts, width).stream(asked)):
                assert found.tolist() == [max(n for n in range(min(width, len(text) - i) + 1)
                                              if any(text[i:i + n] in held for held in texts)) for i in range(len(text))]


def test_index_is_small_for_repetitive_texts():
    text = prose(8, 300).encode()
    index = RunLengthIndex([text] * 20)
    assert len(index.samples) < index.size / 8


def test_removed_bytes_match_brute_force(spark):
    shared = prose(20, 40)
    texts = odd_texts() + odd_texts()[3:12] + [
        f"{prose(i, 5 * i % 40)} {shared[i * 3:]} {prose(90 + i, 9)}" for i in range(1, 30)]
    got = {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in remove_repeats(documents(spark, texts)).collect()}
    want = expected(texts)
    assert [got[10 + i] for i in range(len(texts))] == want
    assert sum(w[1] > 0 for w in want) > 20


def test_keys_beyond_a_block_are_streamed():
    draw = random.Random(3)
    phrase = prose(7, 14).encode()
    rows, texts = [], []
    for i in range(60):
        texts.append(prose(draw.randrange(25), 6).encode() + phrase + prose(draw.randrange(25), 6).encode())
        rows.append((5, i, 0 << 14 | len(texts[-1]) - 99, texts[-1]))
    block, found = Block(100), []
    for i, row in enumerate(rows):
        if i and i % 7 == 0:
            found += block.repeats(next_key=5)
        block.add(row)
    found += block.repeats(next_key=None)
    removed = [np.zeros(len(text), dtype=bool) for text in texts]
    for doc, start, windows in found:
        removed[doc][start:start + windows + 99] = True
    want = [w[3] for w in expected([text.decode() for text in texts])]
    assert [np.frombuffer(t, np.uint8)[~r].tobytes() for t, r in zip(texts, removed)] == want
    assert not block.before


def test_different_texts_of_one_id_are_cut_apart(spark):
    long, other = prose(4, 60), prose(5, 30)
    df = spark.createDataFrame([(1, long), (2, other), (2, "short"), (2, "short"), (3, other + long)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeats(df).collect())
    assert got == [(1, len(long), 0), (2, 5, 0), (2, 5, 0), (2, len(other), 0), (3, len(other + long), len(other + long))]


def test_empty_table(spark):
    assert remove_repeats(empty(spark)).collect() == []
