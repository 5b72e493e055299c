import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelhouse.llm.packing import BETWEEN, WordTokenizer, pack, piece_digests
from reelhouse.llm.text import chunks
from tests.llm.rows import documents, empty, odd_texts, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(texts):
    """Every text tokenised at once, without the operator's memory of words."""
    made = Tokenizer.from_file(VOCABULARY)
    return {10 + i: made.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def encoded(known, texts):
    """The ids of every text, from the operator's memory of words."""
    out = []
    for chunk in chunks([pa.RecordBatch.from_pydict({"text": texts})]):
        ids, ends = known.encode(chunk)
        out += [ids[a:b].tolist() + [2] for a, b in zip(ends, ends[1:])]
    return out


def test_pieces_hold_every_token_once_and_sequences_have_no_gap(spark):
    texts = odd_texts() * 3
    ids, pieces = whole_ids(texts), pack(documents(spark, texts), length=256, open_sequences=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert part == ids[p.doc_id][p.start:p.start + len(part)] and p.doc_tokens == len(ids[p.doc_id])
        by_doc[p.doc_id].append((p.start, len(part)))
        by_sequence[p.sequence_id].append((p.offset, len(part)))
    assert set(by_doc) == set(ids)
    for spans, end in [*((s, len(ids[d])) for d, s in by_doc.items()), *((s, None) for s in by_sequence.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == end if end else at <= 256
    padding = 256 * len(by_sequence) - sum(map(len, ids.values()))
    assert padding < 0.02 * 256 * len(by_sequence) + 256


def test_words_alone_give_the_ids_of_the_whole_text():
    texts = ["İ. x", "H̱Ȕ Ι͂.", "ΑΣ, ΣΑ.", "é! É.",
             "x². 12% it's. we'll!", "a|b | ||", " a. B)\t(c)*\r\n", "ẞﬁ. ǅ!",
             "<|endoftext|>. <|x|>", "A.B.C. x/z?q=1&b=2"]
    assert encoded(WordTokenizer(VOCABULARY), texts) == list(whole_ids(texts).values())


def test_memory_of_words_is_bounded_however_long_they_are():
    # Made-up text without blanks, as in languages that write none, each line a word of its own.
    draw = random.Random(3)
    texts = ["".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(300)) for _ in range(400)] + ["a b"]
    known = WordTokenizer(VOCABULARY, most_words=1000, most_ids=5000)
    whole = list(whole_ids(texts).values())
    for at in range(0, len(texts), 10):
        assert encoded(known, texts[at:at + 10]) == whole[at:at + 10]
        assert known.ids.nbytes <= 4 * 5000 + 10 * 300 * 4 * 4 and len(known.hashes) == 2048
    few = WordTokenizer(VOCABULARY, most_words=4)
    assert encoded(few, odd_texts()) == list(whole_ids(odd_texts()).values())


def test_long_texts_are_tokenised_in_parts():
    texts = [*odd_texts(), prose(8, 300)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(chunks([batch], max_bytes=64, cut=BETWEEN))
    known, found, held = WordTokenizer(VOCABULARY), [], []
    for chunk in parts:
        ids, ends = known.encode(chunk)
        for a, b in zip(ends, ends[1:]):
            held += ids[a:b].tolist()
            if not chunk.more:
                found.append(held + [2])
                held = []
    assert found == list(whole_ids(texts).values())
    assert max(len(chunk.data) for chunk in parts if chunk.more) <= 128


def test_digests(spark):
    row = piece_digests(pack(documents(spark, [None]))).collect()
    assert [tuple(r)[:5] for r in row] == [(10, 0, 1, zlib.crc32(b"\x02\0\0\0"), 1)]


def test_empty_table(spark):
    assert pack(empty(spark)).collect() == []
