"""Token alignment against a plain version that compares where tokens end. The vocabularies are public ones."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quotelake.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.isfile(FILES[0]), reason="TOKENIZER_DIR names no vocabularies")


def plain(texts):
    """(n_a, n_b, n_groups, n_links, digest, n_best, count_sum) of each text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte = alignment.byte_characters()
    pieces = [lambda k: bytes(byte[c] for c in first.id_to_token(k)), lambda k: bytes([k - 3]) if second.is_byte(k) else
              second.id_to_piece(k).replace("▁", " ").encode()]
    rows, linked = [], []
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(map(p, own)) != (" " + text).encode() for p, own in zip(pieces, ids) if text):
            ids = [[], []]
        ends = []
        for piece, own in zip(pieces, ids):
            at, mine = 0, []
            for k in own:
                at += len(piece(k))
                mine.append(at)
            ends.append(mine)
        groups, links, low = [], Counter(), 0
        for high in sorted(set(ends[0]) & set(ends[1])):
            a, b = ([k for k, e in zip(own, mine) if low < e <= high] for own, mine in zip(ids, ends))
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links.update((x, y) for x in a for y in b)
            low = high
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(ids[0]), len(ids[1]), len(groups), sum(links.values()), digest))
        linked.append(links)
    texts_with, best = Counter(p for links in linked for p in links), defaultdict(int)
    for (a, _), n in texts_with.items():
        best[a] = max(best[a], n)
    return [row + (sum(n for p, n in links.items() if texts_with[p] == best[p[0]]), sum(n * texts_with[p] for p, n in links.items()))
            for row, links in zip(rows, linked)]


def test_equals_plain_version(spark, tiny):
    texts = [None, "", " ", "a", "naïve café 漢字 😀👨‍👩‍👧", "<|endoftext|> </s> <s>", "a ▁ b", "\n\n  \t x \r\n", "the the the",
             "=" * 3000 + "-" * 1001, " " * 20_000 + "end", "don't I'LL ½²Ⅷ \u0000 �", "the the the"]
    texts += [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").limit(60).collect()]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, links int")
    want = [(k, *row) for k, row in enumerate(plain(texts))]
    for most in (alignment.BROADCAST_PAIRS, 0):
        aligned, pairs = alignment.align_corpus(docs, *FILES, broadcast_pairs=most)
        assert sorted(map(tuple, aligned.collect())) == want
    assert pairs.where("best").select("a").distinct().count() == pairs.select("a").distinct().count()
    assert alignment.align_corpus(docs.limit(0), *FILES)[0].count() == 0


def test_no_texts():
    own = alignment.Aligner(*(open(f, "rb").read() for f in FILES))
    assert len(own.align([])) == 0 and own.align([b"", b"\xff"]).field("n_a").to_pylist() == [0, 0]


def test_coalesced_intervals():
    start, end = [0, 4, 7, 0, 2, 4, 9], [4, 7, 12, 2, 4, 9, 12]
    assert alignment.coalesce_intervals(*map(alignment.np.array, (start, end))).tolist() == [0, 1, 1, 0, 0, 1, 1]
