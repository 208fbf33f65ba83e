import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from wayfarer.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_piece_and_nothing_is_padded(documents):
    rng = random.Random(5)
    odd = ["", None, "Don't STOP'S 123 naïve ÀÉ ß µ ª × ½ <|endoftext|> x", "漢字 é İ  a b", "a" * 3000, "it's'll \x00\x7f", "ʼn ſ ﬁ"]
    texts = odd + [" ".join(rng.choices("river Stone garden, window. über été 42".split(), k=rng.choice([3, 50, 900]))) for _ in range(60)]
    rows = packing.pack_documents(documents(list(enumerate(texts))).repartition(2), PATH, 256).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        whole[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    full = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part[1] for part in sorted(whole[i])), "<u4").tolist()
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert {part[2] for part in whole[i]} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        total = sum(length for _, length in parts)
        assert [offset for offset, _ in parts] == list(np.cumsum([0] + [length for _, length in parts])[:-1])
        assert total <= 256 and total & total - 1 == 0


def test_costs_are_even():
    rng = random.Random(6)
    lengths = [rng.randrange(1, 300) for _ in range(2000)]
    room = [4096] * (sum(lengths) // 4096)
    cost = [0.0] * len(room)
    for _, _, size, s in packing.fill(lengths, room):
        cost[s] += size + packing.QUADRATIC * size * size
    assert max(cost) < 1.02 * min(cost)


def test_empty_table(documents):
    assert packing.pack_documents(documents([(1, "x")]).limit(0), PATH).count() == 0
