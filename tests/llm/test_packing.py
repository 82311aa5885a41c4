import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from staylens.llm.packing import END_ID, fullest_combination, pack_pieces, plan_packing, tokenized_pieces
from tests.llm.texts import ODD_TEXTS, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_hold_the_tokenizers_ids_and_sequences_have_no_gaps(spark):
    texts = [*ODD_TEXTS, "a <|endoftext|> b", "ab" * 3000, "x" + " " * 5000 + "\n\n y", *[prose(n, n) for n in range(5, 1500, 40)]]
    rows = pack_pieces(tokenized_pieces(documents(spark, texts), FOLDER)).collect()
    encode = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_fullest_combination_matches_trying_all():
    pick = random.Random(1)
    for _ in range(60):
        lengths = [pick.randint(1, 40) for _ in range(8)]
        chosen = fullest_combination(Counter(lengths), 50)
        assert not Counter(chosen) - Counter(lengths) and max(lengths) in chosen
        rest = sorted(lengths)[:-1]
        sums = {max(lengths) + sum(c) for n in range(8) for c in combinations(rest, n)}
        assert sum(n * times for n, times in chosen.items()) == max(s for s in sums if s <= 50)


def test_plans_use_every_piece_and_come_close_to_full():
    pick = random.Random(2)
    counts = dict(Counter(int(pick.paretovariate(0.7) * 20) % 1024 + 1 for _ in range(100_000)))
    plan = plan_packing(counts)
    total = sum(n * times for n, times in counts.items())
    assert plan.total <= 1.002 * total / 1024 + 1
    assert plan_packing({}).total == 0


def test_empty_table(spark):
    assert pack_pieces(tokenized_pieces(documents(spark, ["a"]).limit(0), FOLDER)).count() == 0
