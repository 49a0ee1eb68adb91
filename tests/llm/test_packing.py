"""Packed pieces restore every document and fill their sequences."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from commentflow.llm import packing


def test_pieces_restore_the_documents(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choice(["house", "Straße", "naïve", "42", "\n\n", "🙂"]) for _ in range(rng.choice([1, 30, 300, 3000])))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "no id"), (102, "a <|endoftext|> b<|endoftext|><|endoftext")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, length int").repartition(2)
    pieces = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    for doc_id, text in rows:
        own = sorted(by_doc[doc_id], key=lambda piece: piece["start"])
        ids = np.frombuffer(b"".join(piece["tokens"] for piece in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {piece["doc_tokens"] for piece in own} == {len(ids)}
    short = 0
    for own in by_sequence.values():
        end = 0
        for piece in sorted(own, key=lambda piece: piece["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end == own[0]["sequence_length"] <= 2048
        short += end not in packing.TIERS
    assert short <= 2
    assert packing.pack(docs.limit(0)).count() == 0


def test_step_groups_are_balanced():
    lengths = [2048] * 40 + [512] * 31 + [256] * 9
    held = defaultdict(int)
    for length, group in zip(lengths, packing.step_groups(lengths)):
        held[group] += length
    assert max(held.values()) - min(held.values()) <= 2048


def test_names_of_special_tokens_as_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    text = "one <|endoftext|> two"
    assert packing.encoder(path)(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.encode_special_tokens = True
    assert packing.encoder(path, special_names=False)(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
