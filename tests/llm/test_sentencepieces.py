"""SentencePiece ids against the sentencepiece library, on texts made up for these tests."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from statemood.llm import sentencepieces
from statemood.llm.texts import packed_ids


@pytest.fixture(scope="module")
def model():
    return sentencepieces.piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def odd_texts():
    rnd = random.Random(1)
    letters = "abcdehinorst  ▁\n\0é中ñ.,<>0123😀"
    return ["", " ", "  two  spaces ", "\0a\0", "<s> </s> <0x0A>", " " * 40, "a" * 3000, "ab" * 3000, "�", "\r\n\t",
            *("".join(rnd.choice(letters) for _ in range(rnd.randint(1, 60))) for _ in range(3000))]


def test_ids_equal_the_librarys(model, library, monkeypatch):
    texts = odd_texts()
    want = [packed_ids(ids) for ids in library.encode(texts)]
    encoder = sentencepieces.PieceEncoder(model)
    assert encoder.encode(texts) == want
    # With no room to remember segments, and pairs forgotten all the time.
    monkeypatch.setattr(sentencepieces, "MAX_PAIRS", 10)
    encoder = sentencepieces.PieceEncoder(model)
    encoder.remembered.room = 0
    assert [encoder.encode([t])[0] for t in texts[:500]] == want[:500]


def test_search_alone_finds_the_encoding(model, library):
    encoder = sentencepieces.PieceEncoder(model)
    for word in ("▁unbelievable", "▁" * 23, "antidisestablishmentarianism", "▁thththeee"):
        assert encoder.search(word) == [library.piece_to_id(p) for p in encoder.merged(word)]


def test_documents_are_encoded_and_decoded_whole(spark, model, library):
    rows = [(i, t, "own", [1]) for i, t in enumerate(odd_texts()[:200])]
    rows += [(None, "no id", None, None), (7, None, None, None), (8, None, None, None), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, segments array<int>").repartition(3)
    got = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, model), model).collect()
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for _, t, *_ in rows]
    want = [(doc_id, packed_ids(own), library.decode(own)) for (doc_id, *_), own in zip(rows, ids)]
    assert sorted(repr((r.doc_id, bytes(r.ids), r.text)) for r in got) == sorted(map(repr, want))
    assert sentencepieces.encode_pieces(docs.where("false"), model).count() == 0
