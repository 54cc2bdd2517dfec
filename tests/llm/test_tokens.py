"""Packing, token counts and piece encoding against the tokenizer libraries."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termscope.llm.byte_tokens import ByteTokenizer, read_definition
from termscope.llm.packing import pack_documents
from termscope.llm.piece_tokens import PieceEncoder, encode_pieces, round_trip
from termscope.llm.token_counts import count_tokens

PARTS = st.lists(st.sampled_from(list("ab1.'\n\t\r   é▁") + ["  ", "word", "<|endoftext|>", "\x1c"]),
                 max_size=30).map("".join)


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return read_definition(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_cut_texts_give_the_ids_of_whole_texts(definition, library):
    encoder = ByteTokenizer(definition)

    @settings(max_examples=500, deadline=None)
    @given(PARTS)
    def check(text):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library(text)

    check()


@pytest.mark.parametrize("size, windows", [(2048, 32), (7, 2)])
def test_packing_places_every_id_once(odd_documents, definition, library, size, windows):
    rows = pack_documents(odd_documents, definition, size, windows).collect()
    pieces = Counter()
    wanted = Counter()
    for doc_id, text in odd_documents.select("doc_id", "text").collect():
        ids = [*library(text), 1]
        wanted[doc_id, len(ids)] += len(ids)
        for r in rows:
            if r.doc_id == doc_id and r.doc_tokens == len(ids):
                part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
                assert zlib.crc32(part) == r.ids_crc32
    for r in rows:
        pieces[r.doc_id, r.doc_tokens] += r.length
    assert pieces == wanted
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= size
    assert sum(n < size for n in sequences.values()) <= 1  # only the last sequence has padding


def test_packing_an_empty_table(odd_documents, definition):
    assert pack_documents(odd_documents.limit(0), definition).count() == 0


@pytest.mark.parametrize("table_size", [1, 65_536])
def test_token_counts(odd_documents, definition, library, table_size):
    rows = count_tokens(odd_documents, definition, limit=5, table_size=table_size).collect()
    wanted = [(i, len((t or "").encode()), len(library(t)), len(library(t)) > 5)
              for i, t in odd_documents.select("doc_id", "text").collect()]
    assert Counter(map(tuple, rows)) == Counter(wanted)
    assert count_tokens(odd_documents.limit(0), definition).count() == 0


def test_piece_round_trip(odd_documents, model):
    library = PieceEncoder(model).library
    rows = round_trip(odd_documents, model).collect()
    wanted = []
    for doc_id, text in odd_documents.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        wanted.append((doc_id, len(ids), *digests, len((text or "").encode())))
    assert Counter(map(tuple, rows)) == Counter(wanted)


def test_pieces_cover_their_source_bytes(odd_documents, model):
    library = PieceEncoder(model).library
    texts = {r.doc_id: r.text for r in odd_documents.where("doc_id <> 3").collect()}
    for r in encode_pieces(odd_documents.where("doc_id <> 3"), model).collect():
        source, start = (texts[r.doc_id] or "").encode(), 0
        for piece, end in zip(r.ids, r.ends):
            shown = library.id_to_piece(piece)
            part = source[start:end]
            if library.is_byte(piece):
                assert part == bytes([int(shown[3:5], 16)])
            else:
                assert part.decode().replace(" ", "▁") in (shown, shown[1:])
            start = end
        assert start == len(source)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "nfkc"])
def test_compiled_character_maps(model, rule):
    """The normalized text and its alignment are the library's, for maps that change characters."""
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece import sentencepiece_model_pb2 as messages

    normalizer = SentencePieceNormalizer(rule_name=rule)
    spec, changed = messages.ModelProto(), messages.ModelProto()
    spec.ParseFromString(model)
    changed.ParseFromString(normalizer.serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = changed.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = True
    encoder = PieceEncoder(spec.SerializeToString())

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("a Bﬁ①　éÅＡガ\t Ⅷ "), max_size=20))
    def check(text):
        normal, offsets = encoder.normalize(text)
        wanted, places = encoder.library.normalize(text, with_offsets=True)
        assert normal == wanted
        ids, _ = encoder.encode(text)
        assert ids.tolist() == encoder.library.encode(text)
        if normal:  # the library gives characters where this gives bytes
            starts = np.cumsum([0, *(len(c.encode()) for c in normal)])
            source = np.cumsum([0, *(len(c.encode()) for c in text)]).tolist()
            assert [source.index(offsets[s]) for s in starts] == list(places)

    check()
