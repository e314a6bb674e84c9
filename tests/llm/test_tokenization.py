import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfgauge.llm import queries
from shelfgauge.llm.piece_model import PieceModel
from shelfgauge.llm.piece_transducer import PieceTransducer
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_extra_columns,
)
from tests.support.plans import get_physical_plan

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  leading and   inner    spaces" + " " * 37,
    "tabs\tand\r\nline ends;\r\n",
    "<s> </s> <unk> <0x41>",
    "naïve Straße ｆｕｌｌ ﬁ é 한국어 日本語 🙂🧬 \x00\x7f",
    "a ▁ literal▁mark▁",
    "a" * 300 + "=" * 70 + "1234567",
    "<MASK>a<MASK> the <MASK><MASK <mask> ＜MASK＞ then===hen",
    "ends in <MA",
    "SK> begins",
]
# Pieces that overlap, contain each other, include a space or would be changed by the normalizer.
USER_DEFINED = ("<MASK>", "=e", "=e=", "e=a", "▁=t", "🧬", "🧬🧬", "nhe")
MODELS = ("bpe", "normalizing", "small-bpe", "small-unigram")
texts = st.text() | st.text("abehnt ▁=.\r\né語🧬", max_size=60)


def message(field_number, payload):
    """Encode a length-delimited protobuf field. Appending it to a model overrides earlier values."""
    length_varint, size = bytearray(), len(payload)
    while size > 127:
        length_varint.append(size & 127 | 128)
        size >>= 7
    return bytes([field_number << 3 | 2, *length_varint, size]) + payload


def build_small_model(model_type, scores):
    """Build a serialized SentencePiece model without byte fallback."""
    pieces = [message(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        message(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    specs = message(2, bytes([0x18, model_type])) + message(3, message(1, b"identity"))
    return b"".join(message(1, piece) for piece in pieces) + specs


def encode_user_defined_pieces(*pieces):
    return b"".join(
        message(1, message(1, piece.encode()) + b"\x18\x04") for piece in pieces
    )


@pytest.fixture(
    scope="module", params=[*MODELS, *(f"{name}+user-defined" for name in MODELS)]
)
def both(request, model_file):
    """Return a transducer and a reference SentencePiece processor built from the same model."""
    name, _, user_defined_suffix = request.param.partition("+")
    model_proto = model_file.read_bytes()
    # Longer pieces outrank their parts, "nab" cannot form, and "h" occurs only inside pieces.
    scores = {
        "▁": -9.1,
        "a": -7.03,
        "b": -6.007,
        "n": -5.2,
        "t": -8.4,
        "ab": -4.5,
        "bab": -1.05,
    }
    scores |= {"aa": -3.3, "ba": -4.5, "th": -2.6, "▁th": -0.7, "tnt": -0.2, "▁a": -5.9}
    if name == "normalizing":
        normalizer = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        )
        model_proto += normalizer.serialized_model_proto()
    elif name == "small-bpe":
        model_proto = build_small_model(2, scores)
    elif name == "small-unigram":
        model_proto = build_small_model(
            1, {piece: round(8 * score) for piece, score in scores.items()}
        )
    if user_defined_suffix:
        pieces_by_model = {
            "small-bpe": (*USER_DEFINED, "h"),
            "small-unigram": ("<MASK>", "=e", "🧬"),
        }
        model_proto += encode_user_defined_pieces(
            *pieces_by_model.get(name, USER_DEFINED)
        )
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    return PieceTransducer(PieceModel.parse(model_proto)), reference


@settings(max_examples=150, deadline=None)
@given(st.lists(texts, max_size=6))
def test_shortest_path_encoding_matches_sentencepiece(both, batch):
    transducer, reference = both
    assert transducer.encode(pa.array(batch, pa.string())).to_pylist() == [
        reference.encode(text) for text in batch
    ]


def test_edge_case_encoding_and_decoding_match_sentencepiece(both):
    transducer, reference = both
    ids = transducer.encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_pylist() == reference.encode(EDGE_CASE_TEXTS)
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.sampled_from([28705, 259, 272, 1]), max_size=12)
)
@example([197, 1, 131])
def test_decoding_arbitrary_ids_matches_sentencepiece(both, ids):
    transducer, reference = both
    ids = [token_id % reference.get_piece_size() for token_id in ids]
    assert transducer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_rejects_unsupported_model_types(model_file):
    with pytest.raises(ValueError, match="word and character models"):
        PieceModel.parse(model_file.read_bytes() + message(2, b"\x18\x03"))


def test_encodes_every_row_without_truncation(spark, tokenizer, model_file):
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, generate_prose(1, 700_000)),
        (3, "ab" * 200_000),
    ]
    rows += [(4, text) for text in EDGE_CASE_TEXTS]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "token_ids", "n_tokens", "round_trip", "note"
    )
    encoded_df = tokenizer.encode(docs_df, verify=True)
    assert "Exchange" not in get_physical_plan(encoded_df)
    result = encoded_df.collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.token_ids == reference.encode(row.text or "")
        assert (row.n_tokens, row.note) == (len(row.token_ids), "extra")
        assert row.round_trip == ("▁" not in (row.text or ""))


def test_decoding_handles_null_and_invalid_ids(spark, tokenizer):
    rows = [(None,), ([],), ([1, 272, 2],), ([None, 99_999],)]
    decoded_df = tokenizer.decode(create_df(spark, "token_ids array<int>", rows))
    assert [row.text for row in decoded_df.collect()] == ["", "", "the", " ⁇  ⁇ "]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        tokenizer.decode(tokenizer.encode(create_documents_df(spark, []))).collect()
        == []
    )


def test_sample_document_tokens_match_sentencepiece(spark, data_dir, model_file):
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    dataset_path = str(data_dir / "sf0.01")
    docs = collect_by_id(queries.read_table(spark, dataset_path, "documents"))
    tokens = collect_by_id(queries.document_tokens(spark, dataset_path))
    assert tokens.keys() == docs.keys()
    assert all(row.round_trip for row in tokens.values())
    assert all(
        row.token_ids == reference.encode(docs[doc_id].text)
        for doc_id, row in tokens.items()
    )
