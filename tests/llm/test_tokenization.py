import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from sprintlake.llm.piece_model import Algorithm, PieceType, PieceModel
from sprintlake.llm.queries import default_piece_model_path
from sprintlake.llm.tokenization import Codec, decode_documents, encode_documents
from tests.llm.corpora import edge_case_documents, documents, generate_text
from tests.support import assert_same_rows, to_sorted_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "é",
    "ā",
    "中",
    "\U0001f9ea",
    "<s>",
    "<unk>",
    "<0x41>",
    "▁",
    "12",
    "\x00",
]


@pytest.fixture(scope="module")
def production() -> tuple[Codec, SentencePieceProcessor]:
    model_bytes = Path(default_piece_model_path()).read_bytes()
    return Codec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def assert_parity(
    codec: Codec, reference: SentencePieceProcessor, texts: list[str]
) -> None:
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(production, texts):
    assert_parity(*production, texts)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(3, 258) | st.integers(259, 31_999), max_size=8), max_size=4
    )
)
def test_decoding_arbitrary_token_ids_matches_sentencepiece(production, suffixes):
    codec, reference = production
    sequences = [reference.encode("so") + suffix for suffix in suffixes]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in sequences]


def test_truncated_utf8_sequence_preserves_preceding_character(production):
    codec, reference = production
    truncated_ids = reference.encode("\U0001f9ea\U0001f9ea")[:-2]
    assert codec.decode(
        pa.array([truncated_ids], pa.list_(pa.int32()))
    ).to_pylist() == ["\U0001f9ea\ufffd\ufffd"]


def test_parity_after_word_cache_eviction(production, monkeypatch):
    monkeypatch.setattr("sprintlake.llm.tokenization.MEMO_BYTES", 5000)
    for seed in range(5):
        assert_parity(*production, [generate_text(Random(seed), 300)])


def test_tie_breaking_on_repeated_spaces_matches_sentencepiece(production):
    assert_parity(
        *production,
        [
            f"{word}{' ' * length}{word}"
            for length in range(70)
            for word in ("", "a", "the")
        ],
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def build_sentencepiece_model(
    algorithm: Algorithm, byte_fallback: bool, normalizer: bytes
) -> bytes:
    rng = Random(18)
    normal_pieces = [
        "▁",
        "a",
        "b",
        "c",
        "f",
        "i",
        "<",
        ">",
        "s",
        "▁a",
        "ab",
        "bc",
        "abc",
        "▁ab",
        "ca",
        "fi",
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("[sep]", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(1, 9), PieceType.NORMAL) for text in normal_pieces]
    serialized_pieces = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        b"".join(serialized_pieces)
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normalizer)
    )


@pytest.mark.parametrize("algorithm", Algorithm)
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_parity_across_model_configurations(algorithm, byte_fallback, rule):
    normalize = rule != "identity"
    options = {
        "add_dummy_prefix": normalize,
        "remove_extra_whitespaces": normalize,
        "escape_whitespaces": True,
    }
    normalizer = SentencePieceNormalizer(
        rule_name=rule, **options
    ).serialized_normalizer_spec()
    model_bytes = build_sentencepiece_model(algorithm, byte_fallback, normalizer)
    rng = Random(19)
    fragments = ["a", "b", "c", " ", "  ", "ﬁ", "ａ", "\t", "中", "ж", "<s>", "[sep]"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    assert_parity(
        Codec(model_bytes), SentencePieceProcessor(model_proto=model_bytes), texts
    )


def test_documents_round_trip_through_spark(spark, production):
    rows = edge_case_documents()
    encoded_df = encode_documents(documents(spark, rows), default_piece_model_path())
    expected = [(doc_id, production[1].encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids), True, True) for doc_id, ids in expected]
    )
    assert_same_rows(
        decode_documents(encoded_df, default_piece_model_path()),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_parity_and_round_trip_checks_detect_mismatches(spark, production):
    codec, _ = production
    assert codec.agrees(
        pa.array(["a", "b"]), codec.encode(pa.array(["a", "c"]))
    ).to_pylist() == [True, False]
    encoded_df = encode_documents(
        documents(spark, [(1, "a▁b")]), default_piece_model_path()
    )
    assert to_sorted_tuples(encoded_df, "parity", "round_trip") == [(True, False)]


def test_decoding_skips_null_control_and_out_of_range_ids(spark, production):
    (token_id,) = production[1].encode("word")
    rows = [(1, None), (2, []), (3, [1, None, token_id, -5, 10**6, 2])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"),
        default_piece_model_path(),
    )
    assert to_sorted_tuples(decoded_df) == [(1, ""), (2, ""), (3, "word")]
    assert encode_documents(documents(spark, []), default_piece_model_path()).isEmpty()


def test_rejects_truncated_model():
    with pytest.raises(ValueError, match="cut short"):
        PieceModel.parse(Path(default_piece_model_path()).read_bytes()[:-5])
