import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sprintlake.llm.words import WHITESPACE, hash_words, split_words

FRAGMENTS = ["a", "A", "abcdefgh", "12345678", "É", "\x00", " ", "\n"]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
def test_word_ids_and_hashes_match_iff_words_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    sliced_texts = pa.array(["left out", *texts])[1:]
    tokenized, (hashes, offsets) = split_words(sliced_texts, WHITESPACE), hash_words(
        sliced_texts, WHITESPACE
    )
    words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    assert [words[start:end] for start, end in zip(offsets, offsets[1:])] == expected
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_hashes_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [
            "",
            "one two",
            "",
            "a text that is longer than several slices",
            "three",
            "four",
            "",
        ]
    )
    expected = [array.tolist() for array in hash_words(texts, WHITESPACE)]
    monkeypatch.setattr("sprintlake.llm.words._HASHED_AT_ONCE", 6)
    assert [array.tolist() for array in hash_words(texts, WHITESPACE)] == expected
