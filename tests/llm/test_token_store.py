import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hopline.llm import encoding, queries
from hopline.llm.encoding import Encoder
from hopline.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from hopline.llm.token_store import TokenStore, write_token_store
from hopline.sources.tables import table
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

FRAGMENTS = [
    *"aZé日1.'_ \n\t  \x1f\x85\0🙂",
    "  ",
    "'s",
    "'ll",
    "re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary.read_text())


def test_token_shards_query_matches_reference_tokenizer(spark, data_root, ids_of):
    data_dir = f"{data_root}/sf0.001"
    expected = []
    offset = 0
    for doc_id, text in sorted(
        collect_sorted_rows(table(spark, data_dir, "documents"), "doc_id", "text")
    ):
        token_ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.token_shards(spark, data_dir), expected)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert [
        token_ids.tolist()
        for token_ids in encoder.encode([text.encode() for text in texts])
    ] == list(map(ids_of, texts))


def test_encoding_matches_reference_with_full_cache_or_other_tokenizer(
    encoder, ids_of, vocabulary, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_WORDS", 2)
    for text in ("one two three", "three Four one"):
        assert encoder.encode([text.encode()])[0].tolist() == ids_of(text)
    word_bpe_json = vocabulary.with_name("word_bpe_49k.json").read_text()
    expected = (
        Tokenizer.from_str(word_bpe_json)
        .encode("It's  Done.", add_special_tokens=False)
        .ids
    )
    assert Encoder(word_bpe_json).encode([b"It's  Done."])[0].tolist() == expected


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50_000])
def test_hash_is_perfect_and_minimal(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    assert sorted(
        slot_indices(keys, find_pilots(keys)[bucket_indices(keys, size)], size)
    ) == list(range(size))
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.concatenate([keys, keys[:1]]))


def test_edge_case_rows_form_contiguous_token_stream_across_shards(
    spark, frame, cluttered, ids_of, vocabulary, tmp_path, as_if_huge
):
    rows = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(0, 100_000)),
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, doc_id % 9)} 🙂") for doc_id in range(3, 300)
    ]
    documents_df = cluttered(frame(rows[::-1], DOCUMENTS_SCHEMA))
    store_dir = tmp_path / "a store"
    write_token_store(documents_df, str(store_dir), str(vocabulary), end_id=50256)
    store = TokenStore.open(str(store_dir))
    shards = sorted(store_dir.glob("shards/*.ids"))
    expected_tokens = [token for _, text in rows for token in [*ids_of(text), 50256]]
    assert (
        len(shards) > 1
        and np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == expected_tokens
    )

    assert all(
        store.get(doc_id).tolist() == [*ids_of(text), 50256]
        for doc_id, text in rows[1:]
    )
    assert all(
        store.get(missing_id) is None for missing_id in [*range(300, 900), "None"]
    )
    scanned_rows = sorted(
        collect_sorted_rows(store.scan(spark), "start", "doc_id", "ids")
    )
    assert [doc_id for _, doc_id, _ in scanned_rows] == [doc_id for doc_id, _ in rows]
    assert (
        np.frombuffer(
            b"".join(token_bytes for *_, token_bytes in scanned_rows), "<u4"
        ).tolist()
        == expected_tokens
    )
    lookup_keys_df = frame([(1,), (1,), (None,), (299,), (5000,)], "doc_id bigint")
    assert sorted(
        collect_sorted_rows(store.fetch(lookup_keys_df), "start", "doc_id", "ids")
    ) == [scanned_rows[3], scanned_rows[-1]]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, str(store_dir), str(vocabulary))


def test_supports_string_keys_custom_order_and_32_bit_token_ids(
    spark, frame, ids_of, vocabulary, tmp_path
):
    documents_df = frame(
        [("a", "last", 2), ("b", "first", 1)],
        "doc_id string, text string, position int",
    )
    store = write_token_store(
        documents_df, str(tmp_path / "store"), str(vocabulary), 70_000, ["position"]
    )
    assert store.get("a").tolist() == [*ids_of("last"), 70_000]
    assert collect_sorted_rows(store.scan(spark), "doc_id", "start") == [
        ("a", 2),
        ("b", 0),
    ]


def test_empty_input_creates_empty_store(spark, frame, vocabulary, tmp_path):
    store = write_token_store(
        frame([], DOCUMENTS_SCHEMA), str(tmp_path / "store"), str(vocabulary)
    )
    assert store.get(1) is None
    assert (
        collect_sorted_rows(store.scan(spark))
        == collect_sorted_rows(store.fetch(frame([(1, None)], DOCUMENTS_SCHEMA)))
        == []
    )
