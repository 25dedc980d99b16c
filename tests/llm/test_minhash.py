import pyarrow.parquet as pq
import pytest

from hopline.llm import minhash, queries, queries_sql
from hopline.llm.minhash import MinHash, near_duplicates
from tests.llm.samples import DOCUMENTS_SCHEMA, replace_random_words, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    columns, expected = run_sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS, data_dir)
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


def test_finds_all_near_threshold_matches_in_large_buckets(
    frame, tmp_path, monkeypatch, as_if_huge
):
    # The lowest ids share the passage but have no near-duplicates, so the pivots of its buckets match nothing.
    passage = generate_text(0, 200)
    texts = [f"{passage} {generate_text(seed, 60)}" for seed in range(1, 30)]
    texts += [
        f"{passage} {generate_text(seed, 18 + seed % 16)}" for seed in range(30, 70)
    ]
    texts += [
        replace_random_words(generate_text(99, 150), seed, 2 + seed % 3)
        for seed in range(40)
    ]
    documents_df = frame(enumerate(texts), DOCUMENTS_SCHEMA)
    pq.write_table(documents_df.toArrow(), tmp_path / "documents.parquet")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS, str(tmp_path))[1]
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 70

    monkeypatch.setattr(minhash, "SLICE_MEMBERS", 5)
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 500)
    assert_rows_equal(near_duplicates(documents_df, MinHash(shingle_words=4)), expected)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_b_bit_collisions(bits):
    hasher = MinHash(shingle_words=1, permutations=4096, bits=bits)
    texts = [
        " ".join(map(str, range(start, start + 600))).encode()
        for start in (0, 200, 1000)
    ]
    signatures = hasher.signatures(hasher.minima(hasher.shingle_sets(texts))).T
    assert signatures.shape == (4096 * bits // 64, 3)
    assert hasher.estimate(signatures[:, :1], signatures) == pytest.approx(
        [1, 0.5, 0], abs=0.05
    )


def test_handles_edge_case_rows(frame, cluttered):
    long_text = generate_text(1, 300_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n\x0b\x0c\r"), (None, "a b")],
        *[
            (-5, "A b"),
            (6, "a\nB "),
            (6, "a\nB "),
            (7, "b a"),
            (8, "É"),
            (9, "é"),
            (10, "a b"),
        ],
        *[(11, "a b c d e f g h i"), (12, "a b c d e f g h"), (13, "a b c d e f g")],
        *[(2**62, long_text), (2**63 - 1, replace_random_words(long_text, 1, 50))],
        *[(20, "x y"), (21, "x y"), (21, "z"), (21, None), (22, "z")],
    ]
    assert_rows_equal(
        near_duplicates(cluttered(frame(rows, DOCUMENTS_SCHEMA))).drop("kept"),
        [
            *[
                (1, 0, 1),
                (2, 0, 2),
                (3, 0, 3),
                (-5, 1, -5),
                (6, 1, -5),
                (7, 1, 7),
                (8, 1, 8),
                (9, 1, 9),
                (10, 1, 10),
            ],
            *[
                (11, 5, 11),
                (12, 4, 11),
                (13, 3, 13),
                (2**62, 299_996, 2**62),
                (2**63 - 1, 299_996, 2**62),
            ],
            *[(20, 1, 20), (21, 1, 20), (22, 1, 20)],
        ],
    )


def test_handles_empty_input(frame):
    assert collect_sorted_rows(near_duplicates(frame([], DOCUMENTS_SCHEMA))) == []
