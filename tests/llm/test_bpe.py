import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from feedlake.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode,
    encode,
    read_ranks,
    round_trip,
)
from feedlake.llm.queries import RANK_FILE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("multilingual", **options).encode_ordinary


def test_token_ids_match_tiktoken_on_random_text(tokenizer, expected_ids):
    fragments = [
        *"aet 'sd1.\n\t\r\x00\x1c\x85\xa0é▁中😀́ ",
        "<|endoftext|>",
        "<unk>",
        " the",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_pretokenization_matches_tiktoken_across_code_points(tokenizer, expected_ids):
    code_points = [code for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = [f"{chr(code)}'s  {chr(code)}" for code in code_points]
    actual_ids = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual_ids) if ids != expected_ids(text)
    ] == []


def test_lowest_rank_merges_first_and_exact_token_match_skips_merges():
    small_tokenizer = Tokenizer(SINGLE_BYTES | {b"ab": 400, b"bc": 300, b"xyz": 500})
    ids = small_tokenizer.encode(pa.array(["abc", "xyz", "xyzz"]))
    assert ids.to_pylist() == [[97, 300], [500], [*b"xyzz"]]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_round_trip_preserves_edge_case_rows(spark, tokenizer, expected_ids):
    rows = round_trip(make_edge_case_documents(spark), tokenizer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.packed_ids == b"".join(
            token.to_bytes(4, "little") for token in row.token_ids
        )
        assert (row.decoded, row["_fields"]) == ((row.text or "").encode(), "theirs")


def test_encode_and_decode_as_separate_steps(spark, tokenizer):
    decoded = decode(
        encode(make_documents(spark, ["héllo wörld", None]), tokenizer), tokenizer
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded)] == [
        "héllo wörld".encode(),
        b"",
    ]
    invalid_df = spark.sql(
        "VALUES (0, NULL), (1, array(-1)), (2, array(99999)) t(doc_id, token_ids)"
    )
    assert [
        row.decoded for row in collect_sorted_by_id(decode(invalid_df, tokenizer))
    ] == [b"", None, None]
    assert round_trip(make_documents(spark, []), tokenizer).collect() == []
