"""Tests for token counting, encoding and storage, using tiktoken and tokenizers as reference implementations."""

import base64
import json
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    in_id_order,
    make_edge_case_docs,
    check_passthrough_and_collect,
    get_executed_plan,
    generate_text,
)
from tests.llm.test_words import SPLIT_PATTERN
from tests.support import assert_same_rows, table
from wardline.errors import ConfigurationError
from wardline.llm.byte_bpe import (
    ByteBpe,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from wardline.llm.jobs import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    STORAGE_VOCABULARY,
)
from wardline.llm.token_counts import count_tokens
from wardline.llm.token_store import ParquetLayout, TokenStore
from wardline.llm.vocabularies import JsonVocabulary, resolve_vocabulary_path
from wardline.session import session_settings


def encode_with_tiktoken(path, texts):
    texts = [text or "" for text in texts]
    if path.suffix == ".json":
        return [
            encoded.ids
            for encoded in Tokenizer.from_file(str(path)).encode_batch(
                texts, add_special_tokens=False
            )
        ]
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary_batch(texts)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_token_counts_match(spark, docs, path, **options):
    rows = check_passthrough_and_collect(
        count_tokens(create_corpus_df(spark, docs), path, **options), "text", "n_tokens"
    )
    assert len(rows) == len(docs)
    assert [count for _, count in rows] == list(
        map(len, encode_with_tiktoken(path, [text for text, _ in rows]))
    )


@pytest.mark.parametrize(
    "name, frequent",
    [(COUNTING_VOCABULARY, 0), (COUNTING_VOCABULARY, 500), (STORAGE_VOCABULARY, 500)],
)
def test_token_counts_match_reference_across_lookup_tiers(spark, name, frequent):
    assert_token_counts_match(
        spark,
        make_edge_case_docs(),
        resolve_vocabulary_path(name),
        frequent_pieces=frequent,
    )


def test_texts_are_not_split_for_unsupported_pre_tokenizer_config(spark, tmp_path):
    config = json.loads(resolve_vocabulary_path(COUNTING_VOCABULARY).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert_token_counts_match(
        spark, list(enumerate(EDGE_CASE_TEXTS)), tmp_path / "other.json"
    )


def test_counting_and_encoding_avoid_shuffle_and_handle_invalid_utf8(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    counting_path = resolve_vocabulary_path(COUNTING_VOCABULARY)
    ranks_path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    result_df = encode_texts(count_tokens(docs_df, counting_path), ranks_path).drop(
        "text"
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert result_df.first() == (
        len(encode_with_tiktoken(counting_path, ["a�b"])[0]),
        encode_with_tiktoken(ranks_path, ["a�b"])[0],
    )


def test_token_ids_match_tiktoken_and_round_trip(spark):
    ranks_path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    result_df = decode_ids(
        encode_texts(create_corpus_df(spark, make_edge_case_docs()), ranks_path),
        ranks_path,
    )
    texts, ids, decoded = zip(
        *check_passthrough_and_collect(result_df, "text", "token_ids", "decoded")
    )
    assert len(texts) == len(make_edge_case_docs()) and list(
        ids
    ) == encode_with_tiktoken(ranks_path, texts)
    assert list(decoded) == [(text or "").encode() for text in texts]
    round_trip_rows = check_passthrough_and_collect(
        round_trip(create_corpus_df(spark, make_edge_case_docs()), ranks_path),
        "packed_ids",
        "decoded",
    )
    assert_same_rows(round_trip_rows, zip(map(packed, ids), decoded))


def test_byte_bpe_matches_tiktoken_across_tokens_and_unicode_scripts():
    ranks_path = resolve_vocabulary_path(ENCODING_VOCABULARY)
    tokens = [token.decode(errors="ignore") for token in read_ranks(ranks_path)]
    unicode_text = "".join(
        f"a{chr(code_point)}1"
        for code_point in (*range(0xD800), *range(0xE000, 0x34000, 3))
    )
    texts = [*tokens, *map(str.__add__, tokens[::7], tokens[3::7]), unicode_text]
    assert ByteBpe(ranks_path).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_tiktoken(ranks_path, texts)


def test_json_vocabulary_matches_tokenizers_across_unicode_scripts():
    path = resolve_vocabulary_path(STORAGE_VOCABULARY)
    code_points = (*range(0x3400), *range(0xA000, 0xAD00), *range(0xF900, 0x1F000))
    words = [
        f"A{chr(code_point)}{'?!' * (code_point % 2)}" for code_point in code_points
    ]
    words += ["ΟΔΟΣ", "İstanbul.", "J\u030c", "\u1100\u1161", "...", "a.b.", "it's,"]
    assert JsonVocabulary(path).encode_pieces(
        [word.encode() for word in words]
    ) == encode_with_tiktoken(path, words)


def test_decode_handles_null_empty_and_invalid_token_ids(spark):
    ids_df = table(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64],)],
        "token_ids array<int>",
    )
    decoded = decode_ids(ids_df, resolve_vocabulary_path(ENCODING_VOCABULARY)).collect()
    assert [row.decoded for row in decoded] == [b"", b"", None, None, None, b"a"]


def test_read_ranks_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ConfigurationError):
        read_ranks(tmp_path / "short.tiktoken")


@pytest.mark.parametrize(
    "encoding, used",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_preserves_stream_order_and_supports_range_reads(
    spark, output, encoding, used
):
    docs = [*((n, generate_text(n, 60)) for n in range(1500)), *make_edge_case_docs()]
    vocabulary_path = resolve_vocabulary_path(STORAGE_VOCABULARY)
    store = TokenStore(spark, output)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            create_corpus_df(spark, docs),
            vocabulary_path,
            2,
            ParquetLayout(encoding, row_group_bytes=20_000, page_rows=16),
        )

    stored_rows = store.documents().orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in docs),
        encode_with_tiktoken(vocabulary_path, [text for _, text in docs]),
    )
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in stored_rows],
        [(doc_id, [*ids, 2]) for doc_id, ids in expected],
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in docs), key=in_id_order
    )
    stream = [token for row in stored_rows for token in row.token_ids]
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.token_ids
        for row in stored_rows
    )

    part_files = sorted(Path(output, "tokens").glob("part-*"))
    assert [
        token
        for path in part_files
        for ids in pq.read_table(path)["token_ids"].to_pylist()
        for token in ids
    ] == stream
    metadata = pq.read_metadata(part_files[1])
    doc_id_chunk = metadata.row_group(0).column(0)
    token_ids_chunk = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 1 and used in token_ids_chunk.encodings
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index

    doc_aligned_range = (stored_rows[7].start, stored_rows[9].start)
    out_of_bounds_range = (len(stream) - 3, 10**9)
    for start, stop in [
        (0, 1),
        (5, 5),
        doc_aligned_range,
        (1000, len(stream) // 2),
        out_of_bounds_range,
    ]:
        range_rows = store.stretch(start, stop).orderBy("start").collect()
        assert [token for row in range_rows for token in row.token_ids] == stream[
            start:stop
        ]
    plan = get_executed_plan(store.documents().where("doc_id = 7").select("n_tokens"))
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_input_returns_no_rows_and_store_rejects_overwrite(spark, output):
    empty_df = create_corpus_df(spark, [])
    store = TokenStore(spark, output)
    assert (
        count_tokens(empty_df, resolve_vocabulary_path(COUNTING_VOCABULARY)).collect()
        == []
    )
    assert (
        encode_texts(empty_df, resolve_vocabulary_path(ENCODING_VOCABULARY)).collect()
        == []
    )
    store.write(empty_df, resolve_vocabulary_path(STORAGE_VOCABULARY), 2)
    assert store.documents().collect() == store.stretch(0, 9).collect() == []
    with pytest.raises(ConfigurationError):
        store.write(empty_df, resolve_vocabulary_path(STORAGE_VOCABULARY), 2)
