"""Test encoding, section attribution, packing and token files, using full-text tokenization as the reference."""

import shutil
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from mailmill.llm import pfor, queries, token_files, tokens
from mailmill.llm.packing import Piece, SumOfSquaresPacker, pack_sequences
from mailmill.llm.token_counts import count_field_tokens, count_tokens
from mailmill.llm.token_files import (
    TokenFile,
    fetch_document,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    encode_texts,
    make_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    stored,
    tokenizer_path,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r.,!#)'é×÷日😀a1 \u0085  　  \x1c", "'s", "the", "<|endoftext|>"]


@cache
def encoder_and_tokenizer(name):
    return tokens.Encoder(
        Path(tokenizer_path(name)).read_text(), True
    ), Tokenizer.from_file(tokenizer_path(name))


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_encoding_matches_tokenizer_ids_and_offsets(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    encoded = encoder.encode(pa.array(texts))
    for n, (text, text_start) in enumerate(
        zip(texts, accumulate(map(len, texts), initial=0))
    ):
        expected = tokenizer.encode(text, add_special_tokens=False)
        span = slice(*encoded.bounds[n : n + 2])
        assert encoded.ids[span].tolist() == expected.ids
        assert (
            list(
                zip(encoded.starts[span] - text_start, encoded.ends[span] - text_start)
            )
            == expected.offsets
        )


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    encoder = tokens.Encoder(Path(tokenizer_path()).read_text())
    texts = [generate_text(200, seed) for seed in range(5)]
    assert [encoder.encode(pa.array([text])).ids.tolist() for text in texts] == [
        encoding.ids for encoding in encode_texts(texts)
    ]


@pytest.mark.parametrize("rule", ["first", "last", "middle", "proportional"])
def test_section_counts_follow_attribution_rule(spark, rule):
    spans = [
        ("a", 0, 2),
        ("b", 2, 11),
        ("c", 11, None),
        ("nested", 5, 6),
        ("backwards", 9, 3),
        ("far", 10**6, 10**7),
    ]
    sections = array(
        *(
            struct(*map(lit, span)).cast("struct<n: string, s: long, e: long>")
            for span in spans
        )
    )
    docs = with_conflicting_columns(
        make_df(spark, edge_case_rows()), "n_tokens", "sections"
    )
    rows = count_tokens(docs, sections, rule).collect()
    assert len(rows) == len(edge_case_rows())
    for row, encoding in zip(rows, encode_texts(row.text for row in rows)):
        assert (
            row.n_tokens
            == len(encoding.ids)
            == pytest.approx(sum(section.tokens for section in row.sections[:3]))
        )
        for (_, low, high), section in zip(spans, row.sections):
            char_range = range(low, 10**9 if high is None else high)
            weight_fns = {
                "first": lambda start, end: start in char_range,
                "last": lambda start, end: end - 1 in char_range,
                "middle": lambda start, end: (start + end - 1) // 2 in char_range,
                "proportional": lambda start, end: sum(
                    pos in char_range for pos in range(start, end)
                )
                / (end - start),
            }
            assert section.tokens == pytest.approx(
                sum(weight_fns[rule](*span) for span in encoding.offsets)
            )
            assert section.crossing == sum(
                0 < weight_fns["proportional"](*span) < 1 for span in encoding.offsets
            )


def test_fields_are_concatenated_before_encoding(spark):
    docs = spark.createDataFrame(
        [(1, "Hello", "world"), (2, None, None)],
        "doc_id long, title string, body string",
    )
    first, second = (
        count_field_tokens(docs, ["title", "body"], " ", rule="first")
        .orderBy("doc_id")
        .collect()
    )
    # The ' world' token starts at the separator, which belongs to the title.
    assert [
        (section.name, section.tokens, section.crossing) for section in first.sections
    ] == [("title", 2, 1), ("body", 1, 1)]
    assert second.text == "  " and second.n_tokens == sum(
        section.tokens for section in second.sections
    )


def test_handles_null_sections_and_empty_input(spark):
    null_sections = lit(None)
    assert sort_rows(
        count_tokens(make_df(spark, [(1, "a b")]), null_sections).collect()
    ) == [(1, "a b", 2, [])]
    assert count_tokens(make_df(spark, []), null_sections).collect() == []
    assert pack_sequences(make_df(spark, [])).collect() == []


def test_corpus_section_counts_sum_to_document_total(spark, archive):
    docs = stored(archive, "documents")
    expected = {
        doc["doc_id"]: len(encoding.ids)
        for doc, encoding in zip(docs, encode_texts(doc["text"] for doc in docs))
    }
    rows = queries.tokens_by_section(spark, archive).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == expected
    assert all(
        row.first_line_tokens + row.body_tokens + row.last_line_tokens == row.n_tokens
        for row in rows
    )


def test_tokens_are_attributed_to_sections_by_midpoint(spark, tmp_path):
    texts = [text or "" for _, text in edge_case_rows()] + [
        f"{generate_text(n, n)} \n\n {generate_text(9, n)}.\n end" for n in range(12)
    ]
    make_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.tokens_by_section(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text, encoding in zip(rows, texts, encode_texts(texts), strict=True):
        body_start, last_line_start = (
            (text.find("\n") + 1, text.rfind("\n") + 1)
            if "\n" in text
            else (len(text),) * 2
        )
        midpoints = [(start + end - 1) // 2 for start, end in encoding.offsets]
        sections = [
            (midpoint >= body_start) + (midpoint >= last_line_start)
            for midpoint in midpoints
        ]
        assert [row.first_line_tokens, row.body_tokens, row.last_line_tokens] == list(
            map(sections.count, range(3))
        )


@given(st.lists(st.integers(1, 12), max_size=80))
@settings(deadline=None)
def test_every_placement_minimises_the_sum_of_squares(sizes):
    packer = SumOfSquaresPacker(12)
    for size in sizes:
        costs = []
        for level in range(13 - size):
            if level == 0 or packer.levels[level]:
                candidate_levels = packer.levels.copy()
                candidate_levels[[level, level + size]] += [-1, 1]
                costs.append((candidate_levels[1:12] ** 2).sum())
        list(packer.add(Piece(0, 0, size, np.zeros(size))))
        assert (packer.levels**2).sum() == min(costs)
    assert all(
        0 < sum(len(piece.ids) for piece in window) <= 12 for window in packer.finish(0)
    )


@pytest.mark.parametrize("max_padding", [0, 100])
def test_packed_sequences_contain_every_token_exactly_once(spark, max_padding):
    rows = edge_case_rows() + [(n, generate_text(n % 40, n)) for n in range(100, 400)]
    docs = with_conflicting_columns(make_df(spark, rows), "stream", "sequence_id")
    sequences = pack_sequences(
        docs, 100, end_id=1, pad_id=7, max_padding=max_padding, stream_bytes=100_000
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual = []
    for row in sequences:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids[row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        )
        offsets = list(accumulate((piece.length for piece in row.pieces), initial=0))
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == offsets
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            actual += [
                (doc_id, doc_tokens, start + n, ids[offset + n]) for n in range(length)
            ]
            assert max_padding < 100 or start % 100 == 0
    expected = [
        (doc_id, [*encoding.ids, 1])
        for (doc_id, _), encoding in zip(rows, encode_texts(text for _, text in rows))
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )


def test_corpus_packs_with_under_one_percent_padding(spark, archive):
    docs = stored(archive, "documents")
    ids_by_doc = {
        doc["doc_id"]: [*encoding.ids, 1]
        for doc, encoding in zip(docs, encode_texts(doc["text"] for doc in docs))
    }
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for row in queries.packing_layout(spark, archive).orderBy("start").collect():
        assert (row.start, row.doc_tokens) == (
            tokens_per_doc[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            as_bytes(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        )
        tokens_per_doc[row.doc_id] += row.length
        tokens_per_sequence[row.sequence_id] += row.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(tokens_per_sequence.values()) == 2048 and sum(
        tokens_per_sequence.values()
    ) > 0.99 * 2048 * len(tokens_per_sequence)


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.integers(1000, 1020) | st.just(2**32 - 1),
        min_size=1,
        max_size=600,
    ),
    st.sampled_from([0, 50, 90, 100]),
)
@settings(deadline=None)
def test_pfor_encoding_round_trips(values, percentile):
    data, sizes = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(data, np.cumsum(sizes) - sizes)[: len(values)].tolist() == values


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = np.array([5000 + n % 8 for n in range(255)] + [10**9], np.uint32)
    assert pfor.encode(values)[1].tolist() == [7 + 256 * 3 // 8 + 1 + 4]


@pytest.fixture(params=["tasks", "spark"])
def either_reader(request, monkeypatch):
    """List and open token files either in tasks or with Spark's reader, used for file systems Arrow doesn't support."""
    if request.param == "spark":
        monkeypatch.setattr(
            token_files.Location,
            "of",
            lambda folder: token_files.Location("unknown://host/folder"),
        )
    return request.param


def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path, either_size):
    rows = edge_case_rows() + [(n, generate_text(n * 30, n)) for n in range(100, 130)]
    write_token_files(
        with_conflicting_columns(make_df(spark, rows), "part", "start"),
        str(tmp_path / "t"),
        9,
        file_tokens=500,
    )
    actual = read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    doc_ids, texts = zip(*rows)
    expected = (
        (doc_id, as_bytes([*encoding.ids, 9]))
        for doc_id, encoding in zip(doc_ids, encode_texts(texts))
    )
    assert sort_rows((row.doc_id, bytes(row.token_ids)) for row in actual) == sort_rows(
        expected
    )


@pytest.mark.parametrize("hot_id", [None, -(2**63), 500, 2**63 - 1])
def test_sort_reads_each_text_once_and_splits_hot_key_across_partitions(spark, hot_id):
    n_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(numbers: pa.Array) -> pa.Array:
        n_read.add(len(numbers))
        return numbers.cast(pa.string())

    doc_id = when(col("id") % 2 == 0, lit(hot_id).cast("long")).when(
        col("id") > 9, col("id")
    )
    docs = spark.range(6000, numPartitions=2).select(
        doc_id.alias("doc_id"), count_reads("id").alias("text")
    )
    rows = (
        token_files._sort_documents(docs)
        .select("doc_id", xxhash64("text"), spark_partition_id())
        .collect()
    )
    assert len(rows) == n_read.value == 6000
    assert rows == sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert np.bincount([partition_id for _, _, partition_id in rows]).max() < 1800


def test_token_file_supports_range_reads_without_spark(spark, tmp_path):
    write_token_files(make_df(spark, [(1, generate_text(900, 1))]), str(tmp_path / "t"))
    content = max(
        (path.read_bytes() for path in (tmp_path / "t/shards").glob("part-*")), key=len
    )
    assert (
        TokenFile(content).tokens(300, 1000).tolist()
        == encode_texts([generate_text(900, 1)])[0].ids[300:1000]
    )
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(content[:-5])


@pytest.mark.parametrize("damage", ["missing", "added", "altered", "miscounted"])
def test_read_fails_on_manifest_mismatch(spark, tmp_path, either_reader, damage):
    write_token_files(
        make_df(spark, [(n, generate_text(50, n)) for n in range(9)]),
        str(tmp_path / "t"),
    )
    target_shard = max(
        (tmp_path / "t/shards").glob("part-*"), key=lambda path: path.stat().st_size
    )
    ignore = shutil.ignore_patterns("*.crc", *[target_shard.name] * (damage != "added"))
    shutil.copytree(tmp_path / "t", tmp_path / "copy", ignore=ignore)
    if damage != "missing":
        # Deliberately corrupt the shard by flipping one bit.
        content = bytearray(target_shard.read_bytes())
        token_count_last_digit_offset = 46
        content[token_count_last_digit_offset if damage == "miscounted" else -9] ^= 1
        (
            tmp_path
            / "copy/shards"
            / ("part-x" if damage == "added" else target_shard.name)
        ).write_bytes(content)
    with pytest.raises(Exception, match="the token file part-.* manifest"):
        read_token_files(spark, str(tmp_path / "copy")).collect()


def test_fetch_document_reads_only_the_matching_shard(
    spark, tmp_path, as_if_huge, either_reader
):
    rows = [
        *((2 * n, generate_text(40, n)) for n in range(60)),
        (30, "again"),
        (None, "no id"),
        (-(2**63), "least"),
    ]
    write_token_files(make_df(spark, rows), path := str(tmp_path / "t"))
    all_rows = read_token_files(spark, path).collect()
    for doc_id in (30, 31, 1000, -(2**63)):
        fetched_df = fetch_document(spark, path, doc_id)
        assert sort_rows(fetched_df.collect()) == sort_rows(
            row for row in all_rows if row.doc_id == doc_id
        )
        assert sum("/shards/" in file for file in fetched_df.inputFiles()) <= 1
    assert len(list((tmp_path / "t/shards").glob("part-*"))) > 4
    assert any(
        "/shards/" in file for file in read_token_files(spark, path).inputFiles()
    ) == (either_reader == "spark")

    for file in (tmp_path / "t/shards").glob("part-*"):
        if file.stat().st_size and not TokenFile(file.read_bytes()).places_of(30):
            file.write_text("deliberately ruined, for the test")
    assert fetch_document(spark, path, 30).count() == 2


def test_token_files_round_trip_empty_corpus(spark, tmp_path):
    write_token_files(make_df(spark, []), str(tmp_path / "t"))
    assert read_token_files(spark, str(tmp_path / "t")).collect() == []


def test_corpus_token_files_match_reference_tokenizer(spark, archive):
    docs = sorted(stored(archive, "documents"), key=lambda doc: doc["doc_id"])
    ids_per_doc = [
        [*encoding.ids, 0] for encoding in encode_texts(doc["text"] for doc in docs)
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = (
        (doc["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc, start, ids in zip(docs, starts, ids_per_doc)
    )
    assert sort_rows(
        queries.token_file_contents(spark, archive).collect()
    ) == sort_rows(expected)
