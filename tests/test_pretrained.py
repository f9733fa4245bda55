"""Tests for user-supplied pretrained models, using small stub models."""

import json

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from mailmill.models.onnx import OnnxEncoder, OnnxTagger, onnx_detector
from mailmill.models.pretrained import (
    PretrainedDetector,
    PretrainedEncoder,
    PretrainedTagger,
)
from mailmill.plans import analyses
from mailmill.queries import entities, pretrained
from tests.plain_models import ReferenceModel
from tests.support import (
    make_emails_df,
    collect_as_dict,
    stored,
    make_texts_df,
    collect_sorted_tuples,
    words,
)


def test_entities_are_not_split_at_window_boundaries(spark):
    def load_model():
        def tag_window(window):
            assert len(window) <= 10
            prev_words = [None, *window]
            next_words = [*window[1:], None]
            is_begin = [
                word == "Ada" and next_word == "Marsh"
                for word, next_word in zip(window, next_words)
            ]
            is_inside = [
                word == "Marsh" and prev_word == "Ada"
                for word, prev_word in zip(window, prev_words)
            ]
            return [
                "B-PER" if b else "I-PER" if i else "O"
                for b, i in zip(is_begin, is_inside)
            ]

        return lambda windows: [tag_window(window) for window in windows]

    texts_df = make_texts_df(
        spark, *("x " * n + "Ada Marsh Ada Marsh" for n in range(30)), "", None
    )
    mentions_df = PretrainedTagger(
        load_model, window_words=10, batch_size=4, margin=2
    ).tag(texts_df)
    assert set(collect_sorted_tuples(mentions_df)) == {
        (n, n + offset, 2, "Ada Marsh", "PER") for n in range(30) for offset in (0, 2)
    }


def test_tags_are_merged_by_type_and_adjacency(spark):
    tagger = PretrainedTagger(lambda: lambda windows: windows)
    mentions_df = tagger.tag(
        make_texts_df(spark, "I-LOC I-LOC I-PER O I-PER B-MISC I-MISC B-ORG B-ORG")
    )
    assert [row[1:3] + row[4:] for row in collect_sorted_tuples(mentions_df)] == [
        (0, 2, "LOC"),
        (2, 1, "PER"),
        (4, 1, "PER"),
        (7, 1, "ORG"),
        (8, 1, "ORG"),
    ]


def test_embedding_covers_full_text(spark, store):
    encoder = PretrainedEncoder(
        lambda: lambda windows: [[np.mean(list(map(int, w))), 1.0] for w in windows], 4
    )
    store.add_emails(
        make_emails_df(
            spark,
            {"body": " ".join(map(str, range(11)))},
            {"body": " "},
            {"body": None},
        )
    )
    analyses.add_embeddings(store, encoder)
    assert collect_as_dict(store.embeddings.read(), "id", "embedding") == {
        1: [5.0, 1.0],
        2: None,
        3: None,
    }


def test_detector_predicts_majority_language(spark):
    detector = PretrainedDetector(
        lambda: lambda windows: [(w[0], 0.0 if w[0] == "xx" else 0.9) for w in windows],
        2,
    )
    predictions_df = detector.predict(
        make_texts_df(spark, "en en de de de", "xx", "1 2", None)
    )
    assert collect_as_dict(predictions_df, "id", "prediction") == {
        0: "de",
        1: "und",
        2: "und",
        3: "und",
    }


def field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data


def export_onnx_model(
    model_dir, outputs: dict[str, list[float]], labels: list[str]
) -> str:
    """Write an ONNX model that looks up one output per WordPiece token, along with its tokenizer and labels."""
    table = np.array(list(outputs.values()), "<f4")
    weights = (
        b"".join(field(1, dim) for dim in table.shape)
        + field(2, 1)
        + field(8, "table")
        + field(9, table.tobytes())
    )
    node = (
        field(1, "table")
        + field(1, "input_ids")
        + field(2, "output")
        + field(4, "Gather")
    )
    graph = field(1, node) + field(2, "lookup") + field(5, weights)
    for field_number, name, element_type in ((11, "input_ids", 7), (12, "output", 1)):
        graph += field(
            field_number, field(1, name) + field(2, field(1, field(1, element_type)))
        )
    (model_dir / "model.onnx").write_bytes(
        field(1, 8) + field(7, graph) + field(8, field(2, 13))
    )

    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(outputs)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    if "[CLS]" in outputs:
        tokenizer.post_processor = processors.TemplateProcessing(
            "[CLS] $A", special_tokens=[("[CLS]", 1)]
        )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(labels))})
    )
    return str(model_dir)


def test_onnx_tagger_uses_first_subword_and_handles_token_overflow(spark, tmp_path):
    token_logits = {
        "[UNK]": [1, 0, 0],
        "[CLS]": [0, 1, 0],
        "A": [0, 1, 0],
        "##da": [1, 0, 0],
        "Marsh": [0, 0, 1],
    }
    tagger = OnnxTagger(
        spark,
        export_onnx_model(tmp_path, token_logits, ["O", "B-PER", "I-PER"]),
        max_tokens=4,
    )
    mentions_df = tagger.tag(make_texts_df(spark, "x x Ada Marsh " * 100, "x"))
    assert set(collect_sorted_tuples(mentions_df)) == {
        (0, 4 * n + 2, 2, "Ada Marsh", "PER") for n in range(100)
    }


def test_onnx_encoder_and_detector_pool_all_tokens_except_padding(spark, tmp_path):
    path = export_onnx_model(
        tmp_path, {"[UNK]": [9, 9], "the": [3, 0], "der": [0, 3]}, ["en", "de"]
    )
    texts_df = make_texts_df(spark, "the " * 100 + "der " * 200, "the")
    embeddings = collect_as_dict(
        OnnxEncoder(spark, path, max_tokens=7).embed(texts_df), "id", "embedding"
    )
    assert embeddings == {0: pytest.approx([1, 2], abs=1e-5), 1: [3, 0]}
    predictions_df = onnx_detector(spark, path, window_words=10).predict(texts_df)
    assert collect_as_dict(predictions_df, "id", "prediction") == {0: "de", 1: "en"}


def test_embedding_query_accepts_large_custom_model(spark, archive, tmp_path):
    token_vectors = (
        {"[UNK]": [0.0]} | {f"filler{n}": [0.0] for n in range(25_000)} | {"the": [1.0]}
    )
    embeddings = collect_as_dict(
        pretrained.embed_emails_pretrained(
            spark, archive, export_onnx_model(tmp_path, token_vectors, [])
        ),
        "id",
        "embedding",
    )
    tokens_by_id = {row["id"]: words(row["body"]) for row in stored(archive, "emails")}
    for email_id, tokens in tokens_by_id.items():
        assert embeddings[email_id] == (
            pytest.approx([tokens.count("the") / len(tokens)], abs=1e-6)
            if tokens
            else None
        )


def test_archive_tagger_finds_most_known_entities_at_correct_offsets(spark, archive):
    tokens_by_id = {row["id"]: words(row["body"]) for row in stored(archive, "emails")}
    mentions = collect_sorted_tuples(pretrained.tag_entities_pretrained(spark, archive))
    assert all(
        " ".join(tokens_by_id[email_id][start : start + size]) == chunk
        for email_id, start, size, chunk, _ in mentions
    )
    known_mentions = set(
        collect_sorted_tuples(entities.tag_entity_mentions(spark, archive))
    )
    assert len(known_mentions.intersection(mentions)) > len(known_mentions) / 2
    assert max(start for _, start, *_ in mentions) > 1000


def test_tagger_matches_windowed_reference_model(spark, archive):
    reference_tagger = ReferenceModel(archive, "tagger")
    expected = [
        (row["id"], *chunk)
        for row in stored(archive, "emails")
        for chunk in reference_tagger.chunks(row["body"])
    ]
    assert sorted(
        collect_sorted_tuples(pretrained.tag_entities_pretrained(spark, archive))
    ) == sorted(expected)


def test_tagger_handles_texts_ending_at_or_near_window_boundary(
    spark, archive, model_folders
):
    tokens = ["Tessivane", "Works", "and", "Port"] * 90
    reference_tagger = ReferenceModel(archive, "tagger")
    texts = ["\u2003".join(tokens[:size]) for size in range(1, len(tokens))]
    mentions_df = OnnxTagger(spark, model_folders["tagger"]).tag(
        make_texts_df(spark, *texts, None, " ")
    )
    assert sorted(collect_sorted_tuples(mentions_df)) == [
        (text_id, *chunk)
        for text_id, text in enumerate(texts)
        for chunk in reference_tagger.chunks(text)
    ]


def test_model_identity_depends_on_content_and_settings_not_path(spark, tmp_path):
    identities = []
    for name, score, max_tokens in [
        ("first", 1, 8),
        ("copy", 1, 8),
        ("other", 2, 8),
        ("shorter", 1, 4),
    ]:
        (tmp_path / name).mkdir()
        identities.append(
            OnnxEncoder(
                spark,
                export_onnx_model(tmp_path / name, {"[UNK]": [score]}, []),
                max_tokens,
            ).identity
        )
    assert identities[0] == identities[1] and len(set(identities)) == 3


def test_archive_encoder_returns_same_embedding_for_duplicate_bodies(spark, archive):
    embeddings = collect_as_dict(
        pretrained.embed_emails_pretrained(spark, archive), "id", "embedding"
    )
    embedding_by_body = {}
    for row in stored(archive, "emails"):
        vector = embeddings[row["id"]]
        assert len(vector or ()) == (32 if words(row["body"]) else 0)
        assert vector == pytest.approx(
            embedding_by_body.setdefault(row["body"], vector), abs=1e-5
        )


def test_archive_detector_mostly_matches_stored_language_codes(spark, archive):
    predictions = collect_as_dict(
        pretrained.detect_language_pretrained(spark, archive), "id", "lang"
    )
    assert (
        len(predictions) == len(stored(archive, "emails"))
        and None not in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions.get(row["id"]) == row["lang"]
                for row in stored(archive, "email_language")
            ]
        )
        > 0.7
    )
