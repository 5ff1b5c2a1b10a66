"""Test sentence embeddings with a toy encoder whose output can be computed by hand."""

import numpy as np
import pytest

from moodmill import jobs
from moodmill.operators.columns import MissingInputError
from tests.support import write_study

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = ["[PAD]", "[CLS]", "[UNK]", "rain", "sun"]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def make_token_count_encoder():
    """Build an ONNX model whose first hidden state holds the window's non-padding token counts."""

    def make_tensor(name, dtype, values):
        return encode_protobuf_message(
            *((1, dim) for dim in values.shape),
            (2, dtype),
            (8, name),
            (9, values.tobytes())
        )

    def make_value_info(name, dtype):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, dtype))))),
        )

    reverse_attr = encode_protobuf_message((1, b"reverse"), (3, 1), (20, 2))
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, b"table"), (1, b"input_ids"), (2, b"one_hot"), (4, b"Gather")
            ),
        ),
        (
            1,
            encode_protobuf_message(
                (1, b"one_hot"),
                (1, b"axis"),
                (2, b"states"),
                (4, b"CumSum"),
                (5, reverse_attr),
            ),
        ),
        (2, b"counting"),
        (5, make_tensor(b"table", 1, np.diag([0, 1, 1, 1, 1]).astype("<f4"))),
        (5, make_tensor(b"axis", 7, np.array(1, "<i8"))),
        (11, make_value_info(b"input_ids", 7)),
        (12, make_value_info(b"states", 1)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 14)))
    )


def test_long_posts_are_encoded_without_truncation(spark, tmp_path):
    texts = ["Rain, rain and SUN!", None, "fog", "rain " * 511 + "sun"]
    posts = [{"post_id": post_id, "text": text} for post_id, text in enumerate(texts)]
    data_dir = write_study(tmp_path, posts=posts, segment_words=[])
    with pytest.raises(MissingInputError, match="model.onnx"):
        jobs.posts_sentence_vectors(spark, data_dir)

    token_ids = {token: token_id for token_id, token in enumerate(VOCABULARY)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(token_ids, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    cls_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.post_processor = cls_processor
    (tmp_path / "sentence_encoder").mkdir()
    tokenizer.save(str(tmp_path / "sentence_encoder" / "tokenizer.json"))
    (tmp_path / "sentence_encoder" / "model.onnx").write_bytes(
        make_token_count_encoder()
    )

    vectors = dict(jobs.posts_sentence_vectors(spark, data_dir).collect())
    assert [vectors[i] for i in range(3)] == [
        [0, 1, 0, 2, 1],
        [0, 1, 0, 0, 0],
        [0, 1, 1, 0, 0],
    ]
    assert vectors[3] == pytest.approx([0, 1, 0, 511 * 512 / 514, 2 / 514])
