"""Sentence embeddings from a pretrained BERT-style encoder, computed in an Arrow UDF.

Requires the optional packages ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from moodmill.operators.batches import from_matrix
from moodmill.operators.columns import MissingInputError
from moodmill.session import ship_library
from moodmill.sources.folders import Folder

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
WINDOW_TOKENS = 512
WINDOWS_PER_BATCH = 32


def add_sentence_vectors(
    df: DataFrame, text_col: str, model_dir: str, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    """Add ``sentence_vector``, the encoder's last hidden state for the first (CLS) token.

    Texts longer than ``window_tokens`` are split into windows rather than truncated, and the
    window embeddings are averaged, weighted by token count. Spark copies ``model_dir`` to each
    executor once, and each Python worker loads it once.
    """
    folder = Folder(df.sparkSession, model_dir.rstrip("/"))
    if not (folder.holds(MODEL_FILE) and folder.holds(TOKENIZER_FILE)):
        raise MissingInputError(
            f"{model_dir} must hold {MODEL_FILE} and {TOKENIZER_FILE}."
        )
    ship_library(df.sparkSession)
    df.sparkSession.sparkContext.addFile(folder.path, recursive=True)
    folder_name = folder.path.rpartition("/")[2]

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        model, tokenizer = _load_encoder(SparkFiles.get(folder_name), window_tokens)
        encodings = tokenizer.encode_batch(texts.fill_null("").to_pylist())
        windows = [
            (i, window.ids)
            for i, enc in enumerate(encodings)
            for window in (enc, *enc.overflowing)
        ]
        # Sort windows by length to minimize padding within each batch.
        row_indices, token_ids = zip(
            *sorted(windows, key=lambda window: len(window[1]))
        )
        batches = (
            token_ids[i : i + WINDOWS_PER_BATCH]
            for i in range(0, len(token_ids), WINDOWS_PER_BATCH)
        )
        embeddings = np.vstack(
            [_compute_cls_embeddings(model, batch) for batch in batches]
        )
        row_indices = np.array(row_indices)
        lengths = np.array([len(window) for window in token_ids])
        vectors = np.zeros((len(texts), embeddings.shape[1]), np.float32)
        np.add.at(
            vectors,
            row_indices,
            embeddings
            * (lengths / np.bincount(row_indices, lengths)[row_indices])[:, None],
        )
        return from_matrix(vectors)

    return df.withColumn("sentence_vector", embed(text_col))


@cache
def _load_encoder(folder: str, window_tokens: int):
    import onnxruntime
    import tokenizers

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/{TOKENIZER_FILE}")
    tokenizer.no_padding()
    tokenizer.enable_truncation(window_tokens)
    return onnxruntime.InferenceSession(f"{folder}/{MODEL_FILE}", options), tokenizer


def _compute_cls_embeddings(model, windows: tuple[list[int], ...]) -> np.ndarray:
    mask = np.arange(len(windows[-1])) < np.array([[len(window)] for window in windows])
    input_ids = np.zeros(mask.shape, np.int64)
    input_ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": input_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": 0 * input_ids,
    }
    return model.run(
        None, {node.name: inputs[node.name] for node in model.get_inputs()}
    )[0][:, 0]
