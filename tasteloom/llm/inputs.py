"""Input tables and tokenizer paths for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` with all its columns. The jobs use the following tables and columns:

    - ``documents``: ``doc_id``, ``text``, and ``lang`` for training the language classifier
    - ``labels``: ``doc_id``, ``quality`` (1 good, 0 bad)
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    - ``secret_samples`` (optional): ``value``, ``is_random``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(path: str) -> str:
    """Return ``path`` unchanged if it includes a directory, and otherwise resolve it against ``$TOKENIZER_DIR``."""
    if os.path.dirname(path):
        return path
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"give the whole path of {path}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], path)
