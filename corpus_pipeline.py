"""Convert raw documents into packed training sequences: filter, deduplicate, redact, pack.

    spark-submit corpus_pipeline.py INPUT OUTPUT

INPUT contains the ``documents`` and ``labels`` tables. Each stage is checkpointed to OUTPUT and read back
by the next stage, so rerunning with the same OUTPUT resumes after the last completed stage.
If INPUT also contains a ``secret_samples`` table, the secret detection model is trained on it.

Every stage returns empty output for empty input. All but the last preserve their input columns, including extras.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tasteloom.llm.bpe import BpeTokenizer
from tasteloom.llm.exact_dedup import drop_exact_duplicates
from tasteloom.llm.inputs import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tasteloom.llm.near_dedup import drop_near_duplicates
from tasteloom.llm.packing import GeneticPacker, tokenize_and_chunk
from tasteloom.llm.quality import drop_low_quality, fit_quality_model
from tasteloom.llm.secret_samples import load_training_samples
from tasteloom.llm.secret_scan import fit_secret_model, redact_secrets
from tasteloom.session import build_session
from tasteloom.sources.store import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty and long text is scored in full. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the smallest id.

    Null text is treated as empty, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_of_each_near_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles).

    Rows with a null id or no words never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` from the redacted text. No documents are dropped.

    Null text stays null and has a null length. Duplicate rows are redacted identically.
    """
    redacted = redact_secrets(
        docs, fit_secret_model(load_training_samples(docs, sf_dir))
    )
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *(f"`{name}`" for name in docs.columns)
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Null or empty text yields only the end-of-document id, and long text is split. Duplicate rows are each packed.
    """
    chunks = tokenize_and_chunk(
        docs,
        BpeTokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE)),
        END_OF_DOCUMENT_ID,
    )
    return GeneticPacker().pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_each_near_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks."""
    folder = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder.pin_settings({"input": str(sf_dir), "stages": [name for name, _ in STAGES]})
    for name, stage in STAGES:
        docs = folder.table(name).write_once(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("input", metavar="INPUT")
    parser.add_argument("output", metavar="OUTPUT")
    options = parser.parse_args()
    run(build_session(), options.input, options.output).drop("ids").show()
