"""From raw documents to training batches.

Five stages, each on all that the one before it kept: texts in no known
language go, one document of each near-duplicate group stays, passages that
the corpus repeats are cut, secrets are masked, and what is left is packed into
batches by length. Run it with

    python -c "import corpus_pipeline as p, tracelens.session as s; p.run(s.local_session(), '/data/corpus').write.parquet('/data/batches')"

where the folder holds `documents.parquet` (doc_id, text, lang, source,
n_chars) and TOKENIZER_DIR names the folder of the rank files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import language, packing, passages, secrets, simhash
from tracelens.llm.common import read_corpus
from tracelens.session import materialize

#: Fifty words of four letters, with the blanks after them.
PASSAGE_BYTES = 250


def _recounted(docs: DataFrame) -> DataFrame:
    """`docs` with `n_chars` equal to the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in none of the corpus's languages."""
    return language.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.one_per_component(docs, shingle=4, max_bits=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about fifty words and more that occur more than once."""
    return _recounted(passages.without_repeats(docs, PASSAGE_BYTES))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking tokens by a mark."""
    return _recounted(secrets.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of equal token budget with little padding."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents under `sf_dir`; each stage's result is
    stored, so a lost executor repeats one stage at most."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
