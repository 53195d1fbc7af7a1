"""From raw documents to token ids: the preparation of a training corpus.

Each stage takes what the one before kept and drops documents as a whole:

1. language          documents whose language is not recognised go
2. quality           short and repetitive documents go
3. near-duplicates   one document of each group of near copies stays
4. decontamination   documents with a passage of a benchmark item go
5. encoding          texts become token ids

`run` writes every stage as Parquet to shared storage and reads it back, so a
lost executor never repeats an earlier stage.  The vocabulary is the file
`byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import encode_texts
from salesmart.llm.decontaminate import decontaminate
from salesmart.llm.language_id import fit_languages, keep_known_languages
from salesmart.llm.repetition import keep_good
from salesmart.llm.simhash import keep_one_of_each
from salesmart.session import scratch_folder

VOCABULARY = "byte_bpe_50k.json"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language learned from the labelled ones among them."""
    return keep_known_languages(docs, fit_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, whether or not ids are unique."""
    return keep_one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark table."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's doc_id, its token ids and their number."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
