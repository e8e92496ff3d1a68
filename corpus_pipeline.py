"""Corpus preprocessing pipeline: four filter stages followed by tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. Filters return rows of `docs` unchanged.

Edge cases: the first stage drops texts that are null, empty or contain no letters, and the second
removes duplicate rows. Rows with a null `lang` do not contribute to language model training but are
filtered normally. So are rows with a null `doc_id`, which rank last in tie-breaks. Extra columns
pass through the filters regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.llm.decontamination import drop_contaminated
from shiftledger.llm.exact_duplicates import drop_exact_duplicates
from shiftledger.llm.languages import drop_unidentified, fit_language_model
from shiftledger.llm.near_duplicates import drop_near_duplicates
from shiftledger.llm.queries import PIECE_MODEL, piece_digests, resolve_tokenizer_path
from shiftledger.llm.sentence_pieces import with_piece_ids
from shiftledger.llm.tables import BENCHMARK, DOCUMENTS
from shiftledger.sources.workspace import stage_as_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the corpus and drop documents it cannot confidently classify."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, 0.8 similarity cutoff)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `piece_ids`, with a token count and digests of IDs and decoded text."""
    texts = docs.select("doc_id", "text")
    encoded = with_piece_ids(texts, resolve_tokenizer_path(PIECE_MODEL), decode=True)
    return encoded.select("doc_id", *piece_digests(), "piece_ids")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs
