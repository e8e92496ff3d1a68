"""Predefined corpus queries with the signature `(spark, data_dir)`.

Each query runs one operator over a full table and reports a result for every document. Large
outputs are returned as digests so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.chat_layouts import as_record, with_turns
from shiftledger.llm.chat_templates import DEFAULT_TEMPLATE, format_conversations
from shiftledger.llm.decontamination import with_contamination
from shiftledger.llm.exact_duplicates import find_exact_duplicate_groups
from shiftledger.llm.languages import fit_language_model, with_language
from shiftledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from shiftledger.llm.quality import fit_quality_model, with_quality_score
from shiftledger.llm.repeated_spans import remove_repeated_spans
from shiftledger.llm.secrets import GENERIC_RULES, with_secrets
from shiftledger.llm.sentence_pieces import with_piece_ids
from shiftledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from shiftledger.llm.text_statistics import with_statistics
from shiftledger.llm.token_files import read_token_files, write_token_files
from shiftledger.sources.workspace import new_folder, stage_as_parquet

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def token_offsets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_folder(spark, "tokens")
    vocab_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        _read_texts(spark, data_dir), output_dir, vocab_path, end_id=1, by_word=True
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which member of its exact-duplicate group is kept."""
    return find_exact_duplicate_groups(_read_texts(spark, data_dir))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of both results."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = with_piece_ids(_read_texts(spark, data_dir), model_path, decode=True)
    return encoded_df.select("doc_id", *piece_digests())


def piece_digests() -> list[Column]:
    """Return columns for the length and digest of `piece_ids` and the digest of `decoded_text`."""
    return [
        _array_length("piece_ids").alias("n_tokens"),
        _array_digest(F.col("piece_ids").cast("array<string>"), ",").alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def chat_round_trip(messages: DataFrame) -> DataFrame:
    """Format messages (`conv_id`, `turn`, `role`, `text`), parse them back and summarise them.

    SHA-256 digests of separate parts cannot be combined, so unlike formatting, this report must
    collect the parts of a long conversation into one row. Single-part conversations are hashed
    before aggregation.
    """

    def summarise_parts(parts: Column) -> Column:
        lines = F.flatten(parts["lines"])
        loss_text = F.array_join(parts["loss"], "")
        return F.struct(
            _array_length(lines).alias("n_turns"),
            _array_digest(lines, "").alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
        )

    turns = DEFAULT_TEMPLATE.turns_of(F.col("formatted"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    masked_texts = DEFAULT_TEMPLATE.masked_texts(F.col("formatted"), F.col("loss_mask"))
    parts_df = format_conversations(
        with_turns(messages, as_record("role", "text"))
    ).withColumn(
        "read",
        F.struct(
            "part", lines.alias("lines"), F.array_join(masked_texts, "").alias("loss")
        ),
    )
    is_whole = F.col("is_whole")
    parsed_part = F.col("read")
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.max(F.when(is_whole, summarise_parts(F.array(parsed_part)))).alias("report"),
        F.sort_array(F.collect_list(F.when(~is_whole, parsed_part))).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    reports_df = conversations_df.withColumn(
        "report", F.coalesce("report", summarise_parts(F.col("parts")))
    )
    return reports_df.select("conv_id", "report.*", "formatted_chars")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))

    return with_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            _array_length(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        _array_digest(format_spans(filter_by_kind(*generic_kinds)), ",").alias(
            "base_sha256"
        ),
        F.array_join(format_spans("secrets"), ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from an earlier one, and hash the remaining words."""
    normalised_text = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    kept_words = F.trim(F.regexp_replace(normalised_text, "  +", " "))
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    return with_contamination(
        _read_texts(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        _array_digest("item_ids", ",").alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, of=3)
    features_df = stage_as_parquet(
        with_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(
        features_df, LABELS.read(spark, data_dir).filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return with_quality_score(features_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_length(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _array_digest(texts: Column | str, separator: str) -> Column:
    return F.sha2(F.array_join(texts, separator), 256)
