"""Jobs over the ``documents``, ``pages``, ``conversations``, ``embeddings``, ``benchmark`` and
``labels`` tables below a folder.  Each takes ``(spark, base_dir)``, works on its whole table and
returns short digests of what the operators make, so that results can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.llm import (byte_bpe, chat_format, decontaminate, jaccard_join, language_id, personal_data, quality,
                        substring_dedup, token_alignment, vector_dedup, warc, whitening, word_bpe)
from rillet.session import scratch_path
from rillet.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
ALIGNED_RANKS, ALIGNED_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document.  A quarter of the documents, chosen by doc_id, is held out:
    nothing is learned from it, so its labels measure the accuracy."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_language_model(documents.where(~held_out))
    return language_id.predict_language(documents, model, F.col("doc_id"), held_out.alias("held_out"))


def passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the learned text, and
    whether the roles follow each other as the template allows."""
    formatted = chat_format.format_chats(conversations)
    back = chat_format.read_chats(formatted)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(said).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       _sha256(F.col("learned")).alias("loss_sha256"), "formatted_chars", "in_order")


def tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    path = byte_bpe.default_vocabulary(VOCABULARY)
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          _sha256(F.array_join("tokens", ",")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def word_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with a BPE over lower-case words and decode it again."""
    path = byte_bpe.default_vocabulary(WORD_TOKENIZER)
    decoded = word_bpe.decode_words(word_bpe.encode_words(read_table(spark, base_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def aligned_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how usual its links are."""
    aligned = token_alignment.align_tokens(
        read_table(spark, base_dir, "documents"), *map(byte_bpe.default_vocabulary, (ALIGNED_RANKS, ALIGNED_MODEL)))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(_sha256(F.col("groups"))).alias("groups_sha256")
    rated = token_alignment.rate_links(aligned.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", digest, "pairs", "times"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.jaccard_components(read_table(spark, base_dir, "documents"))


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each vector belongs to."""
    return vector_dedup.link_vectors(read_table(spark, base_dir, "embeddings"))


def white_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the eight directions in which all vectors vary most."""
    return whitening.whiten(whitening.fit_whitening(read_table(spark, base_dir, "embeddings")))


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    documents = read_table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train_number_judge(documents))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.PATTERNS), _sha256(listed("base")).alias("base_sha256"),
                        listed("spans").alias("spans"))


def leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document."""
    documents = read_table(spark, base_dir, "documents")
    model = quality.train_quality_model(documents, read_table(spark, base_dir, "labels"))
    return quality.score_quality(documents, model)


def page_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back,
    with length and digest of the content that is stored."""
    path = scratch_path(spark, "warc")
    warc.archive_pages(read_table(spark, base_dir, "pages"), path)
    return warc.archived_pages(warc.read_archive(spark, path))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
