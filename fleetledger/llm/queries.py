"""Corpus operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import (collocations, decontamination, fingerprints, language, likelihood, lines, mixing, nearduplicates, packing,
                             quality, tokenfiles, toxicity, whitening)
from fleetledger.llm.tables import kept, remainder
from fleetledger.session import scratch_path
from fleetledger.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edits(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    filters = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), filters).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the numbers of its lines that occur before, exactly or nearly."""
    docs = _table(spark, folder, "documents")
    removed = lines.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("removed"))
    counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return counts.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, read back from the token files."""
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(TOKENIZER), END_ID)
    return tokenfiles.read_token_sums(spark, path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document, and its number of links."""
    return nearduplicates.join_similar(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = remainder("doc_id", 3) == 1
    weights = toxicity.learn(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), weights).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and word-frequency scores of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 1
    model = likelihood.learn(docs.where(~held_out), likelihood.load_pieces(tokenizer_file(PIECES)))
    return likelihood.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and whether they contaminate it."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    statistics = kept(quality.text_statistics(_table(spark, folder, "documents")), "statistics")
    held_out = remainder("doc_id", 5) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(statistics, quality.learn(statistics.join(labels, "doc_id"), "label"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of at most 4096, with a checksum of each piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most from their words' frequencies."""
    return collocations.collocations(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading components, a row for each component."""
    steps = whitening.whole_steps(_table(spark, folder, "embeddings"))
    model = whitening.learn(steps)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v)) for v in model.values / (model.trace or 1.0)])
    rows = whitening.apply(steps, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
