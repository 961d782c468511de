"""Turn raw documents into a training mix of token ids, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
the columns of the documents table; the last one writes the token files and
returns what they hold.  ``run`` writes every stage's result as Parquet in the
shared checkpoint folder and reads it again for the next stage.

Document ids may be missing or repeated: stages keep, drop and repeat rows by a number
that each gives to its own rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import decontamination, language, mixing, nearduplicates, tokenfiles
from fleetledger.llm.queries import END_ID, TOKENIZER, tokenizer_file
from fleetledger.llm.tables import kept
from fleetledger.session import scratch_path
from fleetledger.sources.tables import table_path

# A text is rejected if no language contains this share of its trigrams.
MIN_LANGUAGE_SCORE = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number ``_row`` that is the same whenever they are read again.

    Rows of files are numbered by a hash of file and position; of some billions, two may share a
    number and are then kept or dropped together.  Other rows are numbered in turn and written first.
    """
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    except AnalysisException:
        return kept(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the labelled documents teach."""
    # The documents travel in one column, so that theirs can't clash with the results.
    found = language.identify(docs.select("text", F.struct("*").alias("doc")), language.learn(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least id, if any has one."""
    rows = _numbered(docs)
    classes = nearduplicates.join_similar(rows, "_row").select("_row", "class_id").join(rows.select("_row", "doc_id"), "_row")
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of or more."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    rows = _numbered(docs)
    found = decontamination.find_passages(rows, benchmark, "_row").where(decontamination.is_contaminated()).select("_row")
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the weighted mix of sources does; repeats are rows of their own."""
    rows = _numbered(docs)
    # Shuffled by id or else by text, so that the mix doesn't depend on how the rows are stored.
    named = rows.withColumn("_name", F.coalesce(F.col("doc_id"), F.xxhash64("text")))
    taken = mixing.mix_sources(named, "_row", shuffle_by="_name").where("repeats > 0")
    copies = taken.select("_row", F.explode(F.sequence(F.lit(1), "repeats")).alias("_copy"))
    return rows.join(copies, "_row").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files of the mix; returns position, size and checksum of each document in them."""
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(docs, path, tokenizer_file(TOKENIZER), END_ID)
    return tokenfiles.read_token_sums(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
