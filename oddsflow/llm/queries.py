"""The jobs of this package over stored tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm.byte_pairs import BytePairs, read_ranks, round_trip
from oddsflow.llm.decontamination import find_contamination
from oddsflow.llm.labelled import held_out, labelled_sample
from oddsflow.llm.language import detect_language, fit_languages
from oddsflow.llm.mixing import mix_sources
from oddsflow.llm.near_duplicates import near_duplicate_groups
from oddsflow.llm.nearest import nearest_neighbours
from oddsflow.llm.personal_data import KINDS, find_personal_data, fit_tagger
from oddsflow.llm.quality import fit_quality, score_quality
from oddsflow.llm.repetition import find_repetition
from oddsflow.llm.sharding import shard_documents, text_bytes
from oddsflow.llm.token_alignment import align_tokenizers
from oddsflow.llm.token_counts import count_tokens
from oddsflow.sources.tables import table_path


def stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix weighted 5 : 2 : 1 takes of every document."""
    documents = stored(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "shard_words", "source")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equal bytes over all documents, with each document's place."""
    documents = (stored(spark, tables_dir, "documents")
                 .select("doc_id", "text", text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    return (shard_documents(documents)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies each document belongs to."""
    return near_duplicate_groups(stored(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    documents = stored(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, stored(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables_dir: str, per_language: int = 40) -> DataFrame:
    """The language of every document, learned from ``per_language`` labelled ones not held out."""
    documents = stored(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labels = documents.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(labelled_sample(labels, documents.select("doc_id", "text"), per_language))
    return (detect_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))


def document_quality(spark: SparkSession, tables_dir: str, per_label: int = 800) -> DataFrame:
    """The quality of every document, learned from ``per_label`` good and as many bad ones not held out."""
    documents = stored(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (stored(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label")))
    network = fit_quality(labelled_sample(labels, documents, per_label))
    return (score_quality(documents, network, "score")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """The content of ``path``, by default of the file ``name`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The byte-pair tokens of every document, and the text that they decode to, as digests."""
    encoding = BytePairs(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", ranks_file)))
    documents = stored(spark, tables_dir, "documents").select("doc_id", "text")
    return (round_trip(documents, encoding)
            .select("doc_id", (F.octet_length("round_trip.tokens") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("round_trip.tokens", 256).alias("ids_sha256"), F.sha2("round_trip.decoded", 256).alias("decoded_sha256")))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document how many passages repeat themselves, the one that does so most often, and digests of
    all runs and of the text without the repeats."""
    runs = F.col("repetition.runs")
    # The most turns, as exact fractions; the runs are in order, so the first one wins ties.
    longest = F.aggregate(runs, F.get(runs, F.lit(0)),
                          lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_repetition(documents.select("doc_id", "text")).withColumn("most", longest)
            .select("doc_id", F.size(runs).cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("repetition.collapsed", 256).alias("collapsed_sha256")))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, first_file: str | None = None, second_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are."""
    first, second = tokenizer_file("byte_bpe_50k.json", first_file), tokenizer_file("piece_bpe_32k.model", second_file)
    aligned = align_tokenizers(stored(spark, tables_dir, "documents").select("doc_id", "text"), first, second)
    digest = F.when(F.col("alignment.groups") == "", "").otherwise(F.sha2("alignment.groups", 256))
    return aligned.select("doc_id", *(f"alignment.{n}" for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), digest.alias("groups_sha256"))


def token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens per document under a stored vocabulary, by default one in the folder ``TOKENIZER_DIR``."""
    model = tokenizer_file("piece_bpe_32k.model", model_file)
    return count_tokens(stored(spark, tables_dir, "documents").select("doc_id", "text"), model).select("doc_id", "n_tokens")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = stored(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def personal_data(spark: SparkSession, tables_dir: str, sample: int = 1500) -> DataFrame:
    """Personal data in every document, with a network fitted on the texts of ``sample`` documents.

    The counts and ``base_sha256`` cover the fixed patterns, ``spans`` the network's additions as well.
    """
    documents = stored(spark, tables_dir, "documents").select("doc_id", "text")
    marked = documents.where(F.col("text").rlike(r"[0-9]")).select("doc_id", F.lit("digits").alias("label"))
    tagger = fit_tagger([row["text"] for row in labelled_sample(marked, documents, sample)])
    base = F.filter("personal_data", lambda s: ~s["added"])
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (find_personal_data(documents, tagger).withColumn("base", base)
            .select("doc_id", *map(number, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("personal_data").alias("spans")))
