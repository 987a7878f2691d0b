"""The corpus operators applied to a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns the
full result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tootlens.llm import alignment, bpe, language, licenses, mixing, near_duplicates, quality_rules, repeats, sharding, text_model, token_store, vector_search
from tootlens.llm.common import read_documents, tokenizer_file
from tootlens.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 40


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and every web page.

    Rows of documents carry ``doc_id``, rows of pages ``page_id``; both have
    ``language``, ``language_probability`` and ``kept``.
    """
    docs = read_documents(spark, data_dir)
    model = language.train(docs.select("text", language.primary_language(docs["lang"]).alias("language")))
    found = ["language", "language_probability", F.col("language_kept").alias("kept")]
    by_source = language.identify(docs, model, docs["text"], docs["lang"], docs["source"])
    pages = language.identify_pages(spark.read.parquet(table_path(data_dir, "pages")), model)
    none = F.lit(None).cast("long")
    return by_source.select("doc_id", none.alias("page_id"), *found).union(pages.select(none.alias("doc_id"), "page_id", *found))


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the learned rules keep it."""
    return quality_rules.filter_quality(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return licenses.scan(read_documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.taken_words(*mixing.mix(read_documents(spark, data_dir))).drop("text_key")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near-equal bytes."""
    placed = sharding.assign_shards(read_documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encode_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of what they decode to."""
    return bpe.round_trip_digests(read_documents(spark, data_dir), tokenizer_file(tokenizer_dir, RANK_FILE))


def write_token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id shards and report each one as read back from them."""
    return token_store.read_digests(token_store.write_tokens(read_documents(spark, data_dir), tokenizer_file(tokenizer_dir, TOKENIZER_FILE)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by two-word shingles, and the one that stays of each."""
    return near_duplicates.group_documents(read_documents(spark, data_dir), length=2).drop("text_key", "member_of")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of documents with smaller ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return repeats.remove_repeats(docs, with_text=False).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = text_model.score_documents(docs, ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under two tokenizers, aligned, with how widespread their links are."""
    files = [tokenizer_file(tokenizer_dir, name) for name in (TOKENIZER_FILE, PIECE_FILE)]
    return alignment.align_documents(read_documents(spark, data_dir), *files)
