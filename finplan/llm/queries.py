"""Jobs over the stored corpus tables: ``(spark, root) -> DataFrame`` with one row for each document, page, query or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.llm import (
    collocations,
    decontamination,
    filter_audit,
    language_id,
    mixing,
    nearest,
    packing,
    quality,
    secrets,
    simhash,
    token_files,
    toxicity,
    warc,
)
from finplan.plans.storage import run_folder

#: Documents with at least this score are predicted toxic.
TOXIC_SCORE = 0.7
#: Kinds of secrets that are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")
CAPTURE_DATE = "2026-01-01T00:00:00Z"
#: How much likelier a document labelled good, or bad, is taken into a mix than one without a label.
GOOD_WEIGHT, BAD_WEIGHT = 2.0, 0.5


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that learning must not see."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _joined_hash(names: Column) -> Column:
    return F.sha2(F.array_join(names, ","), 256)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    model = language_id.learn(docs.where(~_held_out(4, 2)))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted in flat token files that are written first."""
    where, end = token_files.write_token_files(read_table(spark, root, "documents"), run_folder(spark, "token_files"))
    # The counts come from few large blocks, so Spark would take them for a small table and broadcast them.
    counts = token_files.count_tokens(where, end).hint("merge")
    return where.join(counts, ["file", "document"]).select("doc_id", "tokens")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it passes."""
    good = read_table(spark, root, "labels").where("quality = 1")
    return quality.rate_quality(read_table(spark, root, "documents"), good)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, root, "documents")
    model = toxicity.learn_from_labels(docs, read_table(spark, root, "labels").where(~_held_out(3, 1)))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document are passages of benchmark items, and of which."""
    benchmark = read_table(spark, root, "benchmark")
    found = decontamination.find_benchmark_passages(read_table(spark, root, "documents"), benchmark, keep=["doc_id"])
    return decontamination.contamination(found).select(
        "doc_id", "n_words", "n_hit", "n_items", _joined_hash(F.col("items")).alias("items_sha256"), "contaminated"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it is read back from the web archives that are written first."""
    pages = warc.with_references(read_table(spark, root, "pages"))
    index = warc.write_archives(pages, run_folder(spark, "archives"), CAPTURE_DATE)
    return warc.read_archives(index).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, root, "documents"), keep=["doc_id"])
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    single = F.filter("spans", lambda s: s["kind"].isin(list(COUNTED_SECRETS)))
    return found.select(
        "doc_id",
        *map(count, COUNTED_SECRETS),
        F.sha2(secrets.span_list(single), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove in each language, in every order they can be applied in."""
    marks = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(read_table(spark, root, "documents"), marks)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight, good documents first."""
    weight = F.when(F.col("quality") == 1, GOOD_WEIGHT).when(F.col("quality") == 0, BAD_WEIGHT)
    quality = read_table(spark, root, "labels").select("doc_id", weight.alias("weight"))
    return mixing.mix(read_table(spark, root, "documents"), quality=quality)


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most often for their frequency."""
    return collocations.collocations(read_table(spark, root, "documents"))
