"""The corpus operators applied to whole tables of a corpus folder.

Every query takes the session and the folder with the tables ``documents``,
``pages``, ``labels`` and ``embeddings``. Texts, spans and token ids are
reduced to counts and digests, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm import (
    byte_pairs,
    centroids,
    language,
    packing,
    personal_data,
    quality,
    secrets_scan,
    simhash,
    sketches,
    toxicity,
    vector_search,
    warc,
    whitening,
)
from lumenlake.llm.tables import unused_name
from lumenlake.session import new_work_dir

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SHINGLE_WORDS = 4
MOST_BITS = 4
TOXICITY_CATEGORIES = ("low_quality", "toxic")
TOXIC_FROM = 0.5
MATCHES = 5
CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2
VECTOR_LENGTH = 64
WHITENED_COMPONENTS = 8
GOOD_FROM = 0.5


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a public vocabulary in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets_scan.find_secrets(_table(spark, corpus_dir, "documents"))
    plain = F.filter("secrets", lambda s: s["kind"] != secrets_scan.INFERRED)
    return found.select(
        "doc_id",
        *(_count(plain, kind) for kind in secrets_scan.KINDS),
        F.sha2(_written(plain), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, corpus_dir, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    return found.select(
        "doc_id",
        *(_count(certain, kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(_written(certain), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The place of every document's pieces in packed training sequences."""
    pieces = packing.cut_documents(
        _table(spark, corpus_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), END_TOKEN, SEQUENCE_TOKENS
    )
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_table(spark, corpus_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Token counts, and digests of each document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(_table(spark, corpus_dir, "documents"), ranks, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, corpus_dir, "documents")
    dictionaries = language.learn_dictionaries(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language.language_of(dictionaries)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every page's capture, read back from the web archives that the pages are written to.

    If the table has no capture times, page n counts as captured n seconds after
    the start of 2024, begun anew every 10^9 pages.
    """
    pages = _table(spark, corpus_dir, "pages")
    if "captured_at" not in pages.columns:
        second = F.lit(1_704_067_200) + F.pmod("page_id", F.lit(1_000_000_000))
        pages = pages.withColumn("captured_at", F.timestamp_seconds(second))
    folder = new_work_dir(spark, "archives")
    warc.write_archives(pages, folder)
    history = warc.capture_history(spark, folder)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, *(column for column in history.columns if column not in first))


def _toxicity_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    labels = _table(spark, corpus_dir, "labels")
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's probability of being low in quality and toxic, and whether it counts as toxic."""
    docs = _table(spark, corpus_dir, "documents")
    chain = toxicity.fit_chain(docs, _toxicity_labels(spark, corpus_dir), TOXICITY_CATEGORIES)
    found = docs.select("doc_id", toxicity.probabilities(chain, TOXICITY_CATEGORIES)("text").alias("p"))
    return found.select(
        "doc_id",
        (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"),
        F.col("p.toxic").alias("p_toxic"),
        F.col("p.low_quality").alias("p_low_quality"),
    )


def version_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    compared = sketches.compare_versions(_table(spark, corpus_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five best matches for every fiftieth vector among all others."""
    vectors = _table(spark, corpus_dir, "embeddings")
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), MATCHES)


def vector_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every vector's cluster and distance, each cluster's sum of distances and a digest of its centroid."""
    vectors = _table(spark, corpus_dir, "embeddings")
    found = centroids.cluster_vectors(vectors, CLUSTERS, CLUSTER_ROUNDS, VECTOR_LENGTH, CLUSTER_SEED)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's probability of good quality; a third of the documents is held out from learning."""
    docs, labels = _table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "labels")
    model = quality.fit_model(docs, labels.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), quality.scorer(model)("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def whitened_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every vector's first whitened components, with how well they are whitened."""
    return whitening.whiten(_table(spark, corpus_dir, "embeddings"), WHITENED_COMPONENTS)


def clear_language(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents whose language is clear, learned from their own labels.

    If no labelled document has words to learn from, no language can be told
    from another, and every document with a letter stays.
    """
    dictionaries = language.learn_dictionaries(docs)
    if not any(dictionaries.values()):
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    return docs.where(language.language_of(dictionaries)("text")["accepted"])


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents that are not toxic by a classifier chain fitted on the corpus's labels."""
    chain = toxicity.fit_chain(docs, _toxicity_labels(spark, corpus_dir), TOXICITY_CATEGORIES)
    return docs.where(toxicity.probabilities(chain, TOXICITY_CATEGORIES)("text")["toxic"] < TOXIC_FROM)


def one_of_each_group(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id, then the smallest digest of its text.

    Ids need not be unique or set, as groups depend on the texts alone. A null
    id comes after all others.
    """
    row = unused_name(docs.columns, "row")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    keyed = docs.withColumn(row, F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", digest.alias("digest")))
    groups = simhash.near_duplicates(keyed, SHINGLE_WORDS, MOST_BITS, doc_id=row)
    kept = groups.select(F.col("component_id").alias(row)).distinct()
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)


def without_personal_data(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and their new lengths."""
    spans = personal_data.personal_spans(F.col("text"))
    cleaned = docs.withColumn("text", personal_data.redacted(F.col("text"), spans))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents' token ids and their places in packed training sequences."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), END_TOKEN, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)
