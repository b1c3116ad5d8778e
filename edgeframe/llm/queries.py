"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.chat import conversation_digests, expand_replies
from edgeframe.llm.embedding_dedup import embedding_duplicates
from edgeframe.llm.manifest import audit_dataset, build_manifest
from edgeframe.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from edgeframe.llm.nearest import build_index, search_index
from edgeframe.llm.packing import chunk_documents, pack
from edgeframe.llm.quality import score_quality
from edgeframe.llm.repeats import remove_repeats
from edgeframe.llm.secrets import RULES, scan_secrets
from edgeframe.llm.simhash import as_hex, simhash_groups
from edgeframe.llm.token_store import read_token_store, write_token_store
from edgeframe.llm.tokens import tokenize, resolve_tokenizer_path
from edgeframe.llm.warc import extract_pages, read_archives, write_archives
from edgeframe.llm.whitening import fit_whitening, identity_error, to_fixed_point
from edgeframe.plans.checkpoints import materialize, new_scratch_path
from edgeframe.sources.tables import load_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 2048
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most 2 epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), total=1.5, max_epochs=2
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents with end token 0, chunk them to fit a sequence, and add checksums."""
    tokens = tokenize(docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0)
    return chunk_documents(tokens, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word usage and position in the training mix, alongside its target."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return build_training_mix(docs).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    scores = score_quality(
        docs, load_table(spark, data_dir, "labels"), *document_site()
    )
    return scores.select(
        "doc_id", "keep", "score", "text_score", "site_prior", "host_prior"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return embedding_duplicates(
        load_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, read them back, and summarise each record. Fails on corrupt records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        load_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    return extract_pages(read_archives(spark, archive_dir, strict=True)).select(
        "page_id",
        F.coalesce(F.length("payload"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals"""


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand each reply into an example, then compute conversation digests from the examples."""
    return conversation_digests(expand_replies(turns, keep_unanswered=True))


CHAT_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256
FROM joined"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences and return each chunk's sequence and offset."""
    chunks = build_training_chunks(load_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with ``vec_id % 50 == 0``."""
    embeddings = load_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return search_index(build_index(embeddings), queries, k=5, skip_own_id=True)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a token store, read them back, and summarise each document."""
    docs = load_table(spark, data_dir, "documents")
    store_dir = new_scratch_path(spark, "tokens")
    write_token_store(
        docs, store_dir, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, a digest of the matches, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def manifest_audit(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Build a manifest of ``docs`` and verify whether each document is unchanged in ``replica``."""
    manifest = build_manifest(docs, MANIFEST_COLUMNS, arity=3)
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    return audit_dataset(manifest, replica).select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten vectors on the top eight components, reporting explained variance and identity error.

    ``deviation`` is null when it overflows a long, which happens with millions of vectors.
    ``wide_deviation`` holds the same value with 38-digit precision.
    """
    vectors = to_fixed_point(
        load_table(spark, data_dir, "embeddings"), 1024, zero_point=100_000
    )
    model = fit_whitening(vectors, n_components=8)
    projected = materialize(model.apply(vectors))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    component_idx = F.col("place")
    return projected.select(
        "*", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (component_idx + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(explained, component_idx).alias("explained"),
        F.lit(identity_error(projected, len(model.variances))).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and report per-document counts and a digest of the remainder."""
    cleaned = remove_repeats(load_table(spark, data_dir, "documents"), min_bytes=400)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
