"""Predefined jobs for the corpus operators, each a function of ``(spark, data_dir)``.

Each job applies one operator with its production settings to a full ``Corpus`` table and returns a
report with one row per document, vector, page or chunk. Reports that can be expressed in SQL also
have a DuckDB query as an independent reference implementation.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    octet_length,
    when,
)

from wordtide.llm import (
    packing,
    quality_classifier,
    quality_rules,
    recipe,
    toxicity,
    warc,
)
from wordtide.llm.archive import PAGE_ID_FIELD, ContentArchive
from wordtide.llm.documents import Corpus
from wordtide.llm.embedding_dedup import find_near_duplicate_vectors
from wordtide.llm.simhash import find_near_duplicate_groups
from wordtide.llm.token_files import read_token_files, write_token_files
from wordtide.llm.tokens import ID_BYTES
from wordtide.llm.training import is_in_fold
from wordtide.operators.lookup import join_lookup
from wordtide.storage import ScratchFolder, materialize


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).spread("documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and prose policies."""
    documents = Corpus(spark, data_dir).spread("documents")
    rule_results = quality_rules.write_rule_results(
        documents, f"{ScratchFolder(spark, 'ledger').path}/rows"
    )
    return quality_rules.apply_policy(rule_results, quality_rules.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
    )


QUALITY_RULE_LEDGER_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_text AS stutters,
        list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place + step) FROM repeated, range(5) AS steps(step)
            WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM windows WHERE stutters AND windows.doc_id = texts.doc_id) AS n_stutters,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[A-Z]')) > len(regexp_extract_all(body, '[a-z]')) AS shouts
    FROM texts
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT + 2 * (100 * n_repeat_words > 20 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT + 8 * (100 * n_dup_lines > 50 * n_lines)::INT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
        + 32 * (100 * n_stutters > 25 * n_words)::INT + 64 * shouts::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits
FROM ledger
"""


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the minimum ID in its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        Corpus(spark, data_dir).table("embeddings")
    ).vectors


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and whether its label was held out."""
    documents = Corpus(spark, data_dir).spread("documents")
    scores = quality_classifier.score_quality(
        documents, recipe.train_quality_model(spark, data_dir)
    )
    return _select_predictions(
        scores, is_in_fold(*recipe.QUALITY_HOLDOUT), quality_classifier.THRESHOLD
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, export the rebuilt records as WARC files, and return the exported records' metadata.

    A revisit record gets its payload size and digest from the response it refers to.
    """
    scratch_dir = ScratchFolder(spark, "web-archive").path
    archive = ContentArchive(spark, f"{scratch_dir}/store")
    archive.add_pages(
        Corpus(spark, data_dir).table("pages"), fetched_at=datetime.now(UTC)
    )
    warc.write_warc(archive.records(), f"{scratch_dir}/export")

    header = col("header")
    record_id = warc.field(header, "WARC-Record-ID")
    record_metadata = warc.read_warc(spark, f"{scratch_dir}/export").select(
        warc.field(header, PAGE_ID_FIELD).cast("long").alias("page_id"),
        warc.field(header, "WARC-Type").alias("record_type"),
        coalesce(warc.field(header, "WARC-Refers-To"), record_id).alias("carrier"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
    )
    index = materialize(record_metadata, "record-index")
    is_response = col("record_type") == "response"
    responses = (
        index.filter(is_response)
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    resolved = join_lookup(
        index.select("page_id", "record_type", "carrier"), responses, ["carrier"]
    )
    refers_to = when(~is_response, col("original")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


WARC_ARCHIVE_SQL = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS body, unhex(sha1(body))::BIT::VARCHAR AS bits FROM pages
), grouped AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY body), page_id) AS refers_to FROM hashed
)
SELECT page_id, strlen(body) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, n, 5))::INT]
         FOR n IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM grouped
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the weighted mix, with its source's size and target."""
    return recipe.build_weighted_mix(
        Corpus(spark, data_dir).spread("documents")
    ).usage()


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as Arrow token files and return each one's offset, token count and checksum."""
    scratch_dir = ScratchFolder(spark, "token-files").path
    write_token_files(
        Corpus(spark, data_dir).table("documents"), scratch_dir, recipe.word_encoding()
    )
    n_tokens = (octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens")
    return read_token_files(spark, scratch_dir).select(
        "doc_id", "start", n_tokens, _ids_crc32()
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token IDs."""
    chunks = packing.chunk_documents(
        Corpus(spark, data_dir).spread("documents"), recipe.word_encoding()
    )
    # Compute the checksum before the join to avoid shuffling the token IDs.
    chunk_metadata = chunks.select(
        "piece_id", "doc_id", "piece", "start", "length", _ids_crc32()
    )
    return chunk_metadata.join(packing.pack_best_fit(chunks), "piece_id").drop(
        "piece_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of containing a toxic sentence and whether its label was held out."""
    documents = Corpus(spark, data_dir).spread("documents")
    scores = toxicity.score_toxicity(
        documents, recipe.train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(
        scores, is_in_fold(*recipe.TOXICITY_HOLDOUT), toxicity.THRESHOLD
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")
