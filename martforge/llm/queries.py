"""Report queries that run each corpus operator on a full table from a dataset directory.

Each report has one row per document, vector, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from martforge.llm import (
    credentials,
    language,
    licenses,
    packing,
    quality,
    tokens,
    url_filter,
    warc,
)
from martforge.llm.embedding_duplicates import group_similar_vectors
from martforge.llm.near_duplicates import group_near_duplicates
from martforge.llm.tables import read_corpus_table, read_documents
from martforge.operators.joins import lookup_join
from martforge.sources.scratch import materialize, new_folder

BASE_PHRASES = ("mit license", "apache license", "general public license")
BASE_CREDENTIALS = ("assign", "access", "hex")
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged ``held_out``, are excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(
        read_corpus_table(spark, sf_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_languages(read_documents(spark, sf_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(read_documents(spark, sf_dir)).drop("n_rows")


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group, and whether it is kept."""
    return group_similar_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact ``BASE_PHRASES`` matches, all matched license labels and the best similarity."""
    notices = col("notices")
    base_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return licenses.find_notices(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["similarity"]), lit(0.0)).alias("score"),
    )


def sequence_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.build_sequence_layout(
        read_documents(spark, sf_dir), tokens.load_codec(spark)
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's text statistics, its boilerplate counts (detected per source), and whether it is kept."""
    assessed = quality.assess_quality(read_documents(spark, sf_dir))
    return assessed.select(
        "doc_id",
        *quality.STATISTICS,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_words",
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, then read them back and summarize each page's record.

    Revisit records have no payload, so their size and digest come from the response record they refer to.
    """
    archive_dir = new_folder(spark, "warc")
    seekable_dir = new_folder(spark, "seekable-warc")
    warc.write_archives(read_corpus_table(spark, sf_dir, "pages"), archive_dir)
    headers = col("headers")
    records = warc.read_records(
        warc.normalize_archives(spark, archive_dir, seekable_dir)
    ).select(
        headers["page-id"].cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )
    records = materialize(records, "records")
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    revisit_targets = responses.join(
        revisits.select("response").distinct(), "response", "left_semi"
    )
    revisit_targets = (
        revisit_targets.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = lookup_join(revisits, revisit_targets, ["response"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, sf_dir)
    codec = tokens.with_lexicon(tokens.load_codec(spark), docs)
    return tokens.encode_and_decode(docs, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        # Serializing the array to JSON is much cheaper than casting each id to a string.
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def credential_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's ``BASE_CREDENTIALS`` counts and span digest, plus the spans of all credential matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda match: match["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(spans, ",")

    return credentials.find_credentials(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_CREDENTIALS
        ),
        sha2(format_spans(filter_by_kind(*BASE_CREDENTIALS)), 256).alias("base_sha256"),
        format_spans(col("credentials")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to allow or block each page. Pages that match no rule are allowed."""
    verdicts = url_filter.apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
