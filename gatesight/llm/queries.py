"""Queries that run each operator over its full input table in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding), `pages` (page_id, url, html) and
`conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.columns import null_as_false, alias_columns
from gatesight.llm import (
    chat,
    decontamination,
    html_text,
    language,
    neighbours,
    packing,
    secret_model,
    secret_scan,
    simhash,
    spans,
    token_counts,
    toxicity,
)
from gatesight.llm.blocks import (
    use_small_batches,
    with_struct_fields,
    with_text_columns,
)
from gatesight.llm.tokenizer import Tokenizer
from gatesight.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory, using small batches suited to long texts."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, table))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations and add digests of the turns and loss text parsed from the result."""
    template = chat.CHATML
    formatted = F.col("formatted")
    loss_texts = F.transform(
        spans.extract_span_text(formatted, F.col("loss_spans")), template.unescape
    )
    parsed = F.struct(
        *alias_columns(
            turns=template.parse(formatted), loss=F.array_join(loss_texts, "")
        )
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return with_struct_fields(
        chat.format_conversations(turns, template), parsed
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        formatted,
        "loss_spans",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens kept if truncating there."""
    docs = read(spark, data_dir, "documents").select("text")
    return token_counts.length_histogram(
        token_counts.with_token_counts(docs, Tokenizer.read())
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of rule matches."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_model.train(secret_model.build_training_samples(docs))
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(entries, ",")

    return secret_scan.with_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        *alias_columns(
            base_sha256=_sha256(format_spans(filter_by_kind(*rule_kinds))),
            spans=format_spans("secrets"),
        ),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    pages = html_text.with_page_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "title", "text", F.length("text").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and decontaminated text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = decontamination.with_leaks(docs, read(spark, data_dir, "benchmark"))
    is_contaminated = F.col("n_hit") > 0
    return decontamination.remove_leaks(scanned_df, max_doc_coverage=1.0).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        is_contaminated.alias("contaminated"),
        "longest_match",
        "leak_spans",
        F.when(is_contaminated, F.col("text")).alias("cleaned_text"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to sequences, separating same-source and near-duplicate documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    text_functions = (
        token_counts.make_token_counter(Tokenizer.read()),
        simhash.make_fingerprinter(),
    )
    clustered_df = simhash.with_components(
        with_text_columns(docs, "text", *text_functions).drop("text")
    )
    return packing.pack(
        clustered_df.withColumn("cluster", F.col("component_fingerprint"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans; training excludes the holdout set."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.filter(~_is_held_out()))
    predictions_df = language.with_language(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity; training excludes the labels of the holdout set."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(
        docs, read(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored_df = toxicity.with_toxicity(docs, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    clustered_df = simhash.with_components(simhash.with_fingerprints(docs).drop("text"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clustered_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifiers."""
    return null_as_false(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
