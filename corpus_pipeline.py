"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUT_DIR

DATA_DIR must contain documents.parquet and benchmark.parquet. Each stage reads the previous stage's
output and writes its own as Parquet, so losing an executor never recomputes an earlier stage.
If the job fails, use `--first-stage` to resume after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.llm import (
    decontamination,
    language,
    packing,
    secret_model,
    secret_scan,
    simhash,
)
from gatesight.llm.blocks import use_small_batches
from gatesight.llm.queries import read
from gatesight.llm.token_counts import with_token_counts
from gatesight.llm.tokenizer import DEFAULT_END_TOKEN, Tokenizer
from gatesight.operators.multisets import union_all
from gatesight.session import start_session
from gatesight.sources import files
from gatesight.sources.output import OutputDirectory, Tables
from gatesight.sources.scratch import materialize, scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    If there are no `lang` labels to train on, only documents without words are dropped.
    """
    docs = _select_document_columns(docs)
    model = language.train(docs)
    identified_df = language.with_language(docs, model)
    if not model.languages:
        return identified_df.filter(F.size("lang_spans") > 0).select(*DOCUMENT_COLUMNS)
    return language.filter_identified_languages(identified_df).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group and deduplicate identical rows."""
    return simhash.drop_near_duplicates(_select_document_columns(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, keeping those with null or empty text.

    Removing only the passage would leave its answer, which usually appears next to it.
    """
    scanned_df = decontamination.with_leaks(
        _select_document_columns(docs), read(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_leaks(scanned_df, max_doc_coverage=0.0).select(
        *DOCUMENT_COLUMNS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. All rows are kept; those without secrets are unchanged."""
    docs = _select_document_columns(docs)
    model = secret_model.train(secret_model.build_training_samples(docs))
    redacted_df = secret_scan.redact(secret_scan.with_secrets(docs, model))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences. Null or empty text contributes only an end token.

    Near duplicates were removed upstream, so clusters group texts made identical by redaction.
    """
    token_counts_df = with_token_counts(
        _select_document_columns(docs), Tokenizer.read()
    )
    return packing.pack(_with_clusters(token_counts_df))


def _with_clusters(docs: DataFrame) -> DataFrame:
    return docs.withColumn("cluster", F.xxhash64("text"))


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the document columns and configure the session to use small batches for long texts."""
    use_small_batches(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return each document chunk's placement."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def write_training_set(
    spark: SparkSession, data_dir: str, out_dir: str, first_stage: str | None = None
) -> Tables:
    """Write each stage's output, the token `sequences`, and a `stage_report` of retained counts.

    Outputs of stages before `first_stage` are read from `out_dir` and must have been completed by
    a previous run. Each stage's intermediate tables are released as soon as its output is written.
    """
    output = OutputDirectory(spark, out_dir)
    docs = read(spark, data_dir, "documents")
    start_index = [name for name, _ in STAGES].index(first_stage) if first_stage else 0
    tables = {"documents": docs}
    for name, _ in STAGES[:start_index]:
        if not files.exists(spark, output.path(name, "_SUCCESS")):
            raise FileNotFoundError(f"no earlier run has finished {name} in {out_dir}")
        docs = tables[name] = spark.read.parquet(output.path(name))
    for name, stage in STAGES[start_index:]:
        with scope():
            docs = tables[name] = output.write(name, stage(spark, docs, data_dir))

    _, placements_df = tables.popitem()
    clustered_df = _with_clusters([*tables.values()][-1])
    with scope():
        encoding_args = Tokenizer.read(), DEFAULT_END_TOKEN
        sequences_df = packing.assemble_sequences(
            placements_df, clustered_df, *encoding_args, on=["doc_id", "cluster"]
        )
        output.write("sequences", sequences_df)
    output.write("stage_report", _compute_table_sizes(tables))
    return output.tables


def _compute_table_sizes(tables: Tables) -> DataFrame:
    """Return each table's document count and total `n_chars` without reading the `text` column."""
    agg_exprs = alias_columns(
        n_docs=F.count("*"), n_chars=F.coalesce(F.sum("n_chars"), F.lit(0))
    )
    return union_all(
        docs.agg(*alias_columns(step=F.lit(step), stage=F.lit(name)), *agg_exprs)
        for step, (name, docs) in enumerate(tables.items())
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--first-stage", choices=[name for name, _ in STAGES])
    arguments = vars(parser.parse_args())
    written = write_training_set(start_session(), **arguments)
    written["stage_report"].orderBy("step").show(truncate=False)
