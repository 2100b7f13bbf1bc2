"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows give
totals, quantiles and the truncation loss at any context limit without rereading the text. A corpus
of T tokens has at most sqrt(2T) distinct lengths, so the histogram stays small.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.llm.blocks import Kernel, TextFunction, with_text_columns
from gatesight.llm.spans import array_literal
from gatesight.llm.tokenizer import Tokenizer
from gatesight.sources.scratch import materialize

LENGTHS_PER_BAND = 256


def make_token_counter(tokenizer: Tokenizer) -> TextFunction:
    """Build a text function for `n_tokens`, the full text's token count (0 if null or empty)."""

    def make_kernel() -> Kernel:
        encode = tokenizer.encoder()
        return lambda texts: {
            "n_tokens": [len(encode(text)) for text in texts.to_pylist()]
        }

    return TextFunction({"n_tokens": "bigint"}, make_kernel)


def with_token_counts(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column; see `make_token_counter`."""
    return with_text_columns(docs, text, make_token_counter(tokenizer))


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, treating null as 0 and counting duplicate rows.

    n_docs: number of documents of this length.
    next_length: the next greater length, or null if there is none.
    docs_longer, tokens_longer: suffix sums over all longer documents.
    total_docs, total_tokens: corpus totals.
    quantile: fraction of documents of this length or shorter.
    truncated_tokens: tokens retained if this length is the context limit.

    Empty input returns no rows. Sums are computed within bands of lengths, then across the bands.
    """
    length = F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
    lengths = materialize(
        token_counts.groupBy(length).agg(F.count("*").alias("n_docs")), "lengths"
    )
    lengths = lengths.withColumn("band", F.floor(F.col("n_tokens") / LENGTHS_PER_BAND))
    doc_count = F.col("n_docs")
    token_count = F.col("n_docs") * F.col("n_tokens")

    def sum_over(value: Column | str, frame: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    band_window = Window.orderBy(F.desc("band"))
    higher_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = lengths.groupBy("band").agg(
        *alias_columns(
            docs=F.sum(doc_count), tokens=F.sum(token_count), shortest=F.min("n_tokens")
        )
    )
    bands = bands.select(
        "band",
        *alias_columns(
            docs_above=sum_over("docs", higher_bands),
            tokens_above=sum_over("tokens", higher_bands),
        ),
        *alias_columns(
            total_docs=sum_over("docs", all_bands),
            total_tokens=sum_over("tokens", all_bands),
        ),
        F.min("shortest").over(higher_bands).alias("shortest_above"),
    )

    length_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    longer_in_band = length_window.rowsBetween(Window.unboundedPreceding, -1)
    histogram = lengths.join(bands, "band").select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.min("n_tokens").over(longer_in_band), "shortest_above").alias(
            "next_length"
        ),
        (F.col("docs_above") + sum_over(doc_count, longer_in_band)).alias(
            "docs_longer"
        ),
        (F.col("tokens_above") + sum_over(token_count, longer_in_band)).alias(
            "tokens_longer"
        ),
        "total_docs",
        "total_tokens",
    )
    tokens_lost = F.col("tokens_longer") - F.col("n_tokens") * F.col("docs_longer")
    return histogram.withColumns(
        {
            "quantile": (F.col("total_docs") - F.col("docs_longer"))
            / F.col("total_docs"),
            "truncated_tokens": F.col("total_tokens") - tokens_lost,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact nearest-rank quantile of `n_tokens` for each probability in [0, 1]."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("give one or more shares from 0 to 1")
    decimal_probabilities = array_literal(
        (f"{Decimal(str(p)):f}" for p in probabilities), "decimal(13, 12)"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    last_rank = F.col("total_docs") - F.col("docs_longer")
    exploded = histogram.withColumn("share", F.explode(decimal_probabilities))
    quantiles = exploded.filter(
        rank.between(last_rank - F.col("n_docs") + 1, last_rank)
    )
    return quantiles.select(F.col("share").cast("double"), "n_tokens")


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens kept and lost at each context limit."""
    if not context_limits or min(context_limits) < 0:
        raise ValueError("give one or more limits that are not negative")
    length = F.col("n_tokens")
    limit = F.col("context_limit")
    is_shortest = F.col("n_docs") + F.col("docs_longer") == F.col("total_docs")
    matching_limits = F.filter(
        array_literal(context_limits, "bigint"),
        lambda x: ((x >= length) | is_shortest)
        & (F.isnull("next_length") | (x < F.col("next_length"))),
    )
    docs_longer = F.when(limit < length, F.col("total_docs")).otherwise(
        F.col("docs_longer")
    )
    tokens_longer = F.when(limit < length, F.col("total_tokens")).otherwise(
        F.col("tokens_longer")
    )
    tokens_lost = tokens_longer - limit * docs_longer
    return histogram.withColumn("context_limit", F.explode(matching_limits)).select(
        limit,
        *alias_columns(
            docs_cut=docs_longer,
            tokens_kept=F.col("total_tokens") - tokens_lost,
            tokens_lost=tokens_lost,
        ),
    )
