"""Two character-level Markov models: one for random strings, one for ordinary identifiers.

Training and scoring use only built-in Spark functions. The driver collects one count per character
bigram for each model, regardless of the number of samples.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.llm.sampling import sample_at_most
from gatesight.llm.spans import let, array_literal

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# State 0 represents both the start of a string and any character outside the alphabet.
_STATE_COUNT = len(ALPHABET) + 1

# Alphabets commonly used to generate keys and tokens.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)

# Characters often repeated in separator lines and placeholder keys.
_FILLER_CHARS = "-_+/0xXAF"

# Words common in source code identifiers, which a prose corpus may lack.
_CODE_WORDS = """
    abstract access account adapter add address api application array async attribute auth
    background backup base64 bean binary block buffer builder by byte cache callback check class
    client column com component config connection content context controller copy count create
    current data database debug default delete dependency description directory display docs
    document download element enable encoding engine entity environment error event example
    exception execute export factory field file filter find format framework from function get
    global group handler header height helper home html http id image import index info
    initialize input instance int32 interface internal item java job json key layout length lib
    library list listener load local log main manager map max message method min model module
    name network new node null number object on option org output package page parameter parse
    path post process product project property provider proxy public python query queue read
    request resource response result row schema search security select server service session set
    sha256 share size source sql src start state status storage stream string style system table
    task test text thread time to type update url user usr utf8 util v1 v2 validate value version
    view web width window with worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio (random vs. ordinary) of each state transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats; above 0 favours the random model."""
        log_ratios = array_literal(self.log_ratios, "double")
        return F.aggregate(
            _steps(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def train(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both models on the `sample` and `is_random` columns, ignoring rows with a null."""
    transitions_df = samples.filter(
        F.isnotnull("is_random") & (F.col("sample") != "")
    ).select("is_random", F.explode(_steps(F.col("sample"))).alias("step"))
    transition_counts = Counter()
    outgoing_counts = Counter()
    for is_random, transition, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        transition_counts[is_random, transition] = count
        outgoing_counts[is_random, transition // _STATE_COUNT] += count

    def estimate_probability(is_random: bool, transition: int) -> float:
        total = (
            outgoing_counts[is_random, transition // _STATE_COUNT]
            + smoothing * _STATE_COUNT
        )
        return (transition_counts[is_random, transition] + smoothing) / total

    ratios = (
        estimate_probability(True, i) / estimate_probability(False, i)
        for i in range(_STATE_COUNT**2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def build_training_samples(
    docs: DataFrame,
    text_col: str = "text",
    max_docs: int = 500,
    num_synthetic: int = 16_000,
) -> DataFrame:
    """Build labelled training samples for an unlabelled corpus.

    Ordinary samples are phrases from at most `max_docs` documents and `num_synthetic` phrases of
    programming words, all formatted as identifiers, plus single-character runs like separator lines
    and masked keys. Another `num_synthetic` random samples are generated from common key alphabets.
    """
    spark = docs.sparkSession
    texts_df = sample_at_most(docs.select(text_col), max_docs)
    phrase_pattern = r"(?<![A-Za-z0-9])[A-Za-z]+(?: [A-Za-z]+){0,3}(?![A-Za-z0-9])"
    phrases_df = texts_df.repartition(spark.sparkContext.defaultParallelism).select(
        F.explode(
            F.array_distinct(F.regexp_extract_all(text_col, F.lit(phrase_pattern), 0))
        ).alias("sample")
    )
    phrases_df = phrases_df.union(
        _generate_samples(spark, num_synthetic, [_CODE_WORDS], 3, " ")
    )
    filler_df = _generate_samples(spark, num_synthetic // 100, _FILLER_CHARS, 32, "")
    ordinary_df = phrases_df.select(
        _format_as_identifier(F.col("sample")).alias("sample")
    ).union(filler_df)
    random_df = _generate_samples(spark, num_synthetic, _KEY_ALPHABETS, 32, "")
    return ordinary_df.withColumn("is_random", F.lit(False)).union(
        random_df.select("*", F.lit(True))
    )


def _steps(token: Column) -> Column:
    """Encode a token as an array of state transition ids, one per character."""
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )

    def encode_transition(path: Column, state: Column, i: Column) -> Column:
        return F.coalesce(F.get(path, i - 1), F.lit(0)) * _STATE_COUNT + state

    return let(
        states,
        lambda path: F.transform(
            path, lambda state, i: encode_transition(path, state, i)
        ),
    )


def _pick_by_hash(options: Column, *seeds: Column) -> Column:
    return options[F.pmod(F.xxhash64(*seeds), F.size(options)).cast("int")]


def _generate_samples(
    spark: SparkSession, count: int, vocabularies, length: int, separator: str
) -> DataFrame:
    """Generate `count` samples of `length` symbols, each using one of the vocabularies."""
    row_id = F.col("id")
    vocabulary = _pick_by_hash(
        F.array(*(F.split(F.lit(" ".join(vocab)), " ") for vocab in vocabularies)),
        row_id,
    )
    positions = F.sequence(F.lit(1), F.lit(length))
    symbols = let(
        vocabulary,
        lambda vocab: F.transform(positions, lambda i: _pick_by_hash(vocab, row_id, i)),
    )
    return spark.range(count).select(F.array_join(symbols, separator).alias("sample"))


def _format_as_identifier(phrase: Column) -> Column:
    """Format a phrase in a common naming convention, occasionally appending a number or date."""
    lower = F.lower(phrase)
    title_case = F.initcap(phrase)
    camel_case = F.concat(F.left(lower, F.lit(1)), F.substr(title_case, F.lit(2)))
    cased = _pick_by_hash(
        F.array(lower, lower, camel_case, title_case, F.upper(phrase)),
        phrase,
        F.lit("case"),
    )
    number = F.pmod(F.hash(phrase), F.lit(20_000))
    date = F.date_format(F.date_from_unix_date(number), "yyyy MM dd")
    suffixes = F.array(number.cast("string"), date, *[F.lit(None)] * 14)
    suffixed = F.concat_ws(" ", cased, _pick_by_hash(suffixes, phrase, F.lit("ending")))
    separators = F.array(*map(F.lit, ("", "", "", "_", "_", "-", "/")))
    return F.replace(
        suffixed, F.lit(" "), _pick_by_hash(separators, phrase, F.lit("joint"))
    )
