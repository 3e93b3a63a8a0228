"""Document quality filtering with two heuristic rules and outlier detection per language and source.

Uses only DataFrame operations. Text statistics are computed during the scan, so later stages don't carry the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.llm.corpus import (
    WORD_PATTERN,
    document_key,
    pack_with_key,
    split_lines,
    extract_words,
)
from tallywharf.llm.robust_outliers import chi_square_quantile, with_robust_distances
from tallywharf.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

_GROUP_COLUMNS = ("lang", "source")

# Maps each feature to a transform that makes it roughly normal and a standard deviation floor. The smoothing constants
# in the denominators keep a single unusual word or line from making a short text an outlier. Good texts contain
# repeated n-grams up to the base rule's limit, so ``repeat_share`` only adds to other evidence. Duplicate lines alone
# cause rejection from about 28%, if other texts with the same language and source have none.
_FEATURES = {
    "word_length": ("ln((word_chars + 50) / (n_words + 10))", 0.1),
    "symbol_share": ("asin(sqrt(n_symbols / (word_chars + 20)))", 0.03),
    "capital_share": ("asin(sqrt(n_capitals / (word_chars + 20)))", 0.06),
    "stutter_share": ("asin(sqrt(n_stutters / (n_words + 10)))", 0.07),
    "repeat_share": ("asin(sqrt(n_repeat_words / (n_words + 10)))", 0.15),
    "copied_line_share": ("asin(sqrt(n_dup_lines / (n_lines + 4)))", 0.09),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``lang``, ``source`` and counts over its full text, which are 0 for null text.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_stutters``
    (words equal to the previous word), ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a 5-gram that occurs more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        document_key(*_GROUP_COLUMNS).alias("key"),
        *_GROUP_COLUMNS,
        evaluate_once(
            words=extract_words(text),
            lines=lines,
            n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
        ),
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_capitals": "n_capitals",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": (
            f"aggregate(transform(repeats, (start, i) -> least({WINDOW_WORDS}, start - get(repeats, i - 1))), 0,"
            " (total, fresh) -> total + fresh)"
        ),
    }
    count_exprs = (f"bigint({sql}) AS {name}" for name, sql in counts.items())
    return _with_repeated_ngrams(tokenized).selectExpr(
        "key", *_GROUP_COLUMNS, *count_exprs
    )


def evaluate_quality(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_rows: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, ``compute_text_statistics`` columns, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words or over 20% of its words are in repeated n-grams. The
    remaining texts are used to fit a minimum covariance determinant estimate per language and source. A text is
    rejected if its squared Mahalanobis ``distance`` from that estimate is above the cutoff that normally distributed
    data would exceed with probability ``false_positive_rate``.

    Null and empty texts fail the base rules. A null language or source is a regular grouping value. Groups with fewer
    than ``min_rows`` rows fall back to the corpus-wide estimate; if the corpus is also too small, only the base rules
    apply. Duplicate rows are all counted and get the same result. IDs and other columns don't affect the result.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    statistics = compute_text_statistics(docs).withColumn(
        "base_failed", F.expr(base_failed)
    )
    statistics = materialize(statistics, "text-statistics")
    feature_exprs = (
        f"if(base_failed, NULL, {sql}) AS {name}"
        for name, (sql, _) in _FEATURES.items()
    )
    features = statistics.selectExpr("*", *feature_exprs)
    std_floors = {name: floor for name, (_, floor) in _FEATURES.items()}
    scored = with_robust_distances(
        features, _GROUP_COLUMNS, std_floors, least_rows=min_rows
    ).drop(*_FEATURES)
    is_inlier = F.zeroifnull("distance") <= chi_square_quantile(
        1 - false_positive_rate, len(_FEATURES)
    )
    return scored.select(
        "key.doc_id", "*", (~F.col("base_failed") & is_inlier).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_rows: int = 50
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    rejected = (
        evaluate_quality(docs, false_positive_rate, min_rows)
        .filter("NOT kept")
        .select("key")
    )
    return (
        pack_with_key(docs, *_GROUP_COLUMNS)
        .join(rejected, "key", "left_anti")
        .select("row.*")
    )


def _with_repeated_ngrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of the n-grams in ``words`` that occur more than once.

    Sorting makes equal n-grams adjacent. They are first sorted as integers, with the hash in the high bits and the
    start position in the low bits. Only the few that share a hash are then built as strings and sorted again.
    """
    ngram = f"slice(words, start, {WINDOW_WORDS})"
    starts = f"if(size(words) < {WINDOW_WORDS}, array(), sequence(1, size(words) - {WINDOW_WORDS - 1}))"
    steps = {
        "hashed": f"transform({starts}, start -> shiftleft(bigint(hash({ngram})), 32) + start)",
        "by_hash": "sort_array(hashed)",
        "ties": (
            "filter(if(size(by_hash) < 2, array(), sequence(1, size(by_hash) - 1)),"
            " i -> shiftright(by_hash[i] ^ by_hash[i - 1], 32) = 0)"
        ),
        "suspects": "transform(array_union(ties, transform(ties, i -> i - 1)), i -> int(by_hash[i] & 2147483647))",
        "spelled": f"sort_array(transform(suspects, start -> struct(concat_ws(' ', {ngram}) AS text, start AS at)))",
        "repeats": (
            "sort_array(filter(spelled, (own, i) -> own.text = get(spelled, i - 1).text"
            " OR own.text = get(spelled, i + 1).text).at)"
        ),
    }
    for name, sql in steps.items():
        df = df.withColumn(name, F.expr(sql))
    return df
