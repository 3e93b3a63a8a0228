"""Literal, case-sensitive substring matching of a string column against a table of keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier, string_literal
from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import materialize

# Maximum number of keywords to inline in the query as literals.
INLINE_KEYWORD_LIMIT = 200


class KeywordLookup:
    """The distinct keywords of a single-column DataFrame, read once. Null and empty keywords match nothing."""

    def __init__(
        self, keywords_df: DataFrame, inline_limit: int = INLINE_KEYWORD_LIMIT
    ) -> None:
        distinct_df = keywords_df.toDF("keyword").filter("keyword <> ''").distinct()
        keywords = sorted(keyword for keyword, in distinct_df.take(inline_limit + 1))
        can_inline = len(keywords) <= inline_limit
        self._literals = (
            [string_literal(keyword) for keyword in keywords] if can_inline else None
        )
        self._table = (
            distinct_df if can_inline else materialize(distinct_df, "keywords")
        )

    def match(self, df: DataFrame, column: str) -> DataFrame:
        """Return each row whose ``column`` contains a keyword, once, with a sorted array of matching ``keywords``."""
        text_col = quote_identifier(column)
        if self._literals is not None:
            keywords_sql = f"CAST(array({', '.join(self._literals)}) AS array<string>)"
            matched_keywords = F.expr(
                f"filter({keywords_sql}, _word -> contains({text_col}, _word))"
            )
            return df.withColumn("keywords", matched_keywords).filter(
                "size(keywords) > 0"
            )
        # Join on every substring whose length matches a keyword's, so the cost doesn't grow with the keyword count.
        keyword_lengths = self._table.agg(F.collect_set(F.length("keyword"))).scalar()
        substrings_df = (
            df.select(text_col, keyword_lengths.alias("_lengths"))
            .selectExpr(
                text_col,
                f"explode(filter(_lengths, _length -> _length <= length({text_col}))) AS _length",
            )
            .selectExpr(
                "*", f"explode(sequence(1, length({text_col}) - _length + 1)) AS _start"
            )
            .selectExpr(text_col, f"substring({text_col}, _start, _length) AS _word")
        )
        matches_df = lookup_join(substrings_df, self._table.toDF("_word"), ["_word"])
        return lookup_join(
            df,
            matches_df.groupBy(text_col).agg(
                F.sort_array(F.collect_set("_word")).alias("keywords")
            ),
            [column],
        )
