"""Text cleaning and tokenizing as Spark column expressions.

Everything here is built from Spark's JVM functions, so it runs inside
whole-stage code generation with no Python in the data path.

Tokens are maximal runs of Unicode letters, Unicode digits and underscores
in the lower-cased text. Java's ``\\w`` is ASCII-only, so the classes are
spelled out. Messages lose every non-ASCII character before tokenizing,
while corpus documents keep them; a message's ``café`` therefore looks up
``caf``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token: a run of Unicode letters, Unicode digits (superscripts included)
# and underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Characters kept in message text: tab, line feed, vertical tab, form feed,
# carriage return and printable ASCII (32 to 126). Everything else is deleted.
NON_PRINTABLE_PATTERN = r"[^\t\n\x0B\f\r\x20-\x7E]"

# Up to this many stop words are written into the plan; more stay a table
# that is joined.
INLINED_STOP_WORDS = 100_000

# A short list, or a table with the column ``word``.
StopWords = list[str] | DataFrame


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_printable(text: Column | str) -> Column:
    """Delete characters outside printable ASCII and the ASCII space controls.

    Nothing replaces them: ``naïve`` becomes ``nave``. Null stays null.
    """
    return F.regexp_replace(_col(text), NON_PRINTABLE_PATTERN, "")


def tokenize(text: Column | str) -> Column:
    """Lower-case, then the runs of letters, digits and underscores in order.

    Null or empty text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def remove_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    if not stop_words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~w.isin(stop_words))


def message_word_set(text: Column | str, stop_words: list[str]) -> Column:
    """A message's distinct non-stop words after deleting non-ASCII, sorted."""
    tokens = remove_stop_words(tokenize(strip_non_printable(text)), stop_words)
    return F.array_sort(F.array_distinct(tokens))


def document_tokens(text: Column | str, stop_words: list[str]) -> Column:
    """A corpus document's non-stop tokens, Unicode kept, repeats kept."""
    return remove_stop_words(tokenize(text), stop_words)


def token_count(text: Column | str, stop_words: list[str]) -> Column:
    """Number of non-stop tokens of a document; 0 for null or empty text."""
    return F.size(document_tokens(text, stop_words)).cast("long")


def without_stop_words(words: DataFrame, stop_words: StopWords) -> DataFrame:
    """The rows whose ``word`` is no stop word; rows with a null word stay."""
    if isinstance(stop_words, DataFrame):
        return words.join(stop_words, "word", "left_anti").select(words.columns)
    if not stop_words:
        return words
    return words.where(F.col("word").isNull() | ~F.col("word").isin(stop_words))


def add_tokens(df: DataFrame, column: str, tokens: Column, stop_words: StopWords) -> DataFrame:
    """Add the array ``tokens`` without its stop words, order and repeats kept.

    A table of stop words is joined with the single tokens, which are then
    gathered by row. A row's other columns travel once, with a null word
    that no stop word removes.
    """
    if not isinstance(stop_words, DataFrame):
        return df.withColumn(column, remove_stop_words(tokens, stop_words))
    marked = F.concat(F.array(F.lit(None).cast("string")), tokens)
    whole = df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("columns"), marked.alias("words"))
    rows = whole.select("row", "columns", F.posexplode("words").alias("place", "word"))
    rows = rows.withColumn("columns", F.when(F.col("place") == 0, F.col("columns")))
    found = F.when(F.col("place") > 0, F.struct("place", "word"))
    gathered = without_stop_words(rows, stop_words).groupBy("row").agg(
        F.any_value("columns", True).alias("columns"), F.array_sort(F.collect_list(found)).alias("found")
    )
    return gathered.select("columns.*", F.col("found.word").alias(column))


def add_document_tokens(df: DataFrame, column: str, text: str, stop_words: StopWords) -> DataFrame:
    """Add a corpus document's non-stop tokens, Unicode kept, repeats kept."""
    return add_tokens(df, column, tokenize(text), stop_words)


def add_message_words(df: DataFrame, column: str, text: str, stop_words: StopWords) -> DataFrame:
    """Add a message's distinct non-stop words after deleting non-ASCII, sorted."""
    words = F.array_sort(F.array_distinct(tokenize(strip_non_printable(text))))
    return add_tokens(df, column, words, stop_words)


def exploded_tokens(df: DataFrame, text: str, stop_words: StopWords, keep: list[str], mark_rows: bool = False) -> DataFrame:
    """One row per non-stop token: ``keep`` columns plus ``word``.

    With ``mark_rows``, each row of ``df`` also gives one null word.

    The hot path of training: the array is exploded first and stop words are
    filtered as a plain predicate (a hash-set lookup in generated code)
    instead of through an interpreted lambda.
    """
    tokens = tokenize(text)
    if mark_rows:
        tokens = F.concat(F.array(F.lit(None).cast("string")), tokens)
    return without_stop_words(df.select(*keep, F.explode(tokens).alias("word")), stop_words)


def normalized_stop_words(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Stop-word entries lower-cased and split the way text is tokenized.

    ``don't`` gives ``don`` and ``t``; case, padding and repeats vanish.
    """
    return stop_words.select(F.explode(tokenize(column)).alias("word")).distinct()


def load_stop_words(stop_words: DataFrame, column: str = "word", inlined: int = INLINED_STOP_WORDS) -> StopWords:
    """The normalized stop words: a sorted list of up to ``inlined`` entries, or a table if there are more.

    All jobs take either and give the same rows.
    """
    words = normalized_stop_words(stop_words, column)
    rows = words.limit(inlined + 1).collect()
    return words if len(rows) > inlined else sorted(r.word for r in rows)
