"""Clean documents line by line, then reject those that lose too much text.

Column expressions only. Three rules look at one line each:

* punctuation: six words or more without any sentence punctuation, or more
  exclamation marks and symbols than a fifth of its words;
* navigation: separators such as ``|`` make up a tenth of its words;
* boilerplate: it holds one of ``BOILERPLATE``, phrases of web page furniture.

Lines that fail go. A document is rejected when they hold more than
``most_lost`` of its text, when it has under ten words, or when more
than a fifth of its words lie in five-word windows that it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import table_path

#: Lower-case phrases of notices, menus and prompts.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "enable javascript", "privacy policy",
    "read more", "sign up for our newsletter", "terms of use", "use cookies",
)
SPACE = r"[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"


def _count(text: str, characters: str) -> str:
    """SQL for how many of the characters a text holds."""
    return f"(char_length({text}) - char_length(translate({text}, '{characters}', '')))"


def _words(text: str) -> str:
    return f"array_remove(split({text}, '{SPACE}'), '')"


def line_fails(line: str) -> str:
    """SQL that tells whether a line breaks a rule; blank lines pass. Its words are counted by its spaces."""
    n = f"({_count(line, ' ')} + 1)"
    return (
        f"(not {line} rlike '[.!?…;:,。！？।؟]' and {n} >= 6)"
        f" or ({line} rlike '[!{SYMBOLS}]' and {_count(line, '!' + SYMBOLS)} * 5 > {n} + 5)"
        f" or ({line} rlike '[|»•·›]' and {_count(line, '|»•·›')} > 1 and {_count(line, '|»•·›')} * 10 > {n})"
        f" or {line} rlike '(?i)\\\\b(?:{'|'.join(BOILERPLATE)})'"
    )


def apply_quality_rules(docs: DataFrame, most_lost: float = 0.4, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), the cleaned text, the measures and the verdict.

    Columns: ``cleaned`` (lines that pass, joined by line ends), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``. A null or blank text has no words and fails.
    """
    one = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("t"))
    read = one.selectExpr(
        "row", "char_length(t) as chars", f"transform({_words('t')}, x -> xxhash64(x)) as g", "split(t, '\\n', -1) as lines",
        "cast(char_length(if(t rlike '[\\t\\u000b\\u000c\\r]', translate(t, ' \\t\\n\\u000b\\u000c\\r', ''), replace(replace(t, ' '), '\\n'))) as long) as word_chars",
        f"if(t rlike '[{SYMBOLS}]', cast({_count('t', SYMBOLS)} as long), 0L) as n_symbols",
    )
    # One hash for each window of five words; the positions are sorted only where a hash comes twice.
    hashed = read.selectExpr(
        "row", "chars", "word_chars", "n_symbols", "cast(size(g) as long) as n_words",
        "slice(transform(g, (x, i) -> xxhash64(x, get(g, i + 1), get(g, i + 2), get(g, i + 3), get(g, i + 4))), 1, greatest(size(g) - 4, 0)) as h",
        f"array_join(filter(lines, x -> not ({line_fails('x')})), '\\n') as cleaned",
        "filter(lines, x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]') as worded",
    )
    ordered = hashed.selectExpr(
        "row", "chars", "word_chars", "n_symbols", "n_words", "cleaned",
        "cast(size(worded) - size(array_distinct(worded)) as long) as n_dup_lines",
        "case when size(array_distinct(h)) < size(h) then sort_array(transform(h, (x, i) -> struct(x as x, i as i))) else array() end as o",
    )
    starts = "sort_array(transform(filter(o, (a, k) -> a.x = get(o, k - 1).x or a.x = get(o, k + 1).x), a -> a.i))"
    measured = ordered.selectExpr(
        "row", "cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        f"aggregate({starts}, struct(0L as total, -5 as last), (a, i) -> struct(a.total + least(5, i - a.last) as total, i as last), a -> a.total) as n_repeat_words",
        "chars",
    ).withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    kept = ~F.col("base_failed") & (F.col("chars") - F.char_length("cleaned") <= most_lost * F.col("chars"))
    # The row number, always true here, keeps a filter on this column above the measures: pushed
    # below them, it would work out whole arrays again for each of their elements.
    return measured.withColumn("kept", kept & (F.monotonically_increasing_id() >= 0)).drop("chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality measures and whether the rules keep it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return apply_quality_rules(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
