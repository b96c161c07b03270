"""Document-level text counts for quality scoring, computed with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendscope.llm.corpus import WORD_PATTERN, bind_once, ngram_hashes, sanitized_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def with_text_counts(
    documents: DataFrame, *keep_cols: Column | str, **patterns: str
) -> DataFrame:
    """Select ``keep_cols`` and the following counts, all 0 for null or empty text:

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: characters typical of markup and spam;
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those repeating an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - one regex match count for each entry in ``patterns``.

    The counts are emitted by a generator, so a downstream filter cannot make Spark recompute them.
    """
    text = sanitized_text()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in patterns.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return documents.select(
        *keep_cols, F.inline(F.zip_with(F.array(words), F.array(lines), build_counts))
    )


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing text only where truncated hashes match."""

    def get_word_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(REPEAT_WINDOW)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        phrase = F.concat_ws(" ", *(words[i] for i in get_word_positions(start)))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    hashes = ngram_hashes(words, REPEAT_WINDOW)
    codes = F.transform(
        hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 32).bitwiseOR(start)
    )
    candidates = _filter_duplicates_by_key(codes, lambda code: F.shiftright(code, 32))
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    positions = F.transform(
        duplicates, lambda ngram: F.array(*get_word_positions(ngram["start"]))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items with a duplicate ``key``. Sorting the items must make equal keys adjacent."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate)

    return bind_once(F.sort_array(items), filter_sorted)
