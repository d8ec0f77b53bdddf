"""Rule-based quality filter that compiles a table of thresholds into built-in Spark expressions.

It runs as a single map stage, with no shuffle or UDF. The metrics follow the appendix of
Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.columns import (
    WORD_PATTERN,
    find_all_matches,
    null_to_empty,
    pack_rows,
    unpack_rows,
)


class Threshold(NamedTuple):
    """Inclusive bounds that the metric named by `measure` must satisfy for a document to pass."""

    measure: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("dup_line_ratio", high=0.3),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)

# Common function words of English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    como con de del el en es la las los no para por que se su un una y
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLETS = "-*•‣◦▪"
_WINDOW_WORDS = 3


def apply_quality_rules(
    docs: DataFrame,
    *,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Compute quality metrics for each document and check them against the thresholds.

    Adds the counts `n_words`, `word_chars`, `n_symbols`, `n_stop_words` (as listed or capitalised),
    `n_repeat_words` (words covered by a repeated three-word window), `n_lines` (lines containing a
    word), `n_dup_lines`, `n_bullet_lines` and `n_ellipsis_lines`; the ratios named in `THRESHOLDS`;
    `failed_rules`, the metrics that are out of bounds; and `kept`, true if no rule failed.
    A threshold may refer to any count or ratio.

    Each row, including duplicates, is evaluated independently on its full text. Null text is
    treated as empty, and all metrics of an empty text are 0. Bounds are inclusive. Output columns
    overwrite existing columns of the same name. Empty input returns an empty result.
    """
    tokenized = pack_rows(docs, text=null_to_empty(text_col)).withColumns(
        {
            "words": find_all_matches("text", WORD_PATTERN),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = _build_count_columns(stop_words)
    ratios = _build_ratio_columns()
    metric_names = [*counts, *ratios]
    if unknown := {rule.measure for rule in thresholds}.difference(metric_names):
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {metric_names}."
        )

    with_metrics = (
        _with_repeated_windows(tokenized).withColumns(counts).withColumns(ratios)
    )
    violations = [
        when(~_passes_threshold(rule), lit(rule.measure)) for rule in thresholds
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    metric_cols = {name: col(name) for name in metric_names}
    return unpack_rows(
        with_metrics,
        metric_cols | {"failed_rules": failed_rules, "kept": size(failed_rules) == 0},
    )


def _build_count_columns(stop_words: Collection[str]) -> dict[str, Column]:
    def window_positions(start: Column) -> Column:
        return sequence(start, start + _WINDOW_WORDS - 1)

    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter("words", lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": size(
            array_distinct(flatten(transform("repeated", window_positions)))
        ),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_bullet_lines": size(F.filter("lines", _starts_with_bullet)),
        "n_ellipsis_lines": size(F.filter("lines", _ends_in_ellipsis)),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _build_ratio_columns() -> dict[str, Column]:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "symbol_ratio": safe_divide("n_symbols", "n_words"),
        "stop_word_ratio": safe_divide("n_stop_words", "n_words"),
        "repeat_word_ratio": safe_divide("n_repeat_words", "n_words"),
        "dup_line_ratio": safe_divide("n_dup_lines", "n_lines"),
        "bullet_line_ratio": safe_divide("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": safe_divide("n_ellipsis_lines", "n_lines"),
    }


def _passes_threshold(rule: Threshold) -> Column:
    passes = lit(True)
    if rule.low is not None:
        passes &= col(rule.measure) >= rule.low
    if rule.high is not None:
        passes &= col(rule.measure) <= rule.high
    return passes


def _starts_with_bullet(line: Column) -> Column:
    return ltrim(line, lit(" \t")).substr(1, 1).isin(*_BULLETS)


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _with_repeated_windows(tokenized: DataFrame) -> DataFrame:
    """Add `repeated`, the start positions of windows that occur more than once in the text.

    Sorting makes duplicate windows adjacent in O(n log n). Integers that pack each window's hash
    and start are cheap to sort, and leave only a few candidates to be sorted by their actual words.
    """

    def words_at(start: Column) -> list[Column]:
        return [col("words")[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_window(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*words_at(start)), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *words_at(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(
        "words", 1, greatest(size("words") - _WINDOW_WORDS + 1, lit(0))
    )
    candidates = _filter_duplicates_by_key(
        "hashed", lambda packed: shiftright(packed, 32)
    )
    return (
        tokenized.withColumn("hashed", sort_array(transform(first_words, pack_window)))
        .withColumn("spelled", sort_array(transform(candidates, unpack_window)))
        .withColumn(
            "repeated",
            _filter_duplicates_by_key("spelled", lambda window: window["words"])[
                "start"
            ],
        )
    )


def _filter_duplicates_by_key(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(get(sorted_col, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_col, is_duplicate)
