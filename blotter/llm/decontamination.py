"""Detect and remove benchmark contamination in training text, using only DataFrame functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter.
Window hashes are broadcast and matched map-side, so only candidate matches are shuffled and
verified word for word.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.documents import apply_document_results, document_key, lower_ascii
from blotter.operators.frames import (
    union_by_name,
    unique_column_name,
    with_column_evaluated_once,
)
from blotter.operators.joins import broadcast_limit, lookup_join
from blotter.runtime.workspace import Store, checkpoint, scratch_tables

WINDOW_WORDS = 13

# A document is contaminated if matching windows cover at least this fraction of its words.
CONTAMINATION_THRESHOLD = 0.05

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]++"

# Broadcast size per window: one row for its hash and at most one for its first word.
_BYTES_PER_WINDOW = 40
_MIN_WINDOWS_PER_SCAN = 256


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(_WORD_PATTERN), 0)


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, where each window is an array of words."""
    words = F.col("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
    )
    windows = F.explode(
        F.transform(starts, lambda start: F.slice(words, start, window_words))
    )
    return (
        benchmark.select("item_id", _words(F.col("text")).alias("words"))
        .filter(F.size(words) > 0)
        .select("item_id", windows.alias("window"))
        .distinct()
    )


def _suspects(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Find n-grams in ``texts`` that match ``windows`` by hash. The windows must fit a broadcast.

    An n-gram is hashed only if a window of the same length starts with the same word.
    """
    window = F.col("window")
    prefixes = windows.select(F.xxhash64(window[0]), F.size(window)).toDF(
        "opening", "length"
    )
    hashes = windows.select(F.xxhash64(window).alias("hash"))
    # posexplode_outer stops Spark from inferring a non-empty filter that would re-split each text.
    positions = texts.select("*", F.posexplode_outer("words").alias("start", "word"))
    return (
        positions.join(
            F.broadcast(prefixes.distinct()), F.xxhash64("word") == F.col("opening")
        )
        .withColumn("window", F.slice("words", F.col("start") + 1, F.col("length")))
        .join(F.broadcast(hashes), F.xxhash64(window) == F.col("hash"), "left_semi")
        .select("key", F.size("words").alias("n_words"), "start", "window")
    )


def _find_window_matches(
    docs: DataFrame, key: Column, text: Column, item_windows: DataFrame, store: Store
) -> DataFrame:
    """Return each verified ``window`` match, its ``start``, and the text's ``key`` and length."""
    texts = docs.select(key.alias("key"), _words(text).alias("words"))
    texts = with_column_evaluated_once(texts, "key", F.col("key"))
    windows_per_scan = max(
        broadcast_limit(docs.sparkSession) // _BYTES_PER_WINDOW, _MIN_WINDOWS_PER_SCAN
    )
    windows = store(item_windows.select("window").distinct())
    n_scans = max(math.ceil(windows.count() / windows_per_scan), 1)
    scan_id = F.pmod(F.xxhash64("window"), F.lit(n_scans))
    candidates = union_by_name(
        store(_suspects(texts, windows.filter(scan_id == i))) for i in range(n_scans)
    )
    return lookup_join(candidates, windows, "window")


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Compute ``n_words``, ``n_hit`` and the merged ``spans`` for each ``key`` with a match.

    Rows are deduplicated first, so a window partition holds at most the matches of one text.
    """
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.groupBy("key", "n_words", "start")
        .agg(F.max(F.col("start") + F.size("window")).alias("stop"))
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("key", "n_words", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return spans.groupBy("key", "n_words").agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"),
    )


def _collect_matched_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the sorted ``item_ids`` of all matching benchmark items for each matched ``key``."""
    joined = lookup_join(matches.select("key", "window"), item_windows, "window")
    return joined.groupBy("key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )


def _is_contaminated(overlap: Column, share: float) -> Column:
    return F.coalesce(overlap["n_hit"] / overlap["n_words"] >= share, F.lit(False))


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    share: float = CONTAMINATION_THRESHOLD,
    *,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add columns measuring each full text's overlap with ``benchmark`` (``item_id``, ``text``).

    Matching windows cover ``n_hit`` of its ``n_words``, in ``spans`` of words ``[start, stop)``.
    ``item_ids`` is the sorted list of matched items, and ``contaminated`` is true if the matched
    fraction of words is at least ``share``. Existing columns with these names are overwritten.

    Null and empty texts have no words, in either input. Duplicate items count once; items with a
    null id produce matches but are not listed. Each row is evaluated on its own text, regardless
    of its id. If the benchmark's hashes exceed the broadcast limit, they are split into chunks and
    the documents are scanned once per chunk.
    """
    key = document_key(id_column, text_column)
    text = F.col(text_column)
    with scratch_tables(docs.sparkSession) as store:
        item_windows = store(_extract_benchmark_windows(benchmark, window_words))
        matches = _find_window_matches(docs, key, text, item_windows, store)
        overlaps = checkpoint(
            _compute_coverage(matches).join(
                _collect_matched_items(matches, item_windows), "key"
            )
        )

    def add_overlap_columns(df: DataFrame, overlap: Column) -> DataFrame:
        return df.withColumns(
            {
                "n_hit": F.coalesce(overlap["n_hit"], F.lit(0)),
                "spans": F.coalesce(overlap["spans"], F.array()),
                "item_ids": F.coalesce(overlap["item_ids"], F.array()),
                "contaminated": _is_contaminated(overlap, share),
            }
        )

    n_words = F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return apply_document_results(
        docs.withColumn("n_words", n_words), key, overlaps, add_overlap_columns
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    share: float = CONTAMINATION_THRESHOLD,
    *,
    cut_spans: bool = False,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that ``with_benchmark_overlap`` would flag, preserving the input columns.

    With ``cut_spans``, also remove matched words and their trailing separators from the remaining
    documents; a ``share`` above 1 then removes spans only. All other text is unchanged.
    """
    key = document_key(id_column, text_column)
    text = F.col(text_column)
    with scratch_tables(docs.sparkSession) as store:
        matches = _find_window_matches(
            docs, key, text, _extract_benchmark_windows(benchmark, window_words), store
        )
        overlaps = checkpoint(_compute_coverage(matches))

    def remove_contamination(df: DataFrame, overlap: Column) -> DataFrame:
        df = df.filter(~_is_contaminated(overlap, share))
        if not cut_spans:
            return df
        words_column = unique_column_name("words", df)
        spans = overlap["spans"]
        raw_words = F.regexp_extract_all(
            text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*+"), 0
        )
        clean_segments = F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], overlap["n_words"]),
            lambda start, stop: F.array_join(
                F.slice(words_column, start + 1, stop - start), ""
            ),
        )
        clean_text = F.concat(
            F.regexp_extract(text, f"^[{_SEPARATORS}]*+", 0),
            F.array_join(clean_segments, ""),
        )
        with_words = with_column_evaluated_once(
            df, words_column, F.when(overlap.isNotNull(), raw_words)
        )
        return with_words.withColumn(text_column, F.coalesce(clean_text, text)).drop(
            words_column
        )

    return apply_document_results(docs, key, overlaps, remove_contamination)
