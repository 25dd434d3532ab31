"""Remove per-site boilerplate: lines that appear on too high a fraction of a site's pages.

Uses only built-in DataFrame functions. Lines are hashed and counted with map-side aggregation, so
a large site or a frequent line adds only one row per task to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import apply_document_results, document_key
from blotter.operators.frames import unique_column_name, with_column_evaluated_once
from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import Store, checkpoint, scratch_tables

# The HTML elements that start or end a line.
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_LINE_BREAK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|/?(?:{BLOCK_ELEMENTS})\b[^<>]*+>)"
)
_OTHER_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def html_to_text(html: Column) -> Column:
    """Convert HTML to text with one line per block, removing tags, scripts, styles and comments."""
    text = F.regexp_replace(
        F.regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )
    lines = F.transform(F.array_remove(F.split(text, "\n"), ""), _strip_line)
    return F.array_join(F.array_remove(lines, ""), "\n")


def _find_boilerplate_lines(
    hashed_df: DataFrame, ratio: float, min_pages: int, store: Store
) -> DataFrame:
    """Return a ``line`` struct of site and hash for each line that is too frequent on its site."""
    site_counts_df = store(
        hashed_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    line_counts_df = store(
        hashed_df.select("site", F.explode(F.array_distinct("hashes")).alias("hash"))
        .dropna()
        .groupBy("site", "hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    frequencies_df = lookup_join(line_counts_df, site_counts_df, "site")
    boilerplate_df = frequencies_df.filter(F.col("pages") / F.col("site_pages") > ratio)
    return boilerplate_df.select(F.struct("site", "hash").alias("line"))


def drop_boilerplate_lines(
    pages_df: DataFrame,
    ratio: float = 0.01,
    min_pages: int = 3,
    *,
    id_column: str = "page_id",
    host_column: str = "host",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines found on more than ``ratio`` of a host's pages and on at least ``min_pages``.

    The default ratio is low because sites rotate their menus, advertisements and footers, so each
    variant appears on few pages.

    Remaining lines keep their order and content. Adds or overwrites ``n_lines`` and ``n_dropped``.
    Lines are compared after trimming whitespace and are counted once per page. Blank lines and
    lines exactly at the ratio are kept. Every row counts as a page, including duplicates. A page
    with null text counts towards its host's total, stays null and has zero lines. Pages with a
    null or empty host belong to no site and keep all their lines.
    """
    key = document_key(id_column, host_column, text_column)
    host = F.col(host_column)
    lines = F.split(text_column, "\n")
    line_hashes = F.transform(
        F.transform(lines, _strip_line),
        lambda line: F.when(line != "", F.xxhash64(line)),
    )
    with scratch_tables(pages_df.sparkSession) as store:
        hashed_df = store(
            pages_df.filter(host != "").select(
                key.alias("key"),
                F.xxhash64(host).alias("site"),
                line_hashes.alias("hashes"),
            )
        )
        lines_df = hashed_df.select(
            "key", "site", F.posexplode("hashes").alias("number", "hash")
        )
        lines_df = lines_df.select(
            "key", "number", F.struct("site", "hash").alias("line")
        )
        matched_df = lookup_join(
            lines_df,
            store(_find_boilerplate_lines(hashed_df, ratio, min_pages, store)),
            "line",
        )
        drop_indices_df = checkpoint(
            matched_df.groupBy("key").agg(F.collect_set("number").alias("numbers"))
        )

    def remove_lines(df: DataFrame, result: Column) -> DataFrame:
        lines_column = unique_column_name("lines", df)
        page_lines = F.col(lines_column)
        drop_indices = F.coalesce(result["numbers"], F.array())
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(page_lines) - 1), drop_indices
        )
        cleaned_text = F.array_join(
            F.transform(keep_indices, lambda i: page_lines[i]), "\n"
        )
        output_columns = {
            text_column: F.when(result.isNotNull(), cleaned_text).otherwise(
                F.col(text_column)
            ),
            "n_lines": F.when(F.col(text_column) != "", F.size(page_lines)).otherwise(
                0
            ),
            "n_dropped": F.size(drop_indices),
        }
        return (
            with_column_evaluated_once(df, lines_column, lines)
            .withColumns(output_columns)
            .drop(lines_column)
        )

    return apply_document_results(pages_df, key, drop_indices_df, remove_lines)
