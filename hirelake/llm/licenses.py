"""License detection using the Dice coefficient of word bigrams, with built-in functions only.

A license may be a whole file, a header or a single line, so each text is compared in full, by
paragraph and by line. A header may also span paragraphs, so consecutive paragraphs are concatenated
starting from each one that contains a template's first bigram.

Size filter: sets of sizes a <= b have a coefficient of at most 2a / (a + b). Each template is
therefore exploded into the size bands it can match, and the band is used as the join key.

Anchor filter: by the same bound, a match can miss at most k of a template's bigrams, so it must
contain one of the k + 1 longest. Passage extraction is skipped for texts with no such anchor.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.functions.columns import prevent_filter_pushdown
from hirelake.llm.batches import select_id_and_text
from hirelake.llm.license_templates import TEMPLATES
from hirelake.sources.literals import create_local_df

# Broadcast the templates up to this total character count; above it, use a shuffle join.
_MAX_BROADCAST_CHARS = 2_000_000
# Set sizes are bucketed into logarithmic bands, this many per power of two.
_BANDS_PER_DOUBLING = 4
_BLANK_LINES = "\n[ \n]*\n"
_COPYRIGHT_LINE = r"(?m)^ *copyright +(?:c +)?\d{4}.*?(?=all rights reserved|$)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    header_paragraphs: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages whose Dice similarity to a (license, text) template is at least ``threshold``.

    Case, punctuation, line wrapping, copyright lines and the spelling "licence" are ignored. Each
    passage is assigned to its most similar template, with ties broken by the longer template and
    then by license name. A license embedded in a longer text may span up to ``header_paragraphs``.

    Returns one row per distinct id: ``doc_id``, all ``licenses`` found, and the best match's
    ``license``, ``dice`` and normalized ``passage`` (null if nothing matches). Rows with the same
    id, including null, are aggregated. Null or empty texts match no license, long texts are never
    truncated, other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and up to 1")
    texts_df = select_id_and_text(docs, id_col, text_col)
    texts_df = texts_df.select(
        "doc_id",
        prevent_filter_pushdown(_normalize_license_text(col("text"))).alias("text"),
    )
    templates_df = _build_templates_df(docs.sparkSession, templates)
    bigrams = [template for _, template in templates_df.collect()]
    first_bigrams = {template[0] for template in bigrams}
    anchors = _select_anchor_bigrams(bigrams, threshold)
    passages = _extract_passages(
        "text", _extract_headers("text", first_bigrams, anchors, header_paragraphs)
    )
    passages = when(_contains_any_bigram(col("words"), anchors), passages).otherwise(
        lit([""])
    )
    passages_df = _with_words(texts_df, "text").select(
        "doc_id", explode(passages).alias("passage")
    )
    use_broadcast = (
        sum(len(text or "") for _, text in templates) <= _MAX_BROADCAST_CHARS
    )
    licenses = sort_array(collect_set("match.license"))
    return (
        _match_templates(
            _with_bigrams(passages_df), templates_df, threshold, use_broadcast
        )
        .groupBy("doc_id", "match.passage")
        .agg(F.min("match").alias("match"))
        .groupBy("doc_id")
        .agg(licenses.alias("licenses"), F.min("match").alias("best"))
        .selectExpr(
            "doc_id", "licenses", "best.license", "-best.rank AS dice", "best.passage"
        )
    )


def _match_templates(
    passages_df: DataFrame,
    templates_df: DataFrame,
    threshold: float,
    use_broadcast: bool,
) -> DataFrame:
    """Return ``doc_id`` and each passage's ``match`` (null if none). The best match sorts first."""
    min_dice = Fraction(threshold).limit_denominator(10**6)
    ratio = _min_size_ratio(threshold)
    size = F.size("bigrams")
    template_size = F.size("template")
    total_size = size + template_size
    intersection_size = F.size(array_intersect("bigrams", "template"))

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap.cast("long") * (2 * min_dice.denominator)
            >= total_size.cast("long") * min_dice.numerator
        )

    bands = sequence(
        _size_band(F.floor(template_size * ratio)),
        _size_band(ceil(template_size / ratio)),
    )
    banded_df = templates_df.withColumn("band", explode(bands))
    is_similar = when(
        meets_threshold(least(size, template_size)), meets_threshold(intersection_size)
    )
    joined_df = passages_df.join(
        broadcast(banded_df) if use_broadcast else banded_df,
        (_size_band(size) == col("band")) & is_similar,
        "left",
    )
    match = struct(
        (-2 * intersection_size / total_size).alias("rank"),
        -template_size,
        "license",
        "passage",
    )
    return joined_df.select(
        "doc_id", when(col("license").isNotNull(), match).alias("match")
    )


def _min_size_ratio(threshold: float) -> float:
    return threshold / (2 - threshold)


def _normalize_license_text(text: Column) -> Column:
    """Normalize to lowercase words, keeping line breaks. The redundant a-z speeds up the regex."""
    words = regexp_replace(lower(text), r"[^a-z \n\p{L}\p{N}]+", " ")
    words = replace(words, lit("licence"), lit("license"))
    return regexp_replace(words, _COPYRIGHT_LINE, "")


def _extract_passages(text_col: str, headers: Column) -> Column:
    """Return a deduplicated array of the full text and its headers, paragraphs and lines."""
    paragraphs = split(text_col, _BLANK_LINES)
    lines = split(text_col, "\n")
    return array_distinct(concat(array(text_col), headers, paragraphs, lines))


def _extract_headers(
    text_col: str, first_bigrams: set[str], anchors: set[str], most: int
) -> Column:
    """Return spans of up to ``most`` paragraphs, from one with a first bigram to one with an anchor."""

    def map_matching(
        paragraphs: Column, bigrams: set[str], map_position: Callable[[Column], Column]
    ) -> Column:
        def map_if_match(paragraph: Column, index: Column) -> Column:
            has_bigram = exists(
                array(_split_words(paragraph)),
                lambda words: _contains_any_bigram(words, bigrams),
            )
            return when(has_bigram, map_position(index + 1))

        return F.filter(transform(paragraphs, map_if_match), lambda x: x.isNotNull())

    def spans_to_anchors(window: Column) -> Column:
        return map_matching(
            window, anchors, lambda last: concat_ws(" ", F.slice(window, 1, last))
        )

    def build_spans(paragraphs: Column) -> Column:
        windows = map_matching(
            paragraphs, first_bigrams, lambda first: F.slice(paragraphs, first, most)
        )
        return flatten(transform(windows, spans_to_anchors))

    # Bind the split to a lambda argument so it is evaluated once instead of at every reference.
    return flatten(transform(array(split(text_col, _BLANK_LINES)), build_spans))


def _split_words(text: Column | str) -> Column:
    return array_remove(split(replace(text, lit("\n"), lit(" ")), " "), "")


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("words", prevent_filter_pushdown(_split_words(text_col)))


def _with_bigrams(passages_df: DataFrame) -> DataFrame:
    """Add the distinct ``bigrams`` of each ``passage`` and collapse the passage's whitespace."""
    num_bigrams = greatest(F.size("words") - 1, lit(0))
    bigrams = zip_with(
        F.slice("words", 1, num_bigrams), F.slice("words", 2, num_bigrams), _bigram
    )
    passages_df = _with_words(passages_df, "passage").withColumn(
        "passage", concat_ws(" ", "words")
    )
    return passages_df.withColumn(
        "bigrams", prevent_filter_pushdown(array_distinct(bigrams))
    ).drop("words")


def _bigram(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of each ``license`` and its ``template`` bigrams."""
    texts_df = create_local_df(
        spark, templates, "license string, passage string"
    ).dropna()
    templates_df = _with_bigrams(
        texts_df.withColumn("passage", _normalize_license_text(col("passage")))
    )
    return templates_df.filter(F.size("bigrams") > 0).select(
        "license", col("bigrams").alias("template")
    )


def _select_anchor_bigrams(
    templates: Sequence[Sequence[str]], threshold: float
) -> set[str]:
    """Select each template's k + 1 longest bigrams, where a match can miss at most k."""
    anchors = set()
    for bigrams in templates:
        min_overlap = max(1, floor(len(bigrams) * _min_size_ratio(threshold)))
        anchors.update(sorted(bigrams, key=len)[min_overlap - 1 :])
    return anchors


def _contains_any_bigram(words: Column, bigrams: set[str]) -> Column:
    """Check if ``words`` contains any of ``bigrams``, building only those whose first word matches."""
    first_words = {bigram.partition(" ")[0] for bigram in bigrams}

    def starts_bigram(word: Column, index: Column) -> Column:
        return word.isin(first_words) & _bigram(word, get(words, index + 1)).isin(
            bigrams
        )

    return F.size(F.filter(words, starts_bigram)) > 0


def _size_band(size: Column) -> Column:
    return F.floor(log2(size + 1) * _BANDS_PER_DOUBLING)
