"""Detect licence texts and notices by Dice coefficient, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from windrow.functions.columns import nested_literal, let
from windrow.llm.corpus import select_texts
from windrow.llm.expressions import one_based_range
from windrow.llm.licence_templates import TEMPLATES

# The templates are embedded in the query plan, so cap their size at about 8 MB.
_MAX_TEMPLATE_BIGRAMS = 1_000_000
_WORD = r"[\p{L}\p{N}]+"
_LINE_END, _SENTENCE_END = r"\n", r"[.!?](?=\s)"


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``licence`` with its ``dice`` score, and all ``matches``.

    ``templates`` are (licence name, text) pairs. Texts and templates are normalised to lower-case
    words, with punctuation and URLs removed and the spelling of "licence" standardised. The Dice
    coefficient of word bigram sets A and B is 2|A ∩ B| / (|A| + |B|).

    Three kinds of passage are compared: each line, each run of lines consisting mostly of template
    bigrams, and the whole text. Each passage and each sentence is matched to its best template.
    Each template is also compared with every sliding window of the same word count, so a notice or
    header is found anywhere in a text of any length, even with other text on its lines. A sentence
    or window match is dropped if a better one covers most of it, or if a passage on its lines
    matches the same licence at least as well.

    Comparisons are pruned when the set sizes make ``min_dice`` unreachable, which loses no matches.
    Matches have a 1-based ``first_line`` and ``last_line`` and are sorted by descending
    coefficient, with ties broken by longer template, then by name. If there is no match, as for
    null and empty texts, ``licence`` and ``dice`` are null. Duplicate rows each get a result.
    No shuffle is required.
    """
    catalogue = _collect_template_bigrams(documents.sparkSession, templates)
    vocabulary = {bigram for template in catalogue for bigram in template["bigrams"]}
    # Use SQL text to send the list to the JVM in one call, where it becomes a hash set.
    in_clause = f"IN ({', '.join(f'{bigram}L' for bigram in vocabulary) or 'NULL'})"
    counts_sql = (
        f"transform({{}}, own -> size(filter(own, bigram -> bigram {in_clause})))"
    )
    positions_sql = f"array_compact(transform(pairs, (pair, n) -> if(pair {in_clause}, n + 1, NULL)))"
    compiled = nested_literal(
        catalogue, "array<struct<licence: string, bigrams: array<bigint>, width: int>>"
    )
    lines = col("lines")
    bigrams = col("pairs")
    known_positions = col("known")
    normalised = col("normalised")
    known_bigrams = col("present")
    candidates = col("plausible")

    def get_words(passage: Column) -> Column:
        n_lines = passage.last - passage.first + 1
        return flatten(F.slice(lines, passage.first, n_lines))

    def match_passage(passage: Column, i: Column) -> Column:
        return _best_match(
            passage, col("sets")[i], col("n_known")[i], compiled, min_dice
        )

    def match_sentence(span: Column) -> Column:
        def match_bigrams(span_bigrams: Column) -> Column:
            n_known = F.size(array_intersect(span_bigrams, known_bigrams))
            return let(
                n_known,
                lambda n: _best_match(span, span_bigrams, n, candidates, min_dice),
            )

        return let(_span_bigrams(span, bigrams), match_bigrams)

    sentences = transform(
        _sentence_spans(normalised, F.size(bigrams) + 1), match_sentence
    )
    windows = transform(
        candidates, lambda t: _window_matches(t, bigrams, known_positions, min_dice)
    )
    excerpts = concat(
        F.filter(sentences, lambda match: match.isNotNull()), flatten(windows)
    )
    steps = {
        "normalised": _normalise_text(col("text")),
        "lines": transform(split(normalised, "\n"), _hash_words),
        "line_bigrams": transform(lines, _distinct_bigrams),
        "line_known": expr(counts_sql.format("line_bigrams")),
        "passages": _candidate_passages(col("line_bigrams"), col("line_known")),
        "sets": transform(
            "passages", lambda passage: let(get_words(passage), _distinct_bigrams)
        ),
        "n_known": expr(counts_sql.format("sets")),
        "ranked": sort_array(array_compact(transform("passages", match_passage))),
        "pairs": let(flatten(lines), _ordered_bigrams),
        "known": expr(positions_sql),
        "present": array_distinct(
            transform(known_positions, lambda pos: bigrams[pos - 1])
        ),
        "plausible": _candidate_templates(compiled, known_bigrams, min_dice),
        "excerpts": when(
            F.size(candidates) > 0, let(sort_array(excerpts), _drop_overlapping_matches)
        ),
        "line_ends": when(
            F.size("excerpts") > 0, _delimiter_word_offsets(normalised, _LINE_END)
        ),
        "found": _merge_matches(col("ranked"), col("excerpts"), col("line_ends")),
    }
    scanned = select_texts(documents)
    for name, value in steps.items():
        # Unlike a projection, a generator is never inlined into the loops of later steps.
        scanned = scanned.withColumn(name, explode(array(value)))
    matches = transform("found.match", _format_match)
    best = get(matches, 0)
    return scanned.select(
        "doc_id",
        best.licence.alias("licence"),
        best.dice.alias("dice"),
        matches.alias("matches"),
    )


def _collect_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Collect each template's bigrams, computed with the same expressions used for documents."""
    template_df = spark.range(1).select(
        explode(nested_literal(list(templates), "array<array<string>>"))
    )
    ordered = let(_hash_words(_normalise_text(col("col")[1])), _ordered_bigrams)
    bigrams = array_distinct(ordered).alias("bigrams")
    width = F.size(ordered).alias("width")
    rows = template_df.select(col("col")[0].alias("licence"), bigrams, width).collect()
    if sum(len(row.bigrams or ()) for row in rows) > _MAX_TEMPLATE_BIGRAMS:
        raise ValueError(
            f"The templates have more than {_MAX_TEMPLATE_BIGRAMS} bigrams"
        )
    return [row.asDict() for row in rows if row.bigrams]


def _normalise_text(text: Column) -> Column:
    without_urls = regexp_replace(lower(text), r"https?://\S*", " ")
    return replace(without_urls, lit("licenc"), lit("licens"))


def _hash_words(text: Column) -> Column:
    words = regexp_extract_all(text, lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _ordered_bigrams(words: Column) -> Column:
    """Return all bigram hashes in order, each at the index of its first word."""

    def hash_bigram(i: Column) -> Column:
        return xxhash64(words[i - 1], words[i])

    return transform(one_based_range(F.size(words) - 1), hash_bigram)


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_ordered_bigrams(words))


def _span_bigrams(span: Column, bigrams: Column) -> Column:
    return array_distinct(F.slice(bigrams, span.first, span.last - span.first))


def _span(first: Column, last: Column) -> Column:
    """Build a 1-based, inclusive range of lines or words."""
    return struct(first.alias("first"), last.alias("last"))


def _candidate_passages(line_bigrams: Column, known_counts: Column) -> Column:
    def split_at(breaks: Column) -> Column:
        return zip_with(
            array_prepend(breaks, 0),
            array_append(breaks, n_lines + 1),
            lambda before, after: _span(before + 1, after - 1),
        )

    n_lines = F.size(known_counts)
    line_numbers = one_based_range(n_lines)
    candidate_lines = F.filter(line_numbers, lambda n: known_counts[n - 1] > 0)
    line_spans = transform(candidate_lines, lambda n: _span(n, n))
    prose_lines = F.filter(
        line_numbers, lambda n: 2 * known_counts[n - 1] < F.size(line_bigrams[n - 1])
    )
    runs = F.filter(let(prose_lines, split_at), lambda run: run.first < run.last)
    full_span = when(F.size(prose_lines) > 0, _span(lit(1), n_lines))
    return concat(
        line_spans, runs, F.filter(array(full_span), lambda span: span.last > 1)
    )


def _best_match(
    passage: Column,
    bigrams: Column,
    n_known: Column,
    templates: Column,
    min_dice: float,
) -> Column:
    """Return the passage's best match, prefixed with its sort keys, or null if there is none."""
    size = F.size(bigrams)

    def dice(n_shared: Column, template_size: Column) -> Column:
        return try_divide(2 * n_shared, size + template_size)

    def can_reach_min_dice(template: Column) -> Column:
        template_size = F.size(template.bigrams)
        return dice(least(template_size, n_known), template_size) >= min_dice

    candidates = F.filter(templates, can_reach_min_dice)
    scored = transform(
        candidates, lambda template: _score_match(passage, bigrams, template)
    )
    best = array_min(F.filter(scored, lambda entry: entry.match.dice >= min_dice))
    # A template consisting of exactly the known bigrams gives an upper bound on the score.
    return when(dice(n_known, n_known) >= min_dice, best)


def _score_match(span: Column, bigrams: Column, template: Column) -> Column:
    template_size = F.size(template.bigrams)
    licence = template.licence.alias("licence")
    n_shared = F.size(array_intersect(bigrams, template.bigrams))
    return let(
        try_divide(2 * n_shared, F.size(bigrams) + template_size),
        lambda score: struct(
            (-score).alias("lead"),
            (-template_size).alias("brevity"),
            struct(licence, score.alias("dice"), span.alias("span")).alias("match"),
        ),
    )


def _min_shared_bigrams(template: Column, min_dice: float) -> Column:
    """Return the minimum bigram overlap needed to match the template, allowing for rounding."""
    lower_bound = F.size(template.bigrams) * min_dice / (2 - min_dice)
    return greatest(ceil(lower_bound - 1e-9).cast("int"), lit(1))


def _candidate_templates(
    templates: Column, known_bigrams: Column, min_dice: float
) -> Column:
    """Return the templates that share enough bigrams with the text for a match to be possible."""

    def has_min_overlap(template: Column) -> Column:
        min_shared = _min_shared_bigrams(template, min_dice)
        n_shared = F.size(array_intersect(template.bigrams, known_bigrams))
        return (F.size(known_bigrams) >= min_shared) & (n_shared >= min_shared)

    return when(F.size(known_bigrams) > 0, F.filter(templates, has_min_overlap))


def _delimiter_word_offsets(text: Column, delimiter: str) -> Column:
    """Return the number of words before each occurrence of the delimiter pattern."""
    captures = regexp_extract_all(text, lit(f"{_WORD}|({delimiter})"), 1)
    positions = transform(captures, lambda capture, pos: when(capture != "", pos))
    return transform(
        F.filter(positions, lambda pos: pos.isNotNull()), lambda pos, i: pos - i
    )


def _sentence_spans(text: Column, n_words: Column) -> Column:
    """Return the word spans of each sentence, both whole and split at line breaks."""

    def split_at(ends: Column) -> Column:
        starts = array_prepend(ends, 0)
        stops = array_append(ends, n_words)
        return zip_with(starts, stops, lambda start, stop: _span(start + 1, stop))

    delimiters = (_SENTENCE_END, f"{_SENTENCE_END}|{_LINE_END}")
    spans = concat(
        *(let(_delimiter_word_offsets(text, delim), split_at) for delim in delimiters)
    )
    return F.filter(spans, lambda span: span.first < span.last)


def _window_matches(
    template: Column, bigrams: Column, known_positions: Column, min_dice: float
) -> Column:
    """Match sliding windows of the template's width, skipping those with too few of its bigrams."""
    min_shared = _min_shared_bigrams(template, min_dice)
    width = template.width

    def find_starts(hits: Column) -> Column:
        def starts_for_hit(n: Column) -> Column:
            offset = greatest(
                get(hits, n - 2), hits[n + min_shared - 2] - width, lit(0)
            )
            last_start = least(hits[n - 1], F.size(bigrams) - width + 1)
            return transform(
                one_based_range(last_start - offset), lambda step: offset + step
            )

        return flatten(
            transform(one_based_range(F.size(hits) - min_shared + 1), starts_for_hit)
        )

    def score_window(start: Column) -> Column:
        span = _span(start, start + width)
        return let(
            _span_bigrams(span, bigrams),
            lambda window: _score_match(span, window, template),
        )

    hits = F.filter(
        known_positions, lambda pos: array_contains(template.bigrams, bigrams[pos - 1])
    )
    scored = transform(let(hits, find_starts), score_window)
    return F.filter(scored, lambda entry: entry.match.dice >= min_dice)


def _overlap_length(left: Column, right: Column) -> Column:
    return least(left.last, right.last) - greatest(left.first, right.first) + 1


def _drop_overlapping_matches(ranked: Column) -> Column:
    """Drop matches more than half covered by a better retained match. Expects best-first order."""

    def append_if_uncovered(acc: Column, entry: Column) -> Column:
        span = entry.match.span
        max_overlap = (span.last - span.first + 1) / 2
        is_covered = exists(
            acc, lambda prev: _overlap_length(span, prev.match.span) > max_overlap
        )
        return when(is_covered, acc).otherwise(concat(acc, array(entry)))

    return aggregate(ranked, F.slice(ranked, 1, 0), append_if_uncovered)


def _merge_matches(passages: Column, excerpts: Column, line_ends: Column) -> Column:
    """Merge passage matches with non-redundant sentence and window matches, sorted by rank."""

    def find_line(word_pos: Column) -> Column:
        return F.size(F.filter(line_ends, lambda end: end < word_pos)) + 1

    def to_line_span(entry: Column) -> Column:
        span = entry.match.span
        return entry.withField(
            "match.span", _span(find_line(span.first), find_line(span.last))
        )

    def is_new(entry: Column) -> Column:
        def supersedes(other: Column) -> Column:
            is_as_good = (other.licence == entry.match.licence) & (
                other.dice >= entry.match.dice
            )
            return is_as_good & (_overlap_length(other.span, entry.match.span) > 0)

        return ~exists(passages.match, supersedes)

    new_matches = array_distinct(F.filter(transform(excerpts, to_line_span), is_new))
    return coalesce(sort_array(concat(passages, new_matches)), passages)


def _format_match(match: Column) -> Column:
    lines = (match.span[end].alias(f"{end}_line") for end in ("first", "last"))
    return struct(match.licence.alias("licence"), match.dice.alias("dice"), *lines)
