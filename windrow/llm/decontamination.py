"""Find and remove benchmark passages in training documents, with built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from windrow.functions.columns import let
from windrow.llm.corpus import text_hash, select_texts, text_or_empty, join_findings
from windrow.llm.expressions import one_based_range, drop_positions
from windrow.operators.skew import LookupTable, lookup_join

# Everything in ASCII but letters and digits separates words. Java's patterns look up single
# characters in a table, but test ranges one after the other.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_TEXT = ["doc_id", "text_hash"]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the ``item_ids`` that occur, and ``spans``.

    A window is ``width`` consecutive words of a benchmark item, or all words of a shorter item,
    with A-Z in lower case. The hashes of all windows are broadcast, if they are within the limit
    for that, and joined otherwise. Every window of every document is looked up, and the documents
    with a hit are then verified word by word. A word inside an occurrence is hit. A span is a
    longest run of hit words, from ``first`` to ``last``, counted from 1.

    Null and empty texts have no words, neither in documents nor in items. Repeated rows of the
    benchmark count once, and an item without ``item_id`` causes hits but is not listed. Repeated
    documents each get their row. An empty benchmark hits nothing.
    """
    n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("bigint").alias("n_words")
    counted = select_texts(documents, text_hash(), n_words).drop("text")
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0), lambda total, span: total + span.last - span.first + 1
    )
    return lookup_join(
        counted, _find_ngram_matches(documents, benchmark, width), _TEXT, "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """The documents, unchanged, in which ``find_contamination`` finds no hit."""
    packed = select_texts(documents, text_hash(), struct("*").alias("own"))
    contaminated = _find_ngram_matches(documents, benchmark, width).select(*_TEXT)
    return lookup_join(packed, contaminated, _TEXT, "left_anti").select("own.*")


def cut_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """All documents, each without its hit words and the separators that follow those."""
    # The first piece is what precedes the first word, so word n is piece n + 1.
    pattern = f"^[{_SEPARATORS}]+|{_WORD}[{_SEPARATORS}]*"
    pieces = regexp_extract_all(concat(lit(" "), "text"), lit(pattern), 0)
    hit = flatten(
        transform("spans", lambda span: sequence(span.first + 1, span.last + 1))
    )
    rest = substr(
        array_join(let(pieces, lambda own: drop_positions(own, hit)), ""), lit(2)
    )
    text = when(col("spans").isNull(), col("document.text")).otherwise(rest)
    findings = _find_ngram_matches(documents, benchmark, width).drop("item_ids")
    return join_findings(documents, findings, struct(text.alias("text")))


def _words(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct window: its ``words``, their ``window_hash``, and its ``item_ids``."""
    words = col("words")
    own_width = least(size(words), lit(width))
    starts = one_based_range(when(own_width > 0, size(words) - own_width + 1))
    windows = transform(starts, lambda start: F.slice(words, start, own_width))
    return (
        benchmark.select("item_id", _words(text_or_empty()).alias("words"))
        .select("item_id", explode(windows).alias("words"))
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("window_hash", xxhash64(_hashes(words)))
    )


def _find_ngram_matches(
    documents: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    """The ``spans`` and ``item_ids`` of the texts that have any."""
    windows = LookupTable.of(_benchmark_ngrams(benchmark, width))
    widths = windows.table.agg(collect_set(size("words"))).first()[0]
    texts = select_texts(documents, text_hash())
    words = _words(col("text"))

    hashed = _explode_ngrams(texts, _hashes(words), widths).select(
        *_TEXT, xxhash64("window")
    )
    hits = windows.join(
        hashed.toDF(*_TEXT, "window_hash"), ["window_hash"], "left_semi"
    )
    suspects = lookup_join(texts, hits.select(*_TEXT).distinct(), _TEXT, "left_semi")

    spelled = _explode_ngrams(suspects, words, widths).withColumnRenamed(
        "window", "words"
    )
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    spans = _merge_spans(collect_set(struct("start", "length")))
    verified = windows.join(spelled, ["words"]).groupBy(*_TEXT)
    return verified.agg(spans.alias("spans"), item_ids.alias("item_ids"))


def _explode_ngrams(texts: DataFrame, tokens: Column, widths: list[int]) -> DataFrame:
    """Every ``window`` of tokens that has one of the widths, with its ``start`` and ``length``."""
    start, length = col("start"), col("length")
    return (
        texts.select(*_TEXT, explode(array(tokens)).alias("tokens"))
        .withColumn("length", explode(lit(widths).cast("array<int>")))
        .withColumn("start", explode(one_based_range(size("tokens") - length + 1)))
        .select(*_TEXT, start, length, F.slice("tokens", start, length).alias("window"))
    )


def _merge_spans(occurrences: Column) -> Column:
    def covered(found: Column) -> Column:
        return sequence(found.start, found.start + found["length"] - 1)

    def runs(hit: Column) -> Column:
        firsts = F.filter(
            hit, lambda place, at: ~get(hit, at - 1).eqNullSafe(place - 1)
        )
        lasts = F.filter(hit, lambda place, at: ~get(hit, at + 1).eqNullSafe(place + 1))
        return zip_with(
            firsts, lasts, lambda a, b: struct(a.alias("first"), b.alias("last"))
        )

    return let(
        sort_array(array_distinct(flatten(transform(occurrences, covered)))), runs
    )
