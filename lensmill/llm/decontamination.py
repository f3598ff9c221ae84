"""Finds and removes the passages of a benchmark in training documents, with built-in functions only.

Texts are normalised to their words: A to Z in lower case, split at every ASCII character that is neither a
letter nor a digit. The hashes of the benchmark's windows are broadcast, every window of a document is looked
up where the document lies, and a hit counts only if its words are the same too. Only hits are shuffled.

A window is looked up in two steps. The hash of its opening words tells which lengths of window may start that
way, mostly none, and only these are cut out and hashed whole. So a word costs about one lookup, however many
different lengths the benchmark's short items have.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from lensmill.llm.scratch import materialize
from lensmill.llm.spans import replace_spans, merge_spans
from lensmill.operators.evaluation import with_columns_once
from lensmill.operators.lookups import BROADCAST_LIMIT_BYTES, with_join_hint

WINDOW_WORDS = 10

_PREFIX_WORDS = 4

# Openings are hashed into this many buckets, which bounds their broadcast whatever the size of the benchmark.
_PREFIX_BUCKETS = 2**20
_BYTES_PER_BUCKET = 64

# Listed one by one, which Java matches by a table. As negated ranges they cost many times as much.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``n_words``, the ``spans`` of hit words and their ``item_ids``.

    A window is ``window_words`` consecutive words of an item of ``benchmark`` (``item_id``, ``text``), or all
    words of a shorter item. A word is hit if it lies in any occurrence of a window. A null text has no words.
    An item without an id hits words but isn't listed, and one that is repeated is listed once. Rows that are
    equal in id and text, null ids included, are one document; other columns are ignored. Windows that
    measure more than ``broadcast_bytes`` are joined by sort-merge instead, with the same result.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    texts = docs.select("doc_id", _text_hash(docs).alias("text_hash"), "text")
    worded = with_columns_once(texts, words=_extract_words(col("text"))).drop("text")
    scanned = _find_candidate_windows(
        worded.withColumn("n_words", size("words")), windows, broadcast_bytes
    )
    looked_up = scanned.join(
        with_join_hint(windows, broadcast_bytes),
        xxhash64("seen") == col("hash"),
        "left",
    )

    is_hit = col("window") == col("seen")
    span = struct("start", (col("start") + size("seen")).alias("end"))
    hits = looked_up.filter(is_hit | (col("start") == 0)).select(
        "doc_id",
        "text_hash",
        "n_words",
        when(is_hit, span).alias("span"),
        when(is_hit, col("item_ids")).alias("item_ids"),
    )
    return hits.groupBy("doc_id", "text_hash", "n_words").agg(
        merge_spans(sort_array(collect_set("span"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows without any hit, repeated ones and those with nulls included, with their columns unchanged."""
    found = _find_contaminated_docs(docs, benchmark, window_words, "text_hash")
    return docs.join(found, _is_same_document(docs, found), "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut out of ``text``. Nothing else changes."""
    found = _find_contaminated_docs(docs, benchmark, window_words, "text_hash", "spans")
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    lead = regexp_extract(rows["text"], f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all(
        rows["text"], lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    cleaned = when(
        found["spans"].isNotNull(),
        concat(lead, replace_spans(words, found["spans"], "")),
    )
    row = rows["row"].withField("text", coalesce(cleaned, rows["text"]))
    return (
        rows.join(found, _is_same_document(rows, found), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct ``window`` with its ``hash`` and the ``item_ids`` that have it."""
    items = with_columns_once(
        benchmark.select("item_id", "text"), words=_extract_words(col("text"))
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.filter(size("words") > 0).select(
        "item_id", "words", explode(starts).alias("start")
    )
    distinct = windows.groupBy(
        F.slice("words", col("start"), window_words).alias("window")
    )
    return distinct.agg(collect_set("item_id").alias("item_ids")).withColumn(
        "hash", xxhash64("window")
    )


def _find_candidate_windows(
    worded: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Replace ``words`` by a row for each stretch of them, ``seen`` at ``start``, that opens like a window.

    If not even the openings may be broadcast, every stretch of a window's length is possible. Every document has
    a row at start 0, so that it is reported even without a hit; ``seen`` may be null there.
    """
    counts = dict(windows.groupBy(size("window")).count().collect())
    shortest = min(counts, default=1)

    def opening(words: str, start: Column) -> Column:
        first_words = (
            get(words, start + place) for place in range(min(shortest, _PREFIX_WORDS))
        )
        return pmod(xxhash64(*first_words), lit(_PREFIX_BUCKETS))

    last_start = greatest(size("words") - shortest, lit(0))
    starts = worded.withColumn("start", explode(sequence(lit(0), last_start)))
    if (
        min(sum(counts.values()), _PREFIX_BUCKETS) * _BYTES_PER_BUCKET
        <= broadcast_bytes
    ):
        by_opening = windows.groupBy(opening("window", lit(0)).alias("opening"))
        openings = broadcast(by_opening.agg(collect_set(size("window")).alias("sizes")))
        opened = starts.join(
            openings, opening("words", col("start")) == col("opening"), "left"
        )
    else:
        opened = starts.withColumn("sizes", lit(sorted(counts)))
    sized = opened.filter("sizes IS NOT NULL OR start = 0").withColumn(
        "size", explode_outer("sizes")
    )
    seen = F.slice("words", col("start") + 1, col("size"))
    return sized.withColumn("seen", seen).drop("words", "opening", "sizes", "size")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, *columns: str
) -> DataFrame:
    """The documents with hits. They are broadcast if they are few, so that the texts stay where they are."""
    found = find_contamination(docs, benchmark, window_words).filter(size("spans") > 0)
    return with_join_hint(materialize(found.select("doc_id", *columns), "contaminated"))


def _is_same_document(docs: DataFrame, found: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (
        _text_hash(docs) == found["text_hash"]
    )


def _text_hash(docs: DataFrame) -> Column:
    return xxhash64(docs["text"])


def _extract_words(text: Column) -> Column:
    text = coalesce(text.cast("string"), lit(""))
    # ``lower`` is much the quicker, but beyond ASCII it would change more letters than A to Z.
    folded = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    folded = when(octet_length(text) == length(text), lower(text)).otherwise(folded)
    return regexp_extract_all(folded, lit(f"[^{_SEPARATORS}]+"), 0)
