"""Finds and redacts secrets in texts, with built-in functions only and without a shuffle.

Three patterns find secrets of a known form. Any other long run of key-like characters is a secret if some
window of it has a high Shannon entropy for its character class, unless the allow list explains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lensmill.functions.binding import let
from lensmill.llm.spans import replace_spans, running, merge_spans

ENTROPY_KIND = "entropy"
PLACEHOLDER = "<SECRET>"


@dataclass(frozen=True)
class SecretPattern:
    """A secret is the ``group`` that ends a match of ``pattern``, if it has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A candidate made of ``characters`` is a secret if a ``window`` of it has ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# A candidate belongs to the first class that has all its characters. Few random strings fall below a limit.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 3.0),
    CharacterClass("A-Z0-9", 20, 3.5),
    CharacterClass("a-z0-9", 20, 3.6),
    CharacterClass("A-Za-z0-9+/_-", 24, 4.0),
)

ALLOW_LIST = (
    # Numbers and UUIDs.
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Words, names and paths without digits: in capitals, or with no two capitals in a row.
    r"^[A-Z+/_-]+$",
    r"^(?!.*[A-Z]{2})[A-Za-z+/_-]+$",
    # Paths and slugs whose parts are each a word or a number.
    r"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]))",
    # Placeholders and alphabets.
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx|abcdefgh|01234567",
)

_CANDIDATE_PATTERN = SecretPattern(ENTROPY_KIND, "[A-Za-z0-9+/_-]{20,}")
_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"


@dataclass(frozen=True)
class SecretScanner:
    """The allow list holds regular expressions. It spares candidates only, never a secret of a known form.

    With ``whole_matches`` a span also covers what leads up to its secret, such as an assignment's keyword.
    """

    forms: Sequence[SecretPattern] = KNOWN_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each one in the whole ``text``.

        Places count code points from 0 and ends are exclusive. Secrets are ordered by start, then by form with
        the entropy finds last. Those of different kinds may overlap. A null or empty text has none, and every
        row, repeated or not, is scanned on its own.
        """
        return docs.withColumn("secrets", self.secrets(col("text")))

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """All rows, with one ``placeholder`` for each stretch of secrets. Other texts and nulls stay as they are."""
        text = col("text").cast("string")

        def without(secrets: Column) -> Column:
            redacted = replace_spans(split(text, ""), merge_spans(secrets), placeholder)
            return when(F.size(secrets) > 0, redacted).otherwise(text)

        return docs.withColumn("text", let(self.secrets(text), without))

    def secrets(self, text: Column) -> Column:
        """The column that ``scan`` adds."""

        def ranked(found: Column, rank: int, kind: str) -> Column:
            labels = lit(rank).alias("rank"), lit(kind).alias("kind")
            return transform(
                found,
                lambda x: struct(
                    x["start"].alias("start"), *labels, x["end"].alias("end")
                ),
            )

        text = coalesce(text.cast("string"), lit(""))
        known = [
            ranked(_find_matches(text, form, self.whole_matches), rank, form.kind)
            for rank, form in enumerate(self.forms)
        ]
        random = F.filter(
            _find_matches(text, _CANDIDATE_PATTERN),
            lambda x: self._looks_random(x["value"]),
        )
        in_order = sort_array(concat(*known, ranked(random, len(known), ENTROPY_KIND)))
        return transform(in_order, lambda x: x.dropFields("rank"))

    def _looks_random(self, candidate: Column) -> Column:
        limits = lit(None).cast("struct<window: int, bits: double>")
        for own in reversed(self.classes):
            limit = struct(
                lit(own.window).alias("window"), lit(float(own.min_bits)).alias("bits")
            )
            limits = when(candidate.rlike(f"^[{own.characters}]+$"), limit).otherwise(
                limits
            )
        verdict = let(
            limits,
            lambda x: x.isNotNull()
            & (max_window_entropy(candidate, x["window"]) >= x["bits"]),
        )
        for pattern in self.allow_list:
            verdict = ~candidate.rlike(pattern) & verdict
        return verdict


def max_window_entropy(text: Column, window: Column) -> Column:
    """The greatest Shannon entropy, in bits per character, of any window of a text; of all of a shorter one.

    A window of n characters with the counts c has the entropy ``log2(n) - sum(c * log2(c)) / n``. Each slide
    changes two counts, and the sum is updated by what these two add and take away. The text can't be empty.
    """

    def change(count: Column) -> Column:
        """What the sum gains when a count rises by one to ``count``."""
        return when(
            count > 1, count * log2(count) - (count - 1) * log2(count - 1)
        ).otherwise(0.0)

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def over(symbols: Column) -> Column:
        size = F.least(window, F.size(symbols))

        def slide(before: Column, place: Column) -> Column:
            entering = get(symbols, place)
            leaving = coalesce(get(symbols, place - size), lit(-1))
            gain = change(get(before["counts"], entering) + 1) - change(
                get(before["counts"], leaving)
            )
            total = before["total"] + when(entering != leaving, gain).otherwise(0.0)
            counts = transform(
                before["counts"],
                lambda n, i: n
                + (i == entering).cast("int")
                - (i == leaving).cast("int"),
            )
            return state(
                counts,
                total,
                when(place < size, total).otherwise(F.least(total, before["least"])),
            )

        empty = state(array_repeat(lit(0), array_max(symbols) + 1), lit(0.0), lit(0.0))
        empty = empty.cast("struct<counts: array<int>, total: double, least: double>")
        slid = aggregate(sequence(lit(0), F.size(symbols) - 1), empty, slide)
        return F.round(log2(size) - slid["least"] / size, 9)

    def numbered(characters: Column) -> Column:
        def within(alphabet: Column) -> Column:
            return transform(
                characters, lambda x: (array_position(alphabet, x) - 1).cast("int")
            )

        return let(array_distinct(characters), within)

    return let(let(split(text, ""), numbered), over)


def _find_matches(text: Column, form: SecretPattern, whole: bool = False) -> Column:
    """A form's leftmost matches that don't overlap. Each ends where all matches and gaps so far add up to."""

    def located(match: Column, end: Column) -> Column:
        value = regexp_extract(match, form.pattern, form.group) if form.group else match
        start = end - length(match if whole else value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, form.pattern), 1, F.size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        found = F.filter(
            zip_with(matches, ends, located),
            lambda x: length(x["value"]) >= form.min_length,
        )
        return when(F.size(matches) > 0, found).otherwise(array().cast(_MATCHES_SCHEMA))

    return let(regexp_extract_all(text, lit(form.pattern), 0), locate)
