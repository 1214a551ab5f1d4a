"""Detect benchmark contamination in documents with a prefix-filtered set join, using only DataFrame operations.

Each *window* of a benchmark item is a set of (offset, shingle) pairs. A matching document span can miss at most k of
them, so it must contain one of the window's k + 1 rarest shingles: its *prefix*. Only prefixes are joined with
documents. Each join match gives a candidate position for the window, which is then verified by exact word comparison.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from dewline.llm.blocks import text_digest, pack_row
from dewline.operators.joins import lookup_join
from dewline.session import materialize

# A word is a run of digits, letters and non-ASCII characters. Java regex matches a character list faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against windows of ``window_words`` consecutive words from the ``benchmark`` texts.

    A shorter item forms a single window. A window matches if at least one of its shingles is at the expected offset
    and at most ``missing_shingles`` are not. The default requires an exact match. A document is contaminated if
    matches cover ``percent`` or more of its words, and at least one.

    Null texts have no words. Each document row is evaluated on its own text, regardless of its id. Duplicate items
    count once, and an item with a null id produces hits but is omitted from ``item_ids``.
    """

    benchmark: DataFrame
    window_words: int = 13
    shingle_words: int = 4
    missing_shingles: int = 0
    percent: int = 5

    def inspect(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit`` (matched word count), the sorted matching ``item_ids``, and ``contaminated``."""
        packed_df = documents.select(
            pack_row(documents, *_OUTPUT_COLUMNS), text_digest("text")
        )
        return self._judge(packed_df, self._hits(documents)).select(
            "row.*", *_OUTPUT_COLUMNS
        )

    def decontaminate(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated documents."""
        packed_df = documents.select(pack_row(documents), text_digest("text"))
        return (
            self._judge(packed_df, self._hits(documents))
            .where(~col("contaminated"))
            .select("row.*")
        )

    def _judge(self, packed_df: DataFrame, hits: DataFrame) -> DataFrame:
        n_hit = col("n_hit")
        return (
            lookup_join(packed_df, hits, ["digest"], "left")
            .withColumn(
                "n_words",
                regexp_count(coalesce("row.text", lit("")), lit(WORD_PATTERN)).cast(
                    "long"
                ),
            )
            .withColumns(
                {
                    "n_hit": coalesce(n_hit, lit(0)),
                    "item_ids": coalesce("item_ids", array()),
                }
            )
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= self.percent * col("n_words")),
            )
        )

    def _hits(self, documents: DataFrame) -> DataFrame:
        """Return the matched word count and item ids for each text with a match, keyed by ``digest``."""
        item_windows = materialize(self._windows())
        windows = materialize(item_windows.select("window", "words").distinct())
        texts = documents.select(text_digest("text"), "text")
        matches = materialize(
            self._verify(self._candidates(texts, windows), texts, windows)
        )
        hit_positions = matches.select(
            "digest", explode(sequence("start", col("start") + col("length") - 1))
        )
        hit_counts = (
            hit_positions.distinct().groupBy("digest").agg(count("*").alias("n_hit"))
        )
        items = (
            matches.select("digest", "window")
            .distinct()
            .join(item_windows.select("window", "item_id"), "window")
        )
        item_ids = items.groupBy("digest").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return materialize(hit_counts.join(item_ids, "digest"))

    def _windows(self) -> DataFrame:
        """Return each item's distinct windows as ``words``, with their digest as ``window``."""
        items = self.benchmark.select("item_id", _extract_words("text").alias("item"))
        starts = sequence(
            lit(1), greatest(size("item") - self.window_words + 1, lit(1))
        )
        windows = transform(
            starts, lambda start: F.slice("item", start, self.window_words)
        )
        return (
            items.select("item_id", explode_outer(windows).alias("words"))
            .where(size("words") > 0)
            .withColumn("window", text_digest(array_join("words", " ")))
            .distinct()
        )

    def _candidates(self, texts: DataFrame, windows: DataFrame) -> DataFrame:
        """Generate candidate matches by prefix filtering: ``digest``, ``start``, ``length``, ``window``."""
        windows = windows.withColumns(
            {"length": size("words"), "width": self._width("words")}
        )
        # Collects at most ``shingle_words`` values: a window shorter than a shingle becomes one narrower shingle.
        widths = sorted(
            row.width for row in windows.select("width").distinct().collect()
        ) or [self.shingle_words]
        hashes = coalesce(
            *(
                when(col("width") == width, _hash_shingles("words", width))
                for width in widths
            )
        )
        window_tokens = windows.select(
            "window", "length", posexplode(hashes).alias("offset", "token")
        )

        shingled = texts.select("digest", _extract_words("text").alias("words")).select(
            "digest",
            size("words").alias("n_words"),
            explode_outer(
                array(*(_hash_shingles("words", width) for width in widths))
            ).alias("tokens"),
        )
        shingled = shingled.select(
            "digest", "n_words", posexplode_outer("tokens").alias("position", "token")
        )
        postings = materialize(
            lookup_join(
                shingled,
                materialize(window_tokens.select("token").distinct()),
                ["token"],
            )
        )

        frequencies = postings.groupBy("token").agg(count("*").alias("frequency"))
        tokens_by_frequency = sort_array(
            collect_list(struct("frequency", "offset", "token"))
        )
        # Materialize the prefixes so they enter the join as a plain shuffle and Spark can split skewed partitions.
        prefixes = materialize(
            window_tokens.join(frequencies, "token", "left")
            .groupBy("window", "length")
            .agg(
                F.slice(tokens_by_frequency, 1, self.missing_shingles + 1).alias(
                    "prefix"
                )
            )
            .select("window", "length", inline("prefix"))
            .where(col("frequency").isNotNull())
        )
        start = col("position") - col("offset")
        is_long_enough = col("n_words") >= col("length")
        is_in_bounds = start.between(0, col("n_words") - col("length"))
        candidates = postings.join(prefixes, "token").where(
            is_long_enough & is_in_bounds
        )
        return candidates.select(
            "digest", start.alias("start"), "length", "window"
        ).distinct()

    def _verify(
        self, candidates: DataFrame, texts: DataFrame, windows: DataFrame
    ) -> DataFrame:
        """Return the candidates confirmed by comparing the actual words. Candidate texts are deduplicated first."""
        spans = collect_list(struct("start", "length", "window")).alias("places")
        spans_by_text = materialize(candidates.groupBy("digest").agg(spans))
        candidate_texts = lookup_join(
            texts, spans_by_text.select("digest"), ["digest"]
        ).dropDuplicates(["digest"])
        spans_with_words = transform(
            "places",
            lambda span: span.withField(
                "found", F.slice("text_words", span.start + 1, span.length)
            ),
        )
        joined_df = (
            candidate_texts.select("digest", _extract_words("text").alias("text_words"))
            .join(spans_by_text, "digest")
            .select("digest", inline_outer(spans_with_words))
            .join(windows, "window")
        )
        width = self._width("words")
        starts = sequence(lit(1), col("length") - width + 1)
        overlap = size(
            F.filter(
                starts,
                lambda pos: F.slice("found", pos, width)
                == F.slice("words", pos, width),
            )
        )
        min_overlap = greatest(size(starts) - self.missing_shingles, lit(1))
        return joined_df.where(overlap >= min_overlap).select(*candidates.columns)

    def _width(self, words_col: str) -> Column:
        return least(size(words_col), lit(self.shingle_words))


def _extract_words(text_col: str) -> Column:
    """Tokenize text into words, lowercasing only A to Z. Pure ASCII text uses the faster built-in ``lower``."""
    is_ascii = length(text_col) == octet_length(text_col)
    translated = translate(
        coalesce(text_col, lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    lowercased = when(is_ascii, lower(text_col)).otherwise(translated)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _hash_shingles(words_col: str, width: int) -> Column:
    """Return the hash of each shingle of ``width`` words, in order."""
    hashes = transform(
        words_col,
        lambda x, pos: xxhash64(x, *(get(words_col, pos + i) for i in range(1, width))),
    )
    return F.slice(hashes, 1, greatest(size(words_col) - width + 1, lit(0)))
