"""Find benchmark passages in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles. A document can only contain a window if
it contains all of its shingles, so the prefix filter needs just the one that is rarest in the
corpus. Using that shingle as the join key keeps common phrases from generating candidate pairs.
Length and position filters then prune the candidates, which are verified by exact word comparison.

The corpus is tokenized once and never shuffled. A fixed-size Bloom filter drops non-benchmark
shingles during the scan, and the remaining shingles carry just enough context to verify a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from haberdash.functions.values import (
    compute_once,
    constant_array,
    first_match,
    or_zero,
)
from haberdash.llm.corpus import (
    ascii_lower,
    document_key,
    with_document_key,
    null_to_empty,
)
from haberdash.operators.joins import lookup_join
from haberdash.sources.storage import materialize

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# The Bloom filter is broadcast as at most this many rows of two longs, regardless of benchmark
# size. Its false positive rate is about 2% with ten million benchmark shingles.
_FILTER_SLOTS = 1 << 21


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return doc_id, n_words, n_hit and the sorted matching item_ids for each input row.

    n_hit counts the words covered by any match from `find_contaminated_passages`. Null and empty
    texts have zero words. Duplicate rows each get the same result, and item_ids is deduplicated.
    Long texts are not truncated, and empty input produces empty output.
    """
    positions = sequence("start", col("start") + col("length") - 1)
    hits = (
        find_contaminated_passages(documents, benchmark, window_words)
        .select(
            "document",
            struct("item_id").alias("item"),
            explode(positions).alias("word"),
        )
        .groupBy("document")
        .agg(
            size(collect_set("word")).alias("n_hit"),
            sort_array(collect_set("item"))["item_id"].alias("item_ids"),
        )
    )
    n_words = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("bigint")
    word_counts = documents.select(document_key(), n_words.alias("n_words"))
    return lookup_join(word_counts, hits, "document").select(
        "document.doc_id",
        "n_words",
        or_zero("n_hit").cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows matched by `find_contaminated_passages`, preserving all input columns."""
    passages = find_contaminated_passages(documents, benchmark, window_words)
    contaminated = materialize(passages.select("document").distinct())
    return (
        with_document_key(documents)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
) -> DataFrame:
    """Return the `document` key, item_id, start and length (in words) of every window match.

    `benchmark` has item_id and text columns. A window is `window_words` consecutive words of an
    item, with ASCII letters lowercased. A shorter item forms a single window, and an item without
    words has none. A null item_id is treated as a regular id. `shingle_words` only affects
    performance.
    """
    shingle_words = min(shingle_words, window_words)
    windows = materialize(_build_windows(benchmark, window_words))
    shingles = materialize(_build_window_shingles(windows, shingle_words))
    postings = materialize(
        _build_postings(documents, shingles, window_words - shingle_words)
    )

    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    candidate = F.slice("context", start - col("context_start") + 1, length)
    return (
        lookup_join(
            postings, _select_rarest_shingles(shingles, postings), "shingle", "inner"
        )
        .filter(
            when(
                in_bounds & (start >= col("context_start")), candidate == col("window")
            )
        )
        .select("document", start.alias("start"), "window")
        .distinct()
        .join(windows, "window")
        .select("document", "item_id", "start", length.alias("length"))
    )


def _tokenize() -> Column:
    words = regexp_extract_all(ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
    return compute_once(words).alias("words")


def _explode_offsets(count: Column) -> Column:
    """Generate one row per offset from 0 to `count` - 1."""
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    n_windows = greatest(size("words") - window_words + 1, lit(1))
    return (
        benchmark.select("item_id", _tokenize())
        .filter(size("words") > 0)
        .withColumn("start", _explode_offsets(n_windows))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("window")
        )
        .distinct()
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Hash the shingles of each distinct window. Windows shorter than a shingle are hashed whole."""
    width = least(size("window"), lit(shingle_words))
    return (
        windows.select("window", width.alias("width"))
        .distinct()
        .withColumn("offset", _explode_offsets(size("window") - col("width") + 1))
        .withColumn(
            "shingle", xxhash64(F.slice("window", col("offset") + 1, col("width")))
        )
    )


def _build_postings(
    documents: DataFrame, shingles: DataFrame, context_words: int
) -> DataFrame:
    """Find candidate benchmark shingles in the corpus, with `context_words` words on each side."""
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [1]
    words = col("words")
    position = col("position")
    width = col("width")

    def hash_shingle(count: int) -> Column:
        # Spark hashes an array element by element, so this equals the hash of the array slice.
        return xxhash64(*(get(words, position + offset) for offset in range(count)))

    shingle_hash = first_match(*((width == n, hash_shingle(n)) for n in widths))
    corpus_shingles = (
        documents.select(document_key(), "text")
        .select("document", _tokenize())
        .withColumn("width", explode(constant_array(widths, "int")))
        .withColumn("position", _explode_offsets(size(words) - width + 1))
        .withColumn("shingle", compute_once(shingle_hash))
    )
    context_start = greatest(position - context_words, lit(0))
    context = F.slice(
        words, context_start + 1, position - context_start + width + context_words
    )
    return _apply_bloom_filter(corpus_shingles, shingles).select(
        "document",
        "shingle",
        position,
        size(words).alias("n_words"),
        context_start.alias("context_start"),
        context.alias("context"),
    )


def _apply_bloom_filter(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Keep rows that pass a blocked Bloom filter built from the hashes in `shingles`."""
    slot = shiftrightunsigned("shingle", 12).bitwiseAND(_FILTER_SLOTS - 1)
    bits = expr(
        "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int((shingle >> 6) & 63))"
    )
    bloom_filter = shingles.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("bits"))
    might_contain = (slot == col("slot")) & (col("bits").bitwiseAND(bits) == bits)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _select_rarest_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's least frequent shingle in the corpus, with its offset in the window."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = struct(or_zero("frequency").alias("frequency"), "shingle", "offset")
    return (
        lookup_join(shingles, frequencies, "shingle")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "rarest.shingle", "rarest.offset")
    )
