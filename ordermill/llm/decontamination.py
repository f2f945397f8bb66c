"""Finding benchmark items inside documents, with built-in functions only.

1. Items are grouped by length. A copy that reaches the threshold keeps a run of the item's words intact. Each item gets
   the widest window size that fits in that run together with that size's stride, and is indexed by the SimHash of its
   windows at every word.
2. Documents are fingerprinted in windows of those sizes, a stride apart. Wherever a copy stands, one of these windows
   escapes its edits.
3. Multi-index keys bring together all fingerprints within the Hamming radius.
4. A hit tells where the item would start. The passages around that place, of every length that can reach the threshold,
   are compared with the whole item by the exact weighted Jaccard similarity of their word shingles.

Items shorter than a shingle are looked up exactly instead, in a scan that runs only if there are any.

The windows are never shuffled: the index is broadcast, in as many parts of bounded size as it needs.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from ordermill.llm import simhash
from ordermill.llm.corpus import bind_once, index_range, text_digest, text_or_empty
from ordermill.operators.keyed import join_aggregate, union_by_name
from ordermill.sources.scratch import materialize

# Case, punctuation and spacing do not hide an item.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese"
).split()
# Unicode assigns the Japanese marks for closing, repeating, lengthening and voicing to no script.
_UNSPACED_CHARS = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + "〆〱-〵ーｰﾞﾟ"
)
# The range spares most alphabets the slow lookup of a character's script.
_SINGLE_CHAR_WORD_PATTERN = rf"[\x{{0E00}}-\x{{10FFFF}}&&[{_UNSPACED_CHARS}]]"
_SHORT_WORD_CHARS = 3
# Keeps a bound that is a whole number from being rounded to the wrong side.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """When a passage counts as an item. The last two settings divide the work and do not bear on the result."""

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    page_words: int = 8192
    max_broadcast_rows: int = 2_000_000

    def __post_init__(self):
        if self.shingle_words < 2:
            raise ValueError("A shingle has at least two words")
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold is above 0 and at most 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document: `doc_id`, whether it is `contaminated`, and its `leaks`.

    `benchmark` has an `item_id` and a `text`. `leaks` lists each item found, by `item_id`, with the `similarity` and
    the `first_word` (from 0) of its best passage. Words are lower-cased runs of letters and digits. An unchanged item
    is always found, and so is an edited one that reaches the threshold. Only where an item repeats itself and is cut
    at those repeats may it depend on a changed window staying within `radius` bits.

    In scripts without spaces, such as Chinese, Japanese and Thai, each letter is a word. An item with fewer words than
    a shingle matches, with similarity 1, wherever exactly its words stand in a row. An item without words, a null one
    included, matches nothing; so does a null or empty document. Repeated rows get the same answer, items that share an
    id count as one, and further columns are ignored. With an empty benchmark every document is clean.
    """
    best = (
        _find_matches(docs, benchmark, matching)
        .groupBy("digest", "item_id")
        .agg(
            F.max(struct("similarity", (-col("first_word")).alias("earliness"))).alias(
                "best"
            )
        )
    )
    leak = struct(
        "item_id", "best.similarity", (-col("best.earliness")).alias("first_word")
    )
    # A text's list is no longer than the benchmark.
    leaks = best.groupBy("digest").agg(sort_array(collect_list(leak)).alias("leaks"))
    marked = join_aggregate(
        docs.select("doc_id", text_digest(text_or_empty()).alias("digest")),
        leaks,
        "digest",
    )
    contaminated = col("leaks").isNotNull().alias("contaminated")
    return marked.select(
        "doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_leaks` finds nothing."""
    leaking = _find_matches(docs, benchmark, matching).select("digest").distinct()
    packed = docs.select(
        struct("*").alias("doc"), text_digest(text_or_empty()).alias("digest")
    )
    return packed.join(materialize(leaking), "digest", "left_anti").select("doc.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The verified passages: a text's `digest`, `item_id`, `first_word` and `similarity`."""
    items = benchmark.select("item_id", _hash_words().alias("words")).filter(
        F.size("words") > 0
    )
    items = materialize(items.withColumn("item", xxhash64("item_id", "words")))
    is_short = F.size("words") < matching.shingle_words
    similar = _find_fuzzy_matches(docs, items.filter(~is_short), matching)
    return union_by_name(
        [similar, *_find_exact_matches(docs, items.filter(is_short), matching)]
    )


def _find_exact_matches(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> list[DataFrame]:
    """The passages that equal an item word for word, for each part of the items that one broadcast holds."""
    rows, lengths = items.agg(F.count("*"), collect_set(F.size("words"))).first()
    if not rows:
        return []
    length, at = col("length"), col("at")
    pages = _split_into_pages(docs, matching.page_words, max(lengths)).withColumn(
        "length", explode(lit(lengths))
    )
    places = pages.withColumn(
        "at", explode(index_range(F.size("words") - length + 1))
    ).filter(at < matching.page_words)
    key = xxhash64(F.slice("words", at + 1, length)).alias("key")
    runs = places.select("digest", (col("page_start") + at).alias("first_word"), key)
    wanted = items.select(
        "item", "item_id", xxhash64("words").alias("key"), lit(1.0).alias("similarity")
    )
    parts = ceil(rows / matching.max_broadcast_rows)
    part = pmod("item", lit(parts))
    return [
        runs.join(broadcast(wanted.filter(part == number)), "key").drop("key", "item")
        for number in range(parts)
    ]


def _find_fuzzy_matches(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The passages that reach the threshold, for items of at least one shingle."""
    index = materialize(_build_fingerprint_index(items, matching))
    rows, widths, longest = index.agg(
        F.count("*"), collect_set("width"), F.max("length")
    ).first()
    # Pages start on a multiple of every stride, so their windows are those of the whole text.
    widest_stride = max(simhash.STRIDES.values())
    page_words = ceil(matching.page_words / widest_stride) * widest_stride
    windows = simhash.with_window_fingerprints(
        _split_into_pages(docs, page_words, longest or 0),
        "words",
        widths or [1],
        _word_feature,
    )
    parts = max(ceil(rows / matching.max_broadcast_rows), 1)
    part = pmod(xxhash64("item", "at", "key"), lit(parts))
    found = [
        _find_candidates(
            windows, index.filter(part == number), matching.radius, page_words
        )
        for number in range(parts)
    ]
    stretches = union_by_name(map(materialize, found)).join(items, "item")
    best = _find_best_passage(col("stretch"), col("words"), matching)
    # Through a generator the search runs once, and not again for the filter and for each field.
    scored = stretches.select("digest", "item_id", "stretch_start", inline(array(best)))
    first_word = (col("stretch_start") - col("earliness")).alias("first_word")
    return scored.filter(col("similarity") >= matching.threshold).select(
        "digest", "item_id", first_word, "similarity"
    )


def _hash_words() -> Column:
    """A hash per word, negative for the short ones."""

    def hashed(word: Column) -> Column:
        sign = when(F.length(word) <= _SHORT_WORD_CHARS, -1).otherwise(0)
        return shiftrightunsigned(xxhash64(word), 1).bitwiseXOR(sign)

    spaced = regexp_replace(lower(text_or_empty()), _SINGLE_CHAR_WORD_PATTERN, " $0 ")
    return transform(array_remove(split(spaced, _WORD_SEPARATOR_PATTERN), ""), hashed)


def _word_features() -> Column:
    """What each of the `words` contributes to a fingerprint."""
    return transform("words", _word_feature)


def _word_feature(word: Column, at: Column) -> Column:
    """What the word at this place of `words` contributes to a fingerprint.

    Short words are so common that they would draw all fingerprints together, so each counts jointly with the next word.
    """
    return when(word < 0, xxhash64(word, get("words", at + 1))).otherwise(word)


def _min_shared_run_length(length: Column, matching: MatchConfig) -> Column:
    """How many words in a row a passage that reaches the threshold shares with an item of `length` words, at least.

    The shingles across a cut are foreign to the item, so the threshold limits the number of cuts. The shared shingles
    fall into one run more than there are cuts.
    """
    across = matching.shingle_words - 1
    shingles = length - across
    cuts = floor((shingles / matching.threshold - shingles) / across + _EPSILON)
    per_run = matching.threshold * least(
        shingles, (shingles + cuts * across) / (cuts + 1)
    )
    return F.ceil(per_run - _EPSILON) + across


def _build_fingerprint_index(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """A row per `key` of each item's window, with the window's `width` and its fingerprint `wanted`.

    `at` is the window's place in a stretch of `length` words: the item, and on both sides as many words as a passage
    that holds one of its windows can extend beyond it and still reach the threshold.
    """
    length, width = F.size("words"), col("width")
    # The last word's feature depends on what follows the run or the item, so no window includes it.
    intact = _min_shared_run_length(length, matching)
    fitting = [
        when(intact >= size + stride, size) for size, stride in simhash.STRIDES.items()
    ]
    sized = items.dropDuplicates(["item"]).withColumn("width", greatest(*fitting))
    prints = transform(
        bind_once(_word_features(), lambda features: _sliding_windows(features, width)),
        simhash.fingerprint,
    )
    prints = F.slice(prints, 1, length - width)
    across = matching.shingle_words - 1
    margin = (
        floor((length - across) / matching.threshold + _EPSILON) + across - width
    ).cast("int")
    windows = sized.select("*", posexplode(prints).alias("at", "wanted")).select(
        "item",
        (length + 2 * margin).alias("length"),
        width,
        (col("at") + margin).alias("at"),
        "wanted",
    )
    blocks = windows.withColumn(
        "key", explode(simhash.block_keys(col("wanted"), width))
    )
    return blocks.withColumn(
        "key", explode(simhash.multi_probe_keys(col("key"), matching.radius))
    )


def _split_into_pages(docs: DataFrame, page_words: int, overlap: int) -> DataFrame:
    """Each text's `digest` with overlapping pages of its `words`, so that a row's size does not grow with its text."""

    def pages(words: Column) -> Column:
        starts = sequence(lit(0), F.size(words), lit(page_words))
        return transform(
            starts,
            lambda start: struct(
                start, F.slice(words, start + 1, page_words + overlap)
            ),
        )

    texts = docs.select(text_digest(text_or_empty()).alias("digest"), "text")
    return texts.select(
        "digest", inline(bind_once(_hash_words(), pages)).alias("page_start", "words")
    )


def _find_candidates(
    windows: DataFrame, index: DataFrame, radius: int, page_words: int
) -> DataFrame:
    """The distinct stretches that a close fingerprint aligns with an item, each from the page it starts on."""
    keyed = windows.withColumn(
        "key", explode(simhash.block_keys(col("fingerprint"), col("width")))
    )
    hits = keyed.join(broadcast(index.drop("width")), "key")
    begin = col("start") - col("at")
    starts_on_page = ((begin >= 0) | (col("page_start") == 0)) & (begin < page_words)
    hits = hits.filter(
        (simhash.hamming_distance(col("fingerprint"), col("wanted")) <= radius)
        & starts_on_page
    )
    first = greatest(begin, lit(0))
    stretch = F.slice("words", first + 1, begin + col("length") - first).alias(
        "stretch"
    )
    return hits.select(
        "item", "digest", (col("page_start") + first).alias("stretch_start"), stretch
    ).distinct()


def _find_best_passage(stretch: Column, item: Column, matching: MatchConfig) -> Column:
    """The `similarity` of the stretch's passage that is most like the item, and its negated offset as `earliness`.

    Similarity is the sum of the lesser counts of all shingles over the sum of the greater counts. A foreign shingle at
    either end only lowers it, so passages run from one shared shingle to another. Null if too few are shared.
    """

    def shingles(words: Column) -> Column:
        return transform(
            _sliding_windows(words, matching.shingle_words),
            lambda shingle: xxhash64(shingle),
        )

    def best_from(shared: Column, number: Column) -> Column:
        start = shared[number]["at"]

        def extended(so_far: Column, shingle: Column) -> Column:
            common = so_far["common"] + (shingle["surplus_until"] < start).cast("int")
            similarity = common / (count + shingle["at"] - start + 1 - common)
            return struct(
                common.alias("common"),
                greatest(so_far["best"], similarity).alias("best"),
            )

        nothing = struct(lit(0).alias("common"), lit(0.0).alias("best"))
        best = aggregate(
            F.slice(shared, number + 1, F.size(shared)), nothing, extended
        )["best"]
        return struct(best.alias("similarity"), (-start).alias("earliness"))

    def best_of(shared: Column) -> Column:
        fewest = F.ceil(count * matching.threshold - _EPSILON).cast("int")
        return array_max(
            transform(
                index_range(F.size(shared) - fewest + 1),
                lambda number: best_from(shared, number),
            )
        )

    count = F.size(item) - matching.shingle_words + 1
    both = array(shingles(stretch), shingles(item))
    return bind_once(
        bind_once(both, lambda pair: _find_shared_shingles(pair[0], pair[1])), best_of
    )


def _find_shared_shingles(found: Column, wanted: Column) -> Column:
    """The place `at` of each shingle of `found` that is among those `wanted`.

    A passage that starts no later than `surplus_until` already holds that shingle as often as it is wanted.
    """

    def described(at: Column) -> Column:
        earlier = F.filter(index_range(at), lambda before: found[before] == found[at])
        times = F.size(F.filter(wanted, lambda shingle: shingle == found[at]))
        surplus_until = when(
            array_position(found, found[at]) <= at, try_element_at(earlier, -times)
        )
        return struct(
            at.alias("at"), coalesce(surplus_until, lit(-1)).alias("surplus_until")
        )

    return transform(
        F.filter(
            index_range(F.size(found)), lambda at: array_contains(wanted, found[at])
        ),
        described,
    )


def _sliding_windows(values: Column, width: Column | int) -> Column:
    """Every run of `width` consecutive values."""
    return transform(
        index_range(F.size(values) - width + 1),
        lambda at: F.slice(values, at + 1, width),
    )
