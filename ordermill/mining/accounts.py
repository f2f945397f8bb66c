"""Entity resolution for duplicate customer accounts that an exact match on email misses."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.text import folded, phone_digits, trigrams
from ordermill.operators.components import connected_components
from ordermill.operators.keyed import join_aggregate
from ordermill.operators.slices import salted_join
from ordermill.session import get_shuffle_partitions
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize, materialize_and_measure

# MinHash LSH: two names become a candidate pair if all hashes in any band match. These settings select
# 99.4% of pairs with similarity 0.8 and fewer than 2% of pairs with similarity 0.4.
NUM_BANDS = 28
HASHES_PER_BAND = 8

# Buckets with more names than this are split before generating candidate pairs.
CROWDED_BUCKET = 64


def identity_groups(shop: Shop) -> DataFrame:
    """Group accounts transitively linked by email or phone, using the oldest account as `master_id`.

    Emails are compared case-insensitively after trimming, and phones by digits only. Accounts with the same
    email start as a single node. Nodes that share a phone are linked to one hub node rather than pairwise.
    """
    email = folded("email")
    node = when(email != "", concat(lit("email "), email)).otherwise(
        concat(lit("id "), "customer_id")
    )
    accounts = shop.customers.select(
        "customer_id",
        "created_at",
        node.alias("node"),
        phone_digits("phone").alias("phone"),
    )
    phones = accounts.select("phone", "node").dropna()
    hubs = phones.groupBy("phone").agg(F.min("node").alias("hub"))
    components = connected_components(
        join_aggregate(phones, hubs, "phone").select("node", "hub")
    )
    members = accounts.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min(struct("created_at", "customer_id"))["customer_id"].alias("master_id"),
        count("*").alias("group_size"),
    )
    return join_aggregate(members, groups, "root").select(
        "customer_id", "master_id", "group_size"
    )


def similar_customers(shop: Shop, min_similarity: float = 0.8) -> DataFrame:
    """Return pairs of accounts with similar names, along with their exact trigram Jaccard similarity.

    Names are deduplicated first, and only names that share a MinHash LSH bucket are compared.
    Identical names always match. The LSH parameters are tuned for a threshold of 0.8 or higher;
    recall is poor at lower thresholds.
    """
    accounts = shop.customers.select(
        "customer_id", folded("name").alias("name")
    ).filter(length("name") >= 3)
    names = materialize(
        accounts.groupBy("name")
        .agg(count("*").alias("bearers"))
        .withColumns(
            {"name_id": monotonically_increasing_id(), "trigrams": trigrams("name")}
        )
    )
    intersection_size = size(array_intersect("trigrams_a", "trigrams_b"))
    fuzzy_matches = (
        _find_candidate_pairs(names, min_similarity)
        .join(_select_with_suffix(names, "a", "trigrams", "bearers"), "name_id_a")
        .join(_select_with_suffix(names, "b", "trigrams", "bearers"), "name_id_b")
        .withColumn(
            "similarity",
            intersection_size
            / (size("trigrams_a") + size("trigrams_b") - intersection_size),
        )
        .filter(col("similarity") >= min_similarity)
        .select("name_id_a", "bearers_a", "name_id_b", "bearers_b", "similarity")
    )
    exact_matches = names.filter(col("bearers") > 1).select(
        "name_id", "bearers", "name_id", "bearers", lit(1.0)
    )

    # Expand name pairs into account pairs last, so that only confirmed matches fan out.
    pairs = fuzzy_matches.union(exact_matches)
    account_names = accounts.join(names, "name")
    for side in "ab":
        side_accounts = _select_with_suffix(
            account_names, side, "customer_id", "bearers"
        )
        pairs = salted_join(side_accounts, pairs, f"name_id_{side}", f"bearers_{side}")
    id_a = col("customer_id_a")
    id_b = col("customer_id_b")
    return pairs.filter((col("name_id_a") != col("name_id_b")) | (id_a < id_b)).select(
        least(id_a, id_b).alias("customer_a"),
        greatest(id_a, id_b).alias("customer_b"),
        "similarity",
    )


def _find_candidate_pairs(names: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct pairs `name_id_a` < `name_id_b` that share an LSH bucket."""
    collisions, stats = materialize_and_measure(
        _drop_singleton_buckets(_min_hash_buckets(names)), largest=F.max("size")
    )
    if (stats["largest"] or 0) > CROWDED_BUCKET:
        is_oversized = col("size") > CROWDED_BUCKET
        sub_buckets = _split_by_rare_trigram(
            collisions.filter(is_oversized), names, min_similarity
        )
        collisions = collisions.filter(~is_oversized).unionByName(
            _drop_singleton_buckets(sub_buckets)
        )
    left, right = (
        collisions.withColumnRenamed("name_id", f"name_id_{side}") for side in "ab"
    )
    pairs = salted_join(left, right, "bucket", "size").filter(
        col("name_id_a") < col("name_id_b")
    )
    return pairs.select("name_id_a", "name_id_b").distinct()


def _min_hash_buckets(names: DataFrame) -> DataFrame:
    """Assign each `name_id` to one LSH `bucket` per band."""
    min_hashes = [
        F.min(xxhash64("seed", lit(hash_index)))
        for hash_index in range(HASHES_PER_BAND)
    ]
    # Repartition by name first to avoid shuffling the exploded trigram and band rows.
    return materialize(
        names.repartition(get_shuffle_partitions(names.sparkSession), "name_id")
        .select("name_id", explode("trigrams").alias("trigram"))
        .withColumn("band", explode(sequence(lit(1), lit(NUM_BANDS))))
        .withColumn("seed", xxhash64("band", "trigram"))
        .groupBy("name_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _split_by_rare_trigram(
    members: DataFrame, names: DataFrame, min_similarity: float
) -> DataFrame:
    """Split buckets using prefix filtering, without losing any similar pair.

    Buckets become oversized when many names share a substring, such as 'guest account'. The threshold limits
    how many trigrams a similar name can be missing, so two similar names always share one of their rarest.
    """
    max_missing = size("trigrams") - ceil(
        size("trigrams") * Decimal(str(min_similarity))
    )
    name_trigrams = members.join(names, "name_id").select(
        "bucket",
        "name_id",
        max_missing.alias("may_lack"),
        explode("trigrams").alias("trigram"),
    )
    frequency_window = Window.partitionBy("bucket", "name_id").orderBy(
        "count", "trigram"
    )
    return materialize(
        join_aggregate(
            name_trigrams, name_trigrams.groupBy("trigram").count(), "trigram"
        )
        .withColumn("rarer", row_number().over(frequency_window) - 1)
        .filter(col("rarer") <= col("may_lack"))
        .select("name_id", xxhash64("bucket", "trigram").alias("bucket"))
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the rows of buckets with more than one name and add the bucket `size`."""
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return join_aggregate(members, bucket_sizes, "bucket", "inner")


def _select_with_suffix(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    return rows.select(
        [col(column).alias(f"{column}_{side}") for column in ("name_id", *columns)]
    )
