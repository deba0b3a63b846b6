"""Near-duplicate detection for offers listed by different companies.

An offer's *feature set* (`wording`) holds its title words and technologies, and offers are compared by Jaccard
similarity. An offer is *matched* (`is_settled`) once it has one match, which avoids comparing duplicates
pairwise, however many there are. There are no false positives, and every offer that has a match is found:

1. Group offers by feature set. Groups that span at least two companies are matched immediately.
2. Two small sets are similar if and only if deleting a few features from each makes them equal. Block each
   set on its deletion variants and pair it with a representative from another company in the same block.
3. Large sets have too many deletion variants to enumerate. Also block them on MinHash LSH bands and check
   each block's representatives. This matches clusters of near-duplicates cheaply.
4. Similar sets share one of their rarest features (prefix filtering). Compare the remaining unmatched sets exactly,
   in tiles, with the sets that share such a feature, pruning by company, size and unshared features.
"""

from fractions import Fraction
from math import ceil, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlake.functions.text import digest, add_prefix, split_words
from offerlake.operators import set_tiles
from offerlake.operators.offers import (
    with_pushdown_barrier,
    technology_names,
    parse_offers,
)
from offerlake.operators.skew import lookup
from offerlake.session import run_in_parallel, materialize

# A feature set is small if it can lose at most this many features and still meet the threshold.
_MAX_DROPPED = 2

# Feature set metadata carried into every block. The blocking key itself is the `file` column.
_MEMBER_COLUMNS = ("id", "owner", "size", "is_settled")


def find_near_duplicates(
    offers: DataFrame,
    min_similarity: float = 0.8,
    min_skills: int = 3,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return `(offer_id, partner_id, similarity)` for each offer with enough skills and a match at another company.

    `miss_rate` is the probability that two large feature sets at the similarity threshold share no LSH band. It only
    affects how much work is left for the exact comparison, not which offers are found.
    """
    threshold = Fraction(str(min_similarity))
    if not Fraction(1, 2) < threshold < 1:
        raise ValueError("min_similarity must lie between 0.5 and 1")
    title_words = sort_array(array_distinct(split_words("title")))
    features = concat(
        add_prefix("word", title_words), add_prefix("skill", col("technologies"))
    )
    eligible_offers = materialize(
        with_pushdown_barrier(
            parse_offers(offers, "tech_stack"), technologies=technology_names()
        )
        .filter(size("technologies") >= min_skills)
        .select(
            "offer_id", xxhash64("company").alias("owner"), features.alias("features")
        )
        .withColumn("wording", digest("features"))
    )
    matches = _SimilaritySearch(
        materialize(_group_by_text(eligible_offers)), threshold, miss_rate
    ).matches()
    first = col("witnesses")[0]
    last = col("witnesses")[1]
    partner = when(first["owner"] != col("owner"), first).otherwise(last)
    matched = lookup(eligible_offers.drop("features"), matches, ["wording"])
    return matched.select(
        "offer_id", partner["offer_id"].alias("partner_id"), "similarity"
    )


def _group_by_text(offers: DataFrame) -> DataFrame:
    """Return one row per feature set, with its first and last offer by company as representatives (`witnesses`).

    If the group has an offer from outside a given company, so do the representatives. A set shared by several
    companies can match offers from any company, so it gets a synthetic `owner`.
    """
    offer = struct("owner", "offer_id")
    first, last = F.min(offer), F.max(offer)
    has_multiple_owners = first["owner"] != last["owner"]
    return offers.groupBy("wording", "features").agg(
        F.min("offer_id").alias("id"),
        size("features").alias("size"),
        array(first, last).alias("witnesses"),
        has_multiple_owners.alias("is_settled"),
        when(has_multiple_owners, xxhash64("wording"))
        .otherwise(first["owner"])
        .alias("owner"),
    )


class _SimilaritySearch:
    def __init__(self, feature_sets: DataFrame, threshold: Fraction, miss_rate: float):
        self.wordings = feature_sets
        self.threshold = threshold
        self.miss_rate = miss_rate
        self.long_size = ceil((_MAX_DROPPED + 1) / (1 - threshold))
        # Large sets, plus the small sets that are big enough to match one.
        self.involved = feature_sets.filter(
            col("size") >= ceil(self.long_size * threshold)
        )
        # Maximum number of a set's features that can be missing from a match.
        self.droppable = floor(
            col("size") * (1 - threshold).numerator / threshold.denominator
        ).cast("int")

    def matches(self) -> DataFrame:
        """Return `(id, wording, witnesses, similarity)` per matched set; `witnesses` come from the set it matches."""
        exact_matches = self.wordings.filter("is_settled").select(
            "id", "wording", "witnesses", lit(1.0).alias("similarity")
        )
        deletion_pairs, lsh_pairs = run_in_parallel(
            self.wordings.sparkSession, [self._equal_when_reduced, self._sharing_a_band]
        )
        near_matches = materialize(
            self._best(materialize(deletion_pairs.union(lsh_pairs).distinct()))
        )
        prefix_pairs = self._sharing_a_rare_feature(
            materialize(self._shareable_features(near_matches))
        )
        return exact_matches.union(near_matches).union(
            self._best(materialize(prefix_pairs.distinct()))
        )

    def _equal_when_reduced(self) -> DataFrame:
        hashes = col("hashes")
        zero = lit(0).cast("long")
        # A set's hash is the XOR of its feature hashes, so deleting a feature takes one more XOR.
        deletion_hashes = array(
            array(zero),
            when(self.droppable >= 1, hashes),
            when(self.droppable == _MAX_DROPPED, _pair_hashes(hashes)),
        )
        blocks = (
            self.wordings.withColumn(
                "hashes", transform("features", lambda feature: xxhash64(feature))
            )
            .withColumn(
                "whole", aggregate(hashes, zero, lambda acc, x: acc.bitwiseXOR(x))
            )
            .select(
                *_MEMBER_COLUMNS,
                "whole",
                posexplode(deletion_hashes).alias("dropped", "drops"),
            )
            .withColumn("drop", explode("drops"))
            .select(
                *_MEMBER_COLUMNS,
                "dropped",
                col("whole").bitwiseXOR(col("drop")).alias("file"),
            )
        )
        intersection_size = col("size") - col("dropped")
        union_size = col("size") + col("partner_dropped")
        return (
            _pair_with_representatives(blocks, "dropped")
            .filter(self._reaches(intersection_size, union_size))
            .select("id", "partner_id")
        )

    def _sharing_a_band(self) -> DataFrame:
        """Generate MinHash LSH candidate pairs for large sets and the small sets that could match them."""
        # Scale the band size with the number of sets to keep accidental collisions equally rare at any volume.
        band_size = max(ceil(log(self.involved.count() + 1)), 4)
        num_bands = ceil(log(self.miss_rate) / log1p(-(self.threshold**band_size)))
        min_hashes = [F.min(xxhash64("seed", lit(row))) for row in range(band_size)]
        blocks = (
            self.involved.repartition("id")
            .select(*_MEMBER_COLUMNS, explode("features").alias("feature"))
            .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
            .withColumn("seed", xxhash64("feature", "band"))
            .groupBy(*_MEMBER_COLUMNS, "band")
            .agg(xxhash64(*min_hashes).alias("file"))
        )
        return _pair_with_representatives(materialize(blocks.drop("band"))).select(
            "id", "partner_id"
        )

    def _shareable_features(self, near_matches: DataFrame) -> DataFrame:
        """Return the sets with enough shared features to form a new match, with those `hashes` sorted rarest first."""
        features = (
            self.involved.join(near_matches.select("id", "similarity"), "id", "left")
            .withColumn("is_settled", col("is_settled") | isnotnull("similarity"))
            .select(*_MEMBER_COLUMNS, explode("features").alias("feature"))
            .select(*_MEMBER_COLUMNS, xxhash64("feature").alias("hash"))
        )
        frequencies = features.groupBy("hash").agg(
            count("*").alias("uses"), _is_candidate_bucket().alias("is_useful")
        )
        return (
            lookup(features, frequencies.filter("is_useful"), ["hash"])
            .groupBy(*_MEMBER_COLUMNS)
            .agg(
                sort_array(collect_list(struct("uses", "hash")))["hash"].alias("hashes")
            )
            .filter(self._reaches(size("hashes"), col("size")))
        )

    def _sharing_a_rare_feature(self, candidate_sets: DataFrame) -> DataFrame:
        """Use prefix filtering to find at least one match for each unmatched set, if one exists."""
        members = materialize(self._file_by_rare_features(candidate_sets))
        bucket_bounds = members.groupBy(
            "file", "bucket", col("traits").alias("partner_traits")
        ).agg(
            F.min("size").alias("partner_size"), F.max("reach").alias("partner_reach")
        )
        searchers = materialize(
            lookup(
                members.filter(~col("is_settled")).drop("bucket"),
                bucket_bounds,
                ["file"],
            )
            .filter(col("traits").bitwiseAND(col("partner_traits")) == 0)
            .filter(
                (col("partner_size") <= col("reach"))
                & (col("size") <= col("partner_reach"))
            )
            .select("bucket", "id")
        )
        return set_tiles.closest_members(
            searchers,
            members.select("bucket", "id"),
            candidate_sets,
            float(self.threshold),
        )

    def _file_by_rare_features(self, candidate_sets: DataFrame) -> DataFrame:
        """Index each set by its prefix: every feature that could be the rarest one it shares with a match.

        Such a pair shares no rarer feature, which gives an upper bound (`reach`) on the size of the match.
        """
        remaining_deletions = self.droppable - (col("size") - size("hashes"))
        prefix = posexplode(
            F.slice("hashes", 1, greatest(remaining_deletions + 1, lit(0)))
        ).alias("rarer", "file")
        max_overlap = (size("hashes") - col("rarer")).cast("long")
        ratio = 1 + 1 / self.threshold
        max_match_size = floor(max_overlap * ratio.numerator / ratio.denominator) - col(
            "size"
        )
        blocks = candidate_sets.select("*", prefix).select(
            *_MEMBER_COLUMNS, "file", max_match_size.alias("reach")
        )
        main_owners = (
            blocks.groupBy("file", "owner")
            .agg(
                count("*").alias("members"), bool_and("is_settled").alias("is_settled")
            )
            .groupBy("file")
            .agg(
                F.max(struct("members", "owner"))["owner"].alias("main_owner"),
                _is_candidate_bucket().alias("is_useful"),
            )
        )
        # Pairs that share a flag can be pruned: small sets were already compared, sets with the same owner
        # can't match, and the smaller set of a matching pair has a `reach` of at least its own size.
        pruning_flags = [
            col("size") < self.long_size,
            col("owner") == col("main_owner"),
            col("reach") < col("size"),
        ]
        return (
            lookup(blocks, main_owners.filter("is_useful"), ["file"])
            .withColumn(
                "traits",
                sum(
                    flag.cast("int") * 2**bit for bit, flag in enumerate(pruning_flags)
                ),
            )
            .select(
                *blocks.columns, "traits", xxhash64("file", "traits").alias("bucket")
            )
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Return each set's most similar candidate, verified against the actual features rather than their hashes."""
        partners = self.wordings.selectExpr(
            "id AS partner_id", "features AS partner_features", "witnesses"
        )
        intersection_size = size(array_intersect("features", "partner_features"))
        union_size = col("size") + size("partner_features") - intersection_size
        return (
            lookup(candidates, partners, ["partner_id"], is_stored=True)
            .join(self.wordings.drop("witnesses"), "id")
            .filter(self._reaches(intersection_size, union_size))
            .groupBy("id", "wording")
            .agg(
                F.max(
                    struct(
                        (intersection_size / union_size).alias("similarity"),
                        "witnesses",
                    )
                ).alias("best")
            )
            .select("id", "wording", "best.witnesses", "best.similarity")
        )

    def _reaches(self, overlap: Column, total: Column) -> Column:
        return (
            overlap.cast("long") * self.threshold.denominator
            >= total.cast("long") * self.threshold.numerator
        )


def _pair_with_representatives(blocks: DataFrame, *group_columns: str) -> DataFrame:
    """Pair unmatched sets with their block's first and last set by owner, per group, excluding same-owner pairs."""
    candidate_keys = (
        blocks.groupBy("file")
        .agg(_is_candidate_bucket().alias("is_useful"))
        .filter("is_useful")
        .select("file")
    )
    candidate = struct(
        col("owner").alias("partner_owner"), col("id").alias("partner_id")
    )
    members = materialize(lookup(blocks, candidate_keys, ["file"], "left_semi"))
    representatives = (
        members.groupBy(
            "file", *[col(name).alias(f"partner_{name}") for name in group_columns]
        )
        .agg(array_distinct(array(F.min(candidate), F.max(candidate))).alias("ends"))
        .select("*", inline("ends"))
        .drop("ends")
    )
    pairs = lookup(members.filter(~col("is_settled")), representatives, ["file"])
    return pairs.filter(col("owner") != col("partner_owner"))


def _is_candidate_bucket() -> Column:
    """Check whether a block has multiple owners and an unmatched member. Few blocks qualify."""
    return (F.min("owner") != F.max("owner")) & ~bool_and("is_settled")


def _pair_hashes(hashes: Column) -> Column:
    def xor_with_following(first: Column, index: Column) -> Column:
        return transform(
            F.slice(hashes, index + 2, size(hashes)),
            lambda second: first.bitwiseXOR(second),
        )

    return flatten(transform(hashes, xor_with_following))
