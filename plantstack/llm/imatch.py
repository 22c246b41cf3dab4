"""I-Match fingerprints with randomized lexicons, implemented entirely in native Spark expressions.

I-Match hashes the sorted, distinct terms of a text that appear in a lexicon, which is limited to an inverse document
frequency (IDF) band that excludes the most and least common terms (Chowdhury et al., 2002). Changing a single term
changes that hash, so additional signatures are computed over random subsets of the lexicon, each unaffected by edits
outside its subset (Kolcz, Chowdhury and Alspector, 2004). Here the subset size halves with each tier, so that for a
text of any length some subsets contain only a few of its terms.

In-band terms carry little signal for short texts, or for near duplicates so numerous that their own terms count as
common. Out-of-band terms therefore form a secondary lexicon. Every text also gets signatures from that lexicon, so
such texts can be compared with any other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    endswith,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    log,
    lower,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plantstack.functions.columns import ColumnOrName, quoted_col
from plantstack.llm.corpus import (
    row_hash,
    materialize,
    text_digest,
    text_or_empty,
    unpack_row,
    pack_row,
)
from plantstack.operators.lookups import join_lookup
from plantstack.sources.scratch import MaterializedFrame

N_TIERS = 8
SUBSETS_PER_TIER = 8  # Must be a power of two so a bit mask can select the subset.
N_SUBSETS = N_TIERS * SUBSETS_PER_TIER

# Above this ratio of common to in-band terms, a text's in-band terms may consist only of its edits.
MAX_COMMON_PER_TERM = 3


def _extract_terms() -> Column:
    """Tokenize the lowercased text into distinct runs of letters, marks and digits, plus an empty-string sentinel."""
    return array_distinct(
        split(concat(lower(text_or_empty()), lit(" ")), r"[^\p{L}\p{M}\p{N}]+")
    )


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    min_docs: int = 2,
) -> MaterializedFrame:
    """Build a lexicon with a row for each `term` that is not too rare, flagged by whether its IDF is `in_band`.

    IDF is ln(total texts / `n_docs` containing the term). Duplicate texts count once, null is treated as the empty
    string, and a term must occur in at least `min_docs` texts. `max_idf` bounds the lexicon size by the number of terms
    in an average document rather than by corpus size. Overly common terms are kept to distinguish them from rare ones.
    """
    texts = docs.select(text_or_empty()).distinct()
    idf = log(lit(docs.select(text_digest()).distinct().count()) / col("n_docs"))
    counts = (
        texts.select(explode_outer(_extract_terms()).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_docs"))
    )
    lexicon_df = counts.filter((idf <= max_idf) & (col("n_docs") >= min_docs))
    return materialize(
        lexicon_df.withColumn("in_band", (idf >= min_idf) & (col("term") != ""))
    )


def _subset_signatures(codes: Column) -> Column:
    """Return a signature of up to eight hex digits per lexicon subset, empty if none of the sorted codes fall in it.

    A term's tier is the number of trailing zero bits in its code, and higher bits select its subset within the tier.
    """

    def compute_signature(members: Column) -> Column:
        return when(
            size(members) > 0, F.hex(shiftrightunsigned(xxhash64(members), 32))
        ).otherwise("")

    def filter_by_mask(members: Column, mask: int, bits: Column | int) -> Column:
        # Spark interprets this lambda for every code, tier and subset, so keep it to one mask and one comparison.
        return F.filter(members, lambda code: code.bitwiseAND(mask) == bits)

    def split_into_subsets(members: Column) -> Column:
        patterns = [index << N_TIERS for index in range(SUBSETS_PER_TIER)]
        return transform(
            lit(patterns), lambda bits: filter_by_mask(members, max(patterns), bits)
        )

    tiers = array(
        *(
            filter_by_mask(codes, 2 ** (tier + 1) - 1, 2**tier)
            for tier in range(N_TIERS)
        )
    )
    return transform(flatten(transform(tiers, split_into_subsets)), compute_signature)


def _with_term_codes(
    df: DataFrame, keys: Sequence[str], lexicon: MaterializedFrame, seed: int
) -> DataFrame:
    """Return each distinct `row` with `n_rows`, `n_common`, and sorted in-band `codes` and out-of-band `secondary` codes.

    Aggregating terms back into rows after the lexicon join makes Spark sort all of a task's terms, so only rare terms
    are aggregated. Common terms are few enough to match with array functions, and all remaining terms are in band.
    """

    def hash_terms(column_name: str) -> Column:
        return transform(
            column_name, lambda term: when(term != "", F.hash(lit(seed), term))
        ).alias(column_name)

    def get_codes_at(positions: ColumnOrName) -> Column:
        return transform(positions, lambda position: col("hashed.others")[position])

    # Bounded by exp(min_idf) times the number of terms in an average text, regardless of corpus size.
    common_terms = (
        lexicon.rows.filter("NOT in_band AND term != ''")
        .select(collect_list("term"))
        .scalar()
    )
    terms_df = (
        df.withColumn("terms", _extract_terms())
        .withColumns(
            {
                "common": array_intersect("terms", common_terms),
                "others": array_except("terms", common_terms),
            }
        )
        .withColumn("hashed", struct(hash_terms("common"), hash_terms("others")))
        .select(
            *keys, "row", "hashed", posexplode_outer("others").alias("position", "term")
        )
        # The empty sentinel occurs once per row and is never in band. Use it to carry columns and codes and count rows.
        .withColumns(
            {name: when(col("term") == "", col(name)) for name in ("row", "hashed")}
        )
    )
    aggregated_df = (
        join_lookup(terms_df, lexicon, ["term"], "n_docs", "left")
        .filter("in_band IS NOT TRUE")
        .groupBy(*keys)
        .agg(
            expr("collect_set(position) AS rare"),
            # `first` would copy the codes again for each rare term.
            expr("collect_set(hashed)[0] AS hashed"),
            expr("first(row, true) AS row"),
            expr("count(row) AS n_rows"),
        )
    )
    in_band_positions = array_except(
        sequence(lit(0), size("hashed.others") - 1), "rare"
    )
    return aggregated_df.select(
        *keys,
        "row",
        "n_rows",
        size("hashed.common").alias("n_common"),
        sort_array(array_distinct(get_codes_at(in_band_positions))).alias("codes"),
        sort_array(
            array_union("hashed.common", array_compact(get_codes_at("rare")))
        ).alias("secondary"),
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: MaterializedFrame,
    min_terms: int = 5,
    seed: int = 0,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each `text` with its `fingerprint`: colon-separated hex signatures followed by a flag.

    The first is the standard I-Match signature, which can be used as a grouping key for near duplicates. It is followed
    by the subset signatures of the in-band lexicon, then those of the secondary lexicon. The flag is 1 for a sparse
    text: one with fewer than `min_terms` in-band terms, or few relative to its common terms. Those terms alone would
    match unrelated texts, so its first signature covers all its terms. Only texts with no terms fall back to a hash of
    the raw text. Only term codes are shuffled, never texts, and `partitioned_by` avoids even that shuffle if the input
    is already partitioned by those columns.

    Identical texts have identical fingerprints, and null is treated as the empty string. Every input row, including
    duplicates, produces one output row and keeps its other columns. An existing `fingerprint` column is overwritten.
    """
    key_cols = [
        xxhash64(text_or_empty()).alias("text_hash"),
        row_hash(docs).alias("row_hash"),
    ]
    partition_cols = {
        f"part_{index}": name for index, name in enumerate(partitioned_by)
    }
    key_cols += [
        quoted_col(name).alias(alias) for alias, name in partition_cols.items()
    ]
    keyed_df = docs.select(
        *key_cols, pack_row().withField("text", lit("")).alias("row"), "text"
    )
    codes_df = _with_term_codes(
        keyed_df, ["text_hash", "row_hash", *partition_cols], lexicon, seed
    )
    is_sparse = (size("codes") < min_terms) | (
        size("codes") * MAX_COMMON_PER_TERM < col("n_common")
    )
    primary_hash = (
        when(~is_sparse, xxhash64("codes"))
        .when(size("codes") + size("secondary") > 0, xxhash64("codes", "secondary"))
        .otherwise(col("text_hash"))
    )
    signatures = [_subset_signatures(col(name)) for name in ("codes", "secondary")]
    fingerprint = lower(
        concat_ws(
            ":", F.hex(primary_hash), *signatures, when(is_sparse, "1").otherwise("0")
        )
    )
    fingerprints_df = codes_df.select(
        "row", "n_rows", *partition_cols, fingerprint.alias("fingerprint")
    )
    exploded_df = fingerprints_df.withColumn(
        "copy", explode(sequence(lit(1), "n_rows"))
    )
    unpacked_df = unpack_row(exploded_df, *partition_cols, "fingerprint")
    return unpacked_df.withColumns(
        {name: col(alias) for alias, name in partition_cols.items()}
    ).drop("text", *partition_cols)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, among those present in either fingerprint.

    Secondary lexicon signatures are compared only if either text is flagged as sparse.
    """
    either_is_sparse = endswith(left, lit("1")) | endswith(right, lit("1"))
    n_compared = 1 + when(either_is_sparse, 2 * N_SUBSETS).otherwise(N_SUBSETS)
    signatures = [
        F.slice(split(fingerprint, ":"), 1, n_compared) for fingerprint in (left, right)
    ]
    matches = zip_with(*signatures, lambda a, b: when(concat(a, b) != "", a == b))
    return size(F.filter(matches, lambda is_equal: is_equal)) / size(
        array_compact(matches)
    )
