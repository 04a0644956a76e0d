"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

Very common terms are uninformative, and very rare ones are often noise. A signature is the hash of a
text's sorted distinct terms, excluding both extremes. Changing one term changes the signature, so
additional signatures are computed over random subsets of the lexicon, which may exclude that term.
The subsets decrease in size: most are unaffected by a small edit, and a few even by a large one.

The terms of a heavily duplicated text can become too common for the lexicon. When lexicon coverage
of a text is low, all of its terms are therefore used as a secondary lexicon.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.joins import salted_lookup
from skyledger.runtime import evaluate_once, stage

# The full lexicon, then 31 subsets; the sampling fraction halves every three subsets.
SUBSET_SHARES = tuple(2 ** (-index / 3) for index in range(32))
# Terms with a document frequency between 1 in 50,000 and 1 in 10.
IDF_BAND = (math.log(10), math.log(50_000))
MAX_BROADCAST_TERMS = 2_000_000
# Limit on stop terms inlined in the query plan. The lexicon join handles the rest.
MAX_STOP_TERMS = 4_096
# Below this coverage, a text's in-lexicon terms could all have been introduced by an edit.
_MIN_COVERAGE = 1 / 3


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of ``size`` terms within an IDF band.

    ``counted`` holds each ``term`` hash with its ``n_rows``, ``idf`` and ``known`` (in-band) flag.
    It also includes terms too common for the band, because a shuffle join needs to salt them.
    ``stop_terms`` is a short list of those terms that can be filtered out without a join.
    """

    counted: DataFrame
    size: int
    stop_terms: tuple[int, ...] = ()

    @property
    def terms(self) -> DataFrame:
        """The ``term`` and ``idf`` columns for terms within the IDF band."""
        return self.counted.filter("known").select("term", "idf")


def _distinct_terms(text: Column) -> Column:
    return F.array_remove(
        F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")), ""
    )


def build_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> Lexicon:
    """Build a lexicon of terms whose ``ln(rows / rows with the term)`` is in ``idf_band``, inclusive.

    A term is a lowercased run of letters and digits. The full ``text`` of every row is counted,
    including duplicate rows and null texts. Counts are partially aggregated before the shuffle.
    """
    terms = documents.select(F.explode(_distinct_terms(F.col("text"))).alias("term"))
    term_counts = terms.groupBy(F.xxhash64("term").alias("term")).agg(
        F.count("*").alias("n_rows")
    )
    with_idf = term_counts.withColumn("idf", F.ln(documents.count() / F.col("n_rows")))
    min_idf, max_idf = idf_band
    frequent_terms = with_idf.filter(F.col("idf") <= max_idf).withColumn(
        "known", F.col("idf") >= min_idf
    )
    term_stats = stage(frequent_terms, "lexicon")
    # Regardless of corpus size, this is bounded by ten times the average number of terms per text.
    common_terms = F.collect_list(
        F.when(F.col("idf") < min(min_idf, math.log(10)), F.col("term"))
    )
    size, stop_terms = term_stats.agg(
        F.count_if("known"), F.slice(common_terms, 1, MAX_STOP_TERMS)
    ).first()
    return Lexicon(term_stats, size, tuple(stop_terms))


def fingerprint_texts(
    documents: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    subset_shares: Sequence[float] = SUBSET_SHARES,
    min_terms: int = 5,
    seed: int = 0,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the ``keys``, the ``carry`` columns and a ``fingerprint`` of each row's full ``text``.

    A fingerprint has one colon-separated hexadecimal signature per entry in ``subset_shares``. A
    signature is blank if the text has no terms in that subset. If the lexicon contains fewer than
    ``min_terms`` or under a third of a text's terms, blank signatures fall back to the same subset
    of all its terms. The others are unchanged, so texts on either side of these thresholds can
    still match. Below ``min_terms``, the first signature also uses all terms. The raw text hash is
    used only when the text has no terms.

    Identical texts have identical fingerprints, and null text is treated as empty. Rows are
    deduplicated by keys and text, with null keys treated like any other value. Other columns are
    ignored, and empty input returns no rows.

    Lexicons of up to ``max_broadcast_terms`` terms are broadcast. Larger ones use a salted shuffle
    join that spreads frequent terms and texts without terms across tasks to avoid skew.
    """
    text = F.coalesce("text", F.lit(""))
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    tokenised = documents.select(
        *(F.col(key).alias(name) for key, name in zip(keys, key_aliases)),
        F.xxhash64(text).alias("digest"),
        F.struct(*carry).alias("carried"),
        F.transform(_distinct_terms(text), lambda term: F.xxhash64(term)).alias(
            "terms"
        ),
    )
    exploded_terms = F.inline_outer(F.arrays_zip("terms", F.array("terms"))).alias(
        "term", "all_terms"
    )
    # Each text's first exploded row is always kept, and only it carries the other columns.
    is_first_row = F.col("all_terms").isNotNull()
    terms = tokenised.select(*key_aliases, "digest", "carried", exploded_terms)
    terms = terms.filter(is_first_row | ~F.col("term").isin(*lexicon.stop_terms))
    flagged_terms = _flag_known_terms(
        terms, lexicon, max_broadcast_terms, F.xxhash64(*key_aliases, "digest")
    )
    # The aggregation sorts all of its input rows. Apart from stop terms, most of a text's terms are
    # known, so collect the few unknown ones and subtract them from the full list.
    is_unknown = ~F.col("known").eqNullSafe(True)
    aggregated = (
        flagged_terms.filter(is_first_row | is_unknown)
        .select(
            *key_aliases,
            "digest",
            "all_terms",
            F.when(is_first_row, F.col("carried")).alias("carried"),
            F.when(is_unknown, F.col("term")).alias("unknown"),
        )
        .groupBy(*key_aliases, "digest")
        .agg(
            F.first("carried", ignorenulls=True).alias("carried"),
            # ``F.first`` would copy the whole array for every row in the group.
            F.collect_list("all_terms")[0].alias("all_terms"),
            F.collect_list("unknown").alias("unknown"),
        )
    )
    non_stop_terms = F.filter("all_terms", lambda term: ~term.isin(*lexicon.stop_terms))
    known_codes = F.array_distinct(
        _sorted_codes(F.array_except(non_stop_terms, "unknown"))
    )
    aggregated = aggregated.withColumn("codes", known_codes)
    has_min_terms = F.size("codes") >= min_terms
    has_min_coverage = has_min_terms & (
        F.size("codes") >= _MIN_COVERAGE * F.size("all_terms")
    )
    aggregated = aggregated.withColumn(
        "spare_codes", F.when(~has_min_coverage, _sorted_codes("all_terms"))
    )
    subsets = list(enumerate(subset_shares, seed * len(subset_shares)))
    primary, secondary = (
        [_signature(F.col(codes_col), fraction, subset) for subset, fraction in subsets]
        for codes_col in ("codes", "spare_codes")
    )
    signatures = [
        F.coalesce(F.when(has_min_terms, primary[0]), secondary[0], F.col("digest")),
        *map(F.coalesce, primary[1:], secondary[1:]),
    ]
    hex_signatures = F.transform(
        F.array(*signatures), lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return aggregated.select(
        *(F.col(name).alias(key) for key, name in zip(keys, key_aliases)),
        *(F.col("carried")[name].alias(name) for name in carry),
        evaluate_once(F.lower(F.array_join(hex_signatures, ":", ""))).alias(
            "fingerprint"
        ),
    )


def _flag_known_terms(
    terms: DataFrame, lexicon: Lexicon, max_broadcast: int, row_hash: Column
) -> DataFrame:
    """Add the ``known`` flag for each row's ``term``; ``row_hash`` is a hash of the source text's row."""
    if lexicon.size <= max_broadcast:
        known_terms = lexicon.terms.select("term", F.lit(True).alias("known"))
        return terms.join(F.broadcast(known_terms), "term", "left")
    # Null join keys would all land in one partition, so texts without terms join on their row hash.
    filled_terms = terms.withColumn("term", F.coalesce("term", row_hash))
    return salted_lookup(filled_terms, lexicon.counted.drop("idf"), "term", row_hash)


def _sorted_codes(terms: Column | str) -> Column:
    """Return a 32-bit code for each term hash, sorted in ascending order."""
    return F.sort_array(F.transform(terms, lambda term: F.hash(term)))


def _signature(codes: Column, fraction: float, subset: int) -> Column:
    """Hash the sorted codes that belong to one random subset, or return null if there are none."""
    threshold = round(fraction * 2**32) - 2**31 - 1
    sampled_codes = F.filter(
        codes, lambda code: F.hash(code, F.lit(subset)) <= threshold
    )
    return F.transform(
        F.array(sampled_codes), lambda arr: F.when(F.size(arr) > 0, F.xxhash64(arr))
    )[0]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring those blank in both fingerprints."""

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return F.when((left_sig != "") | (right_sig != ""), left_sig == right_sig)

    matches = F.array_compact(
        F.zip_with(F.split(left, ":"), F.split(right, ":"), compare_signatures)
    )
    return F.array_size(F.array_remove(matches, False)) / F.array_size(matches)
