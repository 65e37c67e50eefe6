"""I-Match fingerprints, implemented using only Spark built-in functions.

I-Match (Chowdhury et al., 2002) hashes the sorted distinct terms of a document that fall within
an inverse document frequency (IDF) range, which makes it insensitive to word order, repetition,
stop words and typos. Changing a single in-range term still changes the hash, so the fingerprint
also hashes the document's terms in several random subsets of the lexicon (Kołcz, Chowdhury and
Alspector, 2004). Smaller subsets tend to produce hashes that are more robust to edits.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.storage.scratch import releasing_scratch, write_measured

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR = ":"


def build_idf_lexicon(
    docs: DataFrame,
    least_idf: float = math.log(10),
    most_idf: float = math.log(1000),
    max_terms: int = 1_000_000,
) -> list[int]:
    """Return the hashes of the terms whose IDF is between ``least_idf`` and ``most_idf``.

    IDF is ``ln(documents / documents with the term)``, computed over all rows with null text
    treated as empty. Terms that occur in only one document cannot produce a match and are
    excluded. Regardless of corpus size, the lexicon has at most ``exp(most_idf)`` times as many
    terms as the average document. If it still exceeds ``max_terms``, a ``ValueError`` is raised
    before it is collected to the driver.
    """
    num_docs = docs.count()
    min_doc_freq = max(num_docs * math.exp(-most_idf), 2)
    max_doc_freq = num_docs * math.exp(-least_idf)
    terms = docs.select(F.explode(_distinct_term_hashes(F.col("text"))).alias("term"))
    in_range_terms = (
        terms.groupBy("term")
        .count()
        .where(F.col("count").between(min_doc_freq, max_doc_freq))
    )
    with releasing_scratch(docs.sparkSession):
        lexicon, metrics = write_measured(
            in_range_terms.select("term"), terms=F.count("*")
        )
        if metrics["terms"] > max_terms:
            raise ValueError(f"the band holds {metrics['terms']} terms; lower most_idf")
        return sorted(row.term for row in lexicon.collect())


@dataclass(frozen=True)
class IMatch:
    """An I-Match scheme over a ``lexicon``. Only fingerprints from equal instances are comparable.

    In addition to the full lexicon, it uses ``subsets_per_size`` random subsets at each of
    ``halvings`` sizes: half the lexicon, a quarter, and so on. A text with fewer than
    ``least_terms`` lexicon terms would match unrelated texts, so it falls back to all its terms.
    """

    lexicon: Sequence[int]
    halvings: int = 9
    subsets_per_size: int = 4
    least_terms: int = 5
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        """Return colon-separated hexadecimal hashes, one per subset, with the full lexicon first.

        A subset containing none of the terms yields an empty field, so null, empty and termless
        texts all produce the same string of colons. Identical texts get identical fingerprints.
        """

        def select_terms(terms: Column) -> Column:
            return _bind_once(
                F.filter(terms, self._in_lexicon),
                lambda matched: F.when(
                    F.size(matched) >= self.least_terms, matched
                ).otherwise(terms),
            )

        return _bind_once(
            F.sort_array(_bind_once(_distinct_term_hashes(text), select_terms)),
            self._subset_hashes,
        )

    def _in_lexicon(self, term: Column) -> Column:
        """Look up a term in a hash table embedded in the plan as a literal, avoiding a shuffle."""
        buckets: list[list[int]] = [[] for _ in range(len(self.lexicon) // 4 + 1)]
        for term_hash in self.lexicon:
            buckets[term_hash % len(buckets)].append(term_hash)
        hash_table = F.from_json(F.lit(str(buckets)), "array<array<bigint>>")
        return F.array_contains(
            hash_table[F.pmod(term, F.lit(len(buckets))).cast("int")], term
        )

    def _subset_hashes(self, terms: Column) -> Column:
        def hash_subset(subset: Column) -> Column:
            return _bind_once(
                F.filter(
                    terms, lambda term: term.bitwiseAND(subset.mask) == subset.bits
                ),
                lambda matched: F.when(
                    F.size(matched) > 0, F.hex(F.xxhash64(matched))
                ).otherwise(""),
            )

        return F.array_join(F.transform(self._subsets(), hash_subset), _SEPARATOR)

    def _subsets(self) -> Column:
        """Return the subset definitions. A term is in a subset if ``hash & mask == bits``."""
        rng = random.Random(self.seed)
        bit_counts = [
            0,
            *sorted([*range(1, self.halvings + 1)] * self.subsets_per_size),
        ]
        masks = [
            sum(1 << bit for bit in rng.sample(range(63), count))
            for count in bit_counts
        ]
        structs = [
            f"({mask}L AS mask, {mask & rng.getrandbits(63)}L AS bits)"
            for mask in masks
        ]
        return F.expr(f"array({', '.join(structs)})")


def with_fingerprints(docs: DataFrame, scheme: IMatch | None = None) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``.

    By default the lexicon is built from ``docs``. An existing ``fingerprint`` column is replaced
    and all other columns are unchanged. Rows are processed independently, so ids may be null or
    duplicated. Null text is treated as empty, and empty input yields an empty DataFrame.
    """
    scheme = scheme or IMatch(build_idf_lexicon(docs))
    return docs.withColumn("fingerprint", scheme.fingerprint(F.col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes among subsets non-empty in either fingerprint.

    Identical fingerprints score 1, including those of two empty texts.
    """
    hash_matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )

    def match_ratio(matches: Column) -> Column:
        return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))

    return F.coalesce(
        _bind_once(F.array_compact(hash_matches), match_ratio), F.lit(1.0)
    )


def _distinct_term_hashes(text: Column) -> Column:
    """Return the distinct hashes of a text's lowercased alphanumeric tokens."""
    terms = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM_PATTERN), 0
    )
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
