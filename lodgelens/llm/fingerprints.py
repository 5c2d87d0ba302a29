"""Order MinHash: fingerprints whose similarity reflects edit distance, not just shared content.

Each k-mer is tagged with its occurrence number, so repeats count. A fingerprint component takes
the first few k-mers under a random permutation, sorts them by position in the text, and hashes that
tuple. Two texts match on a component only if they contain those k-mers in the same order (Marçais,
DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).

K-mers are placed on a hash ring, and the permutations start from evenly spaced points on it. Each
permutation is uniformly random, but they all share a single sort. Only per-row array functions are
used, so there is no shuffle, and a text with n k-mers takes O(n log n) time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.rows import WHITESPACE, null_to_empty, unwrap_doc

# Pack each k-mer into a long (high bits: hash, low bits: position) so it sorts as a primitive.
_POSITION_BITS = 28
_POSITION_MASK = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Hashes ``n_components`` tuples of ``tuple_size`` k-mers, each of ``k`` words or characters.

    Use ``by_characters`` for short strings and for scripts that do not put spaces between words.
    """

    k: int = 2
    tuple_size: int = 2
    n_components: int = 64
    by_characters: bool = False

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_components) < 1:
            raise ValueError("k, tuple_size and n_components must be at least 1")

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of the full text in ``text_col`` as the long array ``output_col``.

        Identical texts have identical fingerprints, and null is treated as an empty string. A text
        shorter than ``k`` forms a single k-mer. All rows and other columns are preserved regardless
        of their contents. An existing ``output_col`` is overwritten.
        """
        # Project each step as its own column so it is evaluated once, however often it is used.
        hashed = (
            docs.select(
                F.struct("*").alias("doc"),
                self._units(null_to_empty(text_col)).alias("units"),
            )
            .select("doc", self._kmers(F.col("units")).alias("kmers"))
            .select("doc", _rehash_by_occurrence(F.col("kmers")).alias("circle"))
        )
        return unwrap_doc(hashed, **{output_col: self._components(F.col("circle"))})

    def _units(self, text: Column) -> Column:
        if self.by_characters:
            return F.split(text, "")
        return F.split(F.btrim(text, F.lit(WHITESPACE)), r"\s+")

    def _kmers(self, tokens: Column) -> Column:
        """Return the packed k-mers, sorted by hash and then by position in the text."""
        positions = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))

        def encode_kmer(position: Column) -> Column:
            kmer_tokens = [
                F.get(tokens, position + i if i else position) for i in range(self.k)
            ]
            return _pack_hash_and_position(F.xxhash64(*kmer_tokens), position)

        return _transform_and_sort(positions, encode_kmer)

    def _components(self, ring: Column) -> Column:
        spacing = 2**64 // self.n_components
        origins = F.lit([-(2**63) + i * spacing for i in range(self.n_components)])
        start_indices = F.transform(origins, lambda origin: _count_below(ring, origin))

        def hash_component(start_index: Column, component_index: Column) -> Column:
            min_kmers = [
                ring[(start_index + i) % F.size(ring)] for i in range(self.tuple_size)
            ]
            by_position = [
                F.struct(
                    kmer.bitwiseAND(_POSITION_MASK).alias("at"),
                    _extract_hash(kmer).alias("hash"),
                )
                for kmer in min_kmers
            ]
            return F.xxhash64(
                component_index, F.sort_array(F.array(*by_position))["hash"]
            )

        return F.transform(start_indices, hash_component)


def likeness(a: Column, b: Column) -> Column:
    """Return the fraction of matching components in two fingerprints, or null if either is null."""
    matches = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda is_match: is_match)
    return F.array_size(matches) / F.array_size(a)


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per component."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence number, then re-sort."""

    def rehash_if_repeat(kmer: Column, index: Column) -> Column:
        is_repeat = _extract_hash(kmer.bitwiseXOR(F.get(kmers, index - 1))) == 0
        occurrence = index - _count_below(kmers, _extract_hash(kmer))
        rehashed = _pack_hash_and_position(
            F.xxhash64(_extract_hash(kmer), occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )
        return F.when(is_repeat, rehashed).otherwise(kmer)

    return _transform_and_sort(kmers, rehash_if_repeat)


def _count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements below ``bound`` in a sorted, non-empty array using binary search."""
    exponents = F.sequence(F.log2(F.size(sorted_values) + 0.5).cast("int"), F.lit(0))

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_values, candidate - 1) < bound, candidate).otherwise(
            count
        )

    return F.aggregate(exponents, F.lit(0), advance)


def _transform_and_sort(items: Column, function: Callable[..., Column]) -> Column:
    return F.sort_array(F.transform(items, function))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return _extract_hash(hash_value).bitwiseOR(position)


def _extract_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(~_POSITION_MASK).cast("long"))
