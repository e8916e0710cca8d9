"""Fuzzy hashing with the perfect binary Golay code: every 23-bit word is within 3 bits of exactly one codeword."""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import shiftright, transform

from convlift.llm.frames import array_literal

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b1010_1110_0011


def syndrome(word: int) -> int:
    """Compute the remainder of a word modulo the generator polynomial. Codewords have syndrome 0."""
    while word >> CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - 1 - CHECK_BITS)
    return word


@cache
def nearby_offsets() -> list[list[int]]:
    """Return, per syndrome, the XOR masks from a word to the codewords that it and its 1-bit neighbours decode to."""
    error_patterns = (
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(WORD_BITS), weight)
    )
    syndrome_table = {syndrome(error): error for error in error_patterns}
    flip_syndromes = {
        flip: syndrome(flip) for flip in (0, *(1 << bit for bit in range(WORD_BITS)))
    }
    return [
        sorted(
            {
                flip ^ syndrome_table[word_syndrome ^ flip_syndrome]
                for flip, flip_syndrome in flip_syndromes.items()
            }
        )
        for word_syndrome in range(2**CHECK_BITS)
    ]


def nearby_indices(word: Column) -> Column:
    """Return the 12-bit indices of the one or six codewords near a word of up to 23 bits.

    Two words within Hamming distance 2 have a common neighbour, so they share the index it decodes to.
    """
    index = shiftright(word, CHECK_BITS).cast("int")
    parity_table = array_literal(
        [syndrome(message << CHECK_BITS) for message in range(2**INDEX_BITS)],
        "array<int>",
    )
    word_syndrome = parity_table[index].bitwiseXOR(
        word.bitwiseAND(2**CHECK_BITS - 1).cast("int")
    )
    index_masks = array_literal(
        [[offset >> CHECK_BITS for offset in offsets] for offsets in nearby_offsets()],
        "array<array<int>>",
    )
    return transform(index_masks[word_syndrome], lambda mask: index.bitwiseXOR(mask))
