"""Document fingerprints that follow edit distance: order MinHash over pieces of the text.

A piece starts at every word and, inside words of more than 16 characters,
after every 16; in scripts without spaces it starts at every character. It
holds the 16 characters from there on, or what is left of the text. Repeated
pieces are numbered, so that each occurrence counts for itself, and every
numbered piece gets a place on a circle by its hash. Slot j of a fingerprint
looks at the circle from its own starting point, takes the first pieces it
meets (WIDTH of them), puts them back in text order and hashes them together.
Two texts agree in a slot if they share these pieces and their order, so the
share of equal slots falls both when text changes and when it moves.

Everything is built from Spark SQL functions and stays within a row, so no text
is shuffled. Hashes and positions are packed into longs, which Spark sorts fast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64
WIDTH = 2
# Thai, Japanese syllables and Han characters, which are written without spaces.
UNSPACED = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
PIECE = rf"(?s)(?=(.{{1,16}}+))(?:[{UNSPACED}]|[^\s{UNSPACED}]{{1,16}}+)"

# A packed long holds 36 bits of hash above 27 bits of position: texts of up to 134 million pieces keep their order.
PLACE_BITS = 27
PLACES = (1 << PLACE_BITS) - 1
HASHES = ((1 << 63) - 1) ^ PLACES


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once per row however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def _indexes(n: Column) -> Column:
    """0 .. n - 1, empty for 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _packed(code: Column, place: Column) -> Column:
    return code.bitwiseAND(F.lit(HASHES)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACES)))


def _kind(code: Column) -> Column:
    return F.shiftright(code, PLACE_BITS)


def _numbered(codes: Column) -> Column:
    """Sorted codes of second and later occurrences, each hashed with its number among the equal ones."""

    def run(firsts: Column) -> Column:
        def occurrences(first: Column, at: Column) -> Column:
            after = F.coalesce(F.get(firsts, at + 1), F.size(codes))
            return F.transform(
                F.slice(codes, first + 1, after - first), lambda code, k: _packed(F.xxhash64(_kind(code), k), code.bitwiseAND(F.lit(PLACES)))
            )

        return F.flatten(F.transform(firsts, occurrences))

    starts = F.filter(_indexes(F.size(codes)), lambda i: (i == 0) | (_kind(F.get(codes, i)) != _kind(F.get(codes, i - 1))))
    return _let(starts, run)


def numbered_pieces(text: Column) -> Column:
    """Sorted longs, one for each piece: a hash of the piece and its occurrence number above its place in the text."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(1))
    codes = F.sort_array(F.transform(pieces, lambda piece, i: _packed(F.xxhash64(piece), i)))

    def number(found: Column) -> Column:
        def again(code: Column, i: Column) -> Column:
            return (i > 0) & (_kind(code) == _kind(F.get(found, i - 1)))

        later = _let(F.filter(found, again), _numbered)
        return F.concat(F.filter(found, lambda code, i: ~again(code, i)), later)

    return F.sort_array(_let(codes, number))


def fingerprint(text: Column, slots: int = SLOTS, width: int = WIDTH) -> Column:
    """Array of `slots` ints; empty for a null, empty or blank text. Equal texts have equal fingerprints."""
    step = (1 << 63) // slots

    def slot_values(circle: Column) -> Column:
        def from_start(starts: Column) -> Column:
            def value(j: Column) -> Column:
                first = F.get(starts, j)
                met = [F.get(circle, (first + k) % F.size(circle)) for k in range(width)]
                # A text with fewer pieces than `width` meets some of them twice.
                turned = F.array(*[F.shiftleft(m.bitwiseAND(F.lit(PLACES)), 36).bitwiseOR(F.shiftright(m, PLACE_BITS)) for m in met])
                ordered = F.transform(F.sort_array(turned), lambda m: m.bitwiseAND(F.lit((1 << 36) - 1)))
                return F.hash(ordered)

            return F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), value)

        # Starting points are sorted in among the pieces; the number of pieces before one is its index less its own number.
        points = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda j: j.cast("long") * F.lit(step))
        both = F.sort_array(F.concat(F.transform(circle, lambda m: m.bitwiseOR(F.lit(1))), F.transform(points, lambda p: p.bitwiseAND(F.lit(~1)))))
        marks = _let(both, lambda b: F.filter(_indexes(F.size(b)), lambda i: F.get(b, i).bitwiseAND(F.lit(1)) == 0))
        return _let(F.transform(marks, lambda at, j: at - j), from_start)

    empty = F.array().cast("array<int>")
    return _let(numbered_pieces(F.coalesce(text, F.lit(""))), lambda c: F.when(F.size(c) > 0, slot_values(c)).otherwise(empty))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots of two fingerprints; two empty ones are alike, an empty and another one are not."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda same: same))
    return F.when(F.greatest(F.size(one), F.size(other)) == 0, F.lit(1.0)).otherwise(equal / F.greatest(F.size(one), F.size(other)))


def as_text(print_: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, eight for each slot."""
    return F.array_join(F.transform(print_, lambda v: F.lpad(F.lower(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def with_fingerprint(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """docs plus the fingerprint of a text column; a column of that name is replaced."""
    return docs.withColumn(name, fingerprint(docs[column].cast("string")))
