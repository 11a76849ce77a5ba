"""Keeping or leaving out the rows of a set of keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.shapes import named, create_empty_df, stack
from ordermill.operators.skew import SaltSpec, fits_broadcast, salted_join
from ordermill.scratch import materialize

# A key sets so many bits in one 64-bit word of a sieve, which lets about 1 in 60 other keys pass.
BITS_PER_KEY = 4
KEYS_PER_WORD = 6

# A sieve is broadcast, so it stops growing here. A fuller one leaves more rows to the exact join.
MOST_WORDS = 2**20


def materialize_distinct_keys(column: str, *frames: DataFrame) -> DataFrame:
    """The stored distinct non-null values of a column.

    Stored, a set has a known size: a small one is broadcast, and in a join with a large one
    adaptive execution can split a hot key.
    """
    return materialize(
        stack(frame.select(column) for frame in frames).dropna().distinct()
    )


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, spread: SaltSpec | None = None
) -> DataFrame:
    """The rows that agree with some row of `keys` in all its columns.

    The first column is an id, and a null id matches nothing. In the others null equals null.
    """
    _, possible = _split_by_bloom_filter(rows, keys)
    return _join_on_keys(possible, keys, "left_semi", spread)


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, spread: SaltSpec | None = None
) -> DataFrame:
    """The rows that `with_keys` leaves out."""
    in_place, shuffled = anti_join_key_parts(rows, keys, spread)
    return in_place.union(shuffled)


def anti_join_key_parts(
    rows: DataFrame, keys: DataFrame, spread: SaltSpec | None = None
) -> tuple[DataFrame, DataFrame]:
    """`without_keys` as the rows that stay in the task that read them, and those that do not."""
    if fits_broadcast(keys):
        return _join_on_keys(rows, keys, "left_anti", None), create_empty_df(
            rows.sparkSession, rows.schema
        )
    ruled_out, possible = _split_by_bloom_filter(rows, keys)
    return ruled_out, _join_on_keys(possible, keys, "left_anti", spread)


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows that surely have none of the keys, and the others, without shuffling any.

    The sieve is a Bloom filter. Keys that can be broadcast themselves need none.
    """
    # Equal values have equal hashes only if they are of one type.
    hashed = [name for name, kind in keys.dtypes if (name, kind) in rows.dtypes]
    if not hashed or fits_broadcast(keys) or fits_broadcast(rows):
        return create_empty_df(rows.sparkSession, rows.schema), rows
    digest = F.xxhash64(*hashed)
    places = [
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    bits = reduce(
        Column.bitwiseOR, [F.call_function("shiftleft", one, each) for each in places]
    )
    word_count = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    word = F.shiftrightunsigned(digest, 6 * BITS_PER_KEY) % word_count
    sieve = F.broadcast(
        keys.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    )
    passes = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bits) == bits)
    return rows.join(sieve, passes, "left_anti"), rows.join(sieve, passes, "left_semi")


def _join_on_keys(
    rows: DataFrame, keys: DataFrame, how: str, spread: SaltSpec | None
) -> DataFrame:
    identifier, *others = keys.columns
    columns = list(map(named, rows.columns))
    on = [identifier]
    if others:
        # Structs compare their null fields as equal.
        rows, keys = (
            side.withColumn("_others", F.struct(*others)) for side in (rows, keys)
        )
        on.append("_others")
    return salted_join(rows, keys, on, how, spread).select(columns)
