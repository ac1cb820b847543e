"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) over a batch's keys, built and probed in Spark SQL.

The filter is a table with one row per block of eight 64-bit words. A key sets one bit in each word of one block, so
building it is an aggregation, and probing it is a broadcast join that looks up a single row per key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import quoted

# Caps the filter at 64 MB. The false positive rate is about 1 in 1000 up to 33 million keys, and 1 in 30 at twice that.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches and definite non-matches for the keys in ``batch``.

    The filter is sized for ``count`` batch rows. The table is not shuffled, and key matching is null-safe.
    """
    num_blocks = min(math.ceil(max(count, 1) / _KEYS_PER_BLOCK), MAX_BLOCKS)
    keys_sql = ", ".join(map(quoted, keys))
    block_sql = f"pmod(xxhash64({keys_sql}), {num_blocks})"
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright(xxhash64({keys_sql}, 1), {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    # Cast to the table's key types, because equal numbers of different types have different hashes.
    batch_keys = batch.select(
        *(
            F.col(quoted(name)).try_cast(table.schema[name].dataType).alias(name)
            for name in keys
        )
    )
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    bloom_filter = F.broadcast(
        batch_keys.groupBy(F.expr(f"{block_sql} AS _block")).agg(*word_aggs)
    )
    might_contain = F.expr(
        " AND ".join(
            [
                f"{block_sql} = _block",
                *(f"({word} & {mask}) != 0" for word, mask in bit_masks.items()),
            ]
        )
    )
    return table.join(bloom_filter, might_contain, "left_semi"), table.join(
        bloom_filter, might_contain, "left_anti"
    )
