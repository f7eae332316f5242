"""Hash fingerprints that replace columns needed only for deduplication.

Most of a log row is text that a job uses only to detect duplicate events. A 16-byte hash serves
the same purpose and is much cheaper to shuffle and store. Fingerprints are always compared
together with the event time, so a collision can only affect rows with the same timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import EVENT_COLUMNS

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
FINGERPRINT_SCHEMA = ", ".join(f"{name} bigint" for name in _FINGERPRINT_COLUMNS)


def fingerprint(columns: Sequence[str] = EVENT_COLUMNS) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as the two columns of ``FINGERPRINT_SCHEMA``.

    Returns an empty list if ``columns`` is empty.
    """
    if not columns:
        return []
    # Spark's hash functions skip nulls, so also hash a bitmask of the null positions.
    null_mask = " | ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
    hash_args = ", ".join([*columns, null_mask])
    return [
        F.expr(f"xxhash64({seed}, {hash_args}) AS {name}")
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    ]
