"""Row id generation that is stable across task retries and recomputation."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, sha2


def generate_uuid(*key_cols: Column | str) -> Column:
    """Generate a version 4 UUID for each distinct value of `key_cols`, such as a request's `seq`.

    Spark's `uuid()` depends on a row's position in its partition, so a retried task could give an order
    and its lines different ids. Here the random bits are a hash of the key and a random salt generated
    once per call. Separate calls produce unrelated ids, but the returned column is deterministic for a
    given key wherever it is evaluated, so child rows can compute their parent's id without a join.
    """
    digest = sha2(concat_ws("/", lit(secrets.token_hex(16)), *key_cols), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
