"""Key-value maintenance as a batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.operators import keyed as K
from airtime.sinks.tables import write_table


def kv_apply_job(store: DataFrame, ops: DataFrame, out_path: str) -> str:
    """Apply the whole command log to the store and write the resulting store,
    one row per present key."""
    write_table(K.kv_apply(store, ops), out_path)
    return out_path
