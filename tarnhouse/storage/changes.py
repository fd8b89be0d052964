"""Row-level change logs, stored alongside a table's data files until compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.storage.catalog import identifier

# Change metadata: a delete flag (false for upserts) and the commit's sequence number.
CHANGE_COLUMNS = "_leaves boolean, _sequence_no int"


def build_change_rows(
    upserts_df: DataFrame, deletes_df: DataFrame | None, sequence_no: int
) -> DataFrame:
    changes_df = upserts_df.withColumn("_leaves", F.lit(False))
    if deletes_df is not None:
        changes_df = changes_df.unionByName(
            deletes_df.withColumn("_leaves", F.lit(True)), True
        )
    return changes_df.withColumn("_sequence_no", F.lit(sequence_no))


def merge_on_read_sql(
    base_table: str, changes_table: str, columns: Sequence[str], key: Sequence[str]
) -> str:
    """Build SQL that unions unchanged base rows with the upserts from each key's latest change."""
    select_list, key_list = (
        ", ".join(map(identifier, names)) for names in (columns, key)
    )
    join_condition = " AND ".join(
        f"{identifier('s', name)} <=> {identifier('c', name)}" for name in key
    )
    return f"""
    SELECT {select_list} FROM {base_table} s ANTI JOIN {changes_table} c ON {join_condition}
    UNION ALL
    SELECT {select_list}
    FROM (SELECT *, max(_sequence_no) OVER (PARTITION BY {key_list}) AS _last_no FROM {changes_table})
    WHERE _sequence_no = _last_no AND NOT _leaves
    """
