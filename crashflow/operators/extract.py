"""Select the recent collisions and the parties and victims that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.operators.skew import hot_keys, salted_join
from crashflow.schemas import RECENT_SINCE


def filter_since(df: DataFrame, column: str = "process_date", since: str = RECENT_SINCE) -> DataFrame:
    """Rows whose ISO date text in ``column`` is on or after ``since``.

    The comparison is on text, so it pushes down to the Parquet scan; a null
    date never qualifies.
    """
    return df.where(F.col(column) >= F.lit(since))


def recent_collisions(collisions: DataFrame, since: str = RECENT_SINCE) -> DataFrame:
    """Collision reports processed on or after ``since`` (processing date, not collision date)."""
    return filter_since(collisions, "process_date", since)


def recent_case_ids(collisions: DataFrame, since: str = RECENT_SINCE) -> DataFrame:
    """Distinct case ids of recent collisions.

    Deduplicated with a map-side partial aggregate before the shuffle, so a
    case id repeated across revised reports is sent once per task.
    """
    return recent_collisions(collisions.select("case_id", "process_date"), since) \
        .select("case_id").distinct()


def belonging_to(children: DataFrame, case_ids: DataFrame, key: str = "case_id",
                 min_share: float = 0.01) -> DataFrame:
    """Rows of ``children`` whose ``key`` is one of ``case_ids`` (an exact-text semi join).

    Each child row is returned once however many collision rows share its
    key; null and unmatched keys drop out; columns keep their input order.
    Keys holding a large share of the children (a placeholder case id, say)
    are spread over several tasks.
    """
    hot = hot_keys(children, key, min_share=min_share)
    return salted_join(children, case_ids, key, "left_semi", hot).select(*children.columns)


def recent_children(children: DataFrame, collisions: DataFrame, since: str = RECENT_SINCE) -> DataFrame:
    """Parties or victims of collisions processed on or after ``since``."""
    return belonging_to(children, recent_case_ids(collisions, since))


def orphans(children: DataFrame, collisions: DataFrame, key: str = "case_id") -> DataFrame:
    """Child rows whose key is null or matches no collision report, whatever its date."""
    known = collisions.select(key).distinct()
    hot = hot_keys(children, key)
    return salted_join(children, known, key, "left_anti", hot).select(*children.columns)
