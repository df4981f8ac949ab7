"""Streaming catalog: typed changes and current keys from a streamed key-value change log.

The latest row per key is kept as keyed state holding the highest modification index seen,
so a redelivered or out-of-order older change never overrides a newer one. Each batch emits
a versioned row for every key whose latest change moved; readers keep the highest version.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from routefold.sources import catalog as cat

# ship the state functions by value, so Python workers need not import this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATEST_SCHEMA = "name string, modified_index long, action string, value string, version long"


def _latest_state(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cur = json.loads(state.get[0]) if state.exists else None
    best = cur
    for pdf in pdfs:
        for mi, action, value in zip(pdf["modified_index"], pdf["action"], pdf["value"]):
            if best is None or int(mi) > best[0]:
                best = [int(mi), action, None if value is None or value != value else value, 0]
    if best is None or (cur is not None and best[0] == cur[0]):
        return
    best[3] = (cur[3] if cur is not None else 0) + 1
    state.update((json.dumps(best),))
    yield pd.DataFrame({"name": [key[0]], "modified_index": [best[0]], "action": [best[1]],
                        "value": [best[2]], "version": [best[3]]})


def latest_keys_stream(kv_log: DataFrame) -> DataFrame:
    """Versioned latest row per key below the catalog prefix (name, modified_index, action, value, version)."""
    d = kv_log.filter(F.col("key").startswith(cat.PREFIX)).select(
        F.col("key").substr(F.lit(len(cat.PREFIX) + 1), F.length("key")).alias("name"), "modified_index", "action", "value")
    return d.groupBy("name").applyInPandasWithState(
        _latest_state, LATEST_SCHEMA, "blob string", "append", GroupStateTimeout.NoTimeout)


def typed_changes_stream(kv_log: DataFrame) -> DataFrame:
    """Typed catalog changes, as in the batch decoder, with redelivered revisions dropped."""
    return cat.decode_catalog_log(kv_log)


def current_state(latest: DataFrame) -> DataFrame:
    """Reader view: kind, name, modified_index, value of present keys from the versioned sink."""
    cur = latest.groupBy("name").agg(F.max_by(F.struct("modified_index", "action", "value"), "version").alias("l"))
    return cat.state_from_current(cur.select("name", "l.modified_index", "l.action", "l.value"))
