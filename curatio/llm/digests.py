"""SHA-256 of texts that are too long to be held, such as the list of a group's ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids whose texts are joined before they are sent on.
_SPAN = 4096


def joined_ids_sha256(ids: DataFrame, group: str, id_col: str) -> DataFrame:
    """(group, sha256): lower-case hex digest of each group's distinct ids, ascending and comma-joined.

    ``group`` is binary or text without nulls. A digest has to read its bytes in order, so one task handles
    a group. It gets the ids in ready-made stretches and holds one of them at a time.
    """
    span = F.floor(F.col(id_col) / _SPAN).alias("span")
    joined = F.array_join(F.array_sort(F.collect_set(id_col)), ",").alias("ids")
    spans = ids.where(F.col(id_col).isNotNull()).groupBy(group, span).agg(joined)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            found = []
            for key, text in zip(batch[group], batch["ids"], strict=True):
                if running is None or key != current:
                    if running:
                        found.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            yield pd.DataFrame(found, columns=[group, "sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=[group, "sha256"])

    kind = dict(ids.dtypes)[group]
    return spans.repartition(group).sortWithinPartitions(group, "span").select(group, "ids").mapInPandas(digest, f"`{group}` {kind}, sha256 string")
