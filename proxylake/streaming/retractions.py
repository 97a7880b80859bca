"""Convert a stream of versioned records into a stream of additions and retractions."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# State is keyed by blocks of 2**10 consecutive ids. This bounds the state per group and lets
# sequential ids be processed with vectorized operations instead of one Python call per id.
BLOCK_BITS = 10


def compute_label_deltas(versions_df: DataFrame) -> DataFrame:
    """Compute the ``change`` in each label's id count from a stream of ``id``, ``version`` and ``label``.

    All three columns must be non-null 64-bit integers. An id is counted under the label of its highest
    version, so a newer version decrements the old label and increments the new one, while an older or
    duplicate version has no effect. The cost of a micro-batch scales with its size, not with the history.
    """
    record_dtype = np.dtype([("id", "<i8"), ("version", "<i8"), ("label", "<i8")])

    def to_records(pdf: pd.DataFrame) -> np.ndarray:
        return np.rec.fromarrays(
            [pdf[name].to_numpy() for name in record_dtype.names], dtype=record_dtype
        )

    def get_latest_versions(records: np.ndarray) -> np.ndarray:
        latest_first = records[np.argsort(records["version"])[::-1]]
        return latest_first[np.unique(latest_first["id"], return_index=True)[1]]

    def deduplicate_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the latest version per id in each Arrow batch, to reduce shuffle volume for hot ids."""
        return (pd.DataFrame(get_latest_versions(to_records(pdf))) for pdf in pdfs)

    def update_state(
        _block: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = current = np.frombuffer(
            state.get[0] if state.exists else b"", record_dtype
        )
        for pdf in pdfs:
            current = get_latest_versions(np.concatenate([current, to_records(pdf)]))
        state.update((current.tobytes(),))
        labels, label_indices = np.unique(
            np.concatenate([current["label"], previous["label"]]), return_inverse=True
        )
        deltas = np.bincount(
            label_indices, np.repeat([1, -1], [len(current), len(previous)])
        ).astype("int64")
        yield pd.DataFrame(
            {"label": labels[deltas != 0], "change": deltas[deltas != 0]}
        )

    return (
        versions_df.select(*record_dtype.names)
        .mapInPandas(deduplicate_batches, "id bigint, version bigint, label bigint")
        .withColumn("block", shiftright("id", BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            "label bigint, change bigint",
            "records binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
