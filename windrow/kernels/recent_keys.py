"""Deduplicate a chunk of a topic partition against a FIFO cache of recently retained keys."""

import numpy as np
import pandas as pd


def deduplicate_chunk(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Deduplicate a chunk's rows (``is_own``) after warming the cache with the preceding rows.

    Among the retained rows, ``at_start`` flags those cached at the start of the chunk, and
    ``at_end`` flags those cached at the end.
    """
    pdf = pdf.sort_values("log_offset")
    key_ids = pdf.groupby(["station_id", "s_no"], sort=False).ngroup().to_numpy()
    repeated_indices = np.flatnonzero(np.bincount(key_ids)[key_ids] > 1)
    duplicate_indices: list[int] = []
    last_position: dict[int, int] = {}
    for row_index, key_id in zip(
        repeated_indices.tolist(), key_ids[repeated_indices].tolist()
    ):
        n_retained = row_index - len(duplicate_indices)
        if key_id in last_position and n_retained - last_position[key_id] <= capacity:
            duplicate_indices.append(row_index)
        else:
            last_position[key_id] = n_retained
    deduped = pdf.drop(pdf.index[duplicate_indices])
    positions = np.arange(len(deduped))
    start = np.count_nonzero(~deduped["is_own"])
    deduped = deduped.assign(
        at_start=positions < start, at_end=positions >= len(deduped) - capacity
    )
    return deduped[positions >= start - capacity]
