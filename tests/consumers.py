"""Reference deduplication that simulates a single consumer processing records sequentially."""

from collections import defaultdict, deque


def reference_dedup_by_time(rows):
    """Deduplicate (arrival, partition, offset, station, s_no) rows within a 20-minute window.

    Return the sorted (partition, offset) pairs of the retained rows.
    """
    last_retained_at, retained = {}, []
    for arrival, partition, offset, *dedup_key in sorted(rows):
        previous_arrival = last_retained_at.get(tuple(dedup_key))
        if (
            previous_arrival is None
            or (arrival - previous_arrival).total_seconds() > 1_200
        ):
            last_retained_at[tuple(dedup_key)] = arrival
            retained.append((partition, offset))
    return sorted(retained)


def reference_dedup_by_count(rows, capacity):
    """Deduplicate (partition, offset, station, s_no) rows against recently retained keys.

    Each partition has a FIFO cache of up to ``capacity`` keys.
    """
    recent_keys = defaultdict(lambda: deque(maxlen=capacity))
    retained = []
    for partition, offset, *dedup_key in sorted(set(rows)):
        if dedup_key not in recent_keys[partition]:
            recent_keys[partition].append(dedup_key)
            retained.append((partition, offset, *dedup_key))
    return retained
