"""Per-session chat state kept by ``applyInPandasWithState``.

State per session is bounded: the message count, the last activity, the seen
turn numbers as merged ranges (one range for an ordinary session) and the
ten messages with the greatest turns.  Full history stays in the message table.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors run this module's state function; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "messages long, last_activity_us long, turns string, context string"
OUTPUT_SCHEMA = "session_id string, messages long, last_activity_us long, context string"


def unseen(ranges: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Which ``turns`` lie in none of the sorted, disjoint ``[lo, hi]`` rows."""
    if not len(ranges):
        return np.ones(len(turns), bool)
    at = np.searchsorted(ranges[:, 0], turns, side="right") - 1
    return (at < 0) | (turns > ranges[at, 1])


def with_turns(ranges: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The ranges with distinct unseen ``turns`` added, adjacent ones merged."""
    spans = np.concatenate([ranges, np.column_stack([turns, turns])])
    if not len(spans):
        return spans
    spans = spans[spans[:, 0].argsort()]
    gap = spans[1:, 0] > spans[:-1, 1] + 1
    return np.column_stack([spans[np.append(True, gap), 0], spans[np.append(gap, True), 1]])


def make_state_function(keep: int):
    """State function keeping the ``keep`` latest messages of each session."""

    def advance(key, batches, state):
        messages, last_us, turns, context = state.get if state.exists else (0, None, "[]", "[]")
        ranges = np.array(json.loads(turns), np.int64).reshape(-1, 2)
        latest = json.loads(context)
        for pdf in batches:
            # Most sessions have a few messages per batch, for which pandas costs far more than the work.
            turn, role, text, ts_us = (pdf[c].to_numpy() for c in ("turn", "role", "text", "ts_us"))
            distinct, at = np.unique(turn, return_index=True)
            new = unseen(ranges, distinct)
            distinct, at = distinct[new], at[new]
            if not len(at):
                continue
            ranges = with_turns(ranges, distinct)
            messages += len(at)
            newest_us = int(np.nanmax(ts_us[at]))
            last_us = newest_us if last_us is None else max(last_us, newest_us)
            at = at[np.argsort(-distinct)[:keep]]          # greatest turns first, null ones last
            latest += [dict(zip(("turn", "role", "text", "ts_us"), m)) for m in zip(
                turn[at].tolist(), role[at].tolist(), text[at].tolist(), ts_us[at].tolist())]
            latest = sorted(latest, key=lambda m: m["turn"])[-keep:]
        context = json.dumps(latest)
        state.update((messages, last_us, json.dumps(ranges.tolist()), context))
        yield pd.DataFrame({"session_id": [key[0]], "messages": [messages],
                            "last_activity_us": [last_us], "context": [context]})

    return advance
