"""Reference implementations of the operators and result checks shared by several test modules."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import tiktoken

from shoplake.llm.documents import WHITESPACE
from tests.llm.corpora import order_of


def make_tiktoken_encoding(ranks, pattern) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={}
    )


def iter_line_runs(text: str | None, min_run: int):
    lines = [
        (line_no, line.strip(WHITESPACE))
        for line_no, line in enumerate((text or "").split("\n"))
    ]
    non_blank_lines = [(line_no, line) for line_no, line in lines if line]
    return (
        tuple(zip(*non_blank_lines[start : start + min_run]))
        for start in range(len(non_blank_lines) - min_run + 1)
    )


def remove_duplicate_line_runs(docs, min_run: int):
    first_seen = {}
    for doc_id, text in docs:
        for line_nos, run in iter_line_runs(text, min_run):
            position = (order_of(doc_id), line_nos[0])
            first_seen[run] = min(first_seen.get(run, position), position)
    for doc_id, text in docs:
        duplicates = (
            line_nos
            for line_nos, run in iter_line_runs(text, min_run)
            if (order_of(doc_id), line_nos[0]) > first_seen[run]
        )
        removed, lines = set().union(*duplicates), text.split("\n") if text else []
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, len(lines), len(removed), sorted(removed), deduplicated_text


def remove_duplicate_spans(docs, get_spans, order_key, min_bytes: int = 1):
    """Remove from each text the ``(start, stop)`` spans whose bytes also occur earlier, as ordered by ``order_key``."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, data in encoded_docs:
        for start, stop in get_spans(data):
            first_seen[data[start:stop]] = min(
                first_seen.get(data[start:stop], order_key(doc_id, start)),
                order_key(doc_id, start),
            )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start, stop in get_spans(data):
            if order_key(doc_id, start) > first_seen[data[start:stop]]:
                duplicate_mask[start:stop] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        )
        runs = [run for run in runs if len(run) >= min_bytes]
        deduplicated = np.delete(
            np.frombuffer(data, np.uint8), [offset for run in runs for offset in run]
        ).tobytes()
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        yield doc_id, len(data), len(data) - len(deduplicated), len(
            runs
        ), spans, deduplicated, deduplicated.decode(errors="replace")


def remove_duplicate_windows(docs, window: int):
    def iter_windows(data: bytes):
        return ((start, start + window) for start in range(len(data) - window + 1))

    return list(
        remove_duplicate_spans(docs, iter_windows, lambda doc_id, _: order_of(doc_id))
    )


def get_shard_sizes(rows) -> list[int]:
    """Return the size in bytes of each non-empty shard, asserting that its slots are consecutive from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
