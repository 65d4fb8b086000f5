"""Tests that the packed shuffle finds the same shared keys as a plain group-by and preserves their entries."""

from collections import defaultdict

import numpy as np

from roadtally.llm.batches import encode_utf8
from roadtally.llm.shared_keys import HOT_KEY_THRESHOLD, find_shared_keys
from tests.llm.corpora import make_df


def test_preserves_entries_of_any_integer_width(spark):
    def extract_entries(batch):
        yield batch["key"].to_numpy().view(np.uint64), batch[
            "doc_id"
        ].to_numpy(), batch["note"].to_numpy()

    entries = [
        (0, 0, 0),
        (0, 2**63 - 1, 2**40),
        (-5, -(2**63), -1),
        (-5, 1, 0),
        (9, 4, 1),
        (9, 4, 2),
        (11, 5, 3),
    ]
    entries += [(7, doc_id, doc_id % 3) for doc_id in range(10 * HOT_KEY_THRESHOLD)]
    doc_ids_by_key = defaultdict(set)
    for key, doc_id, _ in entries:
        doc_ids_by_key[key].add(doc_id)
    docs = make_df(
        spark,
        [(*entry, "") for entry in entries],
        "key long, doc_id long, note long, text string",
    )
    shared_df = find_shared_keys(
        docs.withColumn("text", encode_utf8("text")), extract_entries, len(entries)
    ).select("key", "doc_id", "note")
    assert sorted(map(tuple, shared_df.collect())) == sorted(
        entry for entry in entries if len(doc_ids_by_key[entry[0]]) > 1
    )
