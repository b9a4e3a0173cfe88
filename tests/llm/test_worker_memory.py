"""What Python workers hand back when their work changes, and how evenly they share it."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pandas as pd

from marketlens.llm import passages, worker_memory


def test_memory_is_handed_back_at_every_change_of_work(monkeypatch):
    handed_back, forgotten = [], []
    pool = SimpleNamespace(release_unused=lambda: handed_back.append(True))
    monkeypatch.setattr(worker_memory, "pa", SimpleNamespace(default_memory_pool=lambda: pool))
    monkeypatch.setattr(worker_memory, "_forget", {})
    worker_memory.remember_for("words", lambda: forgotten.append("words"))
    worker_memory.remember_for("words", lambda: forgotten.append("words"))
    assert not handed_back
    worker_memory.remember_for("shingles")
    worker_memory.remember_for("passages")
    assert len(handed_back) == 2 and forgotten == ["words"]


def test_buckets_of_passages_are_of_like_size():
    # Random letters, made up for the test.
    letters = np.random.default_rng(3).integers(97, 123, 200_000, dtype=np.uint8).tobytes()
    batch = pd.DataFrame({"doc_id": [1], "variant": [0], "text": [letters]})
    (offers,) = passages._offers(50, passages.LENGTH)([batch])
    sizes = offers.groupby("bucket")["wide"].agg(lambda parts: sum(map(len, parts)))
    assert len(sizes) == 50 and sizes.max() < 2 * sizes.mean()
